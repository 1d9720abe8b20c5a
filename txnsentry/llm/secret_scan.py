"""Find secrets in texts: fixed patterns, and random strings told from words by two character models.

Three patterns find assigned passwords and tokens, access keys and long
hexadecimal numbers. Their finds are the labelled samples of random strings;
long runs of letters alone are those of ordinary identifiers. A first-order
Markov model of the characters is counted for either, and any other long run
whose mean log-likelihood ratio exceeds a threshold is reported as well.
Everything is a DataFrame expression, and a text is scanned once.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsentry.llm.storage import documents, stored

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
ASSIGNED_VALUE, LEAST_VALUE = r"[A-Za-z0-9+/_.=-]+$", 12
BEFORE_VALUE = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
ACCESS_KEY, LONG_HEX = r"AKIA[A-Z0-9]{14,}", r"[0-9a-f]{16,}"
# Every access key, long hexadecimal number and other candidate lies in such a run.
RUN = r"[A-Za-z0-9+/_=-]{16,}"
KINDS = ("assign", "access", "hex", "random")
FOUND = "array<struct<start:int,end:int,match:string>>"
# Elements of an array that are gathered before they join the rest.
BLOCK = 128
# Shorter runs say too little to be judged by the models; the ratio is natural logarithms per character.
LEAST_RUN, LEAST_RATIO = 20, 0.5
# Weight of a character's overall share, in counts.
PRIOR = 5.0


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed only once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(values: Column) -> Column:
    """A non-empty array cut into arrays of ``BLOCK`` elements.

    Each step over an array copies what it has gathered; in blocks, that stays
    small however many elements there are.
    """
    def cut(whole: Column) -> Column:
        last = F.floor((F.size(whole) - 1) / BLOCK).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(whole, i * BLOCK + 1, BLOCK))
    return _with(values, cut)


def _gather(values: Column, start: Column, kind: str, step: Callable[[Column, Column], Column]) -> Column:
    """Walk a non-empty array from position ``start``; ``step`` gives the next ``at`` and all that is ``found`` so far.

    Returns the last ``at`` and everything found, an array of type ``kind``.
    """
    def block(state: Column, part: Column) -> Column:
        walked = F.aggregate(part, F.struct(state["at"].alias("at"), F.array().cast(kind).alias("found")), step)
        return _with(walked, lambda w: F.struct(
            w["at"].alias("at"), F.concat(state["found"], F.array(w["found"])).alias("found")))

    begin = F.struct(start.cast("int").alias("at"), F.array().cast(f"array<{kind}>").alias("found"))
    return F.aggregate(_blocks(values), begin, block, lambda s: F.struct(s["at"].alias("at"), F.flatten(s["found"]).alias("found")))


def match_positions(gaps: Column, matches: Column, offset: Column | int = 0) -> Column:
    """``(start, end, match)`` of matches, from the texts between them."""
    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["match"]), F.lit(0))
        one = F.array(F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match")))
        return F.struct(end.alias("at"), F.when(pair["match"].isNull(), state["found"])
                        .otherwise(F.concat(state["found"], one)).alias("found"))

    return _gather(F.arrays_zip(gaps.alias("gap"), matches.alias("match")), F.lit(0) + offset, FOUND, step)["found"]


def blanked(text: Column, spans: Column) -> Column:
    """The text with the characters of all spans replaced by asterisks; spans are ordered by start and may overlap."""
    def block(state: Column, part: Column) -> Column:
        begin = state["at"]
        until = F.greatest(begin, F.array_max(F.transform(part, lambda s: s["end"])))

        def hide(region: Column) -> Column:
            def step(done: Column, s: Column) -> Column:
                kept = F.substr(region, done["at"] - begin + 1, F.greatest(F.lit(0), s["start"] - done["at"]))
                stars = F.repeat(F.lit("*"), s["end"] - F.greatest(s["start"], done["at"]))
                return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["text"], kept, stars).alias("text"))
            return F.aggregate(part, F.struct(begin.alias("at"), F.lit("").alias("text")), step)["text"]

        hidden = _with(F.substr(text, begin + 1, until - begin), hide)
        return F.struct(until.alias("at"), F.concat(state["pieces"], F.array(hidden)).alias("pieces"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("pieces"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        _blocks(spans), start, block, lambda s: F.concat(F.array_join(s["pieces"], ""), F.substr(text, s["at"] + 1))))


def _inside(runs: Column, pattern: str, kind: int) -> Column:
    """Finds of a pattern within runs, as spans of the text."""
    def of(run: Column) -> Column:
        return match_positions(F.split(run["match"], pattern, -1), F.regexp_extract_all(run["match"], F.lit(pattern), F.lit(0)),
                          run["start"])
    with_any = F.filter(runs, lambda r: r["match"].rlike(pattern))
    return _of_kind(F.flatten(F.transform(with_any, of)), kind)


def _of_kind(spans: Column, kind: int) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"),
                                                 s["end"].alias("end"), s["match"].alias("match")))


def candidates(docs: DataFrame, text_col: str, carry: list[str]) -> DataFrame:
    """``doc`` (the carried columns), the patterns' finds as ``base`` and the long runs of what they leave as ``runs``."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    split = docs.select(F.struct(*carry).alias("doc"), text.alias("text")).select(
        "doc", "text", F.split("text", ASSIGNED, -1).alias("assign_gaps"), F.split("text", RUN, -1).alias("run_gaps"))

    def found(gaps: str, pattern: str) -> Column:
        return F.when(F.size(gaps) > 1, match_positions(F.col(gaps), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))) \
            .otherwise(F.array().cast(FOUND))

    spans = split.select("doc", "text", found("assign_gaps", ASSIGNED).alias("assigned"), found("run_gaps", RUN).alias("runs"))
    long_enough = F.filter("assigned", lambda s: F.length(F.regexp_replace(s["match"], BEFORE_VALUE, "")) >= LEAST_VALUE)
    base = F.concat(_of_kind(long_enough, 0), _inside(F.col("runs"), ACCESS_KEY, 1), _inside(F.col("runs"), LONG_HEX, 2))
    # Where the patterns found something, what they left of the text is searched for long runs again.
    based = spans.select("doc", "text", "runs", F.array_sort(base).alias("base"))
    rest = based.select("doc", "base", "runs", F.when(F.size("base") > 0, blanked(F.col("text"), F.col("base"))).alias("text"))
    left = rest.select("doc", "base", "runs", "text", F.split("text", RUN, -1).alias("rest_gaps"))
    return left.select("doc", "base", F.when(F.size("base") > 0, found("rest_gaps", RUN)).otherwise(F.col("runs")).alias("runs"))


def character_model(found: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of ASCII characters, random string against ordinary identifier.

    Counted over all finds; the counts of character pairs are all that
    reaches the driver. A character's share after another is drawn towards its
    share overall, so a model also judges characters it never saw follow.
    """
    value = F.regexp_replace("s.match", BEFORE_VALUE, "")
    random = found.select(F.explode("base").alias("s")).select(value.alias("word"), F.lit(1).alias("random"))
    words = (found.select(F.explode("runs").alias("s")).where(F.col("s.match").rlike("^[A-Za-z]+$"))
             .select(F.col("s.match").alias("word"), F.lit(0).alias("random")))
    pairs = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substr("word", i, F.lit(2)))
    counts = (random.union(words).where(F.length("word") > 1).select("random", F.explode(pairs).alias("pair"))
              .groupBy("random", "pair").count().collect())
    symbols = sorted({c for row in counts for c in row.pair}) or ["a"]
    seen = {(row.random, row.pair): row["count"] for row in counts}
    after, ending = Counter(), Counter()
    for (random_string, pair), n in seen.items():
        after[random_string, pair[0]] += n
        ending[random_string, pair[1]] += n
    totals = [sum(n for (r, _), n in ending.items() if r == kind) for kind in (0, 1)]

    def log_share(r: int, a: str, b: str) -> float:
        alone = (ending[r, b] + 1) / (totals[r] + len(symbols))
        return math.log((seen.get((r, a + b), 0) + PRIOR * alone) / (after[r, a] + PRIOR))

    return [log_share(1, chr(a), chr(b)) - log_share(0, chr(a), chr(b)) for a in range(128) for b in range(128)]


def mean_ratio(word: Column, model: list[float]) -> Column:
    """Mean log-likelihood ratio over a word's character pairs."""
    table = F.from_json(F.lit(json.dumps([round(x, 6) for x in model])), "array<double>")

    def code(i: Column) -> Column:
        return F.ascii(F.substr(word, i, F.lit(1)))
    total = F.aggregate(F.sequence(F.lit(1), F.length(word) - 1), F.lit(0.0),
                        lambda a, i: a + F.get(table, code(i) * 128 + code(i + 1)))
    return total / (F.length(word) - 1)


def find_secrets(docs: DataFrame, carry: list[str], text_col: str = "text") -> DataFrame:
    """``doc``, a struct of the carried columns, and ``spans``: start, kind, end and match of every secret.

    Positions count code points from 0, ends exclusive; ``kind`` indexes
    ``KINDS``; spans are ordered by start and kind and may overlap. Null and
    empty texts have none. Rows are neither lost nor merged.
    """
    found = stored(candidates(docs, text_col, carry), "secret-candidates")
    model = character_model(found)
    odd = F.filter("runs", lambda r: (F.length(r["match"]) >= LEAST_RUN) & (mean_ratio(r["match"], model) > LEAST_RATIO))
    return found.select("doc", F.array_sort(F.concat("base", _of_kind(odd, 3))).alias("spans"))


def mask_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with every secret's characters replaced by asterisks; all else stays as it was."""
    hidden = blanked(F.col(f"doc.{text_col}"), F.col("spans"))
    return (find_secrets(docs, docs.columns, text_col).select(F.col("doc").withField(text_col, hidden).alias("doc"))
            .select("doc.*"))


def spelled(spans: Column) -> Column:
    """Spans as text: kind, start and end of each, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every stored document: counts by pattern, a digest of the patterns' finds and all spans."""
    found = find_secrets(documents(spark, base), ["doc_id"])

    def count(kind: int) -> Column:
        # F.filter passes a second argument, the place, to functions that take one.
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    fixed = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select("doc.doc_id", *map(count, range(3)), F.sha2(spelled(fixed), 256).alias("base_sha256"), spelled(F.col("spans")).alias("spans"))
