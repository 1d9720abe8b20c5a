"""Data-quality rules, rule runs and vector profiles.

A rule is ``(field, rule_type, parameters)``. Row rules (``not_null``,
``range``, ``string_length``, ``datetime``) become boolean failure
expressions evaluated together in one projection over the table; the
failures are exploded into one violation row per (rule, row). ``unique``
compares each row with the first row of its value: the first arrival per
value is found with a grouped minimum (map-side combined, so a hot value
does not gather in one task), and only rows tied at that minimum are ranked.
"""

from __future__ import annotations

from dataclasses import dataclass, field as dc_field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnsentry.functions.text import plain_decimal_value, strict_timestamp
from txnsentry.functions.vectors import INF

RULE_TYPES = ("not_null", "unique", "range", "string_length", "datetime")
DEFAULT_DATETIME_FORMAT = "%Y-%m-%d %H:%M:%S"

RULE_SCHEMA = "field string, rule_type string, parameters map<string,string>, description string"
VIOLATION_SCHEMA = ("field string, rule_type string, params string, "
                    "transaction_id string, received_at timestamp_ntz")


@dataclass(frozen=True)
class Rule:
    field: str
    rule_type: str
    parameters: dict = dc_field(default_factory=dict)
    description: str | None = None

    @property
    def params(self) -> str:
        """Parameters as ``key=value`` pairs sorted by key, joined by ``;``."""
        return ";".join(f"{k}={v}" for k, v in sorted(self.parameters.items()))


# The default rule set: id present and unique, amount in bounds, description
# present and of sensible length, timestamp parsable.
DEFAULT_RULES = (
    Rule("transaction_id", "not_null"),
    Rule("transaction_id", "unique"),
    Rule("amount", "range", {"min": "0", "max": "1000000"}),
    Rule("description", "not_null"),
    Rule("description", "string_length", {"min": "5", "max": "1000"}),
    Rule("timestamp", "datetime", {"format": DEFAULT_DATETIME_FORMAT}),
)


def rules_from_table(rules_df: DataFrame) -> list[Rule]:
    """Read a rule table ``(field, rule_type, parameters map, description)``.

    A rule table is configuration of a handful of rows, so it is collected.
    Unknown rule types are rejected.
    """
    out = []
    for r in rules_df.collect():
        if r["rule_type"] not in RULE_TYPES:
            raise ValueError(f"unknown rule type {r['rule_type']!r} for field {r['field']!r}")
        out.append(Rule(r["field"], r["rule_type"], dict(r["parameters"] or {}), r["description"]))
    return out


def save_rules(spark: SparkSession, rules, path: str) -> None:
    """Write a rule set as JSON, one rule a line, to a new folder."""
    rows = [(r.field, r.rule_type, r.parameters, r.description) for r in rules]
    spark.createDataFrame(rows, RULE_SCHEMA).coalesce(1).write.json(path)


def load_rules(spark: SparkSession, path: str) -> list[Rule]:
    """The rule set that :func:`save_rules` wrote; lines that are no rules are refused."""
    return rules_from_table(spark.read.schema(RULE_SCHEMA).option("mode", "FAILFAST").json(path))


def rule_outcomes(viol: DataFrame, rules) -> DataFrame:
    """``(field, rule_type, failures, is_valid)`` for every rule."""
    checked = viol.sparkSession.createDataFrame([(r.field, r.rule_type, r.params) for r in rules],
                                                "field string, rule_type string, params string")
    counts = viol.groupBy("field", "rule_type", "params").agg(F.count(F.lit(1)).alias("n"))
    failures = F.coalesce("n", F.lit(0))
    return (checked.join(counts, ["field", "rule_type", "params"], "left")
            .select("field", "rule_type", failures.alias("failures"), (failures == 0).alias("is_valid")))


def _numeric_value(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, T.StringType):
        return plain_decimal_value(col), col.isNotNull()
    # NaN counts as missing.
    value = F.nanvl(col.cast("double"), F.lit(None))
    return value, value.isNotNull()


def failure_expr(df: DataFrame, rule: Rule):
    """Boolean expression: true where the row breaks a row rule."""
    col = F.col(rule.field)
    dtype = df.schema[rule.field].dataType
    p = rule.parameters
    if rule.rule_type == "not_null":
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            return col.isNull() | F.isnan(col)
        return col.isNull()
    if rule.rule_type == "range":
        value, present = _numeric_value(df, rule.field)
        ok = value.isNotNull()
        if "min" in p:
            ok = ok & (value >= F.lit(float(p["min"])))
        if "max" in p:
            ok = ok & (value <= F.lit(float(p["max"])))
        return present & ~F.coalesce(ok, F.lit(False))
    if rule.rule_type == "string_length":
        n = F.length(col.cast("string"))
        bad = F.lit(False)
        if "min" in p:
            bad = bad | (n < F.lit(int(float(p["min"]))))
        if "max" in p:
            bad = bad | (n > F.lit(int(float(p["max"]))))
        return col.isNotNull() & bad
    if rule.rule_type == "datetime":
        fmt = p.get("format", DEFAULT_DATETIME_FORMAT)
        if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            return col.isNull()
        return strict_timestamp(col.cast("string"), fmt).isNull()
    raise ValueError(f"not a row rule: {rule.rule_type}")


def unique_failures(df: DataFrame, field: str, order_col: str = "received_at") -> DataFrame:
    """Rows whose ``field`` value already occurred earlier in ``order_col`` order."""
    key = F.col(field)
    first = df.groupBy(key.alias("_v")).agg(F.min(order_col).alias("_first"))
    joined = df.join(first, df[field].eqNullSafe(first["_v"]), "inner")
    later = joined.where(F.col(order_col) > F.col("_first"))
    tied = joined.where(F.col(order_col) == F.col("_first"))
    w = Window.partitionBy("_v", "_first").orderBy(*[c for c in df.columns])
    tied_extra = tied.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") > 1).drop("_rn")
    return later.unionByName(tied_extra).select(*df.columns)


def violations(df: DataFrame, rules, key_col: str = "transaction_id",
               order_col: str = "received_at") -> DataFrame:
    """One row per (rule, failing row): ``field, rule_type, params, key, order``.

    A rule whose field the table lacks yields one row with null key and order.
    """
    spark = df.sparkSession
    present = [r for r in rules if r.field in df.columns]
    missing = [r for r in rules if r.field not in df.columns]
    row_rules = [r for r in present if r.rule_type != "unique"]
    parts = []
    if row_rules:
        tags = F.array(*[F.when(failure_expr(df, r), F.lit(i)) for i, r in enumerate(row_rules)])
        failed = df.select(key_col, order_col, F.explode(F.filter(tags, lambda x: x.isNotNull())).alias("_i"))
        meta = spark.createDataFrame([(i, r.field, r.rule_type, r.params) for i, r in enumerate(row_rules)],
                                     "_i int, field string, rule_type string, params string")
        parts.append(failed.join(F.broadcast(meta), "_i").select(
            "field", "rule_type", "params", key_col, order_col))
    for r in present:
        if r.rule_type == "unique":
            cols = list(dict.fromkeys([key_col, order_col, r.field]))
            parts.append(unique_failures(df.select(*cols), r.field, order_col)
                         .select(F.lit(r.field).alias("field"), F.lit(r.rule_type).alias("rule_type"),
                                 F.lit(r.params).alias("params"), key_col, order_col))
    if missing:
        order_type = df.schema[order_col].dataType.simpleString()
        parts.append(spark.createDataFrame(
            [(r.field, r.rule_type, r.params, None, None) for r in missing],
            f"field string, rule_type string, params string, {key_col} string, {order_col} {order_type}"))
    if not parts:
        return spark.createDataFrame([], VIOLATION_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validation_report(viol: DataFrame, rules, key_col: str = "transaction_id",
                      order_col: str = "received_at", n_first: int = 10) -> DataFrame:
    """Per rule: failure count, validity and the earliest ``n_first`` failing keys."""
    spark = viol.sparkSession
    rule_df = spark.createDataFrame([(r.field, r.rule_type, r.params) for r in rules],
                                    "field string, rule_type string, params string").distinct()
    ids = ["field", "rule_type", "params"]
    counts = viol.groupBy(*ids).agg(F.count(F.lit(1)).alias("failures"))
    w = Window.partitionBy(*ids).orderBy(F.col(order_col).asc_nulls_first(), F.col(key_col))
    firsts = (viol.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n_first)
              .groupBy(*ids).agg(F.sort_array(F.collect_list(F.struct("_rn", key_col))).alias("_f")))
    return (rule_df.join(counts, ids, "left").join(firsts, ids, "left")
            .select(*ids,
                    F.coalesce("failures", F.lit(0)).cast("long").alias("failures"),
                    (F.coalesce("failures", F.lit(0)) == 0).alias("is_valid"),
                    F.coalesce(F.transform("_f", lambda s: s[key_col]),
                               F.array().cast("array<string>")).alias("first_failures")))


def one_row(*aggregates: DataFrame) -> DataFrame:
    """Put the columns of several one-row aggregates side by side in one row."""
    stacked = aggregates[0]
    for a in aggregates[1:]:
        stacked = stacked.unionByName(a, allowMissingColumns=True)
    names = [c for a in aggregates for c in a.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in names])


def embedding_profile(vectors: DataFrame, vec_col: str = "embedding") -> DataFrame:
    """Counts, lengths, NaN/infinity presence and statistics of finite elements."""
    v = F.col(vec_col)
    per_row = vectors.select(
        v.isNotNull().alias("_present"),
        F.size(v).alias("_dim"),
        F.exists(v, lambda x: F.isnan(x)).alias("_nan"),
        F.exists(v, lambda x: F.abs(x.cast("double")) == F.lit(INF)).alias("_inf"),
        v.alias("_v"))
    head = per_row.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("_present").alias("n_vectors"),
        F.min(F.when(F.col("_present"), F.col("_dim"))).cast("int").alias("min_dim"),
        F.max(F.when(F.col("_present"), F.col("_dim"))).cast("int").alias("max_dim"),
        F.coalesce(F.bool_or(F.when(F.col("_present"), F.col("_nan"))), F.lit(False)).alias("has_nan"),
        F.coalesce(F.bool_or(F.when(F.col("_present"), F.col("_inf"))), F.lit(False)).alias("has_inf"))
    elems = (per_row.where("_present").select(F.explode("_v").alias("x"))
             .select(F.col("x").cast("double").alias("x"))
             .where(~F.isnan("x") & (F.abs("x") != F.lit(INF))))
    tail = elems.agg(F.min("x").alias("min_value"), F.max("x").alias("max_value"),
                     F.avg("x").alias("mean_value"), F.stddev_pop("x").alias("std_value"))
    return one_row(head, tail)


def embedding_duplicates(vectors: DataFrame, vec_col: str = "embedding") -> DataFrame:
    """Counts of checked, all-zero, distinct and repeated vectors (NaN-free rows)."""
    v = F.col(vec_col)
    checked = vectors.where(v.isNotNull() & ~F.exists(v, lambda x: F.isnan(x))) \
        .select(F.transform(v, lambda x: x + F.lit(0.0).cast("float")).alias("_v"))
    head = checked.agg(F.count(F.lit(1)).alias("n_checked"),
                       F.count_if(F.forall("_v", lambda x: x == F.lit(0.0))).alias("n_zero"))
    distinct = checked.groupBy("_v").count().agg(F.count(F.lit(1)).alias("n_distinct"))
    return one_row(head, distinct).select(
        "n_checked", "n_zero", "n_distinct",
        (F.col("n_checked") - F.col("n_distinct")).alias("n_repeated"))
