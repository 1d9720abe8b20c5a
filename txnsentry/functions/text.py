"""Text normalisation and strict parsing expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Contractions a Treebank-style tokenizer splits in two.
SPLIT_CONTRACTIONS = {
    "cannot": "can not", "gimme": "gim me", "gonna": "gon na",
    "gotta": "got ta", "lemme": "lem me", "wanna": "wan na",
}

# A plain decimal: optional minus, digits, optional point and digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"

# 'yyyy-MM-dd HH:mm:ss' with every field padded and nothing around it.
STRICT_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Translation of strftime directives to Spark datetime patterns.
STRFTIME_TO_SPARK = (
    ("%Y", "yyyy"), ("%m", "MM"), ("%d", "dd"), ("%H", "HH"), ("%M", "mm"), ("%S", "ss"),
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c, stop_words=()) -> Column:
    """Lower-case letter tokens joined by single spaces.

    Lower-cases with full Unicode mapping, turns every character other than
    ``a``-``z`` into a separator, splits the six contractions, drops the
    given stop words. A null text gives ``''``.
    """
    s = F.lower(F.coalesce(_col(c), F.lit("")))
    s = F.trim(F.regexp_replace(s, "[^a-z]+", " "))
    for whole, parts in SPLIT_CONTRACTIONS.items():
        s = F.regexp_replace(s, rf"\b{whole}\b", parts)
    if stop_words:
        stops = F.array(*[F.lit(w) for w in stop_words])
        s = F.array_join(F.filter(F.split(s, " "), lambda t: ~F.array_contains(stops, t)), " ")
    return s


def is_plain_decimal(c) -> Column:
    """Trimmed text is a plain decimal number (no commas, exponents or words)."""
    return F.trim(_col(c)).rlike(PLAIN_DECIMAL)


def plain_decimal_value(c) -> Column:
    """The value of a plain decimal text, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.cast("double"))


def spark_pattern(strftime_format: str) -> str:
    out = strftime_format
    for directive, pattern in STRFTIME_TO_SPARK:
        out = out.replace(directive, pattern)
    return out


def strict_timestamp(c, strftime_format: str = "%Y-%m-%d %H:%M:%S") -> Column:
    """Parse text in the exact format (padded fields, real calendar time), else null."""
    text = _col(c)
    if strftime_format == "%Y-%m-%d %H:%M:%S":
        return F.when(text.rlike(STRICT_DATETIME), text.try_cast("timestamp_ntz"))
    return F.try_to_timestamp(text, F.lit(spark_pattern(strftime_format))).cast("timestamp_ntz")


def wall_clock(value: dt.datetime) -> Column:
    """A date and time without zone, the same whatever zones the process and the session are in."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
