"""Readers and writers for the stored tables.

Every job reads its inputs by table name from a base folder holding one
Parquet dataset per table (``<base>/<name>.parquet``). The raw feed can also
be read from CSV or JSON with the fixed schema below, so that nothing is
inferred from the data.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The incoming feed, all text as delivered.
FEED_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

# The labelled transaction history.
TRANSACTION_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("description", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("is_fraud", T.BooleanType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

EVIDENCE_TYPE = T.StructType([
    T.StructField("nearest_neighbors", T.ArrayType(T.StringType())),
    T.StructField("nearest_distances", T.ArrayType(T.DoubleType())),
    T.StructField("avg_distance", T.DoubleType()),
])

NOTES_TYPE = T.ArrayType(T.StructType([
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("text", T.StringType()),
]))

ALERT_SCHEMA = T.StructType([
    T.StructField("alert_id", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("anomaly_score", T.DoubleType()),
    T.StructField("reason", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("evidence", EVIDENCE_TYPE),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("notes", NOTES_TYPE),
])


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table by name from ``base``."""
    return spark.read.parquet(table_path(base, name))


def read_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the raw feed with the fixed schema, in any of three formats."""
    reader = spark.read.schema(FEED_SCHEMA)
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    if fmt == "json":
        return reader.json(path)
    return reader.parquet(path)


def read_transactions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a transaction history with its explicit schema (CSV as written by :func:`write_csv`, or Parquet)."""
    if fmt == "csv":
        return read_csv(spark, path, TRANSACTION_SCHEMA)
    return spark.read.schema(TRANSACTION_SCHEMA).parquet(path)


# How CSV fields spell what would be lost or would cut a line in two. Backslashes come first, as the others bring some.
CSV_MARKS = (("\\", r"\s"), ("\n", r"\n"), ("\r", r"\r"))
CSV_NULL = r"\N"
CSV_OPTIONS = {"header": True, "quoteAll": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False, "emptyValue": ""}


def _flatten_for_text(df: DataFrame) -> DataFrame:
    """Nested columns become JSON text so the rows fit a flat text format."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows as CSV with a header; nested columns are written as JSON.

    Null is ``\\N`` and so differs from empty text; line breaks are ``\\n`` and
    ``\\r`` and a backslash is ``\\s``. Each row is one line, so that readers can
    split large files.
    """
    flat = _flatten_for_text(df)
    fields = []
    for name in flat.columns:
        text = F.col(f"`{name}`").cast("string")
        for value, mark in CSV_MARKS:
            text = F.replace(text, F.lit(value), F.lit(mark))
        fields.append(F.coalesce(text, F.lit(CSV_NULL)).alias(name))
    flat.select(*fields).write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read what :func:`write_csv` wrote, with every value as it was. An empty field of a type other than text is null."""
    texts = T.StructType([T.StructField(field.name, T.StringType()) for field in schema])
    rows = spark.read.schema(texts).options(**CSV_OPTIONS).csv(path)
    columns = []
    for field in schema:
        raw = F.coalesce(F.col(f"`{field.name}`"), F.lit(""))
        text = raw
        for value, mark in reversed(CSV_MARKS):
            text = F.replace(text, F.lit(mark), F.lit(value))
        text = F.when(raw != CSV_NULL, text)
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            text = F.from_json(text, field.dataType)
        elif not isinstance(field.dataType, T.StringType):
            text = F.when(text != "", text).cast(field.dataType)
        columns.append(text.alias(field.name))
    return rows.select(*columns)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows (nested columns included) as JSON lines."""
    df.write.mode(mode).json(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
