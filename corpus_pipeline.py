"""From raw documents to packed training sequences, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnsentry.llm.packing import pack_documents
from txnsentry.llm.secret_scan import mask_secrets
from txnsentry.llm.simhash_dedup import without_near_duplicates
from txnsentry.llm.source_mixing import mixed_documents
from txnsentry.llm.storage import documents, stored, tokenizer_json
from txnsentry.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Toxic documents go; the model is trained on the labelled ones."""
    return without_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return without_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Secrets become asterisks; every document stays."""
    return mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, in its order."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and places in training sequences."""
    return pack_documents(docs, tokenizer_json("word_bpe_49k.json"))


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_near_duplicates), ("secrets", hide_secrets),
          ("source mix", mix_sources), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each one's result is written and read again."""
    rows = documents(spark, sf_dir)
    for name, stage in STAGES:
        rows = stored(stage(spark, rows, sf_dir), "corpus-" + name.replace(" ", "-"))
    return rows
