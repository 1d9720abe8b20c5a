"""Mix sources to target weights by weighted fair queueing.

Every source's documents are shuffled and queued. A document's virtual finish
time is the number of its source's tokens up to and including it, divided by
the source's target. Taking documents in the order of these times serves every
source in proportion to its target. The targets add up to the total budget, so
the budget is used up at time 1, where the mix ends; a document under way then
is taken if at least half of it came before, so that a source misses its target
by half a document at most. A source whose target exceeds its size is queued again, as a further
pass over the same documents, up to a limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnsentry.llm.storage import documents, stored

WORD = r"[^\x20\x09-\x0D]+"
MAX_PASSES = 3
# Parts of a source's shuffled queue.
QUEUE_PARTS = 1024


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """Each source's size and target, from ``(source, size)`` rows.

    Sources in code-point order, null last, weigh 1, 2, 3 in turn and share
    the total size by weight. A share above ``max_passes`` times the source's
    size is cut to that and the excess shared again by weight: with sources
    ordered by their limit per unit of weight, the first one whose limit is
    not reached fixes the level for itself and all after it. Windows here run
    over one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    limit = F.col("source_size") * max_passes
    before = Window.orderBy("ratio", "rank").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    used = F.coalesce(F.sum("limit").over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = (F.sum("source_size").over(everything) - used) / weight_left
    return (per_source.withColumn("rank", rank).withColumn("weight", (F.col("rank") - 1) % 3 + 1)
            .withColumn("limit", limit).withColumn("ratio", F.col("limit") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "rank", "level")))
                        .over(everything)["level"])
            .select("source", "source_size",
                    F.least(F.col("limit").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
                    .alias("target")))


def plan_mix(sizes: DataFrame, max_passes: int = MAX_PASSES, seed: int = 7) -> DataFrame:
    """How often the mix takes each document of ``(doc_id, source, size)``, as column ``passes``.

    Returned rows are distinct, with their number as ``copies``; equal rows
    share one fate. ``finish`` is the virtual finish time of the first pass.
    The queue is cut into parts so that running sums never gather a source in
    one task. The same table and seed give the
    same mix. Empty sources and documents are queued but cost nothing.
    """
    rows = sizes.groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("copies"))
    rows = rows.withColumn("turn", F.xxhash64("doc_id", "size", F.lit(seed)))
    rows = rows.withColumn("part", F.pmod("turn", F.lit(QUEUE_PARTS)))
    parts = rows.groupBy("source", "part").agg(F.sum(F.col("size") * F.col("copies")).alias("part_size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source", "part", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("queued_before"))
    parts = parts.join(source_targets(sizes, max_passes).withColumnRenamed("source", "s"),
                       F.col("source").eqNullSafe(F.col("s"))).drop("s")
    within = Window.partitionBy("source", "part").orderBy("turn", "doc_id", "size")
    queued = (rows.withColumn("queued", F.sum(F.col("size") * F.col("copies")).over(within)).alias("r")
              .join(parts.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source"))
                    & (F.col("r.part") == F.col("p.part")))
              .select("r.doc_id", "r.source", "r.size", "r.copies", "source_size", "target",
                      (F.col("queued") + F.col("queued_before")).alias("queued")))

    def finish(k: Column) -> Column:
        return F.when(F.col("target") > 0, (k * F.col("source_size") + F.col("queued")) / F.col("target"))

    half = F.col("size") * F.col("copies") / F.col("target") / 2
    taken = F.size(F.filter(F.sequence(F.lit(0), F.lit(max_passes - 1)), lambda k: finish(k) - half <= 1))
    return queued.select("doc_id", "source", "size", "copies", "source_size", "target",
                         finish(F.lit(0)).alias("finish"),
                         F.when(F.col("target") > 0, taken).otherwise(F.lit(0)).alias("passes"))


def document_sizes(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id"), F.col("source"), word_count(F.col("text")).alias("size"))


def mixed_documents(docs: DataFrame, max_passes: int = MAX_PASSES, seed: int = 7) -> DataFrame:
    """The mix itself: each document as often as it is taken, in the order of virtual finish times.

    Columns are those of ``docs``, which may hold others than ``doc_id``,
    ``source`` and ``text``. Null texts have size 0; null sources are one
    source; an empty table gives an empty mix.
    """
    plan = plan_mix(stored(document_sizes(docs), "document-sizes"), max_passes, seed).alias("plan")
    size = word_count(F.col("docs.text"))
    joined = docs.alias("docs").join(plan.where("passes > 0"), F.col("docs.doc_id").eqNullSafe(F.col("plan.doc_id"))
                                     & F.col("docs.source").eqNullSafe(F.col("plan.source")) & (size == F.col("plan.size")))
    step = F.col("plan.source_size") / F.col("plan.target")
    rows = joined.select(F.struct("docs.*").alias("doc"), F.col("plan.finish").alias("finish"), step.alias("step"),
                         F.explode(F.sequence(F.lit(0), F.col("plan.passes") - 1)).alias("k"))
    return rows.orderBy(F.col("finish") + F.col("k") * F.col("step")).select("doc.*")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words the mix of all stored documents takes from each one, beside its source's target."""
    plan = plan_mix(stored(document_sizes(documents(spark, base)), "document-sizes"))
    return (plan.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("passes")).alias("taken"), "finish"))
