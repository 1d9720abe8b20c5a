"""The feed ingest run continuously: quarantine per batch, upsert latest valid version.

Each micro-batch writes its invalid rows to ``quarantine`` and its latest
valid row per transaction id to ``upserts``, both keyed by batch id. The
target table is the merge of all upserts by latest ``received_at`` (a
merge-on-read upsert), which does not depend on how the feed was cut into
batches or where the stream was stopped and restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnsentry.operators import ingest
from txnsentry.session import run_folder
from txnsentry.sources.tables import FEED_SCHEMA
from txnsentry.streaming.common import read_batches, read_stream, run_available, write_batch

TYPED_SCHEMA = ("transaction_id string, customer_id string, merchant_id string, date timestamp_ntz, "
                "amount double, description string, category string, received_at timestamp_ntz")


def target_table(spark: SparkSession, out: str) -> DataFrame:
    """The current target: latest valid version of each transaction id."""
    upserts = read_batches(spark, f"{out}/upserts", TYPED_SCHEMA).drop("batch_id")
    return ingest.latest_by_key(upserts)


def run_ingest_stream(spark: SparkSession, folder: str, out: str, files_per_batch: int | None = None) -> DataFrame:
    """Consume all available feed files under ``folder`` into ``out``; return the target."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = ingest.check_feed(batch).persist()
        write_batch(ingest.quarantined_rows(checked), f"{out}/quarantine", batch_id)
        write_batch(ingest.latest_by_key(ingest.typed_rows(checked)), f"{out}/upserts", batch_id)
        checked.unpersist()

    stream = read_stream(spark, folder, "txn_feed", FEED_SCHEMA, files_per_batch)
    run_available(stream.writeStream.foreachBatch(handle), f"{out}/_checkpoint")
    return target_table(spark, out)


def ingest_transactions_stream(spark: SparkSession, base: str) -> DataFrame:
    """Stream the stored feed through the ingest job; return the resulting target table."""
    return run_ingest_stream(spark, base, run_folder(spark, "ingest_transactions_stream"))
