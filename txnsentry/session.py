"""Session construction and the shared work folder.

Jobs that persist intermediate tables (checkpoints, written outputs, stream
state) put them under the folder the cluster names in
``spark.checkpoint.dir``. On a local master, where no shared folder is
configured, a fresh folder is made under the system temporary directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  app_name: str = "txnsentry", extra: dict | None = None) -> SparkSession:
    """Create (or fetch) a session with the settings the operators assume."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "16g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` from the session. Only on a local master,
    where it is unset, a new folder is created for this process.
    """
    root = _configured_checkpoint_dir(spark)
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder for "
                "checkpoints and outputs on a cluster")
        root = tempfile.mkdtemp(prefix="txnsentry-")
        spark.sparkContext.setCheckpointDir(root)
        root = _configured_checkpoint_dir(spark) or root
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark)
    path = os.path.join(root.replace("file:", "", 1) if root.startswith("file:") else root,
                        "runs", job, uuid.uuid4().hex)
    return path


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a new folder under the checkpoint root and read it back.

    Later steps then start from files that outlive lost executors, and what
    produced the rows runs only once.
    """
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
