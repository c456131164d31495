"""Spark session helpers.

`build_session` is for command-line runs and tests on one machine. On a cluster the
session comes from the platform; the library only reads settings from it.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (coalescing small
# shuffle partitions, splitting skewed join partitions), and Arrow for pandas UDFs.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # raster rows are up to tens of MB each (a 300 dpi page is about 25 MB); keep Arrow
    # batches to Python workers small in rows and bounded in bytes
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.ui.enabled": "false",
    # stream state grows with the number of object keys; keep it in RocksDB on local
    # disk (checkpointed to the shared folder) rather than in executor memory
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "blackbar",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`, set up for checkpoint() as well.

    The setting is fixed when the session starts, so a session without it cannot run
    jobs that keep intermediate tables; a machine-local folder would be missing on
    the other machines of a cluster.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise ValueError(
            "spark.checkpoint.dir is not set: start the session with it naming a folder "
            "that the driver and all executors share"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the checkpoint folder for intermediate tables of one run."""
    return os.path.join(checkpoint_dir(spark), name)


def job_dir(spark: SparkSession, name: str, base: str) -> str:
    """Folder for the outputs of one named job over one dataset, under the checkpoint folder."""
    tag = hashlib.sha1(os.path.abspath(base).encode()).hexdigest()[:12]
    return scratch_path(spark, f"jobs/{name}-{tag}")


def stored(df: DataFrame) -> DataFrame:
    """`df` written as Parquet in the shared scratch folder and read back.

    Cuts the lineage: later steps neither recompute `df` nor lose it with an executor,
    and joins on the result can split skewed partitions, since it carries no partitioning.
    """
    path = scratch_path(df.sparkSession, f"stored-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
