"""Output tables that later runs overwrite by key, without replacing any file.

Every run (a batch job, or one attempt at a micro-batch of a stream) writes its rows
into a folder `run=<id>` of its own. Ids grow with time, and readers take for each
key the rows of the latest run that processed it. So a rerun for other keys leaves
the earlier ones alone, a key that no longer yields a row loses its old ones, and a
replayed or broken-off run does no harm.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RUN_COL = "run"


def new_run() -> int:
    """An id for a run that starts now, above those of earlier runs."""
    return time.time_ns()


def run_path(path: str, run_id: int) -> str:
    return os.path.join(path, f"{RUN_COL}={run_id}")


def write_run(df: DataFrame, path: str, run_id: int) -> None:
    """Write `df` as run `run_id` of the table at `path`; a run id is used once.

    Zstandard finds what the texts of neighbouring rows have in common, such as a page in several objects."""
    df.write.mode("error").option("compression", "zstd").parquet(run_path(path, run_id))


def read_run(spark: SparkSession, path: str, run_id: int) -> DataFrame:
    """The rows that run `run_id` wrote."""
    return spark.read.parquet(run_path(path, run_id))


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all runs, with the run id in `run`."""
    return spark.read.parquet(path).withColumn(RUN_COL, F.col(RUN_COL).cast("long"))


def read_current(spark: SparkSession, path: str, key_cols: list[str]) -> DataFrame:
    """The latest written row per key across all runs of the table at `path`.

    The window is keyed by the output key, so its groups hold one row per run that
    wrote the key."""
    w = Window.partitionBy(*key_cols).orderBy(F.col(RUN_COL).desc())
    return read_runs(spark, path).withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn", RUN_COL)


def read_outputs(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Rows of the job output `name` that are in force: for each document, those of the
    latest run with a status row for it, even if that run wrote none here."""
    last = read_runs(spark, os.path.join(out_dir, "status")).groupBy("doc_key").agg(F.max(RUN_COL).alias(RUN_COL))
    return read_runs(spark, os.path.join(out_dir, name)).join(last, ["doc_key", RUN_COL], "left_semi").drop(RUN_COL)
