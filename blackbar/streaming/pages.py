"""A table of current OCR pages that follows the responses as they arrive.

Every micro-batch adds its newest response per page as a run, in partitions by a hash of
the document's key. Whoever needs some documents reads their partitions only and takes
the latest response of each page there, so no reader goes through the archive. Which response is
the latest depends on the responses alone: not on their order, on the batches, or on
batches written again after a restart.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from blackbar.operators.pages import PAGE_KEY, latest_rows
from blackbar.operators.sequence import RANGE
from blackbar.schemas import OCR_PAGES
from blackbar.session import job_dir
from blackbar.sinks import new_run
from blackbar.sinks.keyed import RUN_COL, run_path
from blackbar.sources import table_path

PARTS = 64  # partitions of the table by document
PART_COL = "part"


def _part(doc_key: Column) -> Column:
    return F.pmod(F.xxhash64(doc_key), F.lit(PARTS)).cast("int")


def latest_responses(responses: DataFrame) -> DataFrame:
    """The latest response per page. Among different ones of the same time the choice is by their
    content with its nulls, so equal rows always give the same result."""
    content = F.to_json(F.struct("width", "height", "Blocks"), {"ignoreNullFields": "false"})
    return latest_rows(responses, PAGE_KEY, "ocr_at", [F.xxhash64(content), F.hash(content)])


def _write(pages: DataFrame, table: str, run: int) -> None:
    """Add `pages` as a run. A large document is written by several tasks, one per range of pages."""
    rows = pages.withColumn(PART_COL, _part(F.col("doc_key")))
    rows = rows.repartition(PART_COL, "doc_key", F.floor(F.col("page_no") / RANGE))
    rows.write.mode("error").partitionBy(PART_COL).parquet(run_path(table, run))


def current_pages_stream(spark: SparkSession, responses_path: str, out: str, max_files_per_trigger: int | None = None) -> None:
    """Bring the table in `out` up to date with the OCR responses at `responses_path`.

    A restart resumes from the checkpoint in `out`."""
    reader = spark.readStream.schema(OCR_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    query = (
        reader.parquet(responses_path)
        .writeStream.foreachBatch(lambda rows, _: _write(latest_responses(rows), os.path.join(out, "pages"), new_run()))
        .option("checkpointLocation", os.path.join(out, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_current_pages(spark: SparkSession, out: str, doc_keys: Sequence[str] | None = None) -> DataFrame:
    """The current pages in the table, or those of the documents `doc_keys`, which are
    found without reading the others' partitions."""
    columns = [f.name for f in OCR_PAGES.fields]
    schema = StructType([*OCR_PAGES.fields, StructField(RUN_COL, LongType()), StructField(PART_COL, IntegerType())])
    rows = spark.read.schema(schema).parquet(os.path.join(out, "pages"))
    if doc_keys is not None:
        keys = spark.createDataFrame([(k,) for k in doc_keys], "doc_key string")
        parts = [r[0] for r in keys.select(_part(F.col("doc_key"))).distinct().collect()]
        rows = rows.where(F.col(PART_COL).isin(parts) & F.col("doc_key").isin(list(doc_keys)))
    return latest_responses(rows.select(*columns))


def current_pages_stream_job(spark: SparkSession, base: str) -> DataFrame:
    """The current OCR pages of a dataset, kept by a checkpointed stream over its responses."""
    out = job_dir(spark, "current-pages", base)
    current_pages_stream(spark, table_path(base, "ocr_pages") + "*", out)
    return read_current_pages(spark, out)
