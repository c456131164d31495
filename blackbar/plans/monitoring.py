"""Operational views of the scan pipeline: how long stored documents wait for OCR, and
whether their redacted outputs are complete and up to date.

A backlog in the OCR step shows as pages whose current response arrived long after
their file was stored. The storage time of each document is attached to its page
keys range by range of page numbers (no task holds a whole document), page hours
are reduced per document with map-side partial aggregation, and documents are then
grouped by folder and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blackbar.functions.keys import folder, is_image_name, is_pdf_name
from blackbar.operators.files import files_with_keys
from blackbar.operators.outputs import output_sets, output_times
from blackbar.operators.pages import PAGE_KEY
from blackbar.operators.sequence import attach_to_pages
from blackbar.plans import common
from blackbar.sources import read_table

# a page whose current OCR response came more than this many hours after storage
# counts as delayed
DELAY_HOURS = 24.0


def ocr_turnaround(spark: SparkSession, base: str, delay_hours: float = DELAY_HOURS) -> DataFrame:
    """Per top folder and month of storage: documents and current pages with OCR,
    mean and longest hours from file storage to the page's current OCR response,
    pages delayed beyond `delay_hours`, and pages whose OCR time precedes storage
    (a re-uploaded file or clock skew).

    A document's storage time is the earliest modificationTime of the files with
    its key; documents without a stored file are left out (see orphan_pages)."""
    stored = files_with_keys(read_table(spark, base, "doc_files"), with_magic=False).groupBy("doc_key").agg(
        F.min("modificationTime").alias("stored_at")
    )
    pages = attach_to_pages(common.page_keys(spark, base), stored)
    timed = pages.select(
        "doc_key",
        "stored_at",
        ((F.unix_micros("ocr_at") - F.unix_micros("stored_at")) / F.lit(3.6e9)).alias("hours"),
    )
    per_doc = timed.groupBy("doc_key", "stored_at").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.sum("hours").alias("sum_hours"),
        F.max("hours").alias("max_hours"),
        F.count(F.when(F.col("hours") > F.lit(float(delay_hours)), F.lit(1))).alias("n_delayed"),
        F.count(F.when(F.col("hours") < F.lit(0.0), F.lit(1))).alias("n_before_storage"),
    )
    return per_doc.groupBy(
        folder(F.col("doc_key")).alias("folder"), F.date_format("stored_at", "yyyy-MM").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.sum("n_pages").alias("n_pages"),
        (F.sum("sum_hours") / F.sum("n_pages")).alias("avg_hours"),
        F.max("max_hours").alias("max_hours"),
        F.sum("n_delayed").alias("n_delayed"),
        F.sum("n_before_storage").alias("n_before_storage"),
    )


def output_audit(spark: SparkSession, base: str) -> DataFrame:
    """Whether every inbox document has a complete redacted output, and which outputs have
    lost their source and are to be purged."""
    files = files_with_keys(read_table(spark, base, "doc_files"), with_magic=False)
    sources = files.where(is_pdf_name(F.col("doc_key")) | is_image_name(F.col("doc_key")))
    sources = sources.groupBy("doc_key").agg(F.max("modificationTime").alias("stored_at"))
    j = sources.join(output_sets(read_table(spark, base, "output_files")), "doc_key", "full")
    written = F.col("written_at")
    with_sidecars = F.coalesce((F.col("pii_at") >= written) & (F.col("ocr_at") >= written), F.lit(False))
    state = (
        F.when(F.col("stored_at").isNull(), "orphan")
        .when(written.isNull(), "missing")
        .when(written < F.col("stored_at"), "outdated")
        .when(~with_sidecars, "incomplete")
        .otherwise("complete")
    )
    return j.select("doc_key", state.alias("state"), F.coalesce("n_objects", F.lit(0)).alias("n_objects"), "written_at")


def redaction_drift(spark: SparkSession, base: str) -> DataFrame:
    """Per document the pages whose OCR response is newer than its redacted output, which
    therefore has to be made again; n_new of them had no response when it was written.

    Output times reach the pages range by range, so a large document spreads over many tasks."""
    responses = read_table(spark, base, "ocr_pages").groupBy(*PAGE_KEY).agg(
        F.min("ocr_at").alias("first_at"), F.max("ocr_at").alias("last_at")
    )
    written = output_times(read_table(spark, base, "output_files"))
    drifted = attach_to_pages(responses, written).where(F.col("last_at") > F.col("written_at"))
    return drifted.groupBy("doc_key").agg(
        F.max("written_at").alias("written_at"),
        F.sort_array(F.collect_list("page_no")).alias("pages"),
        F.count(F.when(F.col("first_at") > F.col("written_at"), 1)).cast("int").alias("n_new"),
        F.max("last_at").alias("last_ocr_at"),
    )
