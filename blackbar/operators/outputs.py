"""Objects of the output bucket: which document each belongs to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blackbar.functions.keys import strip_prefix, unquote

OUTPUT_PREFIX = "s3://scan-redacted/documents/"
PII_SUFFIX = "_pii.json"
OCR_SUFFIX = "_textract.json"


def output_times(outputs: DataFrame) -> DataFrame:
    """doc_key and written_at of every redacted document listed; the latest, if several."""
    path = unquote(F.col("path"), plus=False)
    documents = outputs.where(F.startswith(path, F.lit(OUTPUT_PREFIX)))
    return documents.groupBy(strip_prefix(path, OUTPUT_PREFIX).alias("doc_key")).agg(
        F.max("modificationTime").alias("written_at")
    )


def output_sets(outputs: DataFrame) -> DataFrame:
    """Per document key: n_objects, and when its redacted document (written_at) and its two
    sidecars (pii_at, ocr_at) were written. Empty objects do not count."""
    listed = outputs.where((F.col("length") > 0) & F.startswith("path", F.lit(OUTPUT_PREFIX)))
    name = F.col("name")
    suffix = F.when(name.endswith(PII_SUFFIX), PII_SUFFIX).when(name.endswith(OCR_SUFFIX), OCR_SUFFIX).otherwise("")
    named = listed.select(
        "modificationTime", unquote(strip_prefix(F.col("path"), OUTPUT_PREFIX), plus=False).alias("name")
    ).withColumn("suffix", suffix)

    def latest(s: str):
        return F.max(F.when(F.col("suffix") == s, F.col("modificationTime")))

    return named.groupBy(F.substring(name, F.lit(1), F.length("name") - F.length("suffix")).alias("doc_key")).agg(
        F.count(F.lit(1)).cast("int").alias("n_objects"),
        latest("").alias("written_at"),
        latest(PII_SUFFIX).alias("pii_at"),
        latest(OCR_SUFFIX).alias("ocr_at"),
    )
