"""Stored files: keys, signatures and the PDF validity gate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blackbar.functions.keys import doc_key_from_path, is_pdf_name, magic

INVALID_PDF = "Input PDF is invalid or corrupted"


def files_with_keys(files: DataFrame, with_magic: bool = True) -> DataFrame:
    """doc_files plus doc_key (decoded from the path) and, if asked, `magic`.

    Only the first bytes of `content` are looked at; when `with_magic` is false the
    content column is pruned from the scan altogether.
    """
    cols = [
        "path",
        "modificationTime",
        "length",
        doc_key_from_path(F.col("path")).alias("doc_key"),
    ]
    if with_magic:
        cols.append(magic(F.col("content")).alias("magic"))
    return files.select(*cols)


def page_counts(pages: DataFrame) -> DataFrame:
    """doc_key, n_pages (current pages) and, when pages carry ocr_at, first_ocr_at;
    combined map-side."""
    aggs = [F.count(F.lit(1)).cast("int").alias("n_pages")]
    if "ocr_at" in pages.columns:
        aggs.append(F.min("ocr_at").alias("first_ocr_at"))
    return pages.groupBy("doc_key").agg(*aggs)


def pdf_validity(files: DataFrame, counts: DataFrame) -> DataFrame:
    """One row per stored file whose key ends '.pdf' (any case):
    path, doc_key, length, modificationTime, n_pages, valid, reason.

    `counts` is doc-level (one row per doc_key), so the join is one row to one row
    and no document's page volume reaches it. Other columns of `counts` (per-document
    totals) are carried along, so a caller never joins the page side twice.
    """
    pdfs = files_with_keys(files).where(is_pdf_name(F.col("doc_key")))
    joined = pdfs.join(counts, "doc_key", "left")
    extra = [c for c in counts.columns if c not in ("doc_key", "n_pages")]
    n_pages = F.coalesce(F.col("n_pages"), F.lit(0)).cast("int")
    valid = (F.col("length") > 0) & (F.col("magic") == "pdf") & (n_pages >= 1)
    reason = F.when(valid, F.lit(None).cast("string")).when(F.col("length") == 0, F.lit("empty")).otherwise(
        F.lit(INVALID_PDF)
    )
    return joined.select(
        "path",
        "doc_key",
        "length",
        "modificationTime",
        n_pages.alias("n_pages"),
        valid.alias("valid"),
        reason.alias("reason"),
        *extra,
    )


def pdf_file_keys(files: DataFrame) -> DataFrame:
    """Keys of stored files that pass the file checks of the validity gate (key
    ends '.pdf', non-empty, PDF signature): doc_key, length, modificationTime.
    Reads file metadata and the signature only; the content is not shuffled."""
    f = files_with_keys(files).where(
        is_pdf_name(F.col("doc_key")) & (F.col("length") > 0) & (F.col("magic") == "pdf")
    )
    return f.groupBy("doc_key").agg(F.max("length").alias("length"), F.min("modificationTime").alias("modificationTime"))


def valid_pdf_keys(files: DataFrame, counts: DataFrame) -> DataFrame:
    """Valid PDF keys: the file checks pass and the key has a current page.

    `counts` is any doc-level frame from the page side with `n_pages`; the result is
    doc_key, length, modificationTime and every column of `counts`, from a single
    one-to-one join, so the page side is computed once whatever it carries."""
    return pdf_file_keys(files).join(counts.where(F.col("n_pages") >= 1), "doc_key", "inner")
