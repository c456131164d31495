"""Frames shared by many queries, built from a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blackbar.functions.patterns import FORM_SSN, PREFIXED_SSN, SsnPattern
from blackbar.functions.regex import with_matches
from blackbar.operators.pages import PAGE_RANGE, current_page_keys, current_pages, with_page_text
from blackbar.operators.sequence import attach_to_pages
from blackbar.schemas import OCR_TEXTS
from blackbar.sources import read_table

PAGES_TOGETHER = 64  # page numbers of a document whose pages lie in one partition


def ocr(spark: SparkSession, base: str, boxes: bool = False) -> DataFrame:
    """OCR responses as delivered; without `boxes` the word boxes are not read."""
    return read_table(spark, base, "ocr_pages", None if boxes else OCR_TEXTS)


def deliveries(spark: SparkSession, base: str, boxes: bool = False, docs: DataFrame | None = None) -> DataFrame:
    """OCR responses as delivered, with `words`, `text` and `skel`; with `docs` (one row per
    doc_key) only those of these documents, so that whatever is derived from a page is
    derived for them alone. Neighbouring pages then lie together (see `RANGE_KEY`), so that the
    OCR responses are shuffled only once."""
    rows = ocr(spark, base, boxes)
    if docs is not None:
        rows = attach_to_pages(rows, docs.select("doc_key"), "left_semi", PAGES_TOGETHER, ocr(spark, base), PAGE_RANGE)
    return with_page_text(rows)


def pages(spark: SparkSession, base: str, boxes: bool = False, docs: DataFrame | None = None) -> DataFrame:
    """Current pages with doc_key, page_no, width, height, ocr_at, Blocks, words, text."""
    return current_pages(deliveries(spark, base, boxes, docs))


def page_keys(spark: SparkSession, base: str) -> DataFrame:
    """doc_key, page_no, ocr_at of the current pages, read without the OCR blocks."""
    return current_page_keys(ocr(spark, base))


def matched_pages(
    spark: SparkSession, base: str, patterns: tuple[SsnPattern, ...] = (PREFIXED_SSN,), boxes: bool = False
) -> DataFrame:
    """Current pages with one match column per pattern, named `m_<pattern name>`."""
    df = deliveries(spark, base, boxes)
    for p in patterns:
        df = with_matches(df, "text", p, f"m_{p.name}")
    return current_pages(df)


PATTERNS = {"prefixed": PREFIXED_SSN, "form": FORM_SSN}
