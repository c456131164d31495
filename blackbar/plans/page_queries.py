"""Queries over current OCR pages: words, offsets, text, routing, boxes, order.

Every function takes (spark, base_dir) and returns a DataFrame; `base_dir` holds
one `<table>.parquet` per input table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blackbar.functions.regex import with_matches
from blackbar.operators.files import files_with_keys, page_counts
from blackbar.operators.pages import (
    PAGE_KEY,
    box_corners,
    current_pages,
    delivery_ties,
    has_line_or_word,
    page_class,
    exploded_word_spans,
)
from blackbar.operators.sequence import with_page_sequence
from blackbar.operators.spans import distinct_words, masked_text, with_touched
from blackbar.plans import common
from blackbar.sources import read_table


def word_filter(spark: SparkSession, base: str) -> DataFrame:
    """WORD blocks of every current page with their order (pos from 0) and text."""
    p = common.pages(spark, base)
    return p.select(*PAGE_KEY, F.posexplode("words").alias("pos", "w")).select(
        *PAGE_KEY, F.col("pos").cast("int").alias("pos"), F.col("w.text").alias("text")
    )


def word_offsets(spark: SparkSession, base: str) -> DataFrame:
    """Start offset and code-point length of every word in its page text."""
    return exploded_word_spans(common.pages(spark, base)).select(*PAGE_KEY, "pos", "start", "length")


def word_boxes(spark: SparkSession, base: str) -> DataFrame:
    """Word bounding boxes in page pixels (fractions times the page size)."""
    p = common.pages(spark, base, boxes=True)
    return p.select(*PAGE_KEY, "width", "height", F.posexplode("words").alias("pos", "w")).select(
        *PAGE_KEY,
        F.col("pos").cast("int").alias("pos"),
        (F.col("w.left") * F.col("width")).cast("double").alias("left"),
        (F.col("w.top") * F.col("height")).cast("double").alias("top"),
        (F.col("w.box_width") * F.col("width")).cast("double").alias("box_width"),
        (F.col("w.box_height") * F.col("height")).cast("double").alias("box_height"),
    )


def has_text(spark: SparkSession, base: str) -> DataFrame:
    """Whether each current page's OCR response holds any LINE or WORD block."""
    o = common.ocr(spark, base).withColumn("has_text", has_line_or_word(F.col("Blocks")))
    return current_pages(o).select(*PAGE_KEY, "has_text")


def page_routing(spark: SparkSession, base: str) -> DataFrame:
    """Route each current page: blank (no blocks), no_text (no page text) or text."""
    o = common.ocr(spark, base).withColumn("page_class", page_class(F.col("Blocks")))
    return current_pages(o).select(*PAGE_KEY, "page_class")


def page_text(spark: SparkSession, base: str) -> DataFrame:
    """Joined page text of every current page with word and code-point counts."""
    p = common.pages(spark, base)
    return p.select(
        *PAGE_KEY,
        "text",
        F.size("words").cast("int").alias("n_words"),
        F.length("text").cast("int").alias("n_chars"),
    )


def latest_ocr_pages(spark: SparkSession, base: str) -> DataFrame:
    """The current row of every page with how many deliveries it had."""
    row = F.struct(
        "ocr_at",
        *[t.alias(f"tie_{i}") for i, t in enumerate(delivery_ties())],
        F.col("Blocks").isNull().alias("blocks_null"),
        F.coalesce(F.size("Blocks"), F.lit(0)).cast("int").alias("n_blocks"),
    )
    o = common.ocr(spark, base).select(*PAGE_KEY, row.alias("row"))
    latest = o.groupBy(*PAGE_KEY).agg(F.max("row").alias("row"), F.count(F.lit(1)).cast("int").alias("n_rows"))
    return latest.select(*PAGE_KEY, "row.ocr_at", "n_rows", "row.blocks_null", "row.n_blocks")


def ocr_duplicate_pages(spark: SparkSession, base: str) -> DataFrame:
    """Pages delivered more than once: exact repeats told apart from re-runs.

    Rows are compared through two independent 64/32-bit hashes of all columns, so
    the shuffle carries hashes instead of block arrays. The hashes are of JSON that keeps
    nulls: those of the values alone take a null and an empty array for the same."""
    o = common.ocr(spark, base, boxes=True)
    response = F.to_json(F.struct("width", "height", "Blocks"), {"ignoreNullFields": "false"})
    cols = ["doc_key", "page_no", "ocr_at", response]
    row_id = F.struct(F.xxhash64(*cols).alias("a"), F.hash(*cols).alias("b"))
    per_page = o.select(*PAGE_KEY, "ocr_at", F.col("Blocks").isNull().alias("null_blocks"), row_id.alias("rid"))
    return (
        per_page.groupBy(*PAGE_KEY)
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_rows"),
            F.count_distinct("rid").cast("int").alias("n_distinct"),
            F.sum(F.col("null_blocks").cast("int")).cast("int").alias("n_null_blocks"),
            F.min("ocr_at").alias("first_at"),
            F.max("ocr_at").alias("last_at"),
        )
        .where(F.col("n_rows") > 1)
    )


def ocr_block_scan(spark: SparkSession, base: str) -> DataFrame:
    """Blocks of each current page counted by type."""
    b = F.col("Blocks")

    def n_type(t: str):
        return F.coalesce(F.size(F.filter(b, lambda x: x["BlockType"] == t)), F.lit(0)).cast("int")

    o = common.ocr(spark, base).select(
        *PAGE_KEY,
        "ocr_at",
        "Blocks",
        "width",
        "height",
        F.coalesce(F.size(b), F.lit(0)).cast("int").alias("n_blocks"),
        n_type("PAGE").alias("n_page"),
        n_type("LINE").alias("n_line"),
        n_type("WORD").alias("n_word"),
        b.isNull().alias("blocks_null"),
    )
    return current_pages(o).select(*PAGE_KEY, "n_blocks", "n_page", "n_line", "n_word", "blocks_null")


def ordered_pages(spark: SparkSession, base: str) -> DataFrame:
    """Rank of each current page within its document and the gap before it."""
    p = with_page_sequence(common.page_keys(spark, base).select(*PAGE_KEY))
    return p.select(
        *PAGE_KEY,
        "seq",
        (F.col("page_no") - F.coalesce(F.col("prev_page_no"), F.lit(0)) - 1).cast("int").alias("gap_before"),
    )


def orphan_pages(spark: SparkSession, base: str) -> DataFrame:
    """Documents with current OCR pages but no stored file."""
    counts = page_counts(common.page_keys(spark, base))
    keys = files_with_keys(read_table(spark, base, "doc_files"), with_magic=False).select("doc_key").distinct()
    return counts.join(keys, "doc_key", "left_anti").select("doc_key", "n_pages", "first_ocr_at")


def _touched(spark: SparkSession, base: str, detector: str = "prefixed", boxes: bool = False) -> DataFrame:
    """Current pages with `m` (matches of the detector) and `t` (per match: the words
    it touches and the word holding its begin)."""
    df = with_matches(common.deliveries(spark, base, boxes), "text", common.PATTERNS[detector], "m")
    return current_pages(with_touched(df, "m", "t"))


def entity_word_join(spark: SparkSession, base: str) -> DataFrame:
    """Each prefixed SSN match joined to the word holding its first character."""
    t = _touched(spark, base).select(*PAGE_KEY, F.explode_outer("t").alias("x")).where("x is not null")
    return t.where(F.col("x.first").isNotNull()).select(
        *PAGE_KEY,
        F.col("x.begin").alias("begin"),
        F.col("x.end").alias("end"),
        F.col("x.first.pos").alias("pos"),
        F.col("x.first.start").alias("start"),
        F.col("x.first.length").alias("length"),
    )


def entity_word_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Each prefixed SSN match joined to every word it overlaps."""
    t = _touched(spark, base).select(*PAGE_KEY, F.explode_outer("t").alias("x")).where("x is not null")
    return t.select(*PAGE_KEY, F.col("x.begin").alias("begin"), F.explode("x.words").alias("w")).select(
        *PAGE_KEY,
        "begin",
        F.col("w.pos").alias("pos"),
        F.col("w.start").alias("start"),
        F.col("w.length").alias("length"),
    )


def redaction_boxes(spark: SparkSession, base: str, coverage: str = "overlap") -> DataFrame:
    """Integer pixel boxes of the words to black out, one per covered word.
    coverage: 'overlap' (every word a match touches) or 'begin_word'."""
    df = _touched(spark, base, boxes=True)
    words = distinct_words("t", coverage)
    return (
        df.select(*PAGE_KEY, "width", "height", F.explode(words).alias("w"))
        .select(*PAGE_KEY, F.col("w.pos").alias("pos"), box_corners(F.col("w"), F.col("width"), F.col("height")).alias("b"))
        .select(*PAGE_KEY, "pos", "b.x1", "b.y1", "b.x2", "b.y2")
    )


def page_boxes(spark: SparkSession, base: str) -> DataFrame:
    """Every current page with the list of its redaction boxes (begin words)."""
    df = _touched(spark, base, boxes=True)
    boxes = F.transform(distinct_words("t", "begin_word"), lambda w: box_corners(w, F.col("width"), F.col("height")))
    return df.select(*PAGE_KEY, boxes.alias("boxes")).select(
        *PAGE_KEY, F.size("boxes").cast("int").alias("n_boxes"), "boxes"
    )


def page_union(spark: SparkSession, base: str) -> DataFrame:
    """Every current page once, flagged redacted or passed through, in page order."""
    df = _touched(spark, base)
    flagged = df.select(*PAGE_KEY, (F.size(distinct_words("t", "begin_word")) > 0).alias("redacted"))
    keys = common.page_keys(spark, base)
    return with_page_sequence(flagged, keys=keys).select(*PAGE_KEY, "redacted", "seq")


def mask_text(spark: SparkSession, base: str, detector: str = "prefixed") -> DataFrame:
    """Page texts with every word covered by an SSN match masked (length kept)."""
    df = with_matches(common.deliveries(spark, base), "text", common.PATTERNS[detector], "m")
    df = with_touched(df, "m", "t").withColumn("covered", F.transform(distinct_words("t", "overlap"), lambda w: w["pos"]))
    return current_pages(df.withColumn("masked", masked_text(F.col("covered")))).select(
        *PAGE_KEY, "masked", F.size("covered").cast("int").alias("n_masked")
    )


def unredacted_entities(spark: SparkSession, base: str) -> DataFrame:
    """Prefixed matches spanning more than one word: what blacking out only the
    word holding the begin leaves visible."""
    t = _touched(spark, base).select(*PAGE_KEY, F.explode_outer("t").alias("x")).where("x is not null")
    staged = t.select(*PAGE_KEY, "x", F.size("x.words").cast("int").alias("n_words")).where(F.col("n_words") > 1)
    first = F.col("x.first")
    hidden = F.when(first.isNotNull(), first["start"] + first["length"] - F.col("x.begin")).otherwise(F.lit(0))
    rest = F.substring(F.col("x.text"), F.greatest(hidden, F.lit(0)) + 1, 1 << 30)
    return staged.select(
        *PAGE_KEY,
        F.col("x.begin").alias("begin"),
        F.col("x.end").alias("end"),
        "n_words",
        F.length(F.regexp_replace(rest, r"\P{Nd}", "")).cast("int").alias("exposed_digits"),
    )


# Reference SQL (DuckDB, tables as views under their names), used by the tests to
# state what the queries above return.

CURRENT_PAGES_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_key, page_no ORDER BY ocr_at DESC) AS rn FROM ocr_pages
  ) WHERE rn = 1
), pw AS (
  SELECT doc_key, page_no, width, height, ocr_at, Blocks,
         list_filter(coalesce(Blocks, []), lambda b: b.BlockType = 'WORD') AS ws
  FROM cur
)"""

LATEST_OCR_PAGES_SQL = """
SELECT doc_key, page_no, max(ocr_at) FILTER (WHERE rn = 1) AS ocr_at, CAST(count(*) AS INTEGER) AS n_rows,
       bool_or(Blocks IS NULL AND rn = 1) AS blocks_null,
       CAST(max(coalesce(len(Blocks), 0)) FILTER (WHERE rn = 1) AS INTEGER) AS n_blocks
FROM (SELECT *, row_number() OVER (PARTITION BY doc_key, page_no ORDER BY ocr_at DESC) AS rn FROM ocr_pages)
GROUP BY doc_key, page_no
"""

HAS_TEXT_SQL = CURRENT_PAGES_SQL + """
SELECT doc_key, page_no,
       coalesce(len(list_filter(coalesce(Blocks, []), lambda b: b.BlockType IN ('LINE', 'WORD'))) > 0, false) AS has_text
FROM pw
"""

OCR_BLOCK_SCAN_SQL = CURRENT_PAGES_SQL + """
SELECT doc_key, page_no,
       CAST(coalesce(len(Blocks), 0) AS INTEGER) AS n_blocks,
       CAST(len(list_filter(coalesce(Blocks, []), lambda b: b.BlockType = 'PAGE')) AS INTEGER) AS n_page,
       CAST(len(list_filter(coalesce(Blocks, []), lambda b: b.BlockType = 'LINE')) AS INTEGER) AS n_line,
       CAST(len(list_filter(coalesce(Blocks, []), lambda b: b.BlockType = 'WORD')) AS INTEGER) AS n_word,
       Blocks IS NULL AS blocks_null
FROM pw
"""

PAGE_TEXT_SQL = CURRENT_PAGES_SQL + """, pt AS (
  SELECT doc_key, page_no, ws, array_to_string(list_transform(ws, lambda w: coalesce(w.Text, '')), ' ') AS text FROM pw
)
SELECT doc_key, page_no, coalesce(text, '') AS text, CAST(len(ws) AS INTEGER) AS n_words,
       CAST(length(coalesce(text, '')) AS INTEGER) AS n_chars
FROM pt
"""

PAGE_ROUTING_SQL = CURRENT_PAGES_SQL + """
SELECT doc_key, page_no,
  CASE WHEN coalesce(len(Blocks), 0) = 0 THEN 'blank'
       WHEN len(list_filter(ws, lambda w: coalesce(length(w.Text), 0) > 0)) = 0 THEN 'no_text'
       ELSE 'text' END AS page_class
FROM pw
"""

WORD_FILTER_SQL = CURRENT_PAGES_SQL + """
SELECT doc_key, page_no, CAST(pos AS INTEGER) AS pos, ws[pos + 1].Text AS text
FROM (SELECT doc_key, page_no, ws, unnest(range(0, len(ws))) AS pos FROM pw)
"""

WORD_OFFSETS_SQL = CURRENT_PAGES_SQL + """, w AS (
  SELECT doc_key, page_no, CAST(pos AS INTEGER) AS pos, CAST(coalesce(length(ws[pos + 1].Text), 0) AS INTEGER) AS length
  FROM (SELECT doc_key, page_no, ws, unnest(range(0, len(ws))) AS pos FROM pw)
)
SELECT doc_key, page_no, pos,
       CAST(coalesce(sum(length + 1) OVER (PARTITION BY doc_key, page_no ORDER BY pos
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS start,
       length
FROM w
"""

WORD_BOXES_SQL = CURRENT_PAGES_SQL + """
SELECT doc_key, page_no, CAST(pos AS INTEGER) AS pos,
       ws[pos + 1].Geometry.BoundingBox.Left * width AS "left",
       ws[pos + 1].Geometry.BoundingBox.Top * height AS top,
       ws[pos + 1].Geometry.BoundingBox.Width * width AS box_width,
       ws[pos + 1].Geometry.BoundingBox.Height * height AS box_height
FROM (SELECT doc_key, page_no, width, height, ws, unnest(range(0, len(ws))) AS pos FROM pw)
"""

ORDERED_PAGES_SQL = CURRENT_PAGES_SQL + """
SELECT doc_key, page_no,
       CAST(row_number() OVER (PARTITION BY doc_key ORDER BY page_no) AS INTEGER) AS seq,
       CAST(page_no - coalesce(lag(page_no) OVER (PARTITION BY doc_key ORDER BY page_no), 0) - 1 AS INTEGER) AS gap_before
FROM pw
"""

OCR_DUPLICATE_PAGES_SQL = """
SELECT doc_key, page_no, CAST(count(*) AS INTEGER) AS n_rows,
       CAST(count(DISTINCT md5(coalesce(CAST(to_json(Blocks) AS VARCHAR), '<null>') || '|' || coalesce(CAST(width AS VARCHAR), '')
            || '|' || coalesce(CAST(height AS VARCHAR), '') || '|' || CAST(ocr_at AS VARCHAR))) AS INTEGER) AS n_distinct,
       CAST(count(*) FILTER (WHERE Blocks IS NULL) AS INTEGER) AS n_null_blocks,
       min(ocr_at) AS first_at, max(ocr_at) AS last_at
FROM ocr_pages GROUP BY doc_key, page_no HAVING count(*) > 1
"""

ORPHAN_PAGES_SQL = CURRENT_PAGES_SQL + """
SELECT doc_key, CAST(count(*) AS INTEGER) AS n_pages, min(ocr_at) AS first_ocr_at
FROM pw
WHERE doc_key NOT IN (SELECT url_decode(replace(path, 's3://scan-inbox/', '')) FROM doc_files)
GROUP BY doc_key
"""
