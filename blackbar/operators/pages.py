"""OCR pages: current row per page, words, page text, word offsets and boxes.

A page is the unit of work. OCR may deliver a page several times (a failed response
followed by a re-run, or exact repeats); the current row is the one with the latest
`ocr_at`. Resolving it is the only shuffle on the page path, and it is keyed by
(doc_key, page_no), never by doc_key alone, so a document holding a large share of
all pages still spreads over every task.

Everything else runs inside the page row: the WORD blocks become an array of words and
the page text is their `array_join`. Matches are found before the shuffle, which then
carries them instead of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAGE_KEY = ["doc_key", "page_no"]
# Pages of a document that lie together have this column: the number of their range of page numbers.
PAGE_RANGE = "page_range"
RANGE_KEY = ["doc_key", PAGE_RANGE]


def latest_rows(df: DataFrame, key: list[str], order_col: str, ties: list[Column]) -> DataFrame:
    """One row per `key`: the latest by `order_col`, the highest by `ties` among equals,
    so every query that resolves the same table picks the same row. One hash shuffle on
    `key`, which carries only the columns used later.
    """
    w = Window.partitionBy(*key).orderBy(F.col(order_col).desc_nulls_last(), *[t.desc() for t in ties])
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def delivery_ties() -> list[Column]:
    """Order of OCR rows with the same time: by block types, texts and page size, and only
    then by word boxes. A read without the boxes thus picks a row with the same text."""
    return [F.xxhash64("Blocks.BlockType", "Blocks.Text", "width", "height"), F.xxhash64("Blocks")]


def current_pages(ocr: DataFrame) -> DataFrame:
    """The current ocr_pages row of every (doc_key, page_no).

    Whatever is derived from a page (matches, flags, counts) is best added to `ocr`
    before: the shuffle then carries the results instead of the OCR response. Rows that were dealt
    out by `RANGE_KEY` stay where they are."""
    key = [*RANGE_KEY, "page_no"] if PAGE_RANGE in ocr.columns else PAGE_KEY
    return latest_rows(ocr, key, "ocr_at", delivery_ties())


def current_page_keys(ocr: DataFrame) -> DataFrame:
    """doc_key, page_no and ocr_at of every current page, without reading Blocks.

    A page's current row is its latest, so the current pages are exactly the
    distinct page keys and their ocr_at is the latest per key. Queries that only
    need which pages exist (counts, order, validity) read two columns and aggregate
    map-side instead of shuffling every OCR response."""
    return ocr.groupBy(*PAGE_KEY).agg(F.max("ocr_at").alias("ocr_at"))


def _word_text(b: Column) -> Column:
    return F.struct(b["Text"].alias("text"))


def _word_with_box(b: Column) -> Column:
    box = b["Geometry"]["BoundingBox"]
    return F.struct(
        b["Text"].alias("text"),
        box["Left"].alias("left"),
        box["Top"].alias("top"),
        box["Width"].alias("box_width"),
        box["Height"].alias("box_height"),
    )


def words_of(blocks: Column, boxes: bool) -> Column:
    """WORD blocks in array order as array<struct<text[,left,top,box_width,box_height]>>."""
    return F.transform(F.filter(blocks, lambda b: b["BlockType"] == "WORD"), _word_with_box if boxes else _word_text)


def _word_texts(blocks: Column) -> Column:
    """Texts of the WORD blocks in order, a null text as empty."""
    return F.transform(
        F.filter(blocks, lambda b: b["BlockType"] == "WORD"), lambda b: F.coalesce(b["Text"], F.lit(""))
    )


def with_page_text(pages: DataFrame) -> DataFrame:
    """Add `words`, `text` and `skel` (the text with word characters as 'x', used to
    find the words a match touches). Text and skeleton are read straight from the
    blocks; columns a query does not use are pruned."""
    blocks = F.col("Blocks")
    boxes = "Geometry" in pages.schema["Blocks"].dataType.elementType.fieldNames()
    return (
        pages.withColumn("words", F.coalesce(words_of(blocks, boxes), F.array()))
        .withColumn("text", F.coalesce(F.array_join(_word_texts(blocks), " "), F.lit("")))
        .withColumn(
            "skel",
            F.coalesce(
                F.array_join(F.transform(_word_texts(blocks), lambda t: F.repeat(F.lit("x"), F.length(t))), " "),
                F.lit(""),
            ),
        )
    )


def exploded_word_spans(pages: DataFrame) -> DataFrame:
    """One row per word of every page: doc_key, page_no, pos, text, start, length.

    The running offset is a window over (doc_key, page_no) ordered by pos. Current
    pages are already hash-partitioned by that key, so the window adds a sort within
    partitions and no shuffle."""
    w = Window.partitionBy(*PAGE_KEY).orderBy("pos")
    exploded = pages.select(*PAGE_KEY, F.posexplode("words").alias("pos", "w")).select(
        *PAGE_KEY,
        F.col("pos").cast("int").alias("pos"),
        F.col("w.text").alias("text"),
        F.coalesce(F.length("w.text"), F.lit(0)).cast("int").alias("length"),
    )
    start = F.coalesce(F.sum(F.col("length") + 1).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return exploded.withColumn("start", start.cast("int"))


def box_corners(w: Column, width: Column, height: Column) -> Column:
    """Integer pixel box of a word: corners truncated after the float sums."""
    x1 = w["left"] * width
    y1 = w["top"] * height
    return F.struct(
        x1.cast("int").alias("x1"),
        y1.cast("int").alias("y1"),
        (x1 + w["box_width"] * width).cast("int").alias("x2"),
        (y1 + w["box_height"] * height).cast("int").alias("y2"),
    )


def page_class(blocks: Column) -> Column:
    """blank (no blocks), no_text (blocks but no WORD block with a non-empty text)
    or text."""
    has_word_text = F.exists(
        blocks, lambda b: (b["BlockType"] == "WORD") & (F.coalesce(F.length(b["Text"]), F.lit(0)) > 0)
    )
    return (
        F.when(F.coalesce(F.size(blocks), F.lit(-1)) <= 0, F.lit("blank"))
        .when(~has_word_text, F.lit("no_text"))
        .otherwise(F.lit("text"))
    )


def has_line_or_word(blocks: Column) -> Column:
    return F.coalesce(F.exists(blocks, lambda b: b["BlockType"].isin("LINE", "WORD")), F.lit(False))
