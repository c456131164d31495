"""Page order within a document without a per-document task.

Ranking pages by page_no within a document with a window partitioned by doc_key
puts a whole document into one task; one archive document can hold a large share
of all pages. Instead pages are cut into ranges of `RANGE` page numbers: a window per
(doc_key, range) ranks pages inside a range (at most RANGE rows, since page numbers
are unique per document), and a small per-range table carries the offsets between
ranges (pages before the range and the last page number of the previous range).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE = 1024


def with_page_sequence(pages: DataFrame, range_size: int = RANGE, keys: DataFrame | None = None) -> DataFrame:
    """Add seq (1-based rank of page_no within doc_key) and prev_page_no (the previous
    page_no of the same document, null for the first). Pages must be unique per
    (doc_key, page_no).

    `keys` (doc_key, page_no of the same pages) may be given when `pages` is costly
    to compute: the per-range counts are then taken from it, and `pages` is
    evaluated once."""
    def in_ranges(df: DataFrame) -> DataFrame:
        return df.withColumn("__range", F.floor(F.col("page_no") / F.lit(range_size)).cast("long"))

    staged = in_ranges(pages)
    counted = staged if keys is None else in_ranges(keys.select("doc_key", "page_no"))
    per_range = counted.groupBy("doc_key", "__range").agg(
        F.count(F.lit(1)).alias("__n"), F.max("page_no").alias("__last")
    )
    # one row per (document, range): cheap even for the largest document
    w_doc = Window.partitionBy("doc_key").orderBy("__range")
    offsets = per_range.select(
        "doc_key",
        "__range",
        F.coalesce(
            F.sum("__n").over(w_doc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__before"),
        F.lag("__last").over(w_doc).alias("__prev_last"),
    )
    w_range = Window.partitionBy("doc_key", "__range").orderBy("page_no")
    ranked = staged.withColumn("__rank", F.row_number().over(w_range)).withColumn(
        "__prev_in_range", F.lag("page_no").over(w_range)
    )
    return (
        ranked.join(offsets, ["doc_key", "__range"], "inner")
        .withColumn("seq", (F.col("__before") + F.col("__rank")).cast("int"))
        .withColumn("prev_page_no", F.coalesce(F.col("__prev_in_range"), F.col("__prev_last")))
        .drop("__range", "__rank", "__prev_in_range", "__before", "__prev_last")
    )


def ordered_concat(
    df: DataFrame, group_col: str, order_col: str, value_col: str, sep: str, range_size: int = RANGE
) -> DataFrame:
    """Per `group_col`, the string values of `value_col` joined by `sep` in
    `order_col` order: (group, joined, n). Values are first joined per range of
    `order_col` in parallel; only the pre-joined ranges meet per group."""
    staged = df.withColumn("__range", F.floor(F.col(order_col) / F.lit(range_size)).cast("long"))
    parts = staged.groupBy(group_col, "__range").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("o"), F.col(value_col).alias("v")))),
                lambda x: x["v"],
            ),
            sep,
        ).alias("__part"),
        F.count(F.lit(1)).alias("__n"),
    )
    return parts.groupBy(group_col).agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct(F.col("__range").alias("o"), F.col("__part").alias("v")))),
                lambda x: x["v"],
            ),
            sep,
        ).alias("joined"),
        F.sum("__n").cast("int").alias("n"),
    )


def ordered_collect(
    df: DataFrame, group_col: str, order_col: str, value_cols: list[str], range_size: int = RANGE
) -> DataFrame:
    """Per `group_col`, arrays of `value_cols` ordered by `order_col`, built range by
    range as in `ordered_concat`: (group, <value>s arrays..., n)."""
    staged = df.withColumn("__range", F.floor(F.col(order_col) / F.lit(range_size)).cast("long"))
    item = F.struct(F.col(order_col).alias("o"), *[F.col(c) for c in value_cols])
    parts = staged.groupBy(group_col, "__range").agg(F.array_sort(F.collect_list(item)).alias("__part"))
    whole = parts.groupBy(group_col).agg(
        F.flatten(
            F.transform(
                F.array_sort(F.collect_list(F.struct(F.col("__range").alias("o"), F.col("__part").alias("v")))),
                lambda x: x["v"],
            )
        ).alias("__items")
    )

    def field(name: str):
        return lambda x: x[name]

    return whole.select(
        group_col,
        *[F.transform("__items", field(c)).alias(c) for c in value_cols],
        F.size("__items").cast("int").alias("n"),
    )


def attach_to_pages(
    pages: DataFrame,
    docs: DataFrame,
    how: str = "inner",
    range_size: int = RANGE,
    keys: DataFrame | None = None,
    range_col: str | None = None,
) -> DataFrame:
    """Join document-level rows (`docs`, one row per doc_key) onto page rows
    without a per-document task.

    A plain join on doc_key sends every page of a document to one task. Here the
    document row is first copied to each range of `range_size` page numbers the
    document has (a small table: one row per document and range), and pages join it
    on (doc_key, range), so no join key holds more than `range_size` pages.

    The ranges are read from `keys` (doc_key, page_no of the same pages) when given,
    else from `pages`, which is then evaluated twice; pass cheap page keys when
    `pages` is costly. `how` is 'inner', 'left' (pages of documents absent from
    `docs` keep nulls) or 'left_semi' (only the pages of documents in `docs`).

    With `range_col` the range stays as a column of that name (taken from there if `pages` has it) and
    the pages are dealt out by (doc_key, range): later steps keyed by both need no further shuffle."""
    name = range_col or "__range"
    if how not in ("inner", "left", "left_semi"):
        raise ValueError(f"how must be 'inner', 'left' or 'left_semi', not {how!r}")

    def in_ranges(df: DataFrame) -> DataFrame:
        return df if name in df.columns else df.withColumn(name, F.floor(F.col("page_no") / F.lit(range_size)).cast("long"))

    staged = in_ranges(pages)
    ranges = (staged if keys is None else in_ranges(keys.select("doc_key", "page_no"))).select("doc_key", name)
    per_range = ranges.distinct().join(docs, "doc_key", "inner")
    joined = staged.join(per_range, ["doc_key", name], how)
    return joined.repartition("doc_key", name) if range_col else joined.drop(name)
