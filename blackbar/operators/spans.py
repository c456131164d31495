"""Matches joined to the words they touch, inside a page row.

A match and its words always belong to the same page, so the join never shuffles.
Words are found without a running sum over the whole page: the page skeleton (every
word's code points replaced by 'x', words joined by single spaces) has the page
text's offsets and holds spaces only between words. The number of spaces before a
match begin is the index of the word it falls in; from there only the few words up
to the match end are walked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blackbar.functions.regex import MASK_CHAR

SPAN_FIELDS = ("pos", "start", "length")


def touched_words(words: Column, skel: Column, begin: Column, end: Column) -> Column:
    """Words whose [start, start+length) overlaps [begin, end), each carrying pos,
    start and length (code points), in page order."""
    before = F.substring(skel, 1, begin)
    idx = F.length(before) - F.length(F.replace(before, F.lit(" "), F.lit("")))
    first_start = begin - F.length(F.substring_index(before, " ", -1))
    # each word after the first consumes at least one separator inside the span
    candidates = F.slice(words, idx + 1, F.greatest(end - begin + 1, F.lit(1)))
    acc0 = F.struct(
        first_start.cast("int").alias("next"),
        idx.cast("int").alias("pos"),
        F.filter(
            F.transform(candidates, lambda w: w.withField("pos", F.lit(0)).withField("start", F.lit(0)).withField("length", F.lit(0))),
            lambda w: F.lit(False),
        ).alias("out"),
    )

    def step(acc: Column, w: Column) -> Column:
        length = F.coalesce(F.length(w["text"]), F.lit(0))
        hit = (acc["next"] < end) & (acc["next"] + length > begin)
        spanned = F.array(w.withField("pos", acc["pos"]).withField("start", acc["next"]).withField("length", length))
        return F.struct(
            (acc["next"] + length + 1).alias("next"),
            (acc["pos"] + 1).alias("pos"),
            F.when(hit, F.concat(acc["out"], spanned)).otherwise(acc["out"]).alias("out"),
        )

    walked = F.aggregate(candidates, acc0, step, lambda acc: acc["out"])
    # an offset outside the page text (possible for external entities) touches nothing
    inside = (begin >= 0) & (begin < F.length(skel))
    return F.when(inside, walked).otherwise(F.filter(walked, lambda w: F.lit(False)))


def begin_word(touched: Column, begin: Column) -> Column:
    """The touched word holding `begin`, or null."""
    return F.get(F.filter(touched, lambda w: (w["start"] <= begin) & (begin < w["start"] + w["length"])), 0)


def with_touched(df: DataFrame, matches_col: str, out_col: str, words_col: str = "words", skel_col: str = "skel") -> DataFrame:
    """Add `out_col`: for every match of `matches_col`, struct(begin, end, text,
    words = touched words, first = word holding the begin or null)."""
    words, skel = F.col(words_col), F.col(skel_col)

    def per_match(m: Column) -> Column:
        t = touched_words(words, skel, m["begin"], m["end"])
        return F.struct(m["begin"].alias("begin"), m["end"].alias("end"), m["text"].alias("text"), t.alias("words"))

    staged = df.withColumn(out_col, F.transform(F.col(matches_col), per_match))
    return staged.withColumn(
        out_col,
        F.transform(
            F.col(out_col),
            lambda x: x.withField("first", begin_word(x["words"], x["begin"])),
        ),
    )


def distinct_words(touched_col: str, coverage: str) -> Column:
    """Distinct covered words over all matches of a page, in pos order.
    coverage 'begin_word': the words holding a match begin; 'overlap': all touched."""
    if coverage == "begin_word":
        picked = F.filter(F.transform(F.col(touched_col), lambda x: x["first"]), lambda w: w.isNotNull())
    elif coverage == "overlap":
        picked = F.flatten(F.transform(F.col(touched_col), lambda x: x["words"]))
    else:
        raise ValueError(f"coverage must be 'begin_word' or 'overlap', not {coverage!r}")
    return F.array_sort(F.array_distinct(picked), lambda a, b: a["pos"] - b["pos"])


def masked_text(covered: Column) -> Column:
    """The page `text` with the words at the positions `covered` masked, length kept."""
    words = F.transform(
        with_each(F.col("words"), covered),
        lambda p, i: F.when(
            F.array_contains(p["v"], i), F.repeat(F.lit(MASK_CHAR), F.coalesce(F.length(p["x"]["text"]), F.lit(0)))
        ).otherwise(F.coalesce(p["x"]["text"], F.lit(""))),
    )
    return F.when(F.size(covered) > 0, F.array_join(words, " ")).otherwise(F.col("text"))


def with_each(arr: Column, value: Column) -> Column:
    """Pair every element of `arr` with the row-level `value`: array<struct<x, v>>.

    Lambdas then read `value` as an argument instead of an outer column, so the
    optimizer cannot fold an expensive producer of `value` into the lambda body."""
    return F.zip_with(arr, F.array_repeat(value, F.size(arr)), lambda x, v: F.struct(x.alias("x"), v.alias("v")))
