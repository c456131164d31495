"""Detector operators: regex matches in page texts, one row per match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blackbar.functions.patterns import SsnPattern
from blackbar.functions.regex import with_matches


def explode_matches(df: DataFrame, matches_col: str, keep: list[str]) -> DataFrame:
    """One row per match: `keep` columns plus k (0-based), begin, end, text.

    `posexplode_outer` keeps the regex evaluated once in the plan (the plain form
    lets the optimizer add a size filter that repeats it); rows without a match
    come out as nulls and are dropped.
    """
    return (
        df.select(*keep, F.posexplode_outer(matches_col).alias("k", "m"))
        .where(F.col("m").isNotNull())
        .select(
            *keep,
            F.col("k").cast("int").alias("k"),
            F.col("m.begin").alias("begin"),
            F.col("m.end").alias("end"),
            F.col("m.text").alias("text"),
        )
    )


def detect(df: DataFrame, text_col: str, p: SsnPattern, keep: list[str]) -> DataFrame:
    """Rows of `df` exploded to one row per match of `p` in `text_col`."""
    return explode_matches(with_matches(df.select(*keep, text_col), text_col, p, "__m"), "__m", keep)


def entity_list(matches_col: str, with_text: bool) -> F.Column:
    """Matches as detector entities {BeginOffset, EndOffset, Score 1.0, Type 'SSN'[, Text]}."""

    def one(m):
        fields = [
            m["begin"].alias("BeginOffset"),
            m["end"].alias("EndOffset"),
            F.lit(1.0).alias("Score"),
            F.lit("SSN").alias("Type"),
        ]
        if with_text:
            fields.append(m["text"].alias("Text"))
        return F.struct(*fields)

    return F.transform(F.col(matches_col), one)
