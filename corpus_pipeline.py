"""From raw documents to piece ids for training a language model.

STAGES lists the steps in order. Each takes (spark, docs, folder), works on all documents that
the step before kept, and returns a table; `run` writes each result as Parquet before the
next step reads it. All steps but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blackbar.llm import line_dedup, mixing, pieces, quality, simhash
from blackbar.llm.queries import held_out
from blackbar.llm.vocabulary import default_model, read_vocabulary
from blackbar.session import stored
from blackbar.sources import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = read_table(spark, folder, "labels").where(~held_out())
    model = quality.fit_quality(docs, labels)
    return docs.where(model.score(docs["text"]) >= quality.ACCEPTED)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those of which nothing is left go."""
    cut = line_dedup.without_repeated_passages(docs)
    emptied = (F.col("removed_lines") > 0) & (F.trim("text") == "")
    n_chars = F.when(F.col("removed_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.where(~emptied).withColumn("n_chars", n_chars).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints over 3-word shingles differ in 3 bits or fewer."""
    return simhash.one_per_group(docs, shingle=3, max_distance=3)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The piece ids of each document: doc_id, source, ids."""
    return pieces.encode_texts(docs, read_vocabulary(default_model()), keep=["doc_id", "source"])


STAGES = [
    ("quality", keep_good_text),
    ("line_dedup", remove_repeated_passages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
