"""Searching a table of vectors with a part of its rows, shard by shard in blocks of queries."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
LEAST_SHARDS = 16
BLOCK_QUERIES = 4096

# From the rows of a shard in the order of vec_id, their matrix and a matrix of queries: for
# each hit the number of the query, the number of the row and the score.
Search = Callable[[pa.Table, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vectors: DataFrame, vector_id: str, vector: str) -> DataFrame:
    """`vec_id`, `vector` (array<double>) and its length `dim`, of the rows that can be compared.

    Left out are null ids, null and empty vectors, and those with a null or non-finite component.
    """

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    rows = vectors.select(F.col(vector_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    return rows.where(
        F.col("vec_id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", finite)
    ).withColumn("dim", F.size("vector"))


def in_shards(rows: DataFrame) -> tuple[DataFrame, int]:
    """`rows` with a `shard` number by a hash of the id, and how many shards there are."""
    shards = max(LEAST_SHARDS, -(-rows.count() // SHARD_ROWS))
    return rows.withColumn("shard", _part("shard", shards)), shards


def _part(name: str, parts: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", F.lit(name)), F.lit(parts)).cast("int")


def matrix(rows: pa.Table, column: str = "vector") -> np.ndarray:
    """An array column of equally long arrays as a matrix."""
    if not rows.num_rows:
        return np.empty((0, 0))
    return rows[column].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)


def nearest(sharded: DataFrame, shards: int, queries: DataFrame, k: int, search: Search, score_type: str) -> DataFrame:
    """The `k` best hits of each query: query_id, rank, vec_id, score; ties go to the smaller vec_id.

    `sharded` has vec_id, vector, dim, shard and what else `search` needs. Each block of
    `queries` (vec_id, vector, dim) meets each shard once, in a group of bounded size, and keeps
    its best hits there. Only vectors of equal length are compared. A query is no hit of its own,
    and rows that repeat an id, of queries or hits, take one place: that of the best score.
    """
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    asked = queries.withColumn("block", _part("block", blocks)).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    held = sharded if blocks > 1 else sharded.withColumn("block", F.lit(0))
    if blocks > 1:
        held = sharded.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64() if score_type == "long" else pa.float64())])

    def find(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        if not rows.num_rows or not wanted.num_rows:
            return schema.empty_table()
        rows = rows.sort_by("vec_id")
        query, row, score = search(rows, matrix(rows), matrix(wanted))
        query_id, vec_id = wanted["vec_id"].to_numpy()[query], rows["vec_id"].to_numpy()[row]
        order = np.lexsort((-score, vec_id, query_id))
        again = (np.diff(query_id[order]) == 0) & (np.diff(vec_id[order]) == 0)
        order = order[np.append(True, ~again)]  # each id once, with its best score
        order = order[query_id[order] != vec_id[order]]
        order = order[np.lexsort((vec_id[order], -score[order], query_id[order]))]
        owner = query_id[order]
        first = np.searchsorted(owner, owner, side="left")
        order = order[np.arange(len(order)) - first < k]
        return pa.table([query_id[order], vec_id[order], score[order]], schema=schema)

    hits = (
        held.groupBy("dim", "shard", "block")
        .cogroup(asked.groupBy("dim", "shard", "block"))
        .applyInArrow(find, f"query_id long, vec_id long, score {score_type}")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def most_repeated(rows: pa.Table) -> int:
    """How many rows of one id there are at most."""
    return int(np.unique(rows["vec_id"].to_numpy(), return_counts=True)[1].max())
