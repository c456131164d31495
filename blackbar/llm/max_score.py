"""Exact top-k search by inner product with MaxScore.

Each component of the vectors is a term, whose posting list holds its value in every row of a
shard. A query's terms have bounds on what they can add to a score. The terms with the smallest
ranges are non-essential once even their largest sum cannot lift a row to the k-th best score
so far; the others are traversed for all rows. Rows that could still win are then probed
in the non-essential lists, and dropped as soon as their bound falls short.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blackbar.llm.vectors import in_shards, most_repeated, nearest, usable

STRETCH = 2048
PROBED_AT_ONCE = 8
EXACT = 2.0**53  # doubles hold all integers up to here


def best_rows(rows: np.ndarray, query: np.ndarray, k: int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and scores of the `k` best rows (all, if fewer); of equal ones the first.

    `rows` has a posting list per line; `low` and `high` are the least and largest value of each.
    """
    ends = np.stack([query * low, query * high])
    least, most = ends.min(axis=0), ends.max(axis=0)
    terms = np.argsort(least - most, kind="stable")
    gain = np.cumsum((most - least)[terms][::-1])[::-1]  # of this term and all after it
    ceiling = np.append(np.cumsum(most[terms][::-1])[::-1], 0)
    floor = least.sum()
    found, scores, bar = np.empty(0, np.int64), np.empty(0, rows.dtype), None
    for start in range(0, rows.shape[1], STRETCH):
        part = rows[:, start : start + STRETCH]
        split = len(terms) if bar is None else max(1, int(np.count_nonzero(floor + gain > bar)))
        at, sums = np.arange(part.shape[1]), query[terms[:split]] @ part[terms[:split]]
        while bar is not None:
            alive = sums + ceiling[split] > bar
            at, sums = at[alive], sums[alive]
            if split == len(terms) or not len(at):
                break
            more = terms[split : split + PROBED_AT_ONCE]
            sums = sums + query[more] @ part[np.ix_(more, at)]
            split += len(more)
        found, scores = np.concatenate([found, at + start]), np.concatenate([scores, sums])
        if len(scores) >= k:
            kept = np.argsort(-scores, kind="stable")[:k]
            bar = scores[kept[-1]]
            kept.sort()
            found, scores = found[kept], scores[kept]
    return found, scores


def top_products(
    vectors: DataFrame, is_query: Column, k: int = 5, vector_id: str = "vec_id", vector: str = "embedding", scale: float = 256
) -> DataFrame:
    """For each row that `is_query`, a condition on vec_id, holds for, the `k` other rows with the largest inner product.

    Components become the integers floor(scale * x), so scores are exact; they must fit a long.
    Returns query_id, rank (from 1), vec_id and score (long), ties going to the smaller vec_id.
    Rows with a null id, a null or empty vector, or a null or non-finite component take no part;
    vectors of different lengths are not compared. Rows that repeat an id are one hit, with the
    best score, and never hit the same id.
    """
    rows = usable(vectors, vector_id, vector).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    queries = rows.where(is_query)
    sharded, shards = in_shards(rows)

    def search(table: pa.Table, own: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lists = np.ascontiguousarray(own.T)
        if np.abs(lists).max() * np.abs(asked).max() * len(lists) >= EXACT:
            lists, asked = lists.astype(np.int64), asked.astype(np.int64)
        low, high = lists.min(axis=1), lists.max(axis=1)
        more = (k + 1) * most_repeated(table)  # so that k ids are left besides the query's own
        hits = [best_rows(lists, q, more, low, high) for q in asked]
        number = np.repeat(np.arange(len(asked)), [len(at) for at, _ in hits])
        return number, np.concatenate([at for at, _ in hits]), np.concatenate([s for _, s in hits]).astype(np.int64)

    return nearest(sharded, shards, queries, k, search, "long")
