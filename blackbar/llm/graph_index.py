"""Approximate nearest neighbours by a robust-pruned directed graph per shard.

Every vector of a shard points to at most `DEGREE` others. A greedy search from the middle of
the shard proposes neighbours for it; pruning keeps the nearest of them and drops those that
this one already leads to, by a relaxed comparison of distances that leaves some long edges.
A query walks the graph of each shard with a beam of the best vectors met so far.

The largest inner product is the least distance once an extra component gives all vectors of
a shard the same length (and a query has 0 there).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blackbar.llm.vectors import in_shards, matrix, nearest, usable
from blackbar.session import stored

DEGREE = 32
BEAM = 96
RELAX = 1.2
BATCH = 256
OPENED = 4


def equal_length(vectors: np.ndarray) -> np.ndarray:
    """The vectors as floats with one more component, so that all have the length of the longest."""
    norms = (vectors**2).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(np.maximum(norms.max() - norms, 0))]).astype(np.float32)


def beam_search(points: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, beam: int) -> np.ndarray:
    """The `beam` best points (by inner product) met from `start`, best first; -1 where fewer.

    All queries advance together; each step opens the best points not opened yet.
    """
    n, row = len(queries), np.arange(len(queries))[:, None]
    best = np.full((n, beam), -1)
    best[:, 0] = start
    score = np.full((n, beam), -np.inf, np.float32)
    score[:, 0] = queries @ points[start]
    opened = best < 0
    seen = np.full((n, len(points)), -1, np.int32)
    seen[:, start] = 0
    while not opened.all():
        busy = np.flatnonzero(~opened.all(axis=1))
        first = np.argsort(opened[busy], axis=1, kind="stable")[:, :OPENED]
        fresh = ~opened[busy[:, None], first]
        opened[busy[:, None], first] = True
        near = np.where(fresh[:, :, None], edges[best[busy[:, None], first]], -1).reshape(len(busy), -1)
        # Each new point once: of several places that hold it, the one noted last counts.
        place = np.arange(near.size, dtype=np.int32).reshape(near.shape)
        new = (near >= 0) & (seen[busy[:, None], near] < 0)
        at = np.nonzero(new)
        seen[busy[at[0]], near[at]] = place[at]
        new[at] = seen[busy[at[0]], near[at]] == place[at]
        gained = np.einsum("qd,qnd->qn", queries[busy], points[near], optimize=True)
        all_scores = np.concatenate([score[busy], np.where(new, gained, -np.inf)], axis=1)
        all_points = np.concatenate([best[busy], np.where(new, near, -1)], axis=1)
        all_opened = np.concatenate([opened[busy], ~new], axis=1)
        kept = np.argsort(-all_scores, axis=1, kind="stable")[:, :beam]
        line = row[: len(busy)]
        score[busy], best[busy], opened[busy] = all_scores[line, kept], all_points[line, kept], all_opened[line, kept]
    return best


def robust_prune(points: np.ndarray, own: np.ndarray, proposed: np.ndarray, degree: int, relax: float) -> np.ndarray:
    """For the points numbered `own`, up to `degree` of those `proposed` in each line; -1 fills up."""
    line = np.arange(len(own))
    size = float((points[0] ** 2).sum())
    others = points[proposed]
    far = size - np.einsum("pd,pnd->pn", points[own], others, optimize=True)  # half the squared distance
    far[(proposed < 0) | (proposed == own[:, None])] = np.inf
    between = size - others @ others.transpose(0, 2, 1)
    out = np.full((len(own), degree), -1)
    for i in range(degree):
        pick = far.argmin(axis=1)
        alive = np.isfinite(far[line, pick])
        if not alive.any():
            break
        out[alive, i] = proposed[line, pick][alive]
        far[relax**2 * between[line, pick] <= far] = np.inf
        far[line, pick] = np.inf
    return out


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BEAM, relax: float = RELAX) -> tuple[np.ndarray, int]:
    """Edges (a line of point numbers each, -1 filling up) and the start of all searches.

    `points` are distinct and of equal length.
    """
    n, rng = len(points), np.random.default_rng(len(points))
    start = int((points @ points.mean(axis=0)).argmax())
    edges = rng.integers(0, n, (n, degree))
    order = rng.permutation(n)
    for i in range(0, n, BATCH):
        own = order[i : i + BATCH]
        proposed = np.concatenate([beam_search(points, edges, start, points[own], beam), edges[own]], axis=1)
        edges[own] = robust_prune(points, own, _once(proposed), degree, relax)
        _point_back(points, edges, own, relax)
    return edges, start


def _once(numbers: np.ndarray) -> np.ndarray:
    """Each line without repetitions: -1 takes their places."""
    numbers = np.sort(numbers, axis=1)
    numbers[:, 1:][numbers[:, 1:] == numbers[:, :-1]] = -1
    return numbers


def _point_back(points: np.ndarray, edges: np.ndarray, own: np.ndarray, relax: float) -> None:
    """Let the new neighbours of `own` point back, pruning those that then have too many."""
    source, target = np.repeat(own, edges.shape[1]), edges[own].ravel()
    source, target = source[target >= 0], target[target >= 0]
    if not len(target):
        return
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    ends, first, count = np.unique(target, return_index=True, return_counts=True)
    proposed = np.full((len(ends), edges.shape[1] + count.max()), -1)
    proposed[:, : edges.shape[1]] = edges[ends]
    proposed[np.repeat(np.arange(len(ends)), count), edges.shape[1] + np.arange(len(target)) - np.repeat(first, count)] = source
    for i in range(0, len(ends), BATCH):
        part = slice(i, i + BATCH)
        edges[ends[part]] = robust_prune(points, ends[part], _once(proposed[part]), edges.shape[1], relax)


def build_index(vectors: DataFrame, vector_id: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, int]:
    """The index as a table with a row per vector, and its number of shards.

    Columns: vec_id, vector, dim, shard, `same_as` (number of the first equal vector in the shard, in
    the order of distinct vectors), `edges` and `start`. Equal vectors share one point of the graph, so
    that large groups of copies do not fill the lists of neighbours. Zero vectors are left out,
    besides those that `usable` leaves out.
    """
    rows = usable(vectors, vector_id, vector).where(F.exists("vector", lambda x: x != 0))
    sharded, shards = in_shards(rows)

    def build(rows: pa.Table) -> pa.Table:
        distinct, same_as = np.unique(matrix(rows), axis=0, return_inverse=True)
        edges, start = build_graph(equal_length(distinct))
        kept = rows.select(["vec_id", "vector", "dim", "shard"])
        lists = pa.FixedSizeListArray.from_arrays(pa.array(edges[same_as.ravel()].ravel().astype(np.int32)), edges.shape[1])
        columns = {"same_as": pa.array(same_as.ravel().astype(np.int32)), "edges": lists.cast(pa.list_(pa.int32()))}
        for name, values in (columns | {"start": pa.array(np.full(rows.num_rows, start, np.int32))}).items():
            kept = kept.append_column(name, values)
        return kept

    schema = "vec_id long, vector array<double>, dim int, shard int, same_as int, edges array<int>, start int"
    return stored(sharded.groupBy("dim", "shard").applyInArrow(build, schema)), shards


def search_index(index: DataFrame, shards: int, is_query: Column, k: int = 20, beam: int = BEAM) -> DataFrame:
    """For each row of the index that `is_query`, a condition on vec_id, holds for, the `k` nearest found.

    Returns query_id, rank (from 1), vec_id and score, the inner product in double precision; ties go to
    the smaller vec_id. A row is no hit of its own.
    """

    def search(rows: pa.Table, own: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        same_as = rows["same_as"].to_numpy()
        order = np.argsort(same_as, kind="stable")  # equal vectors side by side, by vec_id
        again = (np.diff(same_as[order]) == 0) & (np.diff(rows["vec_id"].to_numpy()[order]) == 0)
        order = order[np.append(True, ~again)]
        first, count = np.unique(same_as[order], return_index=True, return_counts=True)[1:]
        points, edges = own[order[first]], matrix(rows, "edges")[order[first]]
        wanted = np.column_stack([asked, np.zeros(len(asked))]).astype(np.float32)
        found = np.concatenate(
            [
                beam_search(equal_length(points), edges, rows["start"][0].as_py(), wanted[i : i + BATCH], max(beam, k + 1))
                for i in range(0, len(wanted), BATCH)
            ]
        )
        query, place = np.nonzero(found >= 0)
        point = found[query, place]
        score = np.einsum("nd,nd->n", asked[query], points[point])
        copies = np.minimum(count[point], k + 1)
        offset = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        row = order[np.repeat(first[point], copies) + offset]
        return np.repeat(query, copies), row, np.repeat(score, copies)

    return nearest(index, shards, index.where(is_query).select("vec_id", "vector", "dim"), k, search, "double")
