"""Mixing sources to target weights by balanced sampling with the cube method.

A source whose target is r times its size takes every document floor(r) times and one more
copy of some. Which ones is a sample with inclusion probability r - floor(r), balanced on
two totals: words and documents. The flight phase moves the probabilities of three
documents at a time along the direction that changes neither total, until one of them is
decided. Blocks of documents do so side by side, leaving at most a few undecided documents
each; these meet in fewer blocks, until a source has only a handful left. The landing
picks the subset of that handful that comes nearest to both totals.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blackbar.session import stored

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
BLOCK_ROWS = 1000
LANDING = 16
EPS = 1e-9


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS, most: float = MOST_COPIES
) -> dict[str | None, float]:
    """Share the sum of `sizes` among the sources by weight, each at most `most` times its size.

    Sources in code-point order, null last, take the weights in turn. What a source cannot
    take is shared by weight among those below their limit, until none is above it.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    open_ = {s: weights[i % len(weights)] for i, s in enumerate(order) if sizes[s] > 0}
    left = float(sum(sizes.values()))
    targets = {s: 0.0 for s in order}
    while open_:
        share = left / sum(open_.values())
        full = [s for s, w in open_.items() if w * share >= most * sizes[s]]
        if not full:
            return targets | {s: w * share for s, w in open_.items()}
        for s in full:
            targets[s] = float(most * sizes[s])
            left -= targets[s]
            del open_[s]
    return targets


def flight(p: np.ndarray, size: np.ndarray, rng: np.random.Generator, reserve: int = 0) -> np.ndarray:
    """Move the probabilities `p` until at most two, or `reserve` more, lie between 0 and 1.

    The sum of p and the sum of p * size stay as they are. The last `reserve` rows are not moved.
    """
    p = p.astype(float).tolist()
    size = size.astype(float).tolist()
    draws = iter(rng.random(len(p) + 3).tolist())
    window: list[int] = []
    for i in range(len(p) - reserve):
        if not EPS < p[i] < 1 - EPS:
            continue
        window.append(i)
        if len(window) < 3:
            continue
        a, b, c = window
        u = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
        if not any(u):
            u = (1.0, -1.0, 0.0)
        up = min((1 - p[i]) / d if d > 0 else -p[i] / d for i, d in zip(window, u) if d)
        down = min(p[i] / d if d > 0 else (p[i] - 1) / d for i, d in zip(window, u) if d)
        move = up if next(draws) * (up + down) < down else -down
        for i, d in zip(window, u):
            p[i] = min(1.0, max(0.0, p[i] + move * d))
        window = [i for i in window if EPS < p[i] < 1 - EPS]
    return np.array([0.0 if x <= EPS else 1.0 if x >= 1 - EPS else x for x in p])


def landing(p: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Decide the few open rows: the subset nearest to the expected words, then documents.

    A very long document among them can leave a gap that no subset closes. Then decided
    rows change sides, one at a time, as long as that brings the words nearer.
    """
    taken = np.round(p)
    open_ = np.flatnonzero((p > 0) & (p < 1))
    if len(open_):
        picks = np.array(list(itertools.product((0, 1), repeat=len(open_))))
        words = np.abs((picks - p[open_]) @ size[open_])
        documents = np.abs((picks - p[open_]).sum(axis=1))
        taken[open_] = picks[np.lexsort((documents, words))[0]]
    gap = float((taken - p) @ size)
    while len(p):
        after = np.abs(gap + np.where(taken == 1, -size, size))
        best = int(after.argmin())
        if after[best] > abs(gap) - 1:
            break
        gap += -size[best] if taken[best] == 1 else size[best]
        taken[best] = 1 - taken[best]
    return taken


def _decide(rows: pa.Table, last: bool) -> pa.Table:
    """One block of one source. Its rows get an order of their own, so that reruns agree.

    The last block of a source keeps documents of all sizes for the landing.
    """
    size, p = rows["size"].to_numpy().astype(float), rows["p"].to_numpy().copy()
    names = [f"{i} {s}" for i, s in zip(rows["doc_id"].to_pylist(), size)]
    order = np.argsort([xxhash.xxh64_intdigest(n) for n in names], kind="stable")
    reserve = min(len(size), LANDING - 2) if last else 0
    if reserve:
        by_size = order[np.argsort(size[order], kind="stable")]
        kept = by_size[np.linspace(0, len(size) - 1, reserve).astype(int)]
        order = np.concatenate([order[~np.isin(order, kept)], kept])
    rng = np.random.default_rng([len(size), int(size.sum())])
    moved = flight(p[order], size[order], rng, reserve)
    p[order] = landing(moved, size[order]) if last else moved
    return rows.set_column(rows.schema.get_field_index("p"), "p", pa.array(p))


def _in_blocks(rows: DataFrame, blocks: dict[str | None, int], last: bool = False) -> DataFrame:
    """Decide `rows` (doc_id, source, size, p) in so many blocks of each source."""
    block = F.pmod(F.xxhash64("doc_id", "size"), _of_source(blocks, "int"))
    return (
        rows.groupBy("source", block)
        .applyInArrow(lambda block_rows: _decide(block_rows, last), rows.schema)
    )


def _of_source(values: dict[str | None, float], kind: str) -> Column:
    """The value of the row's source, looked up in a map that is part of the plan."""
    pairs = [F.lit(x) for s, v in values.items() if s is not None for x in (s, v)]
    named = F.try_element_at(F.create_map(*pairs), F.col("source")) if pairs else F.lit(None)
    return F.coalesce(named, F.lit(values.get(None))).cast(kind)


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES
) -> DataFrame:
    """How often each document is taken so that the sources meet their targets.

    Takes doc_id, text and source; returns one row per row of `docs` with doc_id, source,
    `size` (words), `source_size` and `target` (words, of its source), `copies` (0 to `most`) and
    `taken` (size times copies). Documents without a word, null texts among them, are never
    taken. A null source is a source of its own. Repeated rows are mixed one by one. Sources
    carry weights, so their list is short enough for the driver; nothing else is collected.
    Reruns over the same rows agree.
    """
    sized = stored(docs.select("doc_id", "source", word_count(docs["text"]).alias("size")))
    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes, weights, most)
    ratio = {s: targets[s] / sizes[s] if sizes[s] else 0.0 for s in sizes}
    whole = {s: min(int(r + EPS), most) for s, r in ratio.items()}
    part = {s: r - whole[s] if r - whole[s] > EPS else 0.0 for s, r in ratio.items()}

    rows = sized.withColumn("p", F.when(F.col("size") > 0, _of_source(part, "double")).otherwise(0.0))
    is_open = "p > 0 and p < 1"
    settled = []
    while True:
        settled.append(rows.where(f"not ({is_open})"))
        rows = rows.where(is_open)
        left = {r["source"]: r["n"] for r in rows.groupBy("source").agg(F.count("*").alias("n")).collect()}
        if max(left.values(), default=0) <= BLOCK_ROWS:
            break
        rows = stored(_in_blocks(rows, {s: -(-n // BLOCK_ROWS) for s, n in left.items()}))
    decided = reduce(DataFrame.unionAll, settled, _in_blocks(rows, dict.fromkeys(left, 1), last=True))

    copies = F.when(F.col("size") > 0, _of_source(whole, "int") + F.col("p").cast("int")).otherwise(0)
    return decided.select(
        "doc_id",
        "source",
        "size",
        _of_source(sizes, "long").alias("source_size"),
        _of_source(targets, "double").alias("target"),
        copies.alias("copies"),
        (F.col("size") * copies).alias("taken"),
    )


def mixed_documents(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES
) -> DataFrame:
    """`docs` with every document repeated as often as the mix takes it, columns unchanged.

    Rows that share a doc_id follow one decision; rows with a null doc_id share one as well.
    """
    taken = (
        mix_sources(docs, weights, most)
        .groupBy(F.col("doc_id").alias("taken_id"))
        .agg(F.max("copies").alias("copies"))
        .where("copies > 0")
    )
    columns = [docs[c] for c in docs.columns]
    repeated = docs.join(taken, docs["doc_id"].eqNullSafe(taken["taken_id"])).select(
        F.struct(*columns).alias("doc"), F.explode(F.array_repeat(F.lit(1), taken["copies"]))
    )
    return repeated.select("doc.*")
