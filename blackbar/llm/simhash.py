"""Near duplicates by SimHash fingerprints, found with vantage-point trees.

A fingerprint has a bit set where more than half of the text's shingle hashes have it, so
similar texts differ in few bits. The distinct fingerprints are dealt to shards by a tree of
vantage points: those within a radius of the point go one way, the others the other
way. Two fingerprints within the link distance cannot lie further apart, seen from any
point, than that distance; so a fingerprint that close to the boundary goes both ways, and
each pair meets in some shard. There, fingerprints with no other one close by are set aside;
the rest goes on dividing in the same way until few are left to compare.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blackbar.llm.components import smallest_reachable
from blackbar.session import stored

SHINGLE = 3
MAX_DISTANCE = 3
SEED = 42
SHARD_ROWS = 8_000
SAMPLE = 20_000
LEAF_ROWS = 1024
MOST_STEPS = 32


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a whole text; 0 without a word.

    Words are lower-cased (A-Z only) and separated by ASCII white space. A text with fewer
    words than a shingle counts as one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words))))))
    hashes = np.fromiter(map(xxhash.xxh64_digest, shingles, repeat(SEED)), dtype="S8")
    half, ones = len(hashes) / 2, np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_535):  # the most that 16 bits can count
        ones += np.unpackbits(hashes[i : i + 65_535].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(ones > half).tobytes(), "big")


@dataclass(frozen=True)
class Node:
    """A vantage point with its radius; below it two nodes or, at the ends, shard numbers."""

    point: np.uint64
    radius: int
    inner: "Node | int"
    outer: "Node | int"


def _distance(points: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ point)


def _division(points: np.ndarray, near: int) -> tuple[np.uint64, int] | None:
    """The vantage point and radius that divide `points` best; None if all leave one side as large.

    The best has the smallest larger side, counting those near the boundary on both.
    """
    best, found = len(points), None
    for point in points[np.linspace(0, len(points) - 1, 8).astype(int)]:
        upto = np.cumsum(np.bincount(_distance(points, point), minlength=65 + near))
        for radius in range(near, 64):
            larger = max(upto[radius], len(points) - upto[radius - near])
            if larger < best:
                best, found = larger, (point, radius)
    return found if best < 0.95 * len(points) else None


def plan_shards(sample: np.ndarray, shards: int, near: int) -> tuple["Node | int", int]:
    """A tree that divides the space so that no shard has much more than a `shards`-th of it."""
    most, count = max(64, len(sample) // shards), 0

    def divide(points: np.ndarray) -> "Node | int":
        nonlocal count
        division = _division(points, near) if len(points) > most else None
        if division is None:
            count += 1
            return count - 1
        point, radius = division
        far = _distance(points, point)
        return Node(point, radius, divide(points[far <= radius]), divide(points[far > radius - near]))

    return divide(sample), count


def _deal(points: np.ndarray, rows: np.ndarray, tree: "Node | int", near: int) -> Iterator[tuple[int, np.ndarray]]:
    """The shards of `points`, each with the rows that go there."""
    if not isinstance(tree, Node):
        yield tree, rows
        return
    far = _distance(points, tree.point)
    for side, here in ((tree.inner, far <= tree.radius), (tree.outer, far > tree.radius - near)):
        if here.any():
            yield from _deal(points[here], rows[here], side, near)


def _may_link(points: np.ndarray, near: int) -> np.ndarray:
    """Whether each of the distinct `points` may have another one within `near`.

    Two that close have one of `near` + 1 pieces of their bits in common, as too few bits differ to
    lie in all pieces. So each is compared with the next ones that have a piece in common; those of
    a piece with more than `MOST_STEPS` others are not ruled out.
    """
    width = 64 // (near + 1)
    found = np.zeros(len(points), bool)
    for i in range(near + 1):
        pieces = points >> np.uint64(i * width) & np.uint64((1 << width) - 1)
        order = np.argsort(pieces)
        pieces, at = pieces[order], np.arange(len(points))
        for step in range(1, MOST_STEPS + 1):
            at = at[at < len(points) - step]
            at = at[pieces[at] == pieces[at + step]]
            a, b = order[at], order[at + step]
            if step < MOST_STEPS:
                close = np.bitwise_count(points[a] ^ points[b]) <= near
                a, b = a[close], b[close]
            found[a] = found[b] = True
            if not len(at):
                break
    return found


def linked(points: np.ndarray, near: int) -> np.ndarray:
    """For each of the distinct `points`, the lowest index that it reaches by links within them."""
    parent = list(range(len(points)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    todo = [np.flatnonzero(_may_link(points, near))]
    while todo:
        rows = todo.pop()
        division = _division(points[rows], near) if len(rows) > LEAF_ROWS else None
        if division is not None:
            far = _distance(points[rows], division[0])
            sides = [rows[far <= division[1]], rows[far > division[1] - near]]
            if sum(len(side) ** 2 for side in sides) < len(rows) ** 2:  # else both would compare most rows
                todo += sides
                continue
        while len(rows):  # one group after another, each row compared with those not yet reached
            reached, rows = [int(rows[0])], rows[1:]
            for i in reached:
                close = _distance(points[rows], points[i]) <= near
                if close.any():
                    reached += rows[close].tolist()
                    rows = rows[~close]
            for i in reached[1:]:
                a, b = root(reached[0]), root(i)
                parent[max(a, b)] = min(a, b)
    return np.array([root(i) for i in range(len(points))], dtype=np.int64)


def _links(fingerprints: DataFrame, near: int) -> DataFrame:
    """Edges (a, b) that connect the distinct `bits` of `fingerprints` as all their links do.

    Each shard gives a row of it at most one edge, so a large group of copies stays small.
    """
    spark = fingerprints.sparkSession
    n = fingerprints.count()
    sample = fingerprints.where(F.pmod(F.xxhash64("bits"), F.lit(max(1, n))) < SAMPLE).select("bits").limit(2 * SAMPLE)
    points = np.sort(sample.toPandas()["bits"].to_numpy(np.int64)).view(np.uint64)
    tree, shards = plan_shards(points, max(1, -(-n // SHARD_ROWS)), near)
    shared = spark.sparkContext.broadcast(tree)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            own = rows["bits"].to_numpy(np.int64).view(np.uint64)
            dealt = list(_deal(own, np.arange(len(own)), shared.value, near))
            if dealt:
                shards, parts = zip(*dealt)
                yield rows.iloc[np.concatenate(parts)].assign(shard=np.repeat(shards, [len(at) for at in parts]))

    def connect(rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.sort(rows["bits"].to_numpy(np.int64))
        first = linked(bits.view(np.uint64), near)
        later = first != np.arange(len(bits))
        return pd.DataFrame({"a": bits[later], "b": bits[first[later]]})

    dealt = fingerprints.select("bits").mapInPandas(deal, "bits long, shard int")
    return dealt.groupBy("shard").applyInPandas(connect, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle: int = SHINGLE, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """The fingerprint and group of every row of `docs` (doc_id, text).

    Texts link if their fingerprints differ in at most `max_distance` bits. Returns doc_id,
    `fingerprint` (16 hexadecimal digits) and `component_id`, the smallest doc_id reachable by
    links, its own included. Texts without a word, null ones among them, have fingerprint
    zero and link like any other. Rows that share a doc_id are judged each by its own text;
    a row with a null doc_id links its group but never names it.
    """

    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        found = np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64)
        return pd.Series(found.view(np.int64))

    marked = stored(docs.select("doc_id", bits(docs["text"]).alias("bits")))
    distinct = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    smallest = smallest_reachable(_links(distinct, max_distance)).withColumnRenamed("node", "bits")
    group = stored(
        distinct.join(smallest, "bits", "left").select("bits", "first_id", F.coalesce("smallest", "bits").alias("group"))
    )
    named = stored(group.groupBy("group").agg(F.min("first_id").alias("component_id")))
    return marked.join(group.join(named, "group"), "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame, shingle: int = SHINGLE, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """`docs` without the near duplicates: of each group one row with the smallest doc_id stays.

    Rows that share a doc_id are judged each by its own text. Rows without a doc_id stay as well.
    """
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()))
    row_id = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "__row")).alias("doc_id")
    groups = near_duplicates(rows.select(row_id, "text"), shingle, max_distance)
    copies = groups.where("doc_id <> component_id").select("doc_id.__row")
    return rows.join(copies, "__row", "left_anti").select(docs.columns)
