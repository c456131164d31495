"""Removal of passages that an earlier document has too, by aligning pairs of documents.

Documents that overlap are found through rare hashes that they share: single lines may be in very
many documents, so lines that follow each other form windows, just long enough to count as a
passage. Windows start and end by the words of their own lines alone, so a passage of enough
words is covered by the same windows in every document that has it. Each window leads to
the earliest document with it; a passage in thousands of documents thus makes as many pairs,
not their square. A pair is aligned by patience diff: the longest series of shared windows in the
same order in both documents are the anchors, and the blocks around them grow while the lines
are equal. These blocks go from the later document. What is left, such as passages in another
order, is aligned again until the two share no more windows.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blackbar.session import stored

MIN_WORDS = 50


def text_lines(text: str | None) -> list[tuple[int, int]]:
    """(hash, words) of each line that has a word; lines are numbered in this order."""
    lines = ((line.strip(), len(line.split())) for line in (text or "").split("\n"))
    return [(_hash(line), words) for line, words in lines if words]


def _hash(line: str) -> int:
    return xxhash.xxh64_intdigest(line.encode("utf-8", "replace")) - (1 << 63)


def _runs(numbers: Iterable[int]) -> list[list[int]]:
    """Stretches of consecutive numbers."""
    runs: list[list[int]] = []
    for i in sorted(numbers):
        if runs and i == runs[-1][-1] + 1:
            runs[-1].append(i)
        else:
            runs.append([i])
    return runs


def window_places(lines: list[dict], min_words: int = MIN_WORDS) -> dict[int, list[range]]:
    """The places of the lines of each window of one document, by a hash of the window.

    `lines` are the document's shared lines: hash, places and words. A window is the shortest
    stretch of them from one line on, or up to one line, that has enough words. Each line of a
    common block of enough words is in a window that lies within the block.
    """
    at = {place: line for line in lines for place in line["places"]}
    found: dict[int, list[range]] = defaultdict(list)
    for run in _runs(at):
        hashes = np.array([at[i]["hash"] for i in run], np.int64)
        upto = np.cumsum([0, *(at[i]["words"] for i in run)])
        ends = np.searchsorted(upto, upto[:-1] + min_words)
        starts = np.searchsorted(upto, upto[1:] - min_words, side="right") - 1
        spans = {(i, int(end)) for i, end in enumerate(ends) if end < len(upto)}
        spans |= {(int(start), i + 1) for i, start in enumerate(starts) if start >= 0}
        for start, end in sorted(spans):
            found[xxhash.xxh64_intdigest(hashes[start:end].tobytes()) - (1 << 63)].append(range(run[start], run[end - 1] + 1))
    return dict(found)


def _in_order(anchors: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest series of anchors that goes back in neither document (patience sorting)."""
    ordered = sorted(anchors)
    tops: list[int] = []
    last: list[int] = []  # the anchor on top of each pile
    before: list[int] = []
    for i, (_, there) in enumerate(ordered):
        pile = bisect_right(tops, there)
        before.append(last[pile - 1] if pile else -1)
        tops[pile : pile + 1] = [there]
        last[pile : pile + 1] = [i]
    series, i = [], last[-1] if last else -1
    while i >= 0:
        series.append(ordered[i])
        i = before[i]
    return series[::-1]


def repeated_lines(here: list[dict], there: list[dict], min_words: int = MIN_WORDS) -> list[tuple[int, int]]:
    """(line number, hash) of the lines in blocks of enough words that another document has as well.

    A window that the two hold unequally often is matched at each of its places here.
    """
    hash_here = {i: line["hash"] for line in here for i in line["places"]}
    hash_there = {i: line["hash"] for line in there for i in line["places"]}
    others = window_places(there, min_words)
    anchors = [
        (own, others[window][min(k, len(others[window]) - 1)].start)
        for window, places in window_places(here, min_words).items()
        if window in others
        for k, own in enumerate(places)
    ]
    gone: set[int] = set()
    while anchors:
        aligned: dict[int, int] = {}
        for start, other in _in_order((own.start, other) for own, other in anchors):
            if aligned.get(start) == other:  # within a block that has grown already
                continue
            for i, j, step in ((start, other, 1), (start - 1, other - 1, -1)):
                while i in hash_here and hash_here[i] == hash_there.get(j):
                    aligned[i] = j
                    i, j = i + step, j + step
        gone |= aligned.keys()
        anchors = [(own, other) for own, other in anchors if not gone.issuperset(own)]
    return [(i, hash_here[i]) for i in sorted(gone)]


def without_lines(text: str, gone: Iterable[tuple[int, int]]) -> str:
    """The text without the lines of these numbers, where the hash still fits."""
    gone, kept, number = dict(gone), [], -1
    for line in text.split("\n"):
        number += bool(line.split())
        if not (line.split() and gone.get(number) == _hash(line.strip())):
            kept.append(line)
    return "\n".join(kept)


def lines_to_remove(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """For each document that loses lines: doc_id and `gone`, an array of (number, hash)."""

    @F.pandas_udf("array<struct<hash: long, places: array<int>, words: int>>")
    def index(texts: pd.Series) -> pd.Series:
        def lines(text: str | None) -> list[dict]:
            places: dict[tuple[int, int], list[int]] = defaultdict(list)
            for i, line in enumerate(text_lines(text)):
                places[line].append(i)
            return [{"hash": h, "places": at, "words": words} for (h, words), at in places.items()]

        return texts.map(lines)

    @F.pandas_udf("array<long>")
    def own_windows(lines: pd.Series) -> pd.Series:
        return lines.map(lambda x: list(window_places(list(x), min_words)))

    @F.pandas_udf("array<struct<number: int, hash: long>>")
    def align(here: pd.Series, there: pd.Series) -> pd.Series:
        found = (repeated_lines(list(x), list(y), min_words) for x, y in zip(here, there))
        return pd.Series([[{"number": i, "hash": h} for i, h in gone] for gone in found], dtype=object)

    lines = stored(docs.where("doc_id is not null").select("doc_id", F.explode(index(docs["text"])).alias("line")).select("doc_id", "line.*"))
    shared = lines.groupBy("hash").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("hash")
    by_document = stored(
        lines.join(stored(shared), "hash").groupBy("doc_id").agg(F.collect_list(F.struct("hash", "places", "words")).alias("lines"))
    )
    held = stored(by_document.select("doc_id", F.explode(own_windows("lines")).alias("window")))
    first = held.groupBy("window").agg(F.min("doc_id").alias("earlier"), F.max("doc_id").alias("latest")).where("earlier < latest")
    pairs = held.join(stored(first.drop("latest")), "window").where("earlier < doc_id").select("doc_id", "earlier").distinct()
    there = by_document.select(F.col("doc_id").alias("earlier"), F.col("lines").alias("there"))
    return (
        stored(pairs)
        .join(there, "earlier")
        .join(by_document, "doc_id")
        .select("doc_id", F.explode(align("lines", "there")).alias("line"))
        .groupBy("doc_id")
        .agg(F.collect_set("line").alias("gone"))
    )


def without_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """`docs` without the blocks of at least `min_words` words that an earlier document has too.

    Takes doc_id and text; a smaller doc_id is earlier. The other columns stay as they are, and
    `removed_lines` says how many lines went. White space at the ends of a line does not count.
    Null texts and rows with a null doc_id stay unchanged. Rows that share a doc_id are one
    document: each loses those of the lines found that it has at the same place.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, gone: pd.Series) -> pd.Series:
        pairs = (None if g is None else [(x["number"], x["hash"]) for x in g] for g in gone)
        return pd.Series([t if t is None or g is None else without_lines(t, g) for t, g in zip(texts, pairs)], dtype=object)

    gone = stored(lines_to_remove(docs, min_words)).withColumnRenamed("doc_id", "cut_id")
    loses = gone["gone"].isNotNull()  # only these texts go through Python
    text = F.when(loses, cut(F.when(loses, docs["text"]), gone["gone"])).otherwise(docs["text"])
    removed = F.when(loses, F.size(gone["gone"])).otherwise(0)
    kept = {c: docs[c] for c in docs.columns} | {"text": text.alias("text"), "removed_lines": removed.alias("removed_lines")}
    return docs.join(gone, docs["doc_id"] == gone["cut_id"], "left").select(*kept.values())
