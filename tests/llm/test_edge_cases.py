"""Columns of the input that share a name with those made on the way, and crowded fingerprints."""

from __future__ import annotations

import time

import numpy as np
from pyspark.sql import functions as F

from blackbar.llm import line_dedup, mixing, simhash, url_filter

NAMES = ["found", "gone", "copies", "taken", "key", "block", "lines", "size", "p", "rule found"]


def with_names(df):
    return df.withColumns({n: F.lit(f"own {n}") for n in NAMES})


def assert_names_kept(rows):
    assert rows and all(r[n] == f"own {n}" for r in rows for n in NAMES if n in r)
    assert all(n in rows[0] for n in NAMES)


def test_urls_keep_clashing_columns(spark):
    pages = with_names(spark.createDataFrame([(1, "https://a.net/x"), (2, "https://b.org/"), (3, None)], "page_id long, url string"))
    listed = spark.createDataFrame([("net", "/", "block")], "host string, path string, action string")
    rows = [r.asDict() for r in url_filter.judge_urls(pages, listed).orderBy("page_id").collect()]
    assert [r["verdict"] for r in rows] == ["block", "allow", "allow"] and [r["rule"] for r in rows] == ["net/", None, None]
    assert_names_kept(rows)


def test_mixed_documents_keep_clashing_columns(spark):
    docs = with_names(spark.createDataFrame([(1, "a b c", "x"), (2, "d e f", "y")], "doc_id long, text string, source string"))
    assert_names_kept([r.asDict() for r in mixing.mixed_documents(docs).collect()])


def test_cut_documents_keep_clashing_columns(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    docs = with_names(spark.createDataFrame([(1, passage), (2, f"own line\n{passage}"), (3, None)], "doc_id long, text string"))
    rows = [r.asDict() for r in line_dedup.without_repeated_passages(docs).orderBy("doc_id").collect()]
    assert [r["text"] for r in rows] == [passage, "own line", None]
    assert_names_kept(rows)


def test_crowded_fingerprints_link_as_by_brute_force():
    rng = np.random.default_rng(5)

    def near_one_point(n: int) -> np.ndarray:
        flips = np.uint64(1) << rng.integers(0, 64, (n, 5)).astype(np.uint64)
        return np.unique(np.bitwise_xor.reduce(flips, axis=1))

    points = near_one_point(2500)
    links = np.bitwise_count(points[:, None] ^ points[None, :]) <= 3
    lowest = np.arange(len(points))
    while True:
        lower = np.array([lowest[row].min() for row in links])
        if (lower == lowest).all():
            break
        lowest = lower
    assert simhash.linked(points, 3).tolist() == lowest.tolist()
    started = time.monotonic()
    simhash.linked(near_one_point(12_000), 3)
    print("seconds for 12,000 points", time.monotonic() - started)
