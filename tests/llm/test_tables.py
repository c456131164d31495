"""Sharding, URL lists, source mixing and vector searches on small made-up rows."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from blackbar.llm import graph_index, max_score, mixing, sharding, url_filter


def test_lookup_table_is_even_and_moves_little():
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.lookup_table(names, 1009), sharding.lookup_table(names[:-1], 1009)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    assert sum(a != b for a, b in zip(before, after)) < 1009 * 0.35
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 1000)


def test_placement_keeps_all_rows(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (None, "d"), (5, "e")], "id long, Shard string")
    placed = sharding.place(rows, ["id"], ["x", "y", "z"], 101).collect()
    assert len(placed) == 5 and {r["shard"] for r in placed} <= {"x", "y", "z"}
    assert len({r["slot"] for r in placed}) <= 3


@pytest.mark.parametrize("broadcast_blocks", [url_filter.BROADCAST_BLOCKS, 0])
def test_urls_equal_a_plain_search(spark, monkeypatch, broadcast_blocks):
    monkeypatch.setattr(url_filter, "BROADCAST_BLOCKS", broadcast_blocks)
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.b", "/x", "block"), ("b", "", "allow"), (None, "/", "block")]
    urls = [None, "", "no scheme", "http://", "http://NET/", "http://net", "https://a.example.net/en/1?q#f", "http://example.net/de/",
            "http://xa.b/xy", "http://a.b/xy/z", "http://c.a.b/y", "http://" + "a." * 500 + "net/" + "d/" * 500, "http://net/", "http://net/"]

    def judge(url):
        rest = (url or "").split("://", 1)[1] if "://" in (url or "") else ""
        cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
        fits = [r for r in rules if r[0] and (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
        return host, path, best and best[0] + best[1], best[2] if best else "allow"

    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    listed = spark.createDataFrame(rules, "host string, path string, action string")
    found = url_filter.judge_urls(pages, listed).orderBy("page_id").collect()
    assert [tuple(r[c] for c in ("host", "path", "rule", "verdict")) for r in found] == [judge(u) for u in urls]
    assert {r["verdict"] for r in url_filter.judge_urls(pages, listed.limit(0)).collect()} == {"allow"}


def test_flight_keeps_both_totals():
    rng = np.random.default_rng(1)
    size, p = rng.integers(1, 500, 400).astype(float), np.full(400, 0.3)
    moved = mixing.flight(p, size, rng)
    assert ((moved > 0) & (moved < 1)).sum() <= 2
    assert math.isclose(moved.sum(), p.sum(), rel_tol=1e-9) and math.isclose(moved @ size, p @ size, rel_tol=1e-9)


def test_mix_meets_targets(spark):
    sizes = {"a": 4000, "b": 100, "c": 4000, None: 2000}
    targets = mixing.source_targets(sizes)
    assert targets["b"] == 300 and math.isclose(sum(targets.values()), sum(sizes.values()))
    rng = np.random.default_rng(2)
    rows = [(i, "w " * int(rng.integers(1, 90)), s) for i, s in enumerate(["a", "b", "c", None] * 400)] + [(9999, None, "a"), (9999, "", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(docs).collect()
    assert len(found) == len(rows) and all(0 <= r["copies"] <= 3 and r["taken"] == r["copies"] * r["size"] for r in found)
    for source in ("a", "b", "c", None):
        own = [r for r in found if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) < 90
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect()))
    assert mixing.mixed_documents(docs).count() == sum(r["copies"] for r in found)
    assert mixing.mix_sources(docs.limit(0)).isEmpty()


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    data = rng.normal(size=(1500, 16))
    data[100:500] = data[100]  # one very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(5000, None), (5050, []), (5100, [None] * 16), (5150, [math.inf] * 16), (None, data[0].tolist()), (5200, [1.0, 2.0])]
    return data, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def test_top_products_equal_brute_force(vectors):
    data, table = vectors
    whole = np.floor(data * 256)
    found = max_score.top_products(table, F.col("vec_id") % 50 == 0).collect()
    want = set()
    for q in range(0, len(data), 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(len(data)), -scores)) if i != q][:5]
        want |= {(q, n + 1, int(i), int(scores[i])) for n, i in enumerate(best)}
    assert {tuple(r) for r in found} == want
    assert max_score.top_products(table.limit(0), F.col("vec_id") % 50 == 0).isEmpty()


def test_graph_finds_nearly_all(vectors):
    data, table = vectors
    index, shards = graph_index.build_index(table)
    assert index.where("dim = 16").count() == len(data)
    found = {(r["query_id"], r["vec_id"]): r["score"] for r in graph_index.search_index(index, shards, F.col("vec_id") % 20 == 0).collect()}
    want = set()
    for q in range(0, len(data), 20):
        scores = data @ data[q]
        want |= {(q, int(i)) for i in [i for i in np.lexsort((np.arange(len(data)), -scores)) if i != q][:20]}
    assert len(want & found.keys()) >= 0.9 * len(want)
    assert all(math.isclose(s, data[q] @ data[i], abs_tol=1e-9) for (q, i), s in found.items())


def test_repeated_rows_take_no_places(vectors):
    table = vectors[1].where("vec_id < 700")
    twice = table.union(table)

    def products(rows):
        return max_score.top_products(rows, F.col("vec_id") % 50 == 0)

    def neighbours(rows):
        return graph_index.search_index(*graph_index.build_index(rows), F.col("vec_id") % 20 == 0)

    for search in (products, neighbours):
        once, again = ({(r["query_id"], r["rank"], r["vec_id"]) for r in search(rows).collect()} for rows in (table, twice))
        assert once == again
