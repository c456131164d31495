"""OCR turnaround against brute-force Python over the raw tables, and the
range-wise page join on pages made up for the test."""

from __future__ import annotations

import pytest

from blackbar.operators.sequence import attach_to_pages
from blackbar.plans import monitoring
from tests import brute
from tests.conftest import dataset


def _turnaround(base: str) -> dict[tuple, tuple]:
    stored: dict[str, object] = {}
    for f in brute.table(base, "doc_files"):
        k = brute.doc_key_of_path(f["path"])
        if k not in stored or f["modificationTime"] < stored[k]:
            stored[k] = f["modificationTime"]
    per_doc: dict[str, list[float]] = {}
    for (dk, _), p in brute.current_pages(base).items():
        if dk in stored:
            per_doc.setdefault(dk, []).append((p["ocr_at"] - stored[dk]).total_seconds() / 3600.0)
    groups: dict[tuple, list] = {}
    for dk, hours in per_doc.items():
        g = groups.setdefault((dk.split("/", 1)[0], stored[dk].strftime("%Y-%m")), [0, []])
        g[0] += 1
        g[1].extend(hours)
    return {
        k: (n, len(h), sum(h) / len(h), max(h), sum(x > 24.0 for x in h), sum(x < 0 for x in h))
        for k, (n, h) in groups.items()
    }


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1", "odd"])
def test_ocr_turnaround_equals_python(spark, name):
    base = dataset(name)
    want = _turnaround(base)
    got = {
        (r["folder"], r["month"]): (r["n_docs"], r["n_pages"], r["avg_hours"], r["max_hours"], r["n_delayed"], r["n_before_storage"])
        for r in monitoring.ocr_turnaround(spark, base).collect()
    }
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert (g[0], g[1], g[4], g[5]) == (w[0], w[1], w[4], w[5]), k
        assert g[2] == pytest.approx(w[2], rel=1e-9, abs=1e-9)
        assert g[3] == pytest.approx(w[3], rel=1e-12, abs=1e-12)


def test_attach_to_pages_spans_ranges(spark):
    # made-up pages: one document over three page ranges (with a gap), one small
    # document, and one document without a row on the document side
    pages = [("big", n) for n in (1, 2, 1023, 1024, 2049, 5000)] + [("small", 1), ("lost", 7)]
    docs = [("big", "B"), ("small", "S"), ("other", "O")]
    p = spark.createDataFrame(pages, "doc_key string, page_no int")
    d = spark.createDataFrame(docs, "doc_key string, tag string")
    inner = sorted(tuple(r) for r in attach_to_pages(p, d, range_size=1024).collect())
    assert inner == sorted((k, n, dict(docs)[k]) for k, n in pages if k in dict(docs))
    left = sorted(tuple(r) for r in attach_to_pages(p, d, how="left", range_size=1024).collect())
    assert left == sorted((k, n, dict(docs).get(k)) for k, n in pages)
    # ranges taken from a separate key frame; a semi join keeps the page rows only
    wide = p.withColumn("payload", p["page_no"] * 10)
    semi = attach_to_pages(wide, d.select("doc_key"), how="left_semi", range_size=1024, keys=p)
    assert sorted(tuple(r) for r in semi.collect()) == sorted((k, n, n * 10) for k, n in pages if k in dict(docs))
    with pytest.raises(ValueError):
        attach_to_pages(p, d, how="right")
