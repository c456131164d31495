"""File, validity and event-timing queries against brute-force Python over the test tables."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from blackbar.plans import documents
from tests import brute
from tests.conftest import dataset

SIGNATURES = [(b"%PDF-", "pdf"), (b"II*\x00", "tiff"), (b"MM\x00*", "tiff"), (b"\x89PNG\r\n\x1a\n", "png")]


def _magic(content: bytes) -> str:
    if len(content) == 0:
        return "empty"
    for head, name in SIGNATURES:
        if content.startswith(head):
            return name
    return "other"


def _ext(key: str) -> str | None:
    return key.rsplit(".", 1)[1].lower() if "." in key else None


def _pages_per_doc(base: str) -> dict[str, int]:
    counts: dict[str, int] = {}
    for dk, _ in brute.current_pages(base):
        counts[dk] = counts.get(dk, 0) + 1
    return counts


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_validity_gate_equals_python(spark, name):
    base = dataset(name)
    pages = _pages_per_doc(base)
    want = []
    for f in brute.table(base, "doc_files"):
        key = brute.doc_key_of_path(f["path"])
        if not key.lower().endswith(".pdf"):
            continue
        n = pages.get(key, 0)
        valid = f["length"] > 0 and f["content"].startswith(b"%PDF-") and n >= 1
        reason = None if valid else ("empty" if f["length"] == 0 else "Input PDF is invalid or corrupted")
        want.append((f["path"], key, n, valid, reason))
    got = sorted(tuple(r) for r in documents.validity_gate(spark, base).collect())
    assert got == sorted(want)


def _event_time(text) -> datetime | None:
    if not isinstance(text, str):
        return None
    try:
        return datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None


def _bad_event_ids(base: str) -> set[int]:
    bad = set()
    for r in brute.table(base, "object_events"):
        try:
            parsed = json.loads(r["value"]) if r["value"] is not None else None
        except ValueError:
            parsed = None
        recs = parsed.get("Records") if isinstance(parsed, dict) else None
        if not isinstance(recs, list) or not recs:
            bad.add(r["event_id"])
    return bad


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1", "odd"])
def test_dead_letter_equals_python(spark, name):
    base = dataset(name)
    pages = _pages_per_doc(base)
    files: dict[str, list[dict]] = {}
    for f in brute.table(base, "doc_files"):
        if f["path"].startswith(brute.INBOX):
            files.setdefault(brute.doc_key_of_path(f["path"]), []).append(f)
    want = [(i, None, "bad_event") for i in _bad_event_ids(base)]
    named = {(r["bucket"], r["key"]) for r in brute.event_records(base)}
    for bucket, key in named:
        if bucket != "scan-inbox":
            want.append((None, key, "missing"))
        elif key.lower().endswith(".pdf"):
            fs = files.get(key)
            if not fs:
                want.append((None, key, "missing"))
            elif max(f["length"] for f in fs) == 0:
                want.append((None, key, "empty"))
            elif not any(f["content"].startswith(b"%PDF-") for f in fs) or pages.get(key, 0) < 1:
                want.append((None, key, "Input PDF is invalid or corrupted"))
    got = [(r["event_id"], r["doc_key"], r["reason"]) for r in documents.dead_letter(spark, base).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_events_are_json_exactly(spark):
    import json

    from blackbar.operators.events import parse_events

    # made-up event values, most of them deliberately broken
    event = '{"Records":[{"s3":{"bucket":{"name":"b"},"object":{"key":"k","size":%s}}}]}'
    one = event % "1"
    values = [one, event % '"12"', event % "12.5", one + "\n", one + " x", one + one, one + "," + one, one.replace('"', "'"), "", "{}", one[:-4]]

    def usable(value: str) -> bool:
        try:
            return bool(json.loads(value).get("Records"))
        except ValueError:
            return False

    rows = spark.createDataFrame(list(enumerate(values)), "event_id long, value string")
    assert [r["good"] for r in parse_events(rows).orderBy("event_id").collect()] == [usable(v) for v in values]
