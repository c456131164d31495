"""Events, keys and files compared with Python's json and urllib.parse."""

from __future__ import annotations

from urllib.parse import unquote, unquote_plus

import pytest
from pyspark.sql import functions as F

from blackbar.functions.keys import doc_key_from_path, unquote as unquote_col
from blackbar.operators.events import event_items, event_keys
from blackbar.plans import documents
from tests import brute
from tests.conftest import dataset

# Keys made up for the test: stray '%', bad UTF-8 escapes, '+', literal non-ASCII.
KEYS = [
    "in+box%2Fdoc_7.tiff",
    "claim%23000000001+100%25.tiff",
    "100%.pdf",
    "a%zzb%2",
    "%E2%82%AC%E2%82",
    "%FF%C3%A9",
    "a%C3b%A9",
    "Überweisung%20%C3%9C.pdf",
    "plus+%2B+sign",
    "%",
    "",
]


def test_unquote_equals_python(spark):
    df = spark.createDataFrame([(k,) for k in KEYS], "k string")
    rows = df.select("k", unquote_col(F.col("k"), plus=True).alias("p"), unquote_col(F.col("k"), plus=False).alias("q")).collect()
    for r in rows:
        assert r["p"] == unquote_plus(r["k"]), r["k"]
        assert r["q"] == unquote(r["k"]), r["k"]


@pytest.mark.parametrize("name", ["sf0.1", "odd"])
def test_file_keys_equal_python(spark, name):
    base = dataset(name)
    files = brute.table(base, "doc_files")
    got = {r["path"]: r["k"] for r in spark.read.parquet(f"{base}/doc_files.parquet").select("path", doc_key_from_path(F.col("path")).alias("k")).collect()}
    assert got == {f["path"]: brute.doc_key_of_path(f["path"]) for f in files}


def test_bad_events_go_to_dead_letter(spark):
    base = dataset("sf0.1")
    bad_ids = set()
    import json

    for r in brute.table(base, "object_events"):
        v = r["value"]
        try:
            ok = v is not None and isinstance(json.loads(v).get("Records"), list) and len(json.loads(v)["Records"]) > 0
        except (ValueError, AttributeError):
            ok = False
        if not ok:
            bad_ids.add(r["event_id"])
    dl = documents.dead_letter(spark, base)
    got = {r["event_id"] for r in dl.where("reason = 'bad_event'").collect()}
    assert got == bad_ids


def test_event_keys_and_items_dedupe_inside_an_event(spark):
    # made-up events: one naming the same key twice and another key, one in another
    # bucket, a null value, truncated JSON and an empty record list
    def rec(bucket, key):
        return '{"s3":{"bucket":{"name":"%s"},"object":{"key":"%s"}}}' % (bucket, key)

    rows = [
        (1, '{"Records":[%s,%s,%s]}' % (rec("scan-inbox", "a+b.pdf"), rec("scan-inbox", "a%20b.pdf"), rec("scan-inbox", "c.pdf"))),
        (2, '{"Records":[%s]}' % rec("scan-archive", "d.pdf")),
        (3, None),
        (4, '{"Records":[{"s3":'),
        (5, '{"Records":[]}'),
    ]
    df = spark.createDataFrame(rows, "event_id long, value string").withColumn("received_at", F.current_timestamp())
    keys = sorted((r["event_id"], r["bucket"], r["key"]) for r in event_keys(df).collect())
    assert keys == [(1, "scan-inbox", "a b.pdf"), (1, "scan-inbox", "c.pdf"), (2, "scan-archive", "d.pdf")]
    items = sorted((tuple(r) for r in event_items(df).collect()), key=repr)
    assert items == sorted(
        [("scan-inbox", "a b.pdf", None), ("scan-inbox", "c.pdf", None), ("scan-archive", "d.pdf", None),
         (None, None, 3), (None, None, 4), (None, None, 5)],
        key=repr,
    )
