"""SSN detection: Spark's results equal Python `re` on hand-written strings, on
random strings and on every page and text row of the test tables."""

from __future__ import annotations

import random
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from blackbar.functions.patterns import ACTIVE, VARIANTS
from blackbar.functions.regex import MASK_CHAR, digits_ascii, with_masked, with_matches
from blackbar.plans import page_queries
from tests import brute
from tests.conftest import dataset

# Strings made up for the test: identifier-like tokens in the shapes the detectors
# must handle, plus separators and digits outside ASCII.
TRUTH_STRINGS = [
    "AB123456789",
    "AB-123-45-6789 x",
    "AB 123 45 6789",
    "AB 123 45 6789",
    "AB\x1c123456789",
    "xAB123456789",
    "éAB123456789",
    "AB123-456789 NC-123456789",
    "\U0001f600 AB123456789 z AP123456789",
    "AB١٢٣٤٥٦٧٨٩",
    "A&P123-45-6789",
    "NC1234567890",
    "AP 123456789",
    "1123-45-67890",
    "4785380592391139",
    "123456789x",
    "123456789é",
    "123456789.",
    "SSN:123-45-6789,AB123456789",
    "000-12-3456",
    "666123456",
    "912-34-5678",
    "AB12345678",
    "no",
    "",
    "to 123-45-6789 and AB 123-45-6789",
    "x²123456789",
    "AB123456789́",
    "_AB123456789",
    "AB123456789_",
    "​AB123456789​",
    "　AB　123　45　6789",
]


def _spark_matches(spark, texts, pattern):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    out = with_matches(df, "text", pattern, "m").orderBy("i").collect()
    return [[(m["begin"], m["end"], m["text"]) for m in r["m"]] for r in out]


@pytest.mark.parametrize("name", sorted(ACTIVE) + sorted(VARIANTS))
def test_truth_table_equals_python(spark, name):
    p = ACTIVE.get(name) or VARIANTS[name]
    got = _spark_matches(spark, TRUTH_STRINGS, p)
    want = [brute.matches(p.python_pattern, t) for t in TRUTH_STRINGS]
    assert got == want


def test_random_strings_equal_python(spark):
    rng = random.Random(7)
    alphabet = list("ABNCPXRLab0123456789 -&_.") + [" ", "\x1c", "٣", "é", "\U0001f600", " "]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40))) for _ in range(600)]
    for name, p in ACTIVE.items():
        got = _spark_matches(spark, texts, p)
        want = [brute.matches(p.python_pattern, t) for t in texts]
        assert got == want, name


def test_null_text_has_no_match(spark):
    df = spark.createDataFrame([(None,)], "text string")
    out = with_matches(df, "text", ACTIVE["form"], "m").collect()[0]
    assert out["m"] == []


def _mask(text, spans_):
    chars = list(text)
    for b, e, _ in spans_:
        for i in range(b, e):
            chars[i] = MASK_CHAR
    return "".join(chars)


def test_masking_keeps_length_and_nulls(spark):
    # made-up rows: a null, an empty string and astral characters around a match
    df = spark.createDataFrame([(None,), ("",), ("\U0001f600123-45-6789\U0001f600",)], "text string")
    rows = with_masked(df, "text", ACTIVE["form"], "masked", "n").collect()
    assert (rows[0]["masked"], rows[0]["n"]) == (None, 0)
    assert (rows[1]["masked"], rows[1]["n"]) == ("", 0)
    assert rows[2]["masked"] == "\U0001f600" + MASK_CHAR * 11 + "\U0001f600" and rows[2]["n"] == 1


def test_digits_map_to_ascii(spark):
    src = "a١٢-３\U0001d7d84"
    want = "".join(str(unicodedata.decimal(c)) for c in src if unicodedata.category(c) == "Nd")
    got = spark.range(1).select(digits_ascii(F.lit(src)).alias("d")).first()["d"]
    assert got == want


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_word_joins_equal_python(spark, name):
    base = dataset(name)
    pages = brute.current_pages(base)
    want_join, want_overlap, want_unredacted = [], [], []
    for (dk, pn), p in pages.items():
        sp = brute.spans(p)
        for b, e, t in brute.matches("prefixed", brute.page_text(p)):
            w = brute.begin_word(sp, b)
            if w:
                want_join.append((dk, pn, b, e, *w))
            over = brute.overlap_words(sp, b, e)
            want_overlap += [(dk, pn, b, *o) for o in over]
            if len(over) > 1:
                hidden = (w[1] + w[2] - b) if w else 0
                exposed = sum(1 for c in t[max(hidden, 0):] if unicodedata.category(c) == "Nd")
                want_unredacted.append((dk, pn, b, e, len(over), exposed))
    assert sorted(tuple(r) for r in page_queries.entity_word_join(spark, base).collect()) == sorted(want_join)
    assert sorted(tuple(r) for r in page_queries.entity_word_overlap(spark, base).collect()) == sorted(want_overlap)
    assert sorted(tuple(r) for r in page_queries.unredacted_entities(spark, base).collect()) == sorted(want_unredacted)


def _box(w, width, height):
    bb = w["Geometry"]["BoundingBox"]
    if width is None or height is None:
        return (None, None, None, None)
    x1, y1 = bb["Left"] * width, bb["Top"] * height
    return (int(x1), int(y1), int(x1 + bb["Width"] * width), int(y1 + bb["Height"] * height))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_boxes_and_masks_equal_python(spark, name):
    base = dataset(name)
    pages = brute.current_pages(base)
    want_boxes, want_page_boxes, want_mask = [], {}, {}
    for (dk, pn), p in pages.items():
        ws = brute.words(p)
        sp = brute.spans(p)
        text = brute.page_text(p)
        m = brute.matches("prefixed", text)
        over = sorted({o[0] for b, e, _ in m for o in brute.overlap_words(sp, b, e)})
        begin = sorted({w[0] for b, _, _ in m for w in [brute.begin_word(sp, b)] if w})
        want_boxes += [(dk, pn, i, *_box(ws[i], p["width"], p["height"])) for i in over]
        want_page_boxes[(dk, pn)] = [_box(ws[i], p["width"], p["height"]) for i in begin]
        masked = " ".join(
            (MASK_CHAR * n if pos in over else (t or "")) for pos, _, n, t in sp
        )
        want_mask[(dk, pn)] = (masked, len(over))
    got = sorted(tuple(r) for r in page_queries.redaction_boxes(spark, base).collect())
    assert got == sorted(want_boxes)
    got_pb = {(r["doc_key"], r["page_no"]): [tuple(b) for b in r["boxes"]] for r in page_queries.page_boxes(spark, base).collect()}
    assert got_pb == want_page_boxes
    got_mask = {(r["doc_key"], r["page_no"]): (r["masked"], r["n_masked"]) for r in page_queries.mask_text(spark, base).collect()}
    assert got_mask == want_mask
