"""Jobs: raster pixels, written outputs, reruns, streaming restarts, on-demand SQL."""

from __future__ import annotations

import json
import os
import tempfile

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from blackbar.operators.raster import box_mask, covered_pixels, redact_rasters
from tests import brute


def test_raster_redaction_blacks_out_inclusive_box(spark):
    # a made-up white 40 x 30 RGB raster and one box (3,2)-(9,5): 7 x 4 pixels
    h, w, c = 30, 40, 3
    data = bytes([255]) * (h * w * c)
    rows = [("s3://scan-inbox/x.tiff", h, w, c, 16, data, [(3, 2, 9, 5)]), ("s3://scan-inbox/y.tiff", h, w, c, 16, data, [])]
    df = spark.createDataFrame(
        rows, "origin string, height int, width int, nChannels int, mode int, data binary, boxes array<struct<x1:int,y1:int,x2:int,y2:int>>"
    )
    out = {r["origin"]: r for r in redact_rasters(df).collect()}
    a = np.frombuffer(out["s3://scan-inbox/x.tiff"]["data"], dtype=np.uint8).reshape(h, w, c)
    assert out["s3://scan-inbox/x.tiff"]["box_pixels"] == 28
    assert int((a.sum(axis=2) == 0).sum()) == 28
    assert a[2:6, 3:10].max() == 0 and a[0, 0, 0] == 255
    assert out["s3://scan-inbox/y.tiff"]["data"] == data and out["s3://scan-inbox/y.tiff"]["box_pixels"] == 0


def test_box_mask_clips_and_skips_reversed_boxes():
    m = box_mask(5, 5, [{"x1": -3, "y1": 3, "x2": 1, "y2": 10}, {"x1": 4, "y1": 4, "x2": 2, "y2": 2}])
    assert int(m.sum()) == 4 and m[3:5, 0:2].all()


def test_covered_pixels_from_sizes(spark):
    # made-up rasters: overlapping boxes, a box past the edge, no boxes, null boxes
    # and an undecodable raster (size -1)
    rows = [
        (10, 10, [(0, 0, 3, 3), (2, 2, 5, 5)]),
        (4, 6, [(4, 2, 20, 20)]),
        (10, 10, []),
        (10, 10, None),
        (-1, -1, [(0, 0, 1, 1)]),
    ]
    df = spark.createDataFrame(rows, "height int, width int, boxes array<struct<x1:int,y1:int,x2:int,y2:int>>")
    got = [r[0] for r in df.select(covered_pixels("height", "width", "boxes")).collect()]
    assert got == [16 + 16 - 4, 2 * 2, 0, 0, 0]


def _requested(base: str) -> set[str]:
    return {r["key"] for r in brute.event_records(base) if r["bucket"] == "scan-inbox" and r["key"].lower().endswith(".pdf")}


# statements whose outcome depends on the SQL dialect
DIALECT_DEPENDENT = ("version()", "1/0", "now()")


def _plain(statement):
    s = (statement or "").strip()
    return s[:-1].rstrip() if s.endswith(";") else s


def _image_boxes(page: dict | None, raster: dict) -> tuple[list, list[dict]]:
    """Matches on an image's OCR page and the pixel boxes of the words they begin in."""
    if page is None or not any(b["BlockType"] in ("LINE", "WORD") for b in page["Blocks"] or []):
        return [], []
    hits, sp, words, boxes = brute.matches("form", brute.page_text(page)), brute.spans(page), brute.words(page), []
    for pos in sorted({w[0] for w in (brute.begin_word(sp, b) for b, _, _ in hits) if w is not None}):
        box = words[pos]["Geometry"]["BoundingBox"]
        x1, y1 = box["Left"] * raster["width"], box["Top"] * raster["height"]
        x2, y2 = x1 + box["Width"] * raster["width"], y1 + box["Height"] * raster["height"]
        boxes.append({"x1": int(x1), "y1": int(y1), "x2": int(x2), "y2": int(y2)})
    return hits, boxes


def _image_job_brute(base: str) -> dict[str, tuple]:
    """Status per requested image key, one raster and its OCR page 1 at a time."""
    keys = {
        r["key"]
        for r in brute.event_records(base)
        if r["bucket"] == "scan-inbox" and r["key"].lower().endswith((".tif", ".tiff", ".png"))
    }
    rasters = {brute.doc_key_of_path(r["origin"]): r for r in brute.table(base, "page_rasters")}
    pages = brute.current_pages(base)
    out = {}
    for key in keys:
        r, page = rasters.get(key), pages.get((key, 1))
        if r is None or r["height"] <= 0 or page is None:
            out[key] = (500, None, None, None, False)
            continue
        hits, boxes = _image_boxes(page, r)
        out[key] = (200, len(hits), len(boxes), int(box_mask(r["height"], r["width"], boxes).sum()), len(hits) > 0)
    return out
