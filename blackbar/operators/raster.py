"""Black out redaction boxes on decoded page rasters.

Rasters are read once; only the pixel bytes of rasters that have at least one box
cross into Python (Arrow batches, bounded in rows and bytes), the others keep their
data in the JVM. In Python each raster is one numpy array: the union of its boxes
(corners inclusive, clipped to the raster) is a boolean mask, its colour channels
(the first min(3, nChannels)) are set to 0 there, and alpha is kept.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the task, so Python workers need only numpy and
# pandas, not an installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BOX = T.StructType([T.StructField(n, T.IntegerType()) for n in ("x1", "y1", "x2", "y2")])


def box_mask(height: int, width: int, boxes) -> np.ndarray:
    """Boolean mask of the union of boxes (x1, y1, x2, y2), corners inclusive,
    clipped to a height x width raster; reversed or outside boxes add nothing."""
    mask = np.zeros((height, width), dtype=bool)
    for b in boxes:
        if b is None:
            continue
        x1, y1, x2, y2 = b["x1"], b["y1"], b["x2"], b["y2"]
        if x1 is None or y1 is None or x2 is None or y2 is None:
            continue
        x1, y1 = max(int(x1), 0), max(int(y1), 0)
        x2, y2 = min(int(x2), width - 1), min(int(y2), height - 1)
        if x1 <= x2 and y1 <= y2:
            mask[y1 : y2 + 1, x1 : x2 + 1] = True
    return mask


@F.pandas_udf(T.LongType())
def covered_pixels(height: pd.Series, width: pd.Series, boxes: pd.Series) -> pd.Series:
    """Pixels in the union of each raster's boxes (corners inclusive, clipped), from
    the raster size alone: no pixel data is read."""
    out = [
        int(box_mask(int(h), int(w), list(b) if b is not None else []).sum()) if h is not None and h > 0 and w is not None and w > 0 else 0
        for h, w, b in zip(height, width, boxes)
    ]
    return pd.Series(out, dtype="int64")


@F.pandas_udf(T.BinaryType())
def painted_pixels(data: pd.Series, height: pd.Series, width: pd.Series, channels: pd.Series, boxes: pd.Series) -> pd.Series:
    """Pixel bytes with the union of the boxes set to 0 in the colour channels (the
    first min(3, channels)); alpha is kept. Empty input bytes are returned as they
    are, so callers send only the rasters that have boxes."""
    out = []
    for d, h, w, c, b in zip(data, height, width, channels, boxes):
        if d is None or len(d) == 0 or b is None or len(b) == 0:
            out.append(d)
            continue
        h, w, c = int(h), int(w), int(c)
        pixels = np.frombuffer(d, dtype=np.uint8).reshape(h, w, c).copy()
        pixels[box_mask(h, w, list(b)), : min(3, c)] = 0
        out.append(pixels.tobytes())
    return pd.Series(out, dtype=object)


def is_decoded() -> Column:
    """Whether a raster has pixels, and exactly as many bytes as its size asks for."""
    height, width, channels = (F.col(c).cast("long") for c in ("height", "width", "nChannels"))
    whole = (height > 0) & (width > 0) & (channels > 0) & (F.octet_length("data") == height * width * channels)
    return F.coalesce(whole, F.lit(False))


def redact_rasters(rasters: DataFrame) -> DataFrame:
    """`rasters`: origin, height, width, nChannels, data and boxes array<struct<x1,
    y1,x2,y2>> (may be null or empty). Returns origin, width, height, n_boxes,
    box_pixels and the redacted data.

    One pass over the rasters: the pixel bytes of a raster cross into Python only
    when it has a box (others send empty bytes and keep their data in the JVM), and
    the covered pixel count needs the raster size only."""
    boxes = F.coalesce(F.col("boxes"), F.array().cast(T.ArrayType(BOX)))
    boxed = F.size(boxes) > 0
    sent = F.when(boxed, F.col("data")).otherwise(F.lit(bytearray()))
    painted = painted_pixels(sent, F.col("height"), F.col("width"), F.col("nChannels"), boxes)
    return rasters.select(
        "origin",
        "width",
        "height",
        F.size(boxes).cast("int").alias("n_boxes"),
        covered_pixels(F.col("height"), F.col("width"), boxes).alias("box_pixels"),
        F.when(boxed, painted).otherwise(F.col("data")).alias("data"),
    )
