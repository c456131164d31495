"""Quality scores from compression with dictionaries of good and bad text.

A text compresses better with a dictionary of text like it. The difference of its two
compressed sizes, per byte of text, says which class it resembles; a logistic curve fitted
on labelled texts that the dictionaries have not seen turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blackbar.session import stored

WINDOW = 1024
DICTIONARY_BYTES = 110_000
SAMPLE_PER_CLASS = 4000
ACCEPTED = 0.3  # the least score of a document worth keeping


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of both classes; the score is sigmoid(bias + weight * difference)."""

    good: bytes
    bad: bytes
    bias: float = 0.0
    weight: float = 1.0

    def score(self, text: Column) -> Column:
        """Probability (0 to 1) that the text is good. Null and empty texts have difference 0."""
        return F.expr("1D") / (1 + F.exp(-(F.lit(self.bias) + F.lit(self.weight) * self.difference(text))))

    def difference(self, text: Column) -> Column:
        good, bad = self.good, self.bad

        @F.pandas_udf("double")
        def size_difference(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield texts.map(lambda t: _difference(t, good, bad), na_action=None).astype(float)

        return size_difference(text)


@lru_cache(maxsize=8)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        level=3, dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False
    )


def _difference(text: str | None, good: bytes, bad: bytes) -> float:
    """(size with the bad dictionary - size with the good one) per byte, over the whole text.

    The text is compressed in windows, so that the dictionary matters in long texts too.
    """
    data = (text or "").encode("utf-8", "replace")
    if not data:
        return 0.0
    as_good, as_bad = _compressor(good), _compressor(bad)
    more = 0
    for i in range(0, len(data), WINDOW):
        part = data[i : i + WINDOW]
        more += len(as_bad.compress(part)) - len(as_good.compress(part))
    return more / len(data)


def _dictionary(texts: list[str]) -> bytes:
    parts = [b[i : i + WINDOW] for t in texts for b in [t.encode("utf-8", "replace")] for i in range(0, len(b), WINDOW)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, parts).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: the text itself serves as dictionary
        return b"".join(parts)[-DICTIONARY_BYTES:] or b" " * 8


def _fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Weighted logistic regression on one feature by Newton's method with a slight pull towards 0."""
    weight = weight / weight.mean()
    scale = x.std() or 1.0
    a = np.column_stack([np.ones_like(x), x / scale])
    w, pull = np.zeros(2), np.diag([1e-3, 1e-2])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        gradient = a.T @ (weight * (p - y)) + pull @ w
        w -= np.linalg.solve(a.T @ (a * (weight * p * (1 - p))[:, None]) + pull, gradient)
    return float(w[0]), float(w[1] / scale)


def fit_quality(
    docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS
) -> QualityModel:
    """Fit on (doc_id, text) and (doc_id, quality), on about `per_class` documents of each class.

    The sample is drawn by a hash of doc_id. Half of it makes the dictionaries, the
    other half fits the curve, both with whole texts. In the curve each
    document counts for all those of its class that it stands for, so scores follow the
    balance of the labels, whatever the size of the sample. Labels other than 0 and 1, labels
    without a document and null texts are ignored. With no labelled document of one class,
    every score is 0.5.
    """
    labels = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    n = {r["quality"]: r["n"] for r in labels.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(10**12)) / 10**12
    share = {q: min(1.0, per_class / max(1, n.get(q, 0))) for q in (0, 1)}
    chosen = labels.where(place < F.when(F.col("quality") == 1, share[1]).otherwise(share[0]))
    sample = stored(
        docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .withColumn("half", F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)))
    )
    known = sample.where("half = 0").select("quality", "text").collect()
    texts = {q: [r["text"] for r in known if r["quality"] == q] for q in (0, 1)}
    if not texts[0] or not texts[1]:
        return QualityModel(b" " * 8, b" " * 8, 0.0, 0.0)
    model = QualityModel(_dictionary(texts[1]), _dictionary(texts[0]))
    points = sample.where("half = 1").select("quality", model.difference(sample["text"]).alias("x")).toPandas()
    if points["quality"].nunique() < 2:
        return QualityModel(model.good, model.bad)
    weight = 1 / points["quality"].map(share).to_numpy(float)
    return QualityModel(model.good, model.bad, *_fit_curve(points["x"].to_numpy(), points["quality"].to_numpy(float), weight))
