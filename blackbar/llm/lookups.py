"""Sums over the parts of each document, with a value per distinct part from a large table.

A few parts (words, id pairs) make up most of all texts. Those with at least one in
MOST_FREQUENT of all occurrences can be at most MOST_FREQUENT, so their values are sent to
every task, which adds them up at once. Only the others go through a join, and none of them
can fill a task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blackbar.session import stored

MOST_FREQUENT = 2_000_000


def frequent_parts(table: DataFrame, most: int = MOST_FREQUENT, also: Column | None = None) -> pd.DataFrame:
    """The rows of `table` (one per part, with its occurrences `n`) that hold 1 / `most` of all or
    more, and those that the condition `also` names."""
    total = table.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") * F.lit(most) >= F.lit(total)
    return table.where(frequent if also is None else frequent | also).toPandas()


def rest_array(rest: list[Counter], part: pa.DataType) -> pa.Array:
    """Each row's parts and how often it has them, as array<struct<part, times>>."""
    ends = np.cumsum([0, *map(len, rest)], dtype=np.int32)
    parts, times = pa.array([p for r in rest for p in r], part), pa.array([n for r in rest for n in r.values()], pa.int64())
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([parts, times], ["part", "times"]))


def add_rare_parts(docs: DataFrame, table: DataFrame, sums: Sequence[str]) -> DataFrame:
    """`docs` without `rare parts`, each column in `sums` raised by what these add.

    `rare parts` is an array<struct<part, times>>; `table` has `part` and, for each of `sums`, a column
    with what one occurrence adds.
    """
    docs = stored(docs.withColumn("row number", F.monotonically_increasing_id()))
    parts = docs.select("row number", F.explode("rare parts").alias("rest")).select("row number", "rest.*")
    more = parts.join(table.select("part", *sums), "part").groupBy("row number")
    more = more.agg(*[F.sum(F.col("times") * F.col(c)).alias(f"more {c}") for c in sums])
    raised = {c: F.col(c) + F.coalesce(f"more {c}", F.lit(0)) for c in sums}
    return docs.join(more, "row number", "left").select(*[raised[c].alias(c) if c in raised else c for c in docs.columns if c not in ("row number", "rare parts")])
