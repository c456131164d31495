"""Parquet tables of a dataset folder, read with declared schemas.

A dataset folder holds one `<name>.parquet` per table. Reading through a declared
schema keeps column pruning and filter pushdown intact: only the columns a query
touches are read from the files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blackbar.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read table `name` from `base_dir` with its declared schema, or a narrower one."""
    schema = schema or TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))
