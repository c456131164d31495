from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from blackbar.session import build_session

TABLES = [
    "object_events",
    "doc_files",
    "ocr_pages",
    "pii_entities",
    "page_rasters",
    "sql_requests",
    "documents",
    "pages",
    "conversations",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def dataset(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="blackbar-test-ckpt-")
    s = build_session(
        master="local[*]",
        shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": ckpt, "spark.ui.showConsoleProgress": "false"},
    )
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return dataset("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return dataset("odd")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def duck_rows(base: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duck(base)
    rel = con.sql(sql)
    res = rel.fetchall()
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in res), key=repr)
