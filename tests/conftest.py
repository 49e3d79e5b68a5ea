from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import pytest

from perilmart.session import local_session

MART_FILES = [
    "fact_event",
    "dim_date",
    "dim_location",
    "dim_disaster",
    "dim_summary",
    "dim_costs",
    "dim_population",
    "dim_weather",
    "event_register",
    "province_alias",
]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, partitions=4, app="perilmart-tests")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="perilmart-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


def duck_rows(root: str, sql: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for name in MART_FILES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, float) and math.isnan(value):
        return None
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False, rel: float = 1e-9) -> None:
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        a = sorted(a, key=_key)
        e = sorted(e, key=_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for va, ve in zip(ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                assert va is not None and ve is not None, (ra, re_)
                assert va == pytest.approx(ve, rel=rel, abs=1e-9), (ra, re_)
            else:
                assert va == ve, (ra, re_)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
