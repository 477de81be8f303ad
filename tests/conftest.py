"""Shared fixtures: a local Spark session, the test tables and DuckDB views of them."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from offerlens.session import build_session

TABLES = ("profile", "portfolio", "transcript", "deliveries", "offer_scores", "score_history")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "0.01") -> str:
    return os.path.join(data_root(), f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="offerlens-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folder():
    return sf_dir("0.01")


@pytest.fixture(scope="session")
def small_folder():
    return sf_dir("0.001")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v
    if isinstance(v, datetime.date):
        return pd.Timestamp(v)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def frames_equal(got: pd.DataFrame, want: pd.DataFrame, keys: list[str], rel: float = 1e-9, abs_: float = 1e-9):
    """Assert two frames hold the same rows (by key) and close values."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    if keys:
        got = got.sort_values(keys, na_position="first").reset_index(drop=True)
        want = want.sort_values(keys, na_position="first").reset_index(drop=True)
    for c in got.columns:
        for i, (a, b) in enumerate(zip(got[c].tolist(), want[c].tolist())):
            a, b = _norm(a), _norm(b)
            if a is None or b is None:
                assert a is None and b is None, (c, i, a, b, got.iloc[i].to_dict())
            elif isinstance(a, float) or isinstance(b, float):
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_), (c, i, a, b)
            else:
                assert a == b, (c, i, a, b)


def check_against_sql(df, sql: str, folder: str, keys: list[str], **tol):
    got = df.toPandas()
    want = duck(folder).sql(sql).df()
    frames_equal(got, want, keys, **tol)
    return got
