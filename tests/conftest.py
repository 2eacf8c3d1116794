"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from quarry.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="quarry-tests-")
    session = build_session(
        "quarry-tests",
        extra={"quarry.output.dir": scratch + "/out", "spark.sql.warehouse.dir": scratch + "/warehouse"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str, tables: list[str]) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist"):
        return v.tolist()
    return v


def _close(a, b, rel=1e-6, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, con, sql: str, rel: float = 1e-6):
    """The Spark result equals the SQL result as a multiset of rows (floats within ``rel``)."""
    cols = df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in df.collect()]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert names == cols, (names, cols)
    want = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert len(got) == len(want), (len(got), len(want))
    got.sort(key=lambda r: tuple((x is None, str(x)) for x in r))
    want.sort(key=lambda r: tuple((x is None, str(x)) for x in r))
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(a, b, rel) for a, b in zip(g, w))]
    if bad:
        # fall back to a keyed comparison over non-float columns, in case float text sorted apart
        gk = {tuple(x for x in r if not isinstance(x, float)): r for r in got}
        wk = {tuple(x for x in r if not isinstance(x, float)): r for r in want}
        if len(gk) == len(got) and gk.keys() == wk.keys():
            bad = [(gk[k], wk[k]) for k in gk if not all(_close(a, b, rel) for a, b in zip(gk[k], wk[k]))]
    assert not bad, bad[:5]
