"""Run cross-check SQL in DuckDB over the raw tables and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

RAW_TABLES = [
    "eth_transactions",
    "eth_transactions_v1",
    "btc_transactions",
    "eth_scam_labelled",
    "btc_mempool_polls",
    "eth_block_polls",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    return duck(data_dir).execute(sql).fetchdf()


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for c in out.columns:
        if len(out) and isinstance(out[c].iloc[0], dt.date) and not isinstance(out[c].iloc[0], dt.datetime):
            out[c] = pd.to_datetime(out[c])  # the two engines hand over dates as different types
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
    return out


def _close(a, b, rel: float) -> bool:
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)) or (isinstance(b, float) and math.isnan(b)):
        na = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT
        nb = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
        return na and nb
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str] | None = None, rel: float = 1e-9) -> None:
    """Same columns, same multiset of rows; floats compared with a relative tolerance."""
    got = _normalise(spark_df.toPandas())
    expected = _normalise(expected)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    sort_by = key or list(got.columns)
    got = got.sort_values(sort_by, na_position="first", kind="mergesort").reset_index(drop=True)
    expected = expected.sort_values(sort_by, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in got.columns:
        g = got[c].astype(object).where(got[c].notna(), None).tolist()
        e = expected[c].astype(object).where(expected[c].notna(), None).tolist()
        bad = [(i, x, y) for i, (x, y) in enumerate(zip(g, e)) if not _close(x, y, rel)]
        assert not bad, f"column {c}: {len(bad)} mismatches, first {bad[:3]}"
