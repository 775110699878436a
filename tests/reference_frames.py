"""Runs a DuckDB statement over a folder of tables and compares its rows with a Spark job's."""

import os

import duckdb
import pandas as pd


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            view = name.removesuffix(".parquet")
            path = os.path.join(tables_dir, name)
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalised(frame: pd.DataFrame, columns) -> pd.DataFrame:
    out = frame[list(columns)].copy()
    for col in out.columns:
        if isinstance(out[col].dtype, pd.DatetimeTZDtype):
            out[col] = out[col].dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[col]):
            out[col] = out[col].astype("datetime64[us]")
    keys = [c for c in out.columns if not pd.api.types.is_float_dtype(out[c])]
    return out.sort_values(keys + [c for c in out.columns if c not in keys], na_position="first").reset_index(drop=True)


def assert_same_rows(spark_frame: pd.DataFrame, reference: pd.DataFrame) -> None:
    """Equal as multisets of rows; doubles within a relative 1e-9."""
    assert list(spark_frame.columns) == list(reference.columns)
    assert len(spark_frame) == len(reference)
    left = _normalised(spark_frame, spark_frame.columns)
    right = _normalised(reference, spark_frame.columns)
    pd.testing.assert_frame_equal(left, right, check_dtype=False, rtol=1e-9, atol=1e-9)
