"""Helpers shared by the tests: input folders, DuckDB reference runs, row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

INPUT_TABLES = ["businesses", "reviews", "survey_export", "housing_prices", "zip_county", "counties", "business_categories"]


def data_dir(name: str) -> str:
    """A folder of input tables under TEST_DATA_DIR (``sf0.001``, ``sf0.01``, ``odd`` ...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Runs reference SQL in DuckDB over the Parquet inputs under ``root``."""
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0.0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits) if v != v.to_integral_value() else int(v)
    if isinstance(v, int):
        return v
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    return v


def normalize(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(x, digits) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def assert_same_rows(spark_df, expected_cols, expected_rows, digits: int = 9) -> None:
    """Same columns and the same multiset of rows, doubles compared to ``digits`` significant digits."""
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in expected_cols]
    got = normalize(spark_df.collect(), digits)
    want = normalize(expected_rows, digits)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"
