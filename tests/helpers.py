"""Shared helpers for comparing Spark results with reference SQL run in DuckDB."""

import datetime
import decimal
import math
import os

import duckdb
from pyspark.sql import Row

RAW_TABLES = ["taxi_trips", "uber_pickups", "lyft_pickups", "flights", "permits", "licences",
              "geocode_replies", "zip_areas", "taxi_zones"]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, base: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).fetchall()


def norm(v, digits: int = 9):
    """A comparable, hashable form of a value; floats rounded to ``digits`` significant digits."""
    if isinstance(v, Row):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if abs(v) < 1e-12:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def same_rows(spark_rows, ref_rows, digits: int = 9) -> tuple[bool, str]:
    a = sorted((norm(r, digits) for r in spark_rows), key=repr)
    b = sorted((norm(r, digits) for r in ref_rows), key=repr)
    if a == b:
        return True, ""
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:3]
    only_b = [r for r in b if r not in sa][:3]
    return False, f"rows {len(a)} vs {len(b)}; only spark {only_a}; only reference {only_b}"
