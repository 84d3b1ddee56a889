"""Helpers to compare a Spark result with a DuckDB reference statement."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

RAW_TABLES = ["card_users", "card_accounts", "card_txns", "label_batches", "mcc_code_files", "charge_requests"]


def duckdb_rows(raw_dir: str, sql: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{raw_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def _key(r):
    return tuple((x is None, str(type(x)), str(x)) for x in r)


def assert_same_rows(spark_rows, ref_rows, ordered=False, context=""):
    a = normalized(spark_rows)
    b = normalized(ref_rows)
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    assert len(a) == len(b), f"{context}: {len(a)} rows from Spark, {len(b)} from the reference"
    for i, (x, y) in enumerate(zip(a, b)):
        assert x == y, f"{context}: row {i} differs\n spark: {x}\n   ref: {y}"
