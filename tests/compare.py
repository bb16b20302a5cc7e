"""Helpers comparing a Spark result with a DuckDB statement of it."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

TABLES = ("game_events", "accounts", "catalog", "gifts", "item_factors", "account_factors", "ledger", "audience_list")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = Path(base) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    if hasattr(value, "to_pydatetime"):
        return value.to_pydatetime()
    return value


def _rows(records) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in records]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def spark_rows(df) -> list[tuple]:
    return _rows(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return _rows(con.execute(sql).fetchall())


def diff(spark_side: list[tuple], duck_side: list[tuple], limit: int = 5) -> str:
    a, b = set(spark_side), set(duck_side)
    only_spark = sorted(a - b, key=str)[:limit]
    only_duck = sorted(b - a, key=str)[:limit]
    return f"spark {len(spark_side)} rows, duckdb {len(duck_side)} rows; only spark {only_spark}; only duckdb {only_duck}"
