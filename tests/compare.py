"""Comparing a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb

TABLE_NAMES = ["archive_lines", "event_messages", "issue_messages", "issue_log", "chat_requests"]


def duck_connection(folder: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = folder / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, round(v, 6))
    if isinstance(v, int):
        return (2, float(v)) if abs(v) < 2**53 else (3, str(v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return (4, bytes(v).hex())
    if isinstance(v, datetime.datetime):
        return (5, v.replace(tzinfo=None).isoformat())
    if isinstance(v, datetime.date):
        return (5, v.isoformat())
    return (6, str(v))


def normalized(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def close_enough(a: list[tuple], b: list[tuple]) -> bool:
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for (ka, va), (kb, vb) in zip(ra, rb):
            if ka != kb:
                return False
            if ka == 2:
                if not math.isclose(va, vb, rel_tol=1e-9, abs_tol=1e-6):
                    return False
            elif va != vb:
                return False
    return True


def diff_summary(spark_rows: list[tuple], duck_rows: list[tuple], limit: int = 5) -> str:
    sa, sb = set(spark_rows), set(duck_rows)
    only_spark = sorted(sa - sb)[:limit]
    only_duck = sorted(sb - sa)[:limit]
    return (
        f"spark rows={len(spark_rows)} duckdb rows={len(duck_rows)}\n"
        f"only in spark: {only_spark}\nonly in duckdb: {only_duck}"
    )
