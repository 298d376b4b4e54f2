"""Test helpers: DuckDB views over a table folder and multiset comparison of results."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = ("players", "season_stats", "draft_picks", "combine_results", "rosters", "scout_ratings",
          "historical_players", "curation_files", "position_quotas")


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v, digits: int = 6):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, digits)
    if isinstance(v, Decimal):
        return round(float(v), digits)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def _key(r):
    return tuple((x is None, str(type(x)), str(x)) for x in r)


def rows(df, digits: int = 6) -> list[tuple]:
    return sorted((tuple(norm(x, digits) for x in r) for r in df.collect()), key=_key)


def sql_rows(sql: str, sf_dir: str, digits: int = 6) -> tuple[list[str], list[tuple]]:
    res = duck(sf_dir).execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(norm(x, digits) for x in r) for r in res.fetchall()), key=_key)


def assert_matches_sql(df, sql: str, sf_dir: str, digits: int = 6) -> None:
    cols, expected = sql_rows(sql, sf_dir, digits)
    assert list(df.columns) == cols
    got = rows(df, digits)
    assert len(got) == len(expected)
    diff = [(a, b) for a, b in zip(got, expected) if a != b]
    assert not diff, f"{len(diff)} rows differ, first {diff[0]}"
