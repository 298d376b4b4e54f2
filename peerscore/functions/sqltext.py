"""Projections written as SQL text.

A projection of many computed columns is sent to Spark as one SQL statement
instead of one object per column and operator. The plan Catalyst sees is the
same; only the cost of describing it from Python shrinks, which matters for
wide projections (the 39-column index, dozens of ranked attributes) that
every scoring job builds.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


def ident(name: str) -> str:
    """A quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _escape_braces(sql: str) -> str:
    # spark.sql(..., src=df) formats the statement; literal braces must be doubled.
    return sql.replace("{", "{{").replace("}", "}}")


def select_sql(df: DataFrame, exprs: Iterable[str], where: str | None = None, lateral: str | None = None) -> DataFrame:
    """``SELECT <exprs> FROM df [LATERAL VIEW lateral] [WHERE where]`` as one statement."""
    body = ", ".join(exprs)
    stmt = f"SELECT {_escape_braces(body)} FROM {{src}}"
    if lateral:
        stmt += f" LATERAL VIEW {_escape_braces(lateral)}"
    if where:
        stmt += f" WHERE {_escape_braces(where)}"
    return df.sparkSession.sql(stmt, src=df)


def aggregate_sql(df: DataFrame, keys: Iterable[str], aggs: Iterable[str]) -> DataFrame:
    """``SELECT keys, aggs FROM df GROUP BY keys`` as one statement (``keys`` are column names)."""
    key_list = [ident(k) for k in keys]
    body = ", ".join([*key_list, *aggs])
    stmt = f"SELECT {_escape_braces(body)} FROM {{src}}"
    if key_list:
        stmt += " GROUP BY " + ", ".join(key_list)
    return df.sparkSession.sql(stmt, src=df)
