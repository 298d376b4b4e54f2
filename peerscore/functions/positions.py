"""Position codes: alias mapping to scoring groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import POSITION_ALIASES
from .sqltext import ident, text


def alias_map_sql(aliases: dict[str, str] | None = None) -> str:
    aliases = POSITION_ALIASES if aliases is None else aliases
    return "map(" + ", ".join(f"{text(k)}, {text(v)}" for k, v in aliases.items()) + ")"


def alias_map(aliases: dict[str, str] | None = None) -> Column:
    return F.expr(alias_map_sql(aliases))


def position_group_sql(position: str, aliases: dict[str, str] | None = None) -> str:
    """SQL form of :func:`position_group` over a SQL expression."""
    return f"coalesce(try_element_at({alias_map_sql(aliases)}, {position}), {position})"


def position_group(position: Column | str, aliases: dict[str, str] | None = None) -> Column:
    """Exact, case-sensitive alias lookup; unknown codes pass through and NULL stays NULL."""
    if isinstance(position, str):
        return F.expr(position_group_sql(ident(position), aliases))
    return F.coalesce(F.try_element_at(alias_map(aliases), position), position)


def mapped_group(position: Column | str, mapping: dict[str, str]) -> Column:
    """Lookup without pass-through: NULL when the code is not in ``mapping``."""
    if isinstance(position, str):
        return F.expr(f"try_element_at({alias_map_sql(mapping)}, {ident(position)})")
    return F.try_element_at(alias_map(mapping), position)
