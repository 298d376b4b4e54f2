"""The player index build: careers, biography, draft and physical tests resolved into 39 columns.

Source precedence per column is "first non-null wins" (biography, then season
roll-ups, then the draft table, then a default). The draft table is joined
without deduplication, so a player with two draft rows appears twice, as the
index has always done.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import FULL_COMBINE_SEASONS, FULL_SEASONS, SAMPLE_COMBINE_SEASONS, SAMPLE_SIZE, UNDRAFTED_PICK
from ..functions.measures import height_inches_sql
from ..functions.sqltext import ident, select_sql
from ..schemas import PLAYER_INDEX
from .rollups import career_rollup, scoped_seasons, season_rollups

# Draft columns kept for the index, renamed where they would clash with index names.
DRAFT_COLUMNS = {
    "gsis_id": "gsis_id",
    "season": "draft_season",
    "to": "draft_to",
    "hof": "draft_hof",
    "probowls": "draft_probowls",
    "allpro": "draft_allpro",
    "games": "draft_games",
    "seasons_started": "draft_seasons_started",
    "pass_yards": "draft_pass_yards",
    "pass_tds": "draft_pass_tds",
    "rush_yards": "draft_rush_yards",
    "rush_tds": "draft_rush_tds",
    "rec_yards": "draft_rec_yards",
    "rec_tds": "draft_rec_tds",
    "def_solo_tackles": "draft_def_solo_tackles",
    "def_sacks": "draft_def_sacks",
    "def_ints": "draft_def_ints",
}

COMBINE_COLUMNS = ("pfr_id", "row_ord", "season", "ht", "wt", "forty", "bench", "vertical", "broad_jump", "cone", "shuttle")


def draft_projection(draft: DataFrame) -> DataFrame:
    """Draft and honors columns the index reads, with non-clashing names."""
    return select_sql(draft, [f"{ident(src)} AS {ident(dst)}" for src, dst in DRAFT_COLUMNS.items()])


def combine_first_per_key(combine: DataFrame, key: str = "pfr_id", order: str = "row_ord") -> DataFrame:
    """The whole first-delivered row per non-null key.

    ``min_by`` is an ordinary aggregate, so it combines map-side before the
    shuffle and a key tested many times never collects in one task.
    """
    cols = [c for c in COMBINE_COLUMNS if c in combine.columns and c != key]
    first = (
        combine.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min_by(F.struct(*cols), F.col(order)).alias("_first"))
    )
    return select_sql(first, [ident(key), *[f"_first.{ident(c)} AS {ident(c)}" for c in cols]])


def scoped_combine(combine: DataFrame, mode: str = "full") -> DataFrame:
    lo, hi = FULL_COMBINE_SEASONS if mode == "full" else SAMPLE_COMBINE_SEASONS
    return combine.where(F.col("season").between(lo, hi))


def scoped_draft(draft: DataFrame, mode: str = "full") -> DataFrame:
    # The draft table keeps the full season range in both build modes.
    lo, hi = FULL_SEASONS
    return draft.where(F.col("season").between(lo, hi))


def _null_safe_key(key: str, fallback: str) -> F.Column:
    # NULL join keys of a left join never match; give each its own never-matching
    # value so that they spread over all tasks instead of piling into one.
    return F.coalesce(F.col(key), F.concat(F.lit("\u0000"), F.col(fallback)))


def merge_sources(players: DataFrame, seasons: DataFrame, draft: DataFrame, combine_first: DataFrame) -> DataFrame:
    """Biographies left-joined to season roll-ups, draft rows (repeats multiply) and first physical tests.

    ``seasons`` holds the career and playoff lines (:func:`season_rollups`); it
    comes out of its aggregation hash-partitioned by id, so only the biography
    and draft sides shuffle for the id joins.
    """
    wide = players.join(seasons.withColumnRenamed("player_id", "gsis_id"), "gsis_id", "left").join(draft, "gsis_id", "left")
    comb = select_sql(
        combine_first,
        ["pfr_id AS _pfr_key", *[f"{ident(c)} AS {ident('combine_' + c)}" for c in combine_first.columns if c != "pfr_id"]],
    )
    return wide.join(comb, _null_safe_key("pfr_id", "gsis_id") == comb["_pfr_key"], "left").drop("_pfr_key")


def _first(*cols: str) -> str:
    return f"coalesce({', '.join(cols)})"


_DRAFT_TDS = "coalesce(draft_pass_tds, 0) + coalesce(draft_rush_tds, 0) + coalesce(draft_rec_tds, 0)"


def index_columns() -> dict[str, str]:
    """The 39 index columns as SQL expressions over the merged sources, in output order."""
    return {
        "player_id": "gsis_id",
        "full_name": "display_name",
        "primary_pos": "position",
        "college": "college_name",
        "birth_date": "birth_date",
        "first_year": _first("rookie_season", "first_year", "draft_season"),
        "last_year": _first("last_season", "last_year", "draft_to"),
        "career_seasons": _first("career_seasons", "draft_seasons_started", "0"),
        "total_career_games": _first("career_games", "draft_games", "0"),
        "career_passing_yards": _first("career_passing_yards", "CAST(draft_pass_yards AS BIGINT)", "0"),
        "career_rushing_yards": _first("career_rushing_yards", "CAST(draft_rush_yards AS BIGINT)", "0"),
        "career_receiving_yards": _first("career_receiving_yards", "CAST(draft_rec_yards AS BIGINT)", "0"),
        "career_passing_tds": _first("career_passing_tds", "draft_pass_tds", "0"),
        "career_rushing_tds": _first("career_rushing_tds", "draft_rush_tds", "0"),
        "career_receiving_tds": _first("career_receiving_tds", "draft_rec_tds", "0"),
        "career_tds": _first("career_tds", _DRAFT_TDS),
        "playoff_games": _first("playoff_games", "0"),
        "playoff_passing_yards": _first("playoff_passing_yards", "0"),
        "playoff_rushing_yards": _first("playoff_rushing_yards", "0"),
        "playoff_receiving_yards": _first("playoff_receiving_yards", "0"),
        "playoff_passing_tds": _first("playoff_passing_tds", "0"),
        "playoff_rushing_tds": _first("playoff_rushing_tds", "0"),
        "playoff_receiving_tds": _first("playoff_receiving_tds", "0"),
        "playoff_tds": _first("playoff_tds", "0"),
        "def_solo_tackles": _first("draft_def_solo_tackles", "0"),
        "def_sacks": _first("draft_def_sacks", "0.0D"),
        "def_ints": _first("draft_def_ints", "0"),
        "draft_pick": _first("draft_pick", str(UNDRAFTED_PICK)),
        "pro_bowls": _first("draft_probowls", "0"),
        "all_pros": _first("draft_allpro", "0"),
        "hof_flag": _first("draft_hof", "false"),
        "height_in": _first("height", height_inches_sql("combine_ht")),
        "weight_lb": _first("weight", "combine_wt"),
        "forty_time": "combine_forty",
        "bench_press": "combine_bench",
        "vertical_jump": "combine_vertical",
        "broad_jump": "combine_broad_jump",
        "three_cone": "combine_cone",
        "twenty_shuttle": "combine_shuttle",
    }


def _typed_index_columns() -> list[str]:
    exprs = index_columns()
    return [f"CAST({exprs[f.name]} AS {f.dataType.simpleString()}) AS {ident(f.name)}" for f in PLAYER_INDEX.fields]


INCLUSION_HELPERS = (
    "draft_games", "draft_pass_yards", "draft_rush_yards", "draft_rec_yards",
    "draft_def_solo_tackles", "draft_def_sacks", "draft_def_ints",
)


def inclusion_predicate_sql(max_pick: int = 300) -> str:
    """Any one of thirteen criteria keeps a player; NULL compares false."""
    positive = [
        "total_career_games", "career_seasons", "pro_bowls", "all_pros",
        "career_passing_yards", "career_rushing_yards", "career_receiving_yards",
        "def_solo_tackles", "def_sacks", "def_ints",
    ]
    draft_activity = " OR ".join(f"{c} > 0" for c in INCLUSION_HELPERS[1:])
    preds = [f"{c} > 0" for c in positive] + [
        "hof_flag",
        f"draft_pick <= {max_pick}",
        f"(draft_games > 0 AND ({draft_activity}))",
    ]
    return f"coalesce({' OR '.join(preds)}, false)"


def inclusion_predicate(max_pick: int = 300) -> F.Column:
    return F.expr(inclusion_predicate_sql(max_pick))


def project_with_helpers(merged: DataFrame) -> DataFrame:
    """The 39 index columns plus the draft helper columns the inclusion filter reads."""
    return select_sql(merged, [*_typed_index_columns(), *INCLUSION_HELPERS])


def inclusion_filter(projected: DataFrame) -> DataFrame:
    """Keep players meeting any inclusion criterion, then drop the helper columns."""
    return select_sql(projected, [ident(f.name) for f in PLAYER_INDEX.fields], where=inclusion_predicate_sql())


def sample_limit(df: DataFrame, key: str, n: int = SAMPLE_SIZE) -> DataFrame:
    """The n rows with the smallest key in text order (a top-k, not a full sort)."""
    return df.orderBy(F.col(key).asc_nulls_last()).limit(n)


def build_player_index(
    players: DataFrame,
    season_stats: DataFrame,
    draft_picks: DataFrame,
    combine_results: DataFrame,
    mode: str = "full",
) -> DataFrame:
    """Whole index build: scope, roll up, join, resolve sources, filter; sample builds keep 100 players."""
    seasons = season_rollups(season_stats, mode)
    draft = draft_projection(scoped_draft(draft_picks, mode))
    combine = combine_first_per_key(scoped_combine(combine_results, mode))
    index = inclusion_filter(project_with_helpers(merge_sources(players, seasons, draft, combine)))
    return sample_limit(index, "player_id") if mode == "sample" else index


def career_games_fallback(players: DataFrame, season_stats: DataFrame, draft_picks: DataFrame) -> DataFrame:
    """Career span and games: biography first, then regular-season rows, then the draft table, then 0."""
    career = career_rollup(scoped_seasons(season_stats, "full", "REG")).withColumnRenamed("player_id", "gsis_id")
    draft = draft_projection(draft_picks)
    merged = players.join(career, "gsis_id", "left").join(draft, "gsis_id", "left")
    cols = index_columns()
    return select_sql(
        merged,
        [
            "gsis_id AS player_id",
            f"CAST({cols['first_year']} AS INT) AS first_year",
            f"CAST({cols['last_year']} AS INT) AS last_year",
            f"CAST({cols['career_seasons']} AS BIGINT) AS career_seasons",
            f"CAST({cols['total_career_games']} AS BIGINT) AS total_career_games",
        ],
    )


def draft_honors_join(players: DataFrame, draft_picks: DataFrame) -> DataFrame:
    """Biographies with every matching draft row; a player with two draft rows appears twice."""
    draft = draft_picks.select(
        "gsis_id",
        F.col("season").alias("draft_season"),
        F.col("pick").alias("draft_pick"),
        F.col("probowls").alias("pro_bowls"),
        F.col("allpro").alias("all_pros"),
        "hof",
        F.col("games").alias("draft_games"),
    )
    return players.select("gsis_id").join(draft, "gsis_id", "left")


def touchdown_totals(draft_picks: DataFrame) -> DataFrame:
    """Career touchdowns per draft row, each missing term counted as 0."""
    return draft_picks.where(F.col("gsis_id").isNotNull()).select(
        "gsis_id",
        "season",
        "pick",
        (
            F.coalesce(F.col("pass_tds"), F.lit(0))
            + F.coalesce(F.col("rush_tds"), F.lit(0))
            + F.coalesce(F.col("rec_tds"), F.lit(0))
        ).cast("bigint").alias("total_tds"),
    )
