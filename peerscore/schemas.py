"""Declared schemas for every input table and the fixed-layout outputs.

Readers never infer types: ids stay text, years stay integers, and a column a
source lacks is added as a typed NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

_SIMPLE_TYPES = {
    "STRING": T.StringType(),
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
    "BOOLEAN": T.BooleanType(),
}


def ddl(spec: str) -> T.StructType:
    """A StructType from a flat column list such as ``"id STRING, n BIGINT"`` (no session needed)."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.strip().rsplit(" ", 1)
        fields.append(T.StructField(name.strip("`"), _SIMPLE_TYPES[type_name.upper()], True))
    return T.StructType(fields)

PLAYERS = ddl(
    "gsis_id STRING, pfr_id STRING, display_name STRING, position STRING, college_name STRING, "
    "birth_date DATE, rookie_season INT, last_season INT, draft_pick INT, height DOUBLE, weight DOUBLE"
)

SEASON_STATS = ddl(
    "player_id STRING, season_type STRING, season INT, recent_team STRING, games BIGINT, "
    "passing_yards DOUBLE, rushing_yards DOUBLE, receiving_yards DOUBLE, "
    "passing_tds BIGINT, rushing_tds BIGINT, receiving_tds BIGINT, loaded_at TIMESTAMP"
)

DRAFT_PICKS = ddl(
    "gsis_id STRING, season INT, round INT, pick INT, team STRING, `to` INT, hof BOOLEAN, "
    "probowls BIGINT, allpro BIGINT, games BIGINT, seasons_started BIGINT, pass_yards DOUBLE, "
    "pass_tds BIGINT, rush_yards DOUBLE, rush_tds BIGINT, rec_yards DOUBLE, rec_tds BIGINT, "
    "def_solo_tackles BIGINT, def_sacks DOUBLE, def_ints BIGINT, pfr_player_name STRING"
)

COMBINE_RESULTS = ddl(
    "row_ord BIGINT, pfr_id STRING, season INT, player_name STRING, pos STRING, school STRING, "
    "ht STRING, wt DOUBLE, forty DOUBLE, bench DOUBLE, vertical DOUBLE, broad_jump DOUBLE, "
    "cone DOUBLE, shuttle DOUBLE"
)

ROSTERS = ddl(
    "player_id STRING, season INT, team STRING, position STRING, status STRING, "
    "games_active INT, jersey_number INT"
)

SCOUT_RATINGS = ddl(
    "rating_id BIGINT, player_id STRING, attribute_key STRING, rating INT, grader STRING, "
    "graded_at TIMESTAMP"
)

# The 39-column player index, in output order.
PLAYER_INDEX = ddl(
    "player_id STRING, full_name STRING, primary_pos STRING, college STRING, birth_date DATE, "
    "first_year INT, last_year INT, career_seasons BIGINT, total_career_games BIGINT, "
    "career_passing_yards BIGINT, career_rushing_yards BIGINT, career_receiving_yards BIGINT, "
    "career_passing_tds BIGINT, career_rushing_tds BIGINT, career_receiving_tds BIGINT, "
    "career_tds BIGINT, playoff_games BIGINT, playoff_passing_yards BIGINT, "
    "playoff_rushing_yards BIGINT, playoff_receiving_yards BIGINT, playoff_passing_tds BIGINT, "
    "playoff_rushing_tds BIGINT, playoff_receiving_tds BIGINT, playoff_tds BIGINT, "
    "def_solo_tackles BIGINT, def_sacks DOUBLE, def_ints BIGINT, draft_pick BIGINT, "
    "pro_bowls BIGINT, all_pros BIGINT, hof_flag BOOLEAN, height_in DOUBLE, weight_lb DOUBLE, "
    "forty_time DOUBLE, bench_press DOUBLE, vertical_jump DOUBLE, broad_jump DOUBLE, "
    "three_cone DOUBLE, twenty_shuttle DOUBLE"
)

HISTORICAL_PLAYERS = T.StructType(PLAYER_INDEX.fields + [T.StructField("row_ord", T.LongType())])

CURATION_FILES = ddl("file_name STRING, content STRING, modified_at TIMESTAMP")

POSITION_QUOTAS = ddl("quota_set STRING, position_group STRING, quota INT")

RATING_RECIPES = ddl(
    "position_group STRING, attribute_key STRING, tier INT, metric_table STRING, metric STRING, lower_is_better BOOLEAN, weight INT"
)

SCORE_WEIGHTS = ddl("position_group STRING, attribute STRING, weight INT")

TEAM_SEASONS = ddl("team STRING, season INT, wins INT, losses INT, made_playoffs BOOLEAN")

GOLDEN_PLAYERS = ddl("player_id STRING, attribute_key STRING, min_rating INT, max_rating INT")

SCORES = ddl(
    "player_id STRING, full_name STRING, position STRING, legend_score DOUBLE, source_tier INT, "
    "is_manually_curated BOOLEAN, curation_tier INT, justification STRING"
)

VIOLATIONS = ddl("rule STRING, file STRING, entry_idx INT, player_id STRING, message STRING")

TABLES: dict[str, T.StructType] = {
    "players": PLAYERS,
    "season_stats": SEASON_STATS,
    "draft_picks": DRAFT_PICKS,
    "combine_results": COMBINE_RESULTS,
    "rosters": ROSTERS,
    "scout_ratings": SCOUT_RATINGS,
    "historical_players": HISTORICAL_PLAYERS,
    "curation_files": CURATION_FILES,
    "position_quotas": POSITION_QUOTAS,
    "rating_recipes": RATING_RECIPES,
    "score_weights": SCORE_WEIGHTS,
    "team_seasons": TEAM_SEASONS,
    "golden_players": GOLDEN_PLAYERS,
}
