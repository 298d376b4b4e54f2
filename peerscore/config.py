"""Default configuration: the football constants the operators use unless told otherwise.

Every operator takes these as arguments, so the same code runs on any entity
table with other cohorts, weights or quotas.
"""

from __future__ import annotations

# Raw position code -> scoring group. Codes not listed (QB, WR, TE, K, P, E, ST,
# lower case, codes with spaces, ...) pass through unchanged; matching is exact.
POSITION_ALIASES: dict[str, str] = {
    "S": "DB",
    "CB": "DB",
    "SS": "DB",
    "FS": "DB",
    "SAF": "DB",
    "OLB": "LB",
    "ILB": "LB",
    "MLB": "LB",
    "DE": "DL",
    "DT": "DL",
    "NT": "DL",
    "C": "OL",
    "G": "OL",
    "T": "OL",
    "OG": "OL",
    "OT": "OL",
    "FB": "RB",
    "HB": "RB",
    "LS": "P",
}

# The ten scoring groups; the harmonization audit also maps each to itself.
SCORING_GROUPS: tuple[str, ...] = ("QB", "RB", "WR", "TE", "OL", "DL", "LB", "DB", "K", "P")

# Positions without a weight profile borrow this one (but keep their own cohort).
FALLBACK_PROFILE = "LB"

# Position-specific attribute weights for the legend score. Attributes a profile
# does not list carry no weight; a listed attribute without a value counts 50.
POSITION_WEIGHTS: dict[str, dict[str, float]] = {
    "QB": {
        "height": 0.01, "weight": 0.01, "forty_time": 0.01,
        "career_passing_yards": 0.10, "career_passing_tds": 0.12,
        "playoff_passing_yards": 0.18, "playoff_passing_tds": 0.35,
        "career_seasons": 0.05, "draft_pick": 0.02,
        "pro_bowls": 0.08, "all_pros": 0.12, "hof_flag": 0.09,
    },
    "RB": {
        "height": 0.03, "weight": 0.08, "forty_time": 0.15,
        "career_rushing_yards": 0.25, "career_rushing_tds": 0.20,
        "career_receiving_yards": 0.10, "career_receiving_tds": 0.05,
        "playoff_rushing_yards": 0.04, "career_seasons": 0.05, "draft_pick": 0.05,
        "pro_bowls": 0.12, "all_pros": 0.15, "hof_flag": 0.06,
    },
    "WR": {
        "height": 0.06, "weight": 0.02, "forty_time": 0.15, "vertical_jump": 0.06,
        "career_receiving_yards": 0.25, "career_receiving_tds": 0.20,
        "playoff_receiving_yards": 0.06, "playoff_receiving_tds": 0.04,
        "career_seasons": 0.05, "draft_pick": 0.06,
        "pro_bowls": 0.12, "all_pros": 0.15, "hof_flag": 0.06,
    },
    "TE": {
        "height": 0.15, "weight": 0.12, "forty_time": 0.10,
        "career_receiving_yards": 0.20, "career_receiving_tds": 0.15,
        "playoff_receiving_yards": 0.05, "career_seasons": 0.05, "draft_pick": 0.08,
        "pro_bowls": 0.12, "all_pros": 0.15, "hof_flag": 0.06,
    },
    "OL": {
        "height": 0.20, "weight": 0.20, "bench_press": 0.12,
        "career_seasons": 0.15, "total_career_games": 0.10, "draft_pick": 0.08,
        "pro_bowls": 0.12, "all_pros": 0.15, "hof_flag": 0.08,
    },
    "DL": {
        "height": 0.10, "weight": 0.15, "forty_time": 0.10, "bench_press": 0.10,
        "def_sacks": 0.25, "def_solo_tackles": 0.15,
        "career_seasons": 0.05, "draft_pick": 0.06,
        "pro_bowls": 0.12, "all_pros": 0.15, "hof_flag": 0.07,
    },
    "LB": {
        "height": 0.08, "weight": 0.12, "forty_time": 0.15, "vertical_jump": 0.08,
        "def_solo_tackles": 0.25, "def_sacks": 0.15, "def_ints": 0.08,
        "career_seasons": 0.05, "draft_pick": 0.06,
        "pro_bowls": 0.12, "all_pros": 0.15, "hof_flag": 0.06,
    },
    "DB": {
        "height": 0.08, "weight": 0.04, "forty_time": 0.25, "vertical_jump": 0.12,
        "def_ints": 0.25, "def_solo_tackles": 0.12,
        "career_seasons": 0.05, "draft_pick": 0.06,
        "pro_bowls": 0.12, "all_pros": 0.15, "hof_flag": 0.06,
    },
    "K": {
        "height": 0.05, "weight": 0.05, "draft_pick": 0.20,
        "pro_bowls": 0.30, "all_pros": 0.30, "hof_flag": 0.10,
    },
    "P": {
        "height": 0.05, "weight": 0.05, "draft_pick": 0.20,
        "pro_bowls": 0.30, "all_pros": 0.30, "hof_flag": 0.10,
    },
}

# The 24 ranked attributes: (attribute, index column, higher is better).
RANKED_ATTRIBUTES: tuple[tuple[str, str, bool], ...] = (
    ("height", "height_in", True),
    ("weight", "weight_lb", True),
    ("forty_time", "forty_time", False),
    ("vertical_jump", "vertical_jump", True),
    ("bench_press", "bench_press", True),
    ("draft_pick", "draft_pick", False),
    ("career_passing_yards", "career_passing_yards", True),
    ("career_passing_tds", "career_passing_tds", True),
    ("career_rushing_yards", "career_rushing_yards", True),
    ("career_rushing_tds", "career_rushing_tds", True),
    ("career_receiving_yards", "career_receiving_yards", True),
    ("career_receiving_tds", "career_receiving_tds", True),
    ("playoff_passing_yards", "playoff_passing_yards", True),
    ("playoff_passing_tds", "playoff_passing_tds", True),
    ("playoff_rushing_yards", "playoff_rushing_yards", True),
    ("playoff_receiving_yards", "playoff_receiving_yards", True),
    ("playoff_receiving_tds", "playoff_receiving_tds", True),
    ("def_solo_tackles", "def_solo_tackles", True),
    ("def_sacks", "def_sacks", True),
    ("def_ints", "def_ints", True),
    ("career_seasons", "career_seasons", True),
    ("total_career_games", "total_career_games", True),
    ("pro_bowls", "pro_bowls", True),
    ("all_pros", "all_pros", True),
)

# Scoring constants: neutral score for a missing value, the undrafted sentinel
# and its fixed score, the Hall of Fame flag scores, and the cap on computed scores.
NEUTRAL_SCORE = 50
UNDRAFTED_PICK = 999
UNDRAFTED_SCORE = 10
HOF_SCORES = (100, 0)
SCORE_CAP = 97

# Score-table provenance values.
HISTORICAL_SCORE = 98
HISTORICAL_JUSTIFICATION = "Historical pre-1974 legend (auto-assigned 98)"
COMPUTED_JUSTIFICATION = "Algorithmic scoring"
UNMATCHED_SUFFIX = " (ID not found in dataset)"

# Defaults for absent keys of curated entries.
CURATION_DEFAULT_SCORE = 98
CURATION_DEFAULT_TIER = 3
CURATION_DEFAULT_JUSTIFICATION = "Manual curation"
CURATION_DEFAULT_POSITION = "Unknown"

# Required target_count of a curated list by position; other positions are exempt.
POSITION_TARGETS: dict[str, int] = {
    "WR": 64, "RB": 64, "LB": 64, "DB": 64,
    "QB": 32, "TE": 32, "DL": 32, "OL": 32, "K": 32, "P": 32,
}

# Valid curated values: legend_score and tier ranges (inclusive, integers only).
LEGEND_SCORE_RANGE = (98, 100)
TIER_RANGE = (1, 3)

# Build scope: seasons kept for a full and a sample build, and the first combine season.
FULL_SEASONS = (1970, 2023)
SAMPLE_SEASONS = (2022, 2023)
FULL_COMBINE_SEASONS = (1987, 2023)
SAMPLE_COMBINE_SEASONS = (2020, 2023)
SAMPLE_SIZE = 100

# Minimum career games to be scored, and minimum cohort size.
MIN_GAMES = 16
MIN_COHORT = 3

# Valid scout grades and the rating scale used for percentile-derived ratings.
RATING_RANGE = (40, 99)

# Plausible physical ranges used by height parsing and table constraints.
HEIGHT_RANGE = (60.0, 90.0)
WEIGHT_RANGE = (140.0, 400.0)
SEASON_RANGE = (1920, 2024)

# Raw position codes a biography may carry.
VALID_POSITIONS: tuple[str, ...] = (
    "QB", "RB", "HB", "FB", "WR", "TE", "C", "G", "T", "OG", "OT", "DE", "DT", "NT",
    "OLB", "ILB", "MLB", "LB", "CB", "S", "SS", "FS", "SAF", "DB", "K", "P", "LS",
)

# Era labels: years before this are the pioneer era.
PIONEER_CUTOFF = 1960
PIONEER_LABEL = "Pioneer Era (Pre-1960)"

# Prefix of historical player ids.
HISTORICAL_ID_PREFIX = "HOF-"

# Statistic deliveries are late when loaded after this month/day of season + 2.
LATE_AFTER_YEARS = 2
LATE_AFTER_MONTH_DAY = (3, 1)

# Characters that count as white space at the ends of names, ids and measures.
WHITE_SPACE = " \t\n\r\x0b\x0c"

# Attributes that players are rated on, in the order of a roster export.
RATED_ATTRIBUTES = (
    "throw_power", "throw_accuracy", "awareness", "speed", "carrying", "elusiveness", "strength", "catching", "route_running", "release",
    "run_block", "pass_block", "pass_rush", "tackle", "coverage", "pursuit", "ball_skills", "kick_power", "kick_accuracy",
)

# Position groups that share their places in a selection; every other group has its own.
QUOTA_POOLS: dict[str, tuple[str, ...]] = {"front seven": ("DL", "LB"), "specialists": ("K", "P", "ST")}
