"""Legend scores: attribute percentiles within position cohorts, combined by position weights.

Computed scores use exact integer arithmetic: an attribute's points are
``100 * strictly_worse`` (or ``fixed_score * n`` for the fixed scores 0, 10, 50
and 100), so with ``N = sum(weight * points)`` and ``D = n * sum(weight)`` the
score in cents is ``(200 N + D) div (2 D)``, capped at 97.00. The result does not
depend on summation order or partitioning.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import (
    FALLBACK_PROFILE,
    HOF_SCORES,
    MIN_COHORT,
    MIN_GAMES,
    NEUTRAL_SCORE,
    POSITION_WEIGHTS,
    RANKED_ATTRIBUTES,
    SCORE_CAP,
    UNDRAFTED_PICK,
    UNDRAFTED_SCORE,
)
from ..functions.positions import position_group
from ..functions.sqltext import aggregate_sql, ident, select_sql, text
from ..schemas import PLAYER_INDEX
from ..session import cut_lineage
from .ordering import running_totals
from .percentiles import Metric, cohort_percentiles


def attribute_metrics() -> list[Metric]:
    """The 24 ranked attributes; a missing or undrafted pick ranks as 999 and scores a fixed 10."""
    out = []
    for name, column, higher in RANKED_ATTRIBUTES:
        if name == "draft_pick":
            out.append(Metric(name, column, higher, fill=UNDRAFTED_PICK, fixed=((UNDRAFTED_PICK, UNDRAFTED_SCORE),)))
        else:
            out.append(Metric(name, column, higher))
    return out


def hof_metric(column: str = "hof_flag") -> Metric:
    """The Hall of Fame flag is not ranked: 100 when true, 0 otherwise (NULL counts as false)."""
    yes, no = HOF_SCORES
    return Metric("hof_flag", column, True, fill=0.0, fixed=((1.0, yes), (0.0, no)))


def weight_hundredths(weights: dict[str, dict[str, float]] = POSITION_WEIGHTS) -> dict[str, dict[str, int]]:
    return {p: {a: int(round(w * 100)) for a, w in attrs.items()} for p, attrs in weights.items()}


def position_weights(table: DataFrame) -> dict[str, dict[str, float]]:
    """The weights of a (position_group, attribute, weight) table; attributes without a row have no weight.

    One row per group and attribute: as small as the built-in weights.
    """
    weights: dict[str, dict[str, float]] = {FALLBACK_PROFILE: {}}
    for r in table.collect():
        weights.setdefault(r.position_group, {})[r.attribute] = r.weight
    return weights


def profile_of(cohort: Column | str, weights: dict[str, dict[str, float]] = POSITION_WEIGHTS) -> Column:
    """The weight profile of a cohort: its own when it has one, else the fallback profile."""
    return F.expr(profile_sql(ident(cohort), weights)) if isinstance(cohort, str) else F.when(
        cohort.isin(list(weights)), cohort
    ).otherwise(F.lit(FALLBACK_PROFILE))


def profile_sql(cohort: str, weights: dict[str, dict[str, float]] = POSITION_WEIGHTS) -> str:
    known = ", ".join(text(p) for p in weights)
    return f"CASE WHEN {cohort} IN ({known}) THEN {cohort} ELSE {text(FALLBACK_PROFILE)} END"


def weights_frame(spark, weights: dict[str, dict[str, float]] = POSITION_WEIGHTS) -> DataFrame:
    rows = [(p, a, w) for p, attrs in weight_hundredths(weights).items() for a, w in attrs.items()]
    return spark.createDataFrame(rows, "profile STRING, attribute STRING, weight BIGINT")


def min_games_filter(index: DataFrame, min_games: int = MIN_GAMES) -> DataFrame:
    """Rows with at least ``min_games`` career games (NULL dropped); a threshold <= 0 keeps every row."""
    if min_games <= 0:
        return index
    return index.where(F.col("total_career_games") >= min_games)


def cohort_size_gate(df: DataFrame, cohort: str, min_size: int = MIN_COHORT) -> DataFrame:
    """Drop rows without a cohort and every cohort with fewer than ``min_size`` rows.

    The per-cohort count combines map-side. The counts are written before they
    are joined back, so Spark knows how few they are and leaves the rows where
    they are; a join by shuffle would put each cohort into one task.
    """
    present = df.where(F.col(cohort).isNotNull())
    big = present.groupBy(cohort).count().where(F.col("count") >= min_size).select(cohort)
    return present.join(cut_lineage(big, "large_cohorts"), cohort, "left_semi")


def with_cohort(index: DataFrame, position_col: str = "primary_pos", cohort: str = "position") -> DataFrame:
    return index.withColumn(cohort, position_group(position_col))


def row_key(columns: list[str]) -> Column:
    """A deterministic key of a whole row; identical rows share it (and always score alike)."""
    return F.expr(f"xxhash64({', '.join(ident(c) for c in columns)})")


def attribute_scores(cohorted: DataFrame, keys: list[str], cohort: str = "position", **kwargs) -> DataFrame:
    """Long-form attribute scores: 24 cohort percentiles plus the Hall of Fame flag (100 or 0).

    ``kwargs`` pass through to :func:`cohort_percentiles` (for example a
    ``long_filter`` that keeps only weighted attributes).
    """
    return cohort_percentiles(cohorted, keys, cohort, attribute_metrics() + [hof_metric()], **kwargs)


def _profile_total_map_sql(weights) -> str:
    hund = weight_hundredths(weights)
    return "map(" + ", ".join(f"{text(p)}, {sum(attrs.values())}" for p, attrs in hund.items()) + ")"


def _distinct_attributes_sql(weights: dict[str, dict[str, float]]) -> str:
    """Aggregate counting the distinct attributes of a group.

    Attribute names form a small fixed set, so each is one bit of a BIGINT and
    the count is the number of bits set in their OR.
    """
    names = sorted({m.name for m in attribute_metrics()} | {"hof_flag"} | {a for attrs in weights.values() for a in attrs})
    if len(names) > 63:
        return "CAST(size(collect_set(attribute)) AS BIGINT)"
    index = "map(" + ", ".join(f"{text(n)}, {i}" for i, n in enumerate(names)) + ")"
    return f"CAST(bit_count(bit_or(shiftleft(1L, try_element_at({index}, attribute)))) AS BIGINT)"


def weighted_attributes_sql(weights: dict[str, dict[str, float]] = POSITION_WEIGHTS) -> str:
    """Predicate that keeps the attributes which the profile of a `_cohort` weighs."""
    pairs = ", ".join(text(f"{p}|{a}") for p, attrs in weight_hundredths(weights).items() for a in attrs) or "''"
    # A hashed set lookup (InSet) on "profile|attribute".
    return f"concat({profile_sql('_cohort', weights)}, '|', attribute) IN ({pairs})"


def weighted_scores(
    cohorted: DataFrame,
    cohort: str = "position",
    weights: dict[str, dict[str, float]] = POSITION_WEIGHTS,
    cap: int = SCORE_CAP,
    carry: tuple[str, ...] = ("player_id", "full_name"),
    counts: DataFrame | None = None,
) -> DataFrame:
    """One computed score per input row (repeated rows each keep their score).

    Only the attributes a cohort's profile weighs are ranked for that cohort.
    The weights are small literal maps, so the per-row work stays inside
    whole-stage code generation. ``counts`` may hold the value counts of these
    attributes (:func:`peerscore.operators.percentiles.value_counts`).
    """
    cols = [c for c in cohorted.columns if c != cohort]
    keyed = cohorted.withColumn("_row", row_key(cols))
    long = attribute_scores(keyed, ["_row", *carry], cohort, long_filter=weighted_attributes_sql(weights), counts=counts)
    return combine_points(long, cohort, weights, cap, carry)


def combine_points(
    long: DataFrame,
    cohort: str = "position",
    weights: dict[str, dict[str, float]] = POSITION_WEIGHTS,
    cap: int = SCORE_CAP,
    carry: tuple[str, ...] = ("player_id", "full_name"),
) -> DataFrame:
    """Weighted scores from long-form points (``_row``, carry, cohort, attribute, points, cohort_n).

    A profile attribute without a row counts the neutral score; repeated rows
    sharing ``_row`` keep one score each.
    """
    spark = long.sparkSession
    # The weight table is a small fixed table: a broadcast hash join attaches each
    # row's weight and drops attributes its profile does not weigh.
    weighted = long.withColumn("profile", profile_of(cohort, weights)).join(
        F.broadcast(weights_frame(spark, weights)), ["profile", "attribute"]
    )
    c = ident(cohort)
    # The carried columns are part of the row key's content, so grouping by them
    # splits no group; every aggregate is fixed-width and runs in a hash aggregate.
    agg = aggregate_sql(
        weighted,
        ["_row", cohort, *carry],
        [
            "sum(weight * points) AS _wp",
            "sum(weight) AS _w_seen",
            "count(1) AS _rows",
            f"{_distinct_attributes_sql(weights)} AS _attrs",
            "max(cohort_n) AS _n",
        ],
    )
    # Repeated rows share a key: their summed points divide exactly by the copy count.
    # Profile attributes without a ranked row count the neutral score.
    total_w = f"CAST(element_at({_profile_total_map_sql(weights)}, {profile_sql(c, weights)}) AS BIGINT)"
    copies = "(_rows div _attrs)"
    num = f"((_wp div {copies}) + ({total_w} - (_w_seen div {copies})) * {NEUTRAL_SCORE} * _n)"
    den = f"(_n * {total_w})"
    cents = f"CASE WHEN {den} = 0 THEN {NEUTRAL_SCORE * 100} ELSE least((200 * {num} + {den}) div (2 * {den}), {cap * 100}) END"
    return select_sql(
        agg,
        [
            *[ident(x) for x in carry],
            c,
            f"{profile_sql(c, weights)} AS profile",
            f"{cents} / 100.0D AS legend_score",
        ],
        # One output row per copy of a repeated input row.
        lateral=f"explode(sequence(1L, {copies})) _copies AS _copy",
    )


def scoring_input(
    index: DataFrame, min_games: int = MIN_GAMES, min_cohort: int = MIN_COHORT, materialize: bool = False
) -> DataFrame:
    """Index rows that are scored: enough games, a cohort, and a cohort large enough.

    With ``materialize`` the gated rows' source is written under the shared
    checkpoint folder first: the gate reads its input twice (counts and rows), and
    both reads then scan the written table instead of rebuilding the index.
    """
    cohorted = with_cohort(min_games_filter(index, min_games))
    if materialize:
        cohorted = cut_lineage(cohorted, "scoring_input")
    return cohort_size_gate(cohorted, "position", min_cohort)


def position_scores(
    index: DataFrame, rosters: DataFrame, weights: dict[str, dict[str, float]], min_games: int = MIN_GAMES, min_cohort: int = MIN_COHORT
) -> DataFrame:
    """Score players at every position they played, among all who played it: (player_id, position, legend_score, is_primary, place).

    Positions are the index row's and those of all rosters, grouped. Repeated
    index rows of a player all count as peers and the best of their scores is
    the player's. place counts from 1 within the position, ties by player_id.
    """
    rows = cut_lineage(min_games_filter(index, min_games).withColumn("_own", position_group("primary_pos")), "index_rows")
    played = rosters.select("player_id", position_group("position").alias("position"))
    positions = rows.select("player_id", F.col("_own").alias("position")).union(played).where("position IS NOT NULL").distinct()
    at_each = rows.join(positions, "player_id").withColumn("is_primary", F.coalesce(F.col("position") == F.col("_own"), F.lit(False)))
    cohorts = cohort_size_gate(cut_lineage(at_each.drop("_own"), "index_rows_by_position"), "position", min_cohort)
    scores = weighted_scores(cohorts, weights=weights, carry=("player_id", "is_primary"))
    best = scores.groupBy("player_id", "position").agg(F.max("legend_score").alias("legend_score"), F.bool_or("is_primary").alias("is_primary"))
    ordered = best.withColumn("_order", F.struct(-F.col("legend_score"), "player_id")).withColumn("_one", F.lit(1))
    placed = running_totals(ordered, ["position"], "_order", "_one", "_ahead")
    return placed.select("player_id", "position", "legend_score", "is_primary", (F.col("_ahead") + 1).cast("int").alias("place"))


def index_columns_only(df: DataFrame) -> DataFrame:
    return df.select(*[f.name for f in PLAYER_INDEX.fields])
