"""All-time selection: quotas per position group, qualification paths, rank scores and the manifest."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import HISTORICAL_ID_PREFIX
from ..functions.positions import position_group
from .joins import BROADCAST_ROW_LIMIT
from .percentiles import Metric, cohort_percentiles

HIST_GROUP = "HIST"


def quota_table(quotas: DataFrame, quota_set: str = "standard") -> DataFrame:
    return quotas.where(F.col("quota_set") == quota_set).select(
        F.col("position_group").alias("quota_group"), F.col("quota").cast("bigint").alias("quota")
    )


def quota_facts(q: DataFrame) -> tuple[int, bool, int]:
    """(largest quota, whether the set has a HIST quota, rows) of a quota table, as one aggregate row."""
    row = q.agg(
        F.max("quota").alias("largest"),
        F.max(F.col("quota_group") == HIST_GROUP).alias("has_hist"),
        F.count(F.lit(1)).alias("rows"),
    ).first()
    return int(row["largest"] or 0), bool(row["has_hist"]), int(row["rows"])


def with_quota_group(scores: DataFrame, has_hist_quota: bool) -> DataFrame:
    """A player's quota group is the position, or HIST for a historical player when the set has a HIST quota.

    A column expression, not a join: no row moves to decide its group.
    """
    group = F.col("position")
    if has_hist_quota:
        group = F.when(F.col("player_id").startswith(HISTORICAL_ID_PREFIX), F.lit(HIST_GROUP)).otherwise(group)
    return scores.withColumn("quota_group", group)


def _quota_side(q: DataFrame, rows: int) -> DataFrame:
    # Broadcast the quota table only when its counted size allows.
    return F.broadcast(q) if rows <= BROADCAST_ROW_LIMIT else q


def ranked_within_groups(df: DataFrame, group: str, max_rank: int) -> DataFrame:
    """Rank by score (desc) then id within each group, keeping ranks up to ``max_rank``.

    The literal bound lets Spark place a per-partition top-k (WindowGroupLimit)
    before the shuffle, so a group with most rows ships at most ``max_rank``
    rows per task.
    """
    w = Window.partitionBy(group).orderBy(F.col("legend_score").desc_nulls_last(), F.col("player_id"))
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= max_rank)


def best_score_per_player(scores: DataFrame, *keys: str) -> DataFrame:
    """One row per player (and `keys`): the best score, nulls last; ties go to the alphabetically first position."""
    others = [c for c in scores.columns if c not in ("player_id", "legend_score", "position", *keys)]
    position = [] if "position" in keys else [F.col("position").isNull().alias("_no_position"), F.col("position")]
    order = F.struct(F.col("legend_score").isNull().alias("_no_score"), (-F.col("legend_score")).alias("_down"), *position, "legend_score", *others)
    best = scores.groupBy("player_id", *keys).agg(F.min(order).alias("_best"))
    return best.select("player_id", *keys, "_best.*").select(*scores.columns)


def with_places(scores: DataFrame) -> DataFrame:
    """Each player once (player_id, position, legend_score) with the place within the position, from 1.

    Best score first, ties by id. Players are numbered among those of equal
    score, after the sum of all better scores' counts, so no task sorts a whole position.
    """
    best = best_score_per_player(scores.select("player_id", "position", "legend_score"))
    counts = best.groupBy("position", "legend_score").agg(F.count(F.lit(1)).alias("n"))
    down = Window.partitionBy("position").orderBy(F.col("legend_score").desc_nulls_last())
    ahead = counts.select(
        F.col("position").alias("_p"), F.col("legend_score").alias("_s"), (F.sum("n").over(down) - F.col("n")).alias("_ahead")
    )
    same = Window.partitionBy("position", "legend_score").orderBy("player_id")
    numbered = best.withColumn("_n", F.row_number().over(same))
    joined = numbered.join(ahead, F.col("position").eqNullSafe(F.col("_p")) & F.col("legend_score").eqNullSafe(F.col("_s")))
    return joined.select("player_id", "position", "legend_score", (F.col("_ahead") + F.col("_n")).cast("int").alias("place"))


def score_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Players whose position, score or place differs between two tables of `with_places`, or who are in one only."""
    fields = {"position": "position", "score": "legend_score", "place": "place"}

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select("player_id", F.lit(True).alias(f"_{name}"), *[F.col(c).alias(f"{name}_{f}") for f, c in fields.items()])

    both = side(old, "old").join(side(new, "new"), "player_id", "full")
    alike = F.lit(True)
    for f in fields:
        alike = alike & F.col(f"old_{f}").eqNullSafe(F.col(f"new_{f}"))
    change = F.when(F.col("_old").isNull(), "entered").when(F.col("_new").isNull(), "left").when(~alike, "moved")
    return both.withColumn("change", change).where("change IS NOT NULL").select(
        "player_id", "change", *[f"{name}_{f}" for f in fields for name in ("old", "new")]
    )


def curation_shortlist(scores: DataFrame, manual: DataFrame, targets: dict[str, int]) -> DataFrame:
    """For each list short of its target, the best-scored players not yet curated, as many as places are open.

    `manual` has the curated entries, one per player; `targets` the size of the list of each position.
    """
    wanted = scores.sparkSession.createDataFrame(list(targets.items()), "position STRING, target INT")
    listed = manual.groupBy("position").agg(F.count(F.lit(1)).alias("listed"))
    places = wanted.join(listed, "position", "left").select(
        "position", (F.col("target") - F.coalesce("listed", F.lit(0))).cast("int").alias("open_places")
    ).where("open_places > 0")
    free = best_score_per_player(scores.where("NOT is_manually_curated").select("player_id", "full_name", "position", "legend_score"), "position")
    # At most the largest target per position leaves a task.
    ranked = ranked_within_groups(free, "position", max(targets.values()))
    return ranked.join(F.broadcast(places), "position").where("rank <= open_places").select(
        "position", F.col("rank").alias("place"), "player_id", "full_name", "legend_score", "open_places"
    )


def quota_selection(scores: DataFrame, quotas: DataFrame, quota_set: str = "standard") -> DataFrame:
    """Top N players per quota group (all when fewer); a player takes one place. Groups without a quota drop out."""
    q = quota_table(quotas, quota_set)
    max_quota, has_hist, rows = quota_facts(q)
    eligible = with_quota_group(best_score_per_player(scores), has_hist).join(_quota_side(q, rows), "quota_group")
    ranked = ranked_within_groups(eligible, "quota_group", max_quota)
    return ranked.where(F.col("rank") <= F.col("quota")).select(
        "player_id", "full_name", "position", "quota_group", "legend_score", "rank", "quota"
    )


def selection_manifest(scores: DataFrame, quotas: DataFrame, quota_set: str = "standard", flex_places: int = 100) -> DataFrame:
    """Every scored player once, with status 'selected', 'flex' or 'missed'.

    Quota groups select their top N (a per-group top-k); historical players not
    selected compete for ``flex_places`` pooled places by score (a global top-k).
    Players of groups without a quota are 'missed'.
    """
    chosen = quota_selection(scores, quotas, quota_set).select("player_id", F.col("rank").alias("group_rank"), "quota")
    _, has_hist, _ = quota_facts(quota_table(quotas, quota_set))
    base = with_quota_group(best_score_per_player(scores), has_hist).join(chosen, "player_id", "left")
    pool = base.where(F.col("group_rank").isNull() & F.col("player_id").startswith(HISTORICAL_ID_PREFIX))
    flex = (
        pool.orderBy(F.col("legend_score").desc_nulls_last(), F.col("player_id"))
        .limit(flex_places)
        .select("player_id", F.lit(True).alias("_flex"))
    )
    out = base.join(flex, "player_id", "left")
    status = (
        F.when(F.col("group_rank").isNotNull(), F.lit("selected"))
        .when(F.col("_flex").isNotNull(), F.lit("flex"))
        .otherwise(F.lit("missed"))
    )
    return out.select("player_id", "full_name", "position", "quota_group", "legend_score", "group_rank", status.alias("status"))


def selection_funnel(index: DataFrame, scores: DataFrame, selection: DataFrame, era_of: DataFrame) -> DataFrame:
    """Rows per stage with retention against the first stage, then selected rows by position and by era."""
    stages = [("index", index), ("scored", scores), ("selected", selection)]
    counts = reduce(
        DataFrame.unionByName,
        [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("stage").alias("breakdown"), F.lit(name).alias("key"), F.lit(i).alias("_ord"), "rows")
         for i, (name, df) in enumerate(stages)],
    )
    # The first stage's count as a scalar subquery: no join is needed to divide by it.
    first = counts.where(F.col("_ord") == 0).select("rows").scalar()
    stage_rows = counts.select("breakdown", "key", "rows", F.try_divide(F.col("rows"), first).alias("retention"))
    by_pos = selection.groupBy(F.col("position").alias("key")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("position").alias("breakdown"), "key", "rows", F.lit(None).cast("double").alias("retention")
    )
    by_era = selection.join(era_of, "player_id", "left").groupBy(F.col("era").alias("key")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("era").alias("breakdown"), "key", "rows", F.lit(None).cast("double").alias("retention")
    )
    return stage_rows.unionByName(by_pos).unionByName(by_era)


# Main career statistic per position group for the "top five at the position" path.
MAIN_STATISTIC = {
    "QB": "career_passing_yards", "RB": "career_rushing_yards", "WR": "career_receiving_yards",
    "TE": "career_receiving_yards", "DL": "def_sacks", "LB": "def_solo_tackles", "DB": "def_ints",
}


def qualification_paths(
    index: DataFrame,
    tenure: DataFrame,
    *,
    peak_games: int = 32,
    peak_pro_bowls: int = 3,
    peak_max_seasons: int = 8,
    long_seasons_with_pro_bowl: int = 12,
    long_seasons: int = 15,
    impact_pick: int = 10,
    impact_pick_seasons: int = 8,
    top_n: int = 5,
    top_seasons: int = 6,
    one_team_seasons: int = 10,
) -> DataFrame:
    """Peak, longevity and impact flags per index row; ``qualifies`` when any path holds.

    Long tenure with one team counts where that team made the playoffs with the
    player. If `tenure` does not say so (playoff_seasons), the player's own
    playoff games do.
    """
    grp = position_group(F.col("primary_pos"))
    main_stat = F.coalesce(
        *[F.when(grp == g, F.col(c).cast("double")) for g, c in MAIN_STATISTIC.items()],
        F.col("total_career_games").cast("double"),
    )
    base = index.withColumn("position_group", grp).withColumn("_main", main_stat)
    w = Window.partitionBy("position_group").orderBy(F.col("_main").desc_nulls_last())
    # A literal rank bound: Spark keeps a per-partition top-k before the shuffle.
    top = (
        base.where(F.col("position_group").isNotNull() & F.col("_main").isNotNull())
        .withColumn("_pos_rank", F.rank().over(w))
        .where(F.col("_pos_rank") <= top_n)
        .select("player_id", "_pos_rank")
        .distinct()
    )
    successful = F.col("playoff_seasons") > 0 if "playoff_seasons" in tenure.columns else F.lit(True)
    one_team = tenure.where(successful).groupBy("player_id").agg(F.max("seasons").alias("_max_team_seasons"))
    j = base.join(top, "player_id", "left").join(one_team, "player_id", "left")
    seasons, games = F.col("career_seasons"), F.col("total_career_games")
    peak = (games > peak_games) & (
        ((F.col("pro_bowls") >= peak_pro_bowls) & (seasons <= peak_max_seasons)) | (F.col("all_pros") >= 1) | F.col("hof_flag")
    )
    longevity = ((seasons >= long_seasons_with_pro_bowl) & (F.col("pro_bowls") >= 1)) | (seasons >= long_seasons)
    in_playoffs = F.lit(True) if "playoff_seasons" in tenure.columns else F.col("playoff_games") > 0
    impact = (
        ((F.col("draft_pick") <= impact_pick) & (seasons >= impact_pick_seasons))
        | (F.col("_pos_rank").isNotNull() & (seasons >= top_seasons))
        | ((F.coalesce(F.col("_max_team_seasons"), F.lit(0)) >= one_team_seasons) & in_playoffs)
    )
    flags = j.select(
        "player_id", "position_group",
        F.coalesce(peak, F.lit(False)).alias("peak"),
        F.coalesce(longevity, F.lit(False)).alias("longevity"),
        F.coalesce(impact, F.lit(False)).alias("impact"),
    )
    return flags.withColumn("qualifies", F.col("peak") | F.col("longevity") | F.col("impact"))


RANK_WEIGHTS = {"peak": 0.35, "career": 0.35, "era": 0.15, "honors": 0.15}


def rank_score(index: DataFrame, peaks: DataFrame, weights: dict[str, float] = RANK_WEIGHTS) -> DataFrame:
    """Weighted blend of four cohort percentiles: peak yards, career yards, era dominance and honors.

    Era dominance is the peak percentile within (position group, decade of the
    peak season); honors weigh Pro Bowls, All-Pros and the Hall of Fame. Players
    without a position have no cohort and no score. Identical index rows score alike.
    """
    base = (
        index.withColumn("position_group", position_group(F.col("primary_pos")))
        .where(F.col("position_group").isNotNull())
        .join(peaks, "player_id", "left")
        .withColumn("career_yards", F.col("career_passing_yards") + F.col("career_rushing_yards") + F.col("career_receiving_yards"))
        .withColumn("honors", F.col("pro_bowls") + 2 * F.col("all_pros") + 5 * F.col("hof_flag").cast("int"))
        .withColumn("peak_era", F.concat_ws("|", F.col("position_group"), (F.floor(F.col("peak_end_season") / 10) * 10).cast("string")))
        .withColumn("_row", F.xxhash64(*[F.col(c) for c in index.columns]))
    )
    metrics = [Metric("peak", "peak_yards"), Metric("career", "career_yards"), Metric("honors", "honors")]
    main = cohort_percentiles(base, ["_row", "player_id"], "position_group", metrics)
    era = cohort_percentiles(base, ["_row", "player_id"], "peak_era", [Metric("era", "peak_yards")]).drop("peak_era")
    long = main.drop("position_group").unionByName(era)
    wmap = F.create_map(*[F.lit(x) for kv in weights.items() for x in kv])
    total = sum(weights.values())
    parts = long.groupBy("_row", "player_id", "attribute").agg(F.max("pct").alias("pct"))
    agg = parts.groupBy("_row", "player_id").agg((F.sum(F.element_at(wmap, F.col("attribute")) * F.col("pct")) / total).alias("rank_score"))
    return agg.join(base.select("_row", "position_group"), "_row").select("player_id", "position_group", "rank_score")
