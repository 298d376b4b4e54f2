"""Streams over delivered tables: career totals, late deliveries, latest grades, keyed merges.

Every stream is checkpointed; its results go to a keyed table. Each
micro-batch (``foreachBatch``) writes only its own rows, under a folder named by
the batch id, so a replayed batch rewrites the same folder and a restart from
the checkpoint neither loses nor double counts rows. Reading the table reduces
the committed batches to one row per key (latest batch, or the latest delivery
for merged statistics). From time to time the table is compacted, so that a
reader never meets more than a bounded number of batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import FULL_SEASONS, WHITE_SPACE
from ..schemas import ddl
from ..operators.quality import STAT_KEY, is_late, latest_per_key


def read_feed(spark: SparkSession, folder: str, table: str, schema: T.StructType, max_files_per_trigger: int = 1) -> DataFrame:
    """A table of ``folder`` (``<table>.parquet`` files) read as a stream with its declared schema."""
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", f"{table}*.parquet")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder)
    )


#: Batches after which a keyed table is compacted.
COMPACT_EVERY = 100


def _committed(spark: SparkSession, table_dir: str, kind: str) -> list[int]:
    """Numbers of the table's folders `kind=<number>` whose write committed (they hold a _SUCCESS marker)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    folders = [s.getPath() for s in fs.listStatus(path) if s.isDirectory() and s.getPath().getName().startswith(f"{kind}=")]
    return sorted(int(p.getName().split("=")[1]) for p in folders if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def batch_writer(
    table_dir: str,
    schema: T.StructType,
    keys: list[str],
    reduce: Callable[[DataFrame], DataFrame] | None = None,
):
    """A foreachBatch function writing each micro-batch's rows to the table's folder for that batch.

    A replayed batch overwrites its own folder, so a restart neither loses nor
    double counts rows, and a batch costs in proportion to the batch, not to the
    table. ``reduce`` may shrink the rows first (for example to the latest row
    per key); it also merges rows of different batches. Every COMPACT_EVERY
    batches the table is compacted.
    """
    columns = [f.name for f in schema.fields]

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*columns)
        if reduce is not None:
            rows = reduce(rows).select(*columns)
        rows.write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")
        if (batch_id + 1) % COMPACT_EVERY == 0:
            compact(batch.sparkSession, table_dir, schema, keys, reduce)

    return write


def compact(
    spark: SparkSession, table_dir: str, schema: T.StructType, keys: list[str], combine: Callable[[DataFrame], DataFrame] | None = None
) -> None:
    """Write the keyed table as it is now, one row per key, to a folder that stands for all batches so far.

    Readers take the newest such folder and the batches after it. The folders it
    replaces are no longer read and may be deleted once no reader uses them.
    """
    batches = _committed(spark, table_dir, "batch")
    if batches:
        read_keyed_table(spark, table_dir, schema, keys, combine).write.mode("overwrite").parquet(f"{table_dir}/up_to={batches[-1]}")


def read_keyed_table(
    spark: SparkSession,
    table_dir: str,
    schema: T.StructType,
    keys: list[str],
    combine: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """The keyed table over its committed batches (empty when none exists yet).

    By default each key takes its row from the latest batch that holds it (the
    batches of an update-mode aggregation carry whole new values). ``combine``
    instead reduces all batch rows together. Either way it is one grouped
    aggregate that combines map-side.
    """
    names = [f.name for f in schema.fields]
    whole = _committed(spark, table_dir, "up_to")[-1:]
    later = [b for b in _committed(spark, table_dir, "batch") if not whole or b > whole[0]]
    parts = [spark.read.schema(schema).parquet(f"{table_dir}/up_to={b}").withColumn("batch", F.lit(b).cast("long")) for b in whole]
    if later:
        with_batch = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
        parts.append(spark.read.schema(with_batch).option("basePath", table_dir).parquet(*[f"{table_dir}/batch={b}" for b in later]))
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    if combine is not None:
        return combine(rows.drop("batch")).select(*names)
    rest = [c for c in names if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), "batch").alias("_w"))
    return latest.select(*keys, "_w.*").select(*names)


def run_to_completion(query) -> None:
    query.processAllAvailable()
    query.stop()


CAREER_TOTALS = ddl(
    "player_id STRING, games BIGINT, passing_yards DOUBLE, rushing_yards DOUBLE, receiving_yards DOUBLE, "
    "passing_tds BIGINT, rushing_tds BIGINT, receiving_tds BIGINT, first_season INT, last_season INT, season_rows BIGINT"
)


def career_totals_stream(feed: DataFrame) -> DataFrame:
    """Running regular-season career totals per player; exact repeated rows count once.

    The dedup keeps every distinct row in state (no watermark, so no late row
    is dropped); with the RocksDB state store this state lives on disk.
    """
    lo, hi = FULL_SEASONS
    rows = feed.where((F.col("season_type") == "REG") & F.col("season").between(lo, hi)).dropDuplicates()

    def z(c):
        return F.coalesce(F.sum(F.nanvl(F.col(c), F.lit(None).cast("double")) if "yards" in c else F.col(c)), F.lit(0))

    return rows.groupBy("player_id").agg(
        z("games").cast("bigint").alias("games"),
        z("passing_yards").cast("double").alias("passing_yards"),
        z("rushing_yards").cast("double").alias("rushing_yards"),
        z("receiving_yards").cast("double").alias("receiving_yards"),
        z("passing_tds").cast("bigint").alias("passing_tds"),
        z("rushing_tds").cast("bigint").alias("rushing_tds"),
        z("receiving_tds").cast("bigint").alias("receiving_tds"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count(F.lit(1)).alias("season_rows"),
    )


LATE_DELIVERIES = ddl("season INT, rows BIGINT, late BIGINT, latest TIMESTAMP")


def late_deliveries_stream(feed: DataFrame) -> DataFrame:
    """Rows, late rows and the latest delivery time per season, every row counted whenever it arrives."""
    return feed.groupBy("season").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_late()).cast("bigint").alias("late"),
        F.max("loaded_at").alias("latest"),
    )


LATEST_GRADES = ddl("player_id STRING, attribute_key STRING, grader STRING, rating INT, graded_at TIMESTAMP")


def latest_grades_stream(feed: DataFrame) -> DataFrame:
    """Each grader's latest valid grade per player and attribute (ties to the greater rating_id)."""
    lo, hi = 40, 99
    valid = feed.where(F.col("rating").between(lo, hi)).withColumn("grader", F.lower(F.trim(F.col("grader"), F.lit(WHITE_SPACE))))
    return valid.groupBy("player_id", "attribute_key", "grader").agg(
        F.max_by(F.struct("rating", "graded_at"), F.struct("graded_at", "rating_id")).alias("g")
    ).select("player_id", "attribute_key", "grader", "g.rating", "g.graded_at")


def run_upsert_stream(result: DataFrame, table_dir: str, checkpoint_dir: str, schema: T.StructType, keys: list[str]) -> None:
    """Run a streaming aggregation in update mode, writing every batch's changed keys to the keyed table."""
    query = (
        result.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(batch_writer(table_dir, schema, keys))
        .start()
    )
    run_to_completion(query)


def merge_schema() -> T.StructType:
    """The keyed statistics table: the key columns first, then the delivered values."""
    from ..schemas import SEASON_STATS

    rest = [f for f in SEASON_STATS.fields if f.name not in STAT_KEY]
    key = [next(f for f in SEASON_STATS.fields if f.name == k) for k in STAT_KEY]
    return T.StructType(key + rest)


def merge_stream(feed: DataFrame, table_dir: str, checkpoint_dir: str, schema: T.StructType) -> None:
    """Merge statistic deliveries into a table keyed by player, season, type and team (latest delivery wins)."""
    deliveries = feed.where(F.col("season_type").isin("REG", "POST")).select(*[f.name for f in schema.fields])
    query = (
        deliveries.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(batch_writer(table_dir, schema, list(STAT_KEY), reduce=latest_per_key))
        .start()
    )
    run_to_completion(query)
