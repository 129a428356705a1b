"""The app session log as a stream: deduplicated store, daily and hourly tables.

Each micro-batch:
1. drops in-batch copies and splits off sessions received more than 3 days
   after they started (side table, partitioned by batch id);
2. merges the rest into the deduplicated session store, partitioned by UTC
   start date: only the dates the batch touches are read, sessions already
   stored are dropped by an anti-join, and those date partitions are replaced;
3. recomputes the daily-usage and hourly-activity partitions of the touched
   dates from the store.
Every write replaces whole partitions computed from the store, so replaying a
batch, any arrival order and any batch sizes give the same final tables.
Deduplication is exact and its state is the store on disk, not memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.timecols import utc_date
from pulseboard.operators import sessions as ses
from pulseboard.schemas import SESSIONS_SCHEMA
from pulseboard.sources.lake import Lake
from pulseboard.sources.tables import conform, stream_path

SESSION_COLS = [f.name for f in SESSIONS_SCHEMA.fields]
STORE = "sessions_dedup"
LATE = "sessions_too_late"
DAILY = "daily_usage_stream"
HOURLY = "hourly_active_stream"
# Landed files per micro-batch.
FILES_PER_BATCH = 100


def session_landing_stream(spark: SparkSession, landing_dir: str,
                           files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Session log files landing in a folder, read as a stream with the declared schema."""
    reader = spark.readStream.schema(SESSIONS_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def process_session_batch(lake: Lake, batch: DataFrame, batch_id: int) -> None:
    """Fold one micro-batch of session log lines into the store and its tables."""
    batch = ses.dedupe_sessions(batch).withColumn("session_date", utc_date("started_at")).persist()
    try:
        lake.overwrite_partitions(
            batch.where(ses.is_late()).withColumn("ingest_batch", F.lit(batch_id)), LATE, ["ingest_batch"]
        )
        # Calendar days in the batch: bounded by the calendar, not the data volume.
        days = [r[0] for r in batch.select("session_date").distinct().collect()]
        if not days:
            return
        # Each batch has its own partitions and never touches those of earlier ones, so a
        # stop in mid-commit loses nothing: the replayed batch writes its own part again.
        stored = lake.read_or_none(STORE)
        fresh = batch
        if stored is not None:
            earlier = stored.where(F.col("session_date").isin(days) & (F.col("ingest_batch") != batch_id))
            fresh = batch.join(earlier.select("session_id"), "session_id", "left_anti")
        fresh = fresh.select(*SESSION_COLS, "session_date").withColumn("ingest_batch", F.lit(batch_id))
        lake.overwrite_partitions(fresh, STORE, ["session_date", "ingest_batch"], cluster_by=["session_id"])
        stored = lake.read_or_none(STORE)
        if stored is None:
            return
        merged = stored.where(F.col("session_date").isin(days))

        on_time = merged.where(~ses.is_late())
        daily = ses.daily_usage(ses.valid_sessions(on_time)).withColumn("session_date", F.col("activity_date"))
        lake.overwrite_partitions(daily, DAILY, ["session_date"], cluster_by=["user_id"])
        hourly = ses.hourly_active_users(merged).withColumn("session_date", utc_date("window_start"))
        lake.overwrite_partitions(hourly, HOURLY, ["session_date"], cluster_by=["window_start"])
    finally:
        batch.unpersist()


def run_session_stream(spark: SparkSession, landing_dir: str, lake: Lake,
                       files_per_batch: int = FILES_PER_BATCH) -> None:
    """Process all session files landed so far, then stop; resumable from its checkpoint."""
    query = (
        session_landing_stream(spark, landing_dir, files_per_batch)
        .writeStream.foreachBatch(lambda df, bid: process_session_batch(lake, df, bid))
        .option("checkpointLocation", lake.path("_checkpoints/sessions"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.for_input(spark, data_dir, suffix="_sessions")
    run_session_stream(spark, stream_path(data_dir, "app_sessions"), lake)
    return lake


def session_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct session, kept once across the whole stream."""
    return conform(_lake(spark, data_dir).read(STORE), SESSIONS_SCHEMA, keep_extra=False)


def streaming_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily per-user session measures, too-late sessions left out."""
    return _lake(spark, data_dir).read(DAILY).select(
        "user_id", "activity_date", "sessions", "total_minutes", "reels_minutes", "feed_minutes", "avg_session_minutes"
    )


def hourly_active_users_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly active users and sessions per surface, maintained by the stream."""
    return _lake(spark, data_dir).read(HOURLY).select("window_start", "surface", "active_users", "sessions")
