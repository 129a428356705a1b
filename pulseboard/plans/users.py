"""Jobs about single users: the history of their attributes, and the erasure of their data."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.cleaning import title_case
from pulseboard.operators.churn import survival_by_tier
from pulseboard.operators.history import attribute_versions
from pulseboard.operators.ingest import latest_per_key
from pulseboard.operators.lifestyle import lifestyle_risk
from pulseboard.operators.rollups import country_engagement_by_user
from pulseboard.operators.shifts import level_shifts
from pulseboard.plans import ingest, ml
from pulseboard.plans.layers import BRONZE, GOLD_COUNTRIES, GOLD_PREDICTIONS, GOLD_USERS, SILVER, lake_for, segmentation
from pulseboard.schemas import TIER_COLUMN
from pulseboard.sources.lake import Lake
from pulseboard.sources.tables import read_sessions, read_usage_lines

HISTORY_TABLE = "gold_user_attribute_history"


def user_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated versions of each user's country, age and gender, so that a report can count a user once with the values of a day."""
    days = ingest.silver_latest_upsert(spark, data_dir).withColumn("country", title_case("country"))
    return lake_for(spark, data_dir).overwrite(attribute_versions(days, ["country", "age", "gender"]), HISTORY_TABLE)


def usage_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day on which each user's daily minutes most clearly stepped up or down, to notice escalating use early."""
    return level_shifts(ingest.silver_latest_upsert(spark, data_dir))


def churn_by_risk_tier(spark: SparkSession, data_dir: str, gap: int = 28) -> DataFrame:
    """Share of each risk tier's users still active week by week, to test whether addictive use leads to churn."""
    return survival_by_tier(read_usage_lines(spark, data_dir), segmentation(spark, data_dir), gap)


def lifestyle_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which habits and living conditions go with high risk beyond what users' age and gender explain."""
    latest = latest_per_key(ingest.silver_latest_upsert(spark, data_dir), keys=("user_id",), order=("activity_date",))
    high = segmentation(spark, data_dir).where(F.col(TIER_COLUMN) == "High").select("user_id").distinct().withColumn("high", F.lit(True))
    return lifestyle_risk(latest.join(high, "user_id", "left").withColumn("high", F.col("high").isNotNull()))


# -- erasure ----------------------------------------------------------------

#: The stored tables that hold users' data, with the job that makes each one's rows.
USER_TABLES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    BRONZE: ingest.bronze_ingest,
    SILVER: ingest.silver_clean,
    GOLD_USERS: segmentation,
    GOLD_PREDICTIONS: ml.batch_scoring,
    "app_sessions": read_sessions,
}
ERASURE_LOG = "erasure_log"
#: Requests (one id each) up to this many are broadcast to every scan; more are joined by shuffle.
BROADCAST_REQUESTS = 1_000_000


def without_users(rows: DataFrame, requests: DataFrame, broadcast: bool) -> DataFrame:
    """``rows`` less those of the requested ``user_id`` values; rows without a user stay."""
    ids = requests.select("user_id").where("user_id is not null").distinct()
    return rows.join(F.broadcast(ids) if broadcast else ids, "user_id", "left_anti").select(*rows.columns)


def erase_from(lake: Lake, table: str, requests: DataFrame) -> int:
    """Erase users from every stored version of a table; returns how many rows of the current one went.

    The remaining rows become a new version, then all earlier ones are
    emptied. A stop in between is finished by the next call.
    """
    stored = lake.read(table)
    before = stored.count()
    remaining = without_users(stored, requests, requests.count() <= BROADCAST_REQUESTS)
    removed = before - remaining.count()
    if removed:
        lake.overwrite(remaining, table)
    lake.empty_earlier_versions(table)
    return removed


class ErasureStopped(RuntimeError):
    """Raised before the step named by ``stop_before``."""


def run_erasure(spark: SparkSession, data_dir: str, lake: Lake, requests: DataFrame, stop_before: str | None = None) -> DataFrame:
    """Copy the user tables, erase the requested users from the copies, and report what went.

    Each finished step is logged with the table's rows at that point. A call
    after a stop goes on from there and must be given the same requests. A call
    after a finished run starts from fresh copies.
    """
    log = lake.read_or_none(ERASURE_LOG)
    last = log.orderBy(F.col("logged_at").desc()).first() if log is not None else None
    run, done = uuid.uuid4().hex, {}
    if last is not None and last.step != "finished":
        run = last.run
        done = {(r.table_name, r.step): r.rows for r in log.where(F.col("run") == run).collect()}  # a few steps per table

    def step(table: str, name: str, work: Callable[[], int]) -> None:
        if (table, name) in done:
            return
        if stop_before == f"{name} {table}":
            raise ErasureStopped(stop_before)
        done[table, name] = work()
        row = spark.createDataFrame([(run, table, name, done[table, name])], "run string, table_name string, step string, rows bigint")
        lake.append(row.withColumn("logged_at", F.current_timestamp()), ERASURE_LOG)

    def erase(table: str) -> int:
        erase_from(lake, table, requests)
        return lake.read(table).count()

    for table, rows_of in USER_TABLES.items():
        step(table, "copied", lambda: lake.overwrite(rows_of(spark, data_dir), table).count())
    for table in USER_TABLES:
        step(table, "erased", lambda: erase(table))
    # Totals still hold what the erased users added; they are made again from the rows that are left.
    step(GOLD_COUNTRIES, "rebuilt", lambda: lake.overwrite(country_engagement_by_user(lake.read(GOLD_USERS)), GOLD_COUNTRIES).count())
    step("", "finished", lambda: lake.empty_earlier_versions(GOLD_COUNTRIES))
    counts = [(t, done[t, "copied"], done[t, "copied"] - done[t, "erased"], done[t, "erased"]) for t in USER_TABLES]
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint")
