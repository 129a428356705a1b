"""Stored layers, models and streams follow the landed lines."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from pulseboard.operators import models
from pulseboard.operators.audits import SchemaMismatch, late_line_impact
from pulseboard.plans import gold, ingest, ml
from pulseboard.sources.lake import Lake
from pulseboard.streaming import session_stream, usage_stream


@pytest.fixture()
def landing(spark, sf_small, scratch):
    """A copy of the small tables in which usage lines are a folder of part files."""
    lines = spark.read.parquet(f"{sf_small}/usage_records.parquet")
    for k, part in enumerate((F.col("user_id") % 2 == 0, F.col("user_id") % 2 == 1)):
        lines.where(part).coalesce(1).write.mode("append").parquet(f"{scratch}/half{k}.parquet")
    shutil.copytree(f"{scratch}/half0.parquet", f"{scratch}/usage_records.parquet")
    sessions = spark.read.parquet(f"{sf_small}/app_sessions.parquet")
    sessions.repartition(3).write.parquet(f"{scratch}/app_sessions.parquet")
    return scratch


def test_reports_and_models_follow_new_lines(spark, landing):
    before = gold.headline_kpis(spark, landing).first().total_users
    features = ml.ratio_feature_table(spark, landing).count()
    scored = ml.score_all_users(spark, landing).count()
    for name in os.listdir(f"{landing}/half1.parquet"):
        if name.endswith(".parquet"):
            shutil.copy(f"{landing}/half1.parquet/{name}", f"{landing}/usage_records.parquet/new-{name}")
    assert gold.headline_kpis(spark, landing).first().total_users > before
    assert ml.ratio_feature_table(spark, landing).count() > features
    assert ml.score_all_users(spark, landing).count() > scored
    assert ml.prediction_dashboard(spark, landing).where("section = 'all'").count() == 1


def test_streams_read_folders_and_single_files_alike(spark, landing, sf_small):
    usage = usage_stream.bronze_stream_ingest(spark, landing)
    assert usage.count() == spark.read.parquet(f"{landing}/usage_records.parquet").count()
    folder, single = (session_stream.session_stream_dedup(spark, d) for d in (landing, sf_small))
    assert folder.count() == single.count() == folder.select("session_id").distinct().count()


def test_files_without_a_column_block_the_load(spark, landing):
    path = f"{landing}/usage_records.parquet"
    whole = spark.read.parquet(path).count()
    spark.read.parquet(f"{landing}/half1.parquet").drop("country").withColumn("batch", F.lit(1)).coalesce(1).write.mode("append").parquet(path)
    status = {r.column_name: r.status for r in ingest.raw_schema_check(spark, landing).collect()}
    assert status.pop("country") == "missing" and status.pop("batch") == "extra" and set(status.values()) == {"ok"}
    with pytest.raises(SchemaMismatch, match="country"):
        ingest.bronze_ingest(spark, landing)
    # The stream sets that file's lines aside and goes on.
    assert usage_stream.bronze_stream_ingest(spark, landing).count() == whole
    lake = Lake.for_input(spark, landing, suffix="_stream")
    aside = lake.read("bronze_stream_quarantine")
    assert aside.count() == spark.read.parquet(path).count() - whole and aside.select("landed_file").distinct().count() == 1


def test_extra_columns_of_some_files_pass(spark, landing):
    extra = spark.read.parquet(f"{landing}/half1.parquet").withColumn("batch", F.lit(1))
    extra.coalesce(1).write.mode("append").parquet(f"{landing}/usage_records.parquet")
    bronze = ingest.bronze_ingest(spark, landing)
    assert bronze.where("batch = 1").count() == extra.count() and bronze.where("batch is null").count() > 0


def test_rows_with_nan_are_scored(spark):
    rows = spark.createDataFrame([(float(i % 7), float(i % 3), i % 2) for i in range(60)], "a double, b double, label int")
    model = models.fit(models.forest_pipeline(["a", "b"], num_trees=3, max_depth=2), rows, 2)
    odd = spark.createDataFrame([(float("nan"), 1.0), (2.0, 1.0)], "a double, b double")
    assert models.score(model, odd).count() == 2


def test_late_and_corrected_lines(spark):
    cols = "user_id long, activity_date date, exported_at timestamp, record_id long, " + ", ".join(
        f"{c} double" for c in ("daily_active_minutes", "sessions_per_day", "time_on_reels_per_day", "time_on_feed_per_day",
                                "average_session_length_minutes", "user_engagement_score"))
    line = lambda user, day, record, minutes: (user, "2026-01-01", f"2026-01-{day:02d} 12:00:00", record, minutes, 1.0, None, 2.0, 3.0, float("nan"))
    lines = spark.createDataFrame(
        [line(1, 2, 1, 10.0), line(1, 2, 1, 10.0), line(1, 5, 2, 25.0), line(2, 9, 3, 7.0), line(None, 2, 4, 99.0), line(3, 2, 5, 4.0)],
        "user_id long, day string, at string, record_id long, a double, b double, c double, d double, e double, f double",
    ).selectExpr("user_id", "date(day)", "timestamp(at)", "record_id", "a", "b", "c", "d", "e", "f").toDF(*[c.split()[0] for c in cols.split(", ")])
    got = {r.measure: r for r in late_line_impact(lines).collect()}
    minutes = got["daily_active_minutes"]
    assert (minutes.user_days, minutes.added, minutes.revised) == (3, 1, 1)
    assert (minutes.first_total, minutes.final_total, minutes.revised_by) == (14.0, 36.0, 15.0)
    assert got["sessions_per_day"].revised == 0 and got["user_engagement_score"].final_total == 0.0
