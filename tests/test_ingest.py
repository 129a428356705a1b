"""Loads: bronze, silver, incremental exports, keyed upsert, incremental rollup."""

import pyspark.sql.functions as F
import pytest

from pulseboard.operators.audits import SchemaMismatch, require_declared_schema, schema_check_rows
from pulseboard.operators.ingest import latest_per_key
from pulseboard.plans import ingest
from pulseboard.schemas import USAGE_SCHEMA
from pulseboard.sources.lake import Lake
from pulseboard.sources.tables import read_usage_lines


def test_bronze_keeps_every_line_with_one_stamp(spark, sf_small):
    bronze = ingest.bronze_ingest(spark, sf_small)
    raw = spark.read.parquet(sf_small + "/usage_records.parquet")
    assert bronze.columns == [f.name for f in USAGE_SCHEMA.fields] + ["ingestion_ts"]
    assert bronze.drop("ingestion_ts").exceptAll(raw).count() == 0
    assert raw.exceptAll(bronze.drop("ingestion_ts")).count() == 0
    assert bronze.select("ingestion_ts").distinct().count() == 1
    again = ingest.bronze_ingest(spark, sf_small)
    assert again.count() == raw.count()  # replaced, not appended


def test_schema_check_statuses():
    from pyspark.sql import types as T

    found = T.StructType(
        [f for f in USAGE_SCHEMA.fields if f.name not in ("device_info", "age")]
        + [T.StructField("age", T.StringType()), T.StructField("extra_col", T.StringType())]
    )
    status = {r[0]: r[3] for r in schema_check_rows(found)}
    assert status["device_info"] == "missing"
    assert status["age"] == "type_mismatch"
    assert status["extra_col"] == "extra"
    assert status["record_id"] == "ok"
    with pytest.raises(SchemaMismatch):
        require_declared_schema(found)


def test_raw_schema_check_all_ok(spark, sf_small):
    rows = ingest.raw_schema_check(spark, sf_small).collect()
    assert len(rows) == 29 and {r.status for r in rows} == {"ok"}
    assert [r.position for r in rows] == list(range(1, 30))


def test_table_profile(spark, sf_small):
    rows = ingest.table_profile(spark, sf_small).collect()
    n = spark.read.parquet(sf_small + "/usage_records.parquet").count()
    assert len(rows) == 30 and rows[-1].column_name == "ingestion_ts"
    assert {r.row_count for r in rows} == {n}
    assert all(r.file_count >= 1 and r.total_bytes > 0 for r in rows)


def test_table_preview(spark, sf_small):
    rows = ingest.table_preview(spark, sf_small, 7).collect()
    assert len(rows) == 7


def _fresh_lake(spark, scratch):
    return Lake(spark, scratch, "t")


def test_incremental_exports_survive_a_stop(spark, sf_small, scratch):
    lake = _fresh_lake(spark, scratch)
    # A stop after loading but before logging: the rerun reloads in place.
    ingest.bronze_incremental_run(spark, sf_small, lake, 100, stop_before_log=True)
    while ingest.bronze_incremental_run(spark, sf_small, lake, 100):
        pass
    assert ingest.bronze_incremental_run(spark, sf_small, lake, 100) == 0
    bronze = ingest._typed_bronze(lake.read("bronze_incremental")).drop("ingestion_ts")
    raw = spark.read.parquet(sf_small + "/usage_records.parquet")
    assert bronze.count() == raw.count()
    assert bronze.exceptAll(raw).count() == 0 and raw.exceptAll(bronze).count() == 0


def test_current_lines_are_shuffled_once_before_any_sort(spark, sf_small, monkeypatch):
    lines = read_usage_lines(spark, sf_small).where("user_id is not null")
    monkeypatch.setattr(ingest, "LINES_PER_TASK", 100)
    current = ingest.current_lines(lines)
    assert current.exceptAll(latest_per_key(lines)).isEmpty() and current.count() == lines.select("user_id", "activity_date").distinct().count()
    plan = current._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Exchange hashpartitioning") == 1 and plan.rindex("Sort [") < plan.index("Exchange hashpartitioning")
    assert current.rdd.getNumPartitions() == -(-lines.count() // 100)
