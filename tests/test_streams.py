"""Streaming jobs: restarts, replays and late sessions."""

import os

import pyspark.sql.functions as F
import pytest

from pulseboard.schemas import USAGE_SCHEMA
from pulseboard.sources.lake import Lake
from pulseboard.streaming import session_stream, usage_stream


def _pieces(spark, src, folder, parts):
    """Split one table into several single-file pieces (test input only)."""
    df = spark.read.parquet(src)
    df = df.withColumn("__part", F.pmod(F.hash(df.columns[0]), F.lit(parts)))
    paths = []
    for p in range(parts):
        out = f"{folder}/piece-{p}"
        df.where(F.col("__part") == p).drop("__part").coalesce(1).write.mode("overwrite").parquet(out)
        paths.append([os.path.join(out, n) for n in os.listdir(out) if n.endswith(".parquet")][0])
    return paths


def _land(path, landing, name):
    """Move one piece into the landing folder, as a producer would deliver it."""
    os.makedirs(landing, exist_ok=True)
    os.rename(path, os.path.join(landing, name))


COLS = [f.name for f in USAGE_SCHEMA.fields]


def test_bronze_stream_restart_picks_up_new_files_once(spark, sf_small, scratch):
    pieces = _pieces(spark, sf_small + "/usage_records.parquet", scratch + "/pieces", 3)
    landing = scratch + "/landing"
    lake = Lake(spark, scratch, "s")
    _land(pieces[0], landing, "a.parquet")
    usage_stream.run_usage_stream(spark, landing, lake, "bronze_stream", files_per_batch=1)
    first = lake.read("bronze_stream").count()
    # The job stops; two more files land; the restart resumes from its checkpoint.
    _land(pieces[1], landing, "b.parquet")
    _land(pieces[2], landing, "c.parquet")
    usage_stream.run_usage_stream(spark, landing, lake, "bronze_stream", files_per_batch=1)
    usage_stream.run_usage_stream(spark, landing, lake, "bronze_stream", files_per_batch=1)  # nothing new
    raw = spark.read.parquet(sf_small + "/usage_records.parquet")
    got = lake.read("bronze_stream").select(*COLS)
    assert 0 < first < raw.count()
    assert got.count() == raw.count()
    assert got.exceptAll(raw).count() == 0 and raw.exceptAll(got).count() == 0
    assert lake.read("bronze_stream").select("ingest_batch").distinct().count() == 3


def test_bronze_stream_crash_inside_a_batch_is_replayed(spark, sf_small, scratch, monkeypatch):
    pieces = _pieces(spark, sf_small + "/usage_records.parquet", scratch + "/pieces", 3)
    landing = scratch + "/landing"
    for i, p in enumerate(pieces):
        _land(p, landing, f"{i}.parquet")
    lake = Lake(spark, scratch, "c")
    real = Lake.overwrite_partitions
    calls = {"n": 0}

    def failing(self, df, table, *args, **kwargs):
        real(self, df, table, *args, **kwargs)
        calls["n"] += 1
        if calls["n"] == 3:  # second batch: its lines are written, its quarantine is not
            raise RuntimeError("stopped in the middle of a batch")

    monkeypatch.setattr(Lake, "overwrite_partitions", failing)
    with pytest.raises(Exception):
        usage_stream.run_usage_stream(spark, landing, lake, "bronze_stream", files_per_batch=1)
    monkeypatch.setattr(Lake, "overwrite_partitions", real)
    usage_stream.run_usage_stream(spark, landing, lake, "bronze_stream", files_per_batch=1)
    raw = spark.read.parquet(sf_small + "/usage_records.parquet")
    got = lake.read("bronze_stream").select(*COLS)
    assert got.count() == raw.count()
    assert got.exceptAll(raw).count() == 0 and raw.exceptAll(got).count() == 0


def test_batch_replay_is_idempotent(spark, sf_small, scratch):
    lake = Lake(spark, scratch, "r")
    batch = spark.read.parquet(sf_small + "/usage_records.parquet")
    usage_stream._write_batch(lake, "b", "b_q", batch, 0, clean=False)
    usage_stream._write_batch(lake, "b", "b_q", batch, 0, clean=False)
    assert lake.read("b").count() == batch.count()
