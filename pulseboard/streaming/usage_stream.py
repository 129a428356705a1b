"""Continuous bronze ingestion and silver cleaning of usage export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.operators.cleaning import clean_usage
from pulseboard.operators.ingest import line_is_loadable
from pulseboard.schemas import USAGE_SCHEMA
from pulseboard.sources.lake import Lake
from pulseboard.sources.layouts import files_unlike
from pulseboard.sources.tables import conform, stream_path

DECLARED = [f.name for f in USAGE_SCHEMA.fields]
BATCH_COL = "ingest_batch"
FILE_COL = "landed_file"
# Landed files per micro-batch: a backlog is worked off in sizeable batches.
FILES_PER_BATCH = 100


def landing_stream(spark: SparkSession, landing_dir: str,
                   files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Parquet files landing in a folder, read as a stream with the declared schema and each line's file."""
    reader = spark.readStream.schema(USAGE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir).select("*", F.col("_metadata.file_path").alias(FILE_COL))


def _write_batch(lake: Lake, table: str, quarantine: str, batch: DataFrame, batch_id: int, clean: bool) -> None:
    """Split a micro-batch into loadable and quarantined lines; replace this batch's partitions.

    All lines of a file that lacks a declared column are quarantined, with the
    name of their file. A batch has at most ``FILES_PER_BATCH`` files or as
    many as the stream was told to take. Lines that name no file are judged
    one by one.
    """
    batch = batch.withColumn("ingestion_ts", F.current_timestamp()).withColumn(BATCH_COL, F.lit(batch_id))
    batch = batch.persist()
    try:
        ok = line_is_loadable()
        if FILE_COL in batch.columns:
            files = [r[0] for r in batch.select(FILE_COL).distinct().collect()]
            ok &= ~F.col(FILE_COL).isin(files_unlike(batch.sparkSession, files, USAGE_SCHEMA))
        good = batch.where(ok).drop(FILE_COL)
        if clean:
            good = clean_usage(good)
        lake.overwrite_partitions(good, table, [BATCH_COL])
        lake.overwrite_partitions(batch.where(~ok), quarantine, [BATCH_COL])
    finally:
        batch.unpersist()


def run_usage_stream(
    spark: SparkSession,
    landing_dir: str,
    lake: Lake,
    table: str,
    clean: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Process every file that has landed so far, then stop (available-now trigger).

    Calling it again later picks up only files that landed since, from the
    checkpoint; a batch that was cut off is replayed with the same id and
    replaces its own partition.
    """
    stream = landing_stream(spark, landing_dir, files_per_batch)
    quarantine = table + "_quarantine"
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: _write_batch(lake, table, quarantine, df, bid, clean))
        .option("checkpointLocation", lake.path("_checkpoints/" + table))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_stream_table(lake: Lake, table: str, schema=None) -> DataFrame:
    """The rows a stream wrote, without the batch bookkeeping column."""
    stored = lake.read(table)
    cols = DECLARED + (["ingestion_ts"] if "ingestion_ts" in stored.columns else [])
    return stored.select(*cols) if schema is None else conform(stored, schema, keep_extra=False)


def bronze_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed usage lines into an append-only bronze table."""
    lake = Lake.for_input(spark, data_dir, suffix="_stream")
    run_usage_stream(spark, stream_path(data_dir, "usage_records"), lake, "bronze_stream")
    return read_stream_table(lake, "bronze_stream")


def silver_stream_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed usage lines through the silver rules into silver."""
    lake = Lake.for_input(spark, data_dir, suffix="_stream")
    run_usage_stream(spark, stream_path(data_dir, "usage_records"), lake, "silver_stream", clean=True)
    return lake.read("silver_stream").select(*DECLARED)
