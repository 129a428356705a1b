"""Bronze and silver loading jobs: full, incremental and keyed-merge loads."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulseboard.operators.audits import raw_schema_check as _schema_rows
from pulseboard.operators.audits import require_declared_schema
from pulseboard.operators.cleaning import clean_usage
from pulseboard.operators.ingest import (
    finish_rollup,
    latest_per_key,
    line_is_loadable,
    merge_partials,
    rollup_partials,
    stamp_ingestion,
)
from pulseboard.plans.layers import BRONZE, SILVER, is_built, lake_for, mark_built, raw_state
from pulseboard.schemas import USAGE_SCHEMA
from pulseboard.sources.lake import Lake
from pulseboard.sources.layouts import distinct_schemas
from pulseboard.sources.profile import table_profile as _profile
from pulseboard.sources.tables import conform, read_exports, read_path, read_usage_lines, table_path

DECLARED = [f.name for f in USAGE_SCHEMA.fields]
# Pending batches up to this many exports filter the line scan directly;
# up to the second number they are broadcast to a semi-join.
PUSHDOWN_EXPORTS = 10_000
BROADCAST_EXPORTS = 100_000
# Whole lines (about 500 bytes each) that one task sorts, on average, at most.
LINES_PER_TASK = 1_000_000


def raw_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns and types of every landed file against the declared export schema.

    A column that some files lack, or declare with another type, is reported so.
    """
    return _schema_rows(spark, distinct_schemas(spark, table_path(data_dir, "usage_records")))


def load_bronze(spark: SparkSession, data_dir: str, lake: Lake | None = None, ts=None) -> DataFrame:
    """Write every landed line, typed as declared and stamped, to the bronze layer.

    Blocks when a declared column is missing or mistyped in any file. Extra
    columns pass, and are NULL for the lines of files without them.
    One write serves both the path dataset and the catalog table over it; a
    rerun replaces the rows, never appends.
    """
    lake = lake or lake_for(spark, data_dir)
    state = raw_state(spark, data_dir)  # taken first: lines that land meanwhile count as new
    path = table_path(data_dir, "usage_records")
    schemas = distinct_schemas(spark, path)
    require_declared_schema(*schemas)
    fields = {f.name: f for schema in reversed(schemas) for f in schema.fields}
    raw = spark.read.schema(StructType(list(fields.values()))).parquet(path) if len(schemas) > 1 else read_path(spark, path)
    lake.create_namespace()
    out = lake.overwrite(stamp_ingestion(conform(raw, USAGE_SCHEMA, keep_extra=True), ts), BRONZE)
    mark_built(spark, lake, BRONZE, state)
    return out


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed line, typed and stamped, into the bronze layer (replacing it)."""
    return load_bronze(spark, data_dir)


def _bronze(spark: SparkSession, data_dir: str, lake: Lake) -> DataFrame:
    if not is_built(spark, lake, BRONZE, raw_state(spark, data_dir)):
        load_bronze(spark, data_dir, lake)
    return lake.read(BRONZE)


def load_silver(spark: SparkSession, bronze: DataFrame, lake: Lake) -> DataFrame:
    """Clean bronze into the silver layer, replacing its stored schema."""
    return lake.overwrite(clean_usage(bronze), SILVER)


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the bronze layer into silver; every line kept, flags as booleans."""
    lake = lake_for(spark, data_dir)
    silver = load_silver(spark, _bronze(spark, data_dir, lake), lake)
    return silver.select(*DECLARED)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns, types, rows, files and bytes of the stored bronze table."""
    lake = lake_for(spark, data_dir)
    return _profile(_bronze(spark, data_dir, lake))


def table_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Up to n landed lines; the limit stops the scan early."""
    return read_usage_lines(spark, data_dir).limit(n)


# -- incremental loads ----------------------------------------------------

def _pending_exports(spark: SparkSession, data_dir: str, lake: Lake, log_table: str, limit: int | None) -> DataFrame:
    """Manifest files not yet in the log, in delivery order (at most ``limit``)."""
    manifest = read_exports(spark, data_dir)
    log = lake.read_or_none(log_table)
    if log is not None:
        manifest = manifest.join(log.select("export_id").distinct(), "export_id", "left_anti")
    ordered = manifest.orderBy("delivered_at", "export_id")
    return ordered.limit(limit) if limit else ordered


def _lines_of(spark: SparkSession, data_dir: str, pending: DataFrame) -> DataFrame:
    """The landed lines of the pending exports.

    A batch of up to PUSHDOWN_EXPORTS files becomes an IN filter that reaches
    the Parquet scan (row groups of other exports are skipped by their
    statistics); larger batches use a semi-join, broadcast below a counted size.
    """
    lines = read_usage_lines(spark, data_dir)
    n = pending.count()
    if n <= PUSHDOWN_EXPORTS:
        ids = [r[0] for r in pending.select("export_id").collect()]
        return lines.where(F.col("export_id").isin(ids)).select(*DECLARED)
    ids = pending.select("export_id")
    ids = F.broadcast(ids) if n <= BROADCAST_EXPORTS else ids
    return lines.join(ids, "export_id", "left_semi").select(*DECLARED)


def _log(lake: Lake, pending: DataFrame, log_table: str, run: int | None = None) -> None:
    entry = pending.select("export_id", "delivered_at", F.current_timestamp().alias("logged_at"))
    if run is not None:
        entry = entry.withColumn("run", F.lit(run))
    lake.append(entry, log_table)


def bronze_incremental_run(spark: SparkSession, data_dir: str, lake: Lake, max_exports: int | None = None,
                           stop_before_log: bool = False) -> int:
    """Load one batch of not-yet-loaded export files; returns how many were loaded.

    Each export is a partition of the bronze table, replaced whole by dynamic
    partition overwrite, so a file is loaded whole or not at all and a rerun
    after a stop between the load and the log entry loads it again in place,
    never twice. The log entry, written last, is the commit.
    """
    pending = _pending_exports(spark, data_dir, lake, "bronze_export_log", max_exports).checkpoint(eager=True)
    n = pending.count()
    if n == 0:
        return 0
    lines = stamp_ingestion(_lines_of(spark, data_dir, pending))
    lake.overwrite_partitions(lines, "bronze_incremental", ["export_id"], cluster_by=["record_id"])
    if stop_before_log:
        return n
    _log(lake, pending, "bronze_export_log")
    return n


def _typed_bronze(df: DataFrame) -> DataFrame:
    """Declared column types and order, then the load stamp."""
    typed = conform(df, USAGE_SCHEMA, keep_extra=True)
    return typed.select(*DECLARED, "ingestion_ts")


def bronze_incremental_exports(spark: SparkSession, data_dir: str, max_exports: int | None = None) -> DataFrame:
    """Run incremental loads until every manifest file is in; return bronze."""
    lake = lake_for(spark, data_dir)
    while bronze_incremental_run(spark, data_dir, lake, max_exports):
        pass
    # Partition discovery types export_id as int; restore the declared types.
    return _typed_bronze(lake.read("bronze_incremental"))


def current_lines(lines: DataFrame) -> DataFrame:
    """The latest line of each user and day.

    A user's day has few lines. They meet before they are compared, so that
    no task sorts all the whole lines it reads.
    """
    return latest_per_key(lines.repartition(*_more_tasks(lines), "user_id", "activity_date"))


def silver_latest_run(spark: SparkSession, data_dir: str, lake: Lake, max_exports: int | None = None,
                      stop_before_log: bool = False) -> int:
    """Merge one batch of exports into the one-line-per-user-day silver table.

    The table is partitioned by activity_date. A batch touches only the days
    its lines cover: those partitions are read, merged with the new lines
    (latest by exported_at, then record_id), staged whole and replaced. A stop
    while days are being replaced can leave some of them missing; the staged
    copy is complete, so the next call puts its days in place before it reads
    them. Replaying an export changes nothing; lines with no user id go to a
    quarantine table, one partition per export.
    """
    log = lake.read_or_none("silver_latest_runs")
    run = 1 if log is None else log.agg(F.max("run")).first()[0] + 1
    staged = f"silver_latest_staged/run={run}"
    if lake.exists(staged):
        _replace_days(lake, staged)
    pending = _pending_exports(spark, data_dir, lake, "silver_latest_runs", max_exports).checkpoint(eager=True)
    n = pending.count()
    if n == 0:
        return 0
    # The batch's lines are scanned and cleaned once; both outputs read the staged copy.
    cleaned = clean_usage(_lines_of(spark, data_dir, pending)).checkpoint(eager=True)
    lake.overwrite_partitions(cleaned.where(F.col("user_id").isNull()), "silver_latest_quarantine", ["export_id"])
    good = cleaned.where(F.col("user_id").isNotNull())
    # Calendar days in the batch: bounded by the calendar, not by the data volume.
    days = [r[0] for r in good.select("activity_date").distinct().collect()]
    if days:
        current = lake.read_or_none("silver_latest")
        merged = good
        if current is not None:
            merged = current.where(F.col("activity_date").isin(days)).select(*DECLARED).unionByName(good)
        current_lines(merged).write.mode("overwrite").parquet(lake.path(staged))
        _replace_days(lake, staged)
    if not stop_before_log:
        _log(lake, pending, "silver_latest_runs", run)
    return n


def _replace_days(lake: Lake, staged: str) -> None:
    lines = lake.read(staged)
    lake.overwrite_partitions(lines, "silver_latest", ["activity_date"], cluster_by=["user_id"], tasks=_more_tasks(lines))


def _more_tasks(lines: DataFrame) -> list[int]:
    """How many tasks a shuffle of whole lines takes to sort them in memory; nothing where the session's own number will do."""
    need = math.ceil(lines.count() / LINES_PER_TASK)
    return [need] if need > int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []


def silver_latest_upsert(spark: SparkSession, data_dir: str, max_exports: int | None = None) -> DataFrame:
    """Silver with one current line per user and day, merged export by export."""
    lake = lake_for(spark, data_dir)
    while silver_latest_run(spark, data_dir, lake, max_exports):
        pass
    stored = lake.read("silver_latest")
    return conform(stored, clean_usage(read_usage_lines(spark, data_dir)).schema, keep_extra=False)


def rollup_run(spark: SparkSession, data_dir: str, lake: Lake, max_exports: int | None = None,
               stop_before_log: bool = False) -> int:
    """Fold one batch of exports into the per-key running sums and counts.

    State snapshots are written under ``run=<n>``; the log row naming run n is
    the commit, so a snapshot left by a stop before logging is ignored and
    rewritten. Only the previous snapshot (one row per key) and the new lines
    are read.
    """
    log = lake.read_or_none("rollup_log")
    last = log.agg(F.max("run")).first()[0] if log is not None else None
    pending = _pending_exports(spark, data_dir, lake, "rollup_log", max_exports).checkpoint(eager=True)
    n = pending.count()
    if n == 0:
        return 0
    partials = rollup_partials(clean_usage(_lines_of(spark, data_dir, pending)))
    state = partials if last is None else merge_partials(lake.read(f"rollup_state/run={last}"), partials)
    if last is None:
        state = merge_partials(partials)
    run = (last or 0) + 1
    state.write.mode("overwrite").parquet(lake.path(f"rollup_state/run={run}"))
    if not stop_before_log:
        _log(lake, pending, "rollup_log", run)
    return n


def incremental_user_rollup(spark: SparkSession, data_dir: str, max_exports: int | None = None) -> DataFrame:
    """Per-user rollup kept current export by export from stored running sums."""
    lake = lake_for(spark, data_dir)
    while rollup_run(spark, data_dir, lake, max_exports):
        pass
    last = lake.read("rollup_log").agg(F.max("run")).first()[0]
    return finish_rollup(lake.read(f"rollup_state/run={last}"))
