"""Data-quality audits of the landed usage lines and export manifest."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from pulseboard.functions.timecols import hours_between, utc_date
from pulseboard.schemas import USAGE_SCHEMA, type_name

# Lines more than this many days behind their export's date count as late.
LATE_AFTER_DAYS = 2


def duplicate_line_audit(raw: DataFrame) -> DataFrame:
    """User-days that arrived as more than one line: re-deliveries versus versions."""
    agg = raw.groupBy("user_id", "activity_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("record_id").alias("distinct_records"),
        F.min("exported_at").alias("first_exported_at"),
        F.max("exported_at").alias("last_exported_at"),
    )
    return agg.where(F.col("lines") > 1).select(
        "user_id",
        "activity_date",
        "lines",
        "distinct_records",
        (F.col("lines") - F.col("distinct_records")).alias("repeated_lines"),
        "first_exported_at",
        "last_exported_at",
    )


def lag_days(exported_at: str = "exported_at", activity_date: str = "activity_date") -> F.Column:
    """Days between the activity day and the UTC date of its export."""
    return F.datediff(utc_date(exported_at), F.col(activity_date))


def export_manifest_audit(raw: DataFrame, exports: DataFrame) -> DataFrame:
    """Reconcile manifest files with the lines that came in them.

    Lines are aggregated per export before the join, so the full outer join
    pairs two tables with one row per export file.
    """
    per_export = raw.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("record_id").alias("distinct_records"),
        F.min("activity_date").alias("first_activity_date"),
        F.max("activity_date").alias("last_activity_date"),
        F.count_if(lag_days() > LATE_AFTER_DAYS).alias("late_lines"),
    )
    manifest = exports.select(
        "export_id",
        F.lit(True).alias("in_manifest"),
        hours_between("cut_at", "delivered_at").alias("delivery_delay_hours"),
    )
    joined = manifest.join(per_export, "export_id", "full_outer")
    return joined.select(
        "export_id",
        F.coalesce("in_manifest", F.lit(False)).alias("in_manifest"),
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce("distinct_records", F.lit(0)).cast("bigint").alias("distinct_records"),
        (F.coalesce("line_count", F.lit(0)) - F.coalesce("distinct_records", F.lit(0))).cast("bigint").alias("repeated_lines"),
        "first_activity_date",
        "last_activity_date",
        "delivery_delay_hours",
        F.coalesce("late_lines", F.lit(0)).cast("bigint").alias("late_lines"),
    )


def late_arrival_profile(raw: DataFrame) -> DataFrame:
    """Per activity day: lines, on-time and late lines, and the largest lag."""
    lag = lag_days()
    return raw.groupBy("activity_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(lag <= LATE_AFTER_DAYS).alias("on_time_lines"),
        F.count_if(lag > LATE_AFTER_DAYS).alias("late_lines"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def top_users_by_lines(raw: DataFrame, k: int = 20) -> DataFrame:
    """The k users with the most lines, ties to the smaller id.

    The per-user counts are reduced with a top-k (per-partition heaps merged
    into one of size k), so no step orders all users.
    """
    all_lines = raw.count()  # one number for the share denominator
    per_user = raw.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("activity_date").alias("active_days"),
    )
    top = per_user.orderBy(F.col("lines").desc(), F.col("user_id").asc()).limit(k)
    ranked = top.select(
        "user_id",
        "lines",
        "active_days",
        (F.col("lines") / F.lit(float(all_lines))).alias("share"),
        F.row_number().over(Window.orderBy(F.col("lines").desc(), F.col("user_id").asc())).cast("int").alias("rank_position"),
    )
    return ranked


SCHEMA_CHECK_DDL = "column_name string, declared_type string, found_type string, status string, position int"
# From harmless to worst.
STATUSES = ["ok", "extra", "type_mismatch", "missing"]


def schema_check_rows(found: T.StructType, declared: T.StructType = USAGE_SCHEMA) -> list[tuple]:
    """Compare a found schema with the declared one, column by column."""
    found_pos = {f.name: (i + 1, type_name(f.dataType)) for i, f in enumerate(found.fields)}
    declared_types = {f.name: type_name(f.dataType) for f in declared.fields}
    rows = []
    for name in list(declared_types) + [n for n in found_pos if n not in declared_types]:
        d = declared_types.get(name)
        pos, ft = found_pos.get(name, (None, None))
        if d is None:
            status = "extra"
        elif ft is None:
            status = "missing"
        elif d == ft:
            status = "ok"
        else:
            status = "type_mismatch"
        rows.append((name, d, ft, status, pos))
    return rows


def layouts_check_rows(found: Iterable[T.StructType], declared: T.StructType = USAGE_SCHEMA) -> list[tuple]:
    """The same for files of several layouts: each column with its worst status among them."""
    worst: dict[str, tuple] = {}
    for schema in found:
        for row in schema_check_rows(schema, declared):
            if row[0] not in worst or STATUSES.index(row[3]) > STATUSES.index(worst[row[0]][3]):
                worst[row[0]] = row
    return list(worst.values())


def raw_schema_check(spark: SparkSession, found: Iterable[T.StructType], declared: T.StructType = USAGE_SCHEMA) -> DataFrame:
    """One row per declared or present column with its worst status among the layouts found."""
    return spark.createDataFrame(layouts_check_rows(found, declared), SCHEMA_CHECK_DDL)


class SchemaMismatch(ValueError):
    """The landed columns do not match the declared export schema."""


def require_declared_schema(
    *found: T.StructType, declared: T.StructType = USAGE_SCHEMA, allow_extra: bool = True
) -> None:
    """Block a load when a declared column is missing or of another type in any layout found.

    Extra columns pass through the bronze layer unless ``allow_extra`` is off.
    """
    allowed = {"ok", "extra"} if allow_extra else {"ok"}
    bad = [r for r in layouts_check_rows(found, declared) if r[3] not in allowed]
    if bad:
        raise SchemaMismatch(f"landed columns differ from the declared schema: {bad}")


CHANGING_MEASURES = [
    "daily_active_minutes", "sessions_per_day", "time_on_reels_per_day", "time_on_feed_per_day",
    "average_session_length_minutes", "user_engagement_score",
]


def late_line_impact(lines: DataFrame) -> DataFrame:
    """Per activity day and measure: user-days that late or corrected lines added or changed.

    Takes cleaned lines. A user-day's first figure comes from its earliest
    export, its final figure from its latest; of lines exported together the
    one with the largest id counts. One aggregate finds both, so repeated
    copies of a line change nothing.
    """
    value = lambda c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")).alias(c)
    figures = F.struct(*[value(c) for c in CHANGING_MEASURES])
    user_days = (
        lines.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "activity_date")
        .agg(
            F.min_by(figures, F.struct("exported_at", -F.col("record_id"))).alias("first"),
            F.max_by(figures, F.struct("exported_at", "record_id")).alias("final"),
            F.min("exported_at").alias("exported_at"),
        )
        .withColumn("added", F.coalesce(lag_days() > LATE_AFTER_DAYS, F.lit(False)))
    )
    measures = F.array(
        *[F.struct(F.lit(c).alias("measure"), F.col(f"first.{c}").alias("was"), F.col(f"final.{c}").alias("now")) for c in CHANGING_MEASURES]
    )
    revised = ~F.col("added") & ~F.col("was").eqNullSafe(F.col("now"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    change = F.abs(F.coalesce("now", F.lit(0.0)) - F.coalesce("was", F.lit(0.0)))
    return (
        user_days.select("activity_date", "added", F.inline(measures))
        .groupBy("activity_date", "measure")
        .agg(
            F.count(F.lit(1)).alias("user_days"),
            F.count_if("added").alias("added"),
            F.count_if(revised).alias("revised"),
            total(F.when(~F.col("added"), F.col("was"))).alias("first_total"),
            total("now").alias("final_total"),
            total(F.when(revised, change)).alias("revised_by"),
        )
    )
