"""Dated versions of the attributes that users report day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def attribute_versions(days: DataFrame, attributes: list[str]) -> DataFrame:
    """One row per user and stretch of days with equal attributes.

    ``days`` has one row per ``user_id`` and ``activity_date``. A NULL takes
    the value of the nearest earlier day that has one, else of the nearest
    later day. Any change starts a version, also a return to earlier values;
    days without a row do not end one. All steps group by user, so rows are
    shuffled once, and a user has no more rows than the calendar has days.
    """
    in_order = Window.partitionBy("user_id").orderBy("activity_date")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    ahead = in_order.rowsBetween(0, Window.unboundedFollowing)
    filled = days.select(
        "user_id",
        "activity_date",
        *[F.coalesce(F.last(a, True).over(so_far), F.first(a, True).over(ahead)).alias(a) for a in attributes],
    )
    values = F.struct(*attributes)
    before = F.lag(values).over(in_order)
    changed = before.isNull() | ~values.eqNullSafe(before)
    versions = (
        filled.withColumn("changed", changed.cast("int"))
        .withColumn("version", F.sum("changed").over(so_far))
        .groupBy("user_id", "version")
        .agg(
            F.min("activity_date").alias("valid_from"),
            *[F.first(a).alias(a) for a in attributes],  # equal within a version
            F.count(F.lit(1)).alias("active_days"),
        )
    )
    following = F.lead("valid_from").over(Window.partitionBy("user_id").orderBy("valid_from"))
    return versions.withColumn("valid_to", F.date_sub(following, 1)).select(
        "user_id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), *attributes, "active_days"
    )
