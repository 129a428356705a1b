"""The day on which a user's daily use stepped up or down."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Days that each part needs at least.
LEAST_DAYS = 7


def level_shifts(days: DataFrame, value: str = "daily_active_minutes", least: int = LEAST_DAYS) -> DataFrame:
    """One row per user: the cut of their days into two parts whose values lie closest to their means.

    ``days`` has one row per ``user_id`` and ``activity_date`` with a whole
    number in ``value``; days without one are left out, and so are users with
    fewer than ``2 * least`` days. A user's days are gathered in one row, which
    the calendar bounds, and walked through once.

    The cut with the least squared distance is the one with the largest
    D * D / (k * (n - k)), where k of n days come before it and D is n times
    their sum less k times the whole sum. Whole numbers compare it exactly;
    the earliest of equal cuts stays.
    """
    whole = lambda c: c.cast("decimal(19,0)")
    users = (
        days.where(F.col("user_id").isNotNull() & F.col(value).isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(value).cast("bigint").alias("total"),
            F.sum(whole(F.col(value)) * F.col(value)).alias("squares"),
            F.array_sort(F.collect_list(F.struct("activity_date", F.col(value).cast("bigint").alias("value")))).alias("days"),
        )
        .where(F.col("n") >= 2 * least)
    )

    def state(before, earlier, cut, cut_sum, distance, weight):
        return F.struct(
            before.cast("bigint").alias("before"), earlier.cast("bigint").alias("earlier"), cut.cast("bigint").alias("cut"),
            cut_sum.cast("bigint").alias("cut_sum"), distance.cast("decimal(38,0)").alias("distance"), weight.cast("decimal(19,0)").alias("weight"),
        )

    def step(best, day):
        k, earlier = best["before"], best["earlier"]
        apart = whole(earlier * F.col("n") - F.col("total") * k)
        distance, weight = apart * apart, whole(k * (F.col("n") - k))
        better = (k >= least) & (F.col("n") - k >= least) & (distance * best["weight"] > best["distance"] * weight)
        pick = lambda new, old: F.when(better, new).otherwise(best[old])
        return state(k + 1, earlier + day["value"], pick(k, "cut"), pick(earlier, "cut_sum"), pick(distance, "distance"), pick(weight, "weight"))

    start = state(F.lit(0), F.lit(0), F.lit(0), F.lit(0), F.lit(-1), F.lit(1))
    found = users.withColumn("best", F.aggregate("days", start, step)).select("*", "best.*")
    after = F.col("n") - F.col("cut")
    spread = (F.col("squares") * F.col("n") - whole(F.col("total")) * F.col("total")).cast("double")
    return found.select(
        "user_id",
        F.element_at("days", (F.col("cut") + 1).cast("int"))["activity_date"].alias("shift_date"),
        F.col("cut").alias("days_before"),
        after.alias("days_after"),
        (F.col("cut_sum") / F.col("cut")).alias("minutes_before"),
        ((F.col("total") - F.col("cut_sum")) / after).alias("minutes_after"),
        F.when(spread > 0, F.least(F.col("distance").cast("double") / F.col("weight").cast("double") / spread, F.lit(1.0))).alias("clarity"),
    )
