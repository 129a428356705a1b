"""Approximate aggregates with stated error bounds, for very large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation (the bound below is 5 of these).
DISTINCT_RSD = 0.01
# Below this estimate the count is recomputed exactly.
EXACT_BELOW = 200
QUANTILE_ACCURACY = 10_000


def approx_distinct_users_by_country(raw: DataFrame, group: str = "country") -> DataFrame:
    """Line count and estimated distinct users per country.

    A HyperLogLog++ sketch per group (fixed memory, merged map-side) gives the
    estimate. Groups whose estimate is small are then counted exactly over
    their own distinct (group, user) pairs, which are few by definition, so
    small groups are exact and large ones are within a few sketch errors.
    """
    est = raw.groupBy(group).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("user_id", DISTINCT_RSD).alias("approx_users"),
    )
    est = est.checkpoint(eager=True)  # read twice below; one row per group
    small = est.where(F.col("approx_users") < EXACT_BELOW).select(group)
    n_small = small.count()
    small = F.broadcast(small) if n_small <= 100_000 else small
    exact = (
        raw.join(small, raw[group].eqNullSafe(small[group]), "left_semi")
        .groupBy(group)
        .agg(F.count_distinct("user_id").alias("exact_users"))
    )
    joined = est.join(exact, est[group].eqNullSafe(exact[group]), "left").select(
        est[group], est["lines"], est["approx_users"], exact["exact_users"]
    )
    return joined.select(
        group,
        "lines",
        F.coalesce(F.col("exact_users"), F.col("approx_users")).cast("bigint").alias("approx_users"),
    )


def approx_minutes_quantiles(silver: DataFrame, group: str = "country", col: str = "daily_active_minutes") -> DataFrame:
    """Median, 90th and 99th percentile of cleaned minutes per group, rank error 1e-4."""
    agg = silver.groupBy(group).agg(
        F.count(col).alias("values"),
        F.percentile_approx(col, [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
    )
    return agg.select(
        group,
        "values",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )
