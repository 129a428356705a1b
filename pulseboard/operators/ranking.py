"""Global percent rank of engagement scores, exact and approximate, and risk tiers.

``percent_rank().over(Window.orderBy(...))`` with no partition key moves every
row into one task. The exact rank here never does: it only needs, for each
distinct score, how many rows have a strictly higher score.

1. Count rows per distinct score (hash aggregate; a hot score is one row).
2. Cut the distinct scores into descending range buckets at approximate
   quantiles. Equal scores share a bucket; NULL gets the last bucket. The cuts
   only balance the work, they never change the result.
3. Bucket totals (one number per bucket, a few hundred at most) give each
   bucket the number of rows ahead of it, as a literal lookup array.
4. Inside a bucket a running sum over its distinct scores adds the rows ahead
   within the bucket.
5. percentile = rows_ahead / max(n - 1, 1), joined back on the score with
   NULL-safe equality. The score table is broadcast only when its counted size
   is below a limit; otherwise a shuffle join runs, and adaptive skew-join
   splitting takes care of a score that holds a large share of the rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pulseboard.functions.encodings import tier_from_percentile
from pulseboard.schemas import SCORE_COLUMN, TIER_COLUMN

# Distinct scores per range bucket the running sum aims for.
TARGET_SCORES_PER_BUCKET = 500_000
MAX_BUCKETS = 512
# Largest distinct-score table broadcast to the join back (two 8-byte fields a
# row, about 64 MB at the limit); above it the join shuffles.
BROADCAST_SCORE_ROWS = 4_000_000


def _descending_bucket(score: Column, cuts_desc: list[float]) -> Column:
    """Number of cuts strictly above the score: a balanced CASE tree of depth log2(K).

    NaN sorts above every number in Spark, so it lands in bucket 0 as it should.
    """
    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(F.lit(cuts_desc[mid]) > score, search(mid + 1, hi)).otherwise(search(lo, mid))

    return search(0, len(cuts_desc))


def score_rows_ahead(df: DataFrame, score_col: str = SCORE_COLUMN) -> tuple[DataFrame, int, int]:
    """One row per distinct score with the number of rows strictly ahead of it.

    Returns the table (score, rows_ahead), the total row count n and the
    number of distinct scores.
    """
    counts = df.groupBy(F.col(score_col).alias("score")).agg(F.count(F.lit(1)).alias("cnt"))
    counts = counts.checkpoint(eager=True)  # read three times below; lineage cut

    # One pass: distinct-score count, row count and a quantile grid of the scores.
    grid = [i / MAX_BUCKETS for i in range(1, MAX_BUCKETS)]
    stats = counts.agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.sum("cnt").alias("n_total"),
        F.percentile_approx("score", grid, 10_000).alias("q"),  # cuts only balance buckets
    ).first()
    n_distinct, n_total = stats["n_distinct"], int(stats["n_total"] or 0)

    n_buckets = max(1, min(MAX_BUCKETS, n_distinct // TARGET_SCORES_PER_BUCKET))
    cuts: list[float] = []
    if n_buckets > 1 and stats["q"]:
        step = MAX_BUCKETS / n_buckets
        picked = [stats["q"][int(round(k * step)) - 1] for k in range(1, n_buckets)]
        # NaN scores need no cut (they sort above every number, into bucket 0),
        # and a NaN among the cuts would leave the sorted list out of order.
        cuts = sorted({c for c in picked if c is not None and not math.isnan(c)}, reverse=True)
    null_bucket = len(cuts) + 1
    bucket = F.when(F.col("score").isNull(), F.lit(null_bucket)).otherwise(_descending_bucket(F.col("score"), cuts))
    bucketed = counts.withColumn("bucket", bucket)

    # Rows per bucket: at most MAX_BUCKETS + 1 numbers, so they are collected
    # and turned into a literal array of offsets (rows in earlier buckets).
    totals = dict(bucketed.groupBy("bucket").agg(F.sum("cnt")).collect())
    offsets, running = [], 0
    for b in range(null_bucket + 1):
        offsets.append(running)
        running += int(totals.get(b, 0) or 0)
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets]), F.col("bucket") + 1)
    within = Window.partitionBy("bucket").orderBy(F.col("score").desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ahead = bucketed.select(
        "score",
        (offset + F.coalesce(F.sum("cnt").over(within), F.lit(0))).alias("rows_ahead"),
    )
    return ahead, n_total, n_distinct


def global_percent_rank(
    df: DataFrame, score_col: str = SCORE_COLUMN, out_col: str = "risk_percentile", materialize: bool = True
) -> DataFrame:
    """Add (rank - 1) / (n - 1) over all rows by descending score; 0 when n is 1.

    Equal scores share a value; NULL scores rank after every non-NULL score
    and count in n. The result does not depend on partitioning.

    The input is read twice (score counts, then the join back); with
    ``materialize`` it is checkpointed first, so an input computed from raw
    lines (the user rollup) is computed once.
    """
    if materialize:
        df = df.checkpoint(eager=True)
    ahead, n_total, n_distinct = score_rows_ahead(df, score_col)
    ranks = ahead.select(
        F.col("score").alias("__score"),
        (F.col("rows_ahead") / F.lit(float(max(n_total - 1, 1)))).alias(out_col),
    )
    if n_distinct <= BROADCAST_SCORE_ROWS:
        ranks = F.broadcast(ranks)
    joined = df.join(ranks, F.col(score_col).eqNullSafe(F.col("__score")), "left")
    return joined.drop("__score")


def risk_segmentation(users: DataFrame, high: float = 0.20, medium: float = 0.50) -> DataFrame:
    """Rank every user row into a global percentile and a High/Medium/Low tier."""
    ranked = global_percent_rank(users, SCORE_COLUMN, "risk_percentile")
    return ranked.withColumn(TIER_COLUMN, tier_from_percentile("risk_percentile", high, medium))


# Grid of the approximate score distribution and the sketch's accuracy.
APPROX_GRID = 200
APPROX_ACCURACY = 10_000


def approx_percent_rank(df: DataFrame, score_col: str = SCORE_COLUMN, out_col: str = "risk_percentile") -> DataFrame:
    """Percent rank from an approximate score distribution, within 0.01 of exact.

    One aggregate pass builds a quantile sketch (mergeable partial sketches, no
    sort, no shuffle of rows); each row then looks up its score's estimated
    share of rows at or below it. Error: at most 1/grid + 1/accuracy of the
    non-NULL rows, i.e. about 0.0051 * n / (n - 1). Equal scores get equal
    values and a higher score never a larger one.
    """
    probs = [j / APPROX_GRID for j in range(1, APPROX_GRID + 1)]
    df = df.checkpoint(eager=True)  # read by the sketch pass and by the projection
    s = F.col(score_col)
    numeric = F.when(~F.isnan(s), s)  # NaN sorts above every number; it is counted apart
    stats = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(numeric).alias("n_num"),
        F.count_if(F.isnan(s)).alias("n_nan"),
        F.percentile_approx(numeric, probs, APPROX_ACCURACY).alias("q"),
    ).first()
    n, n_num, n_nan = stats["n"], stats["n_num"], stats["n_nan"]
    denom = float(max(n - 1, 1))
    pairs = [(p, v) for p, v in zip(probs, stats["q"] or []) if v is not None]
    # share_at_or_below(v) = largest grid probability whose quantile value is <= v.
    values = sorted({v for _, v in pairs})
    share_at: dict[float, float] = {}
    for p, v in pairs:
        share_at[v] = max(share_at.get(v, 0.0), p)

    # Binary search over the distinct quantile values, as in the exact rank.
    def search(lo: int, hi: int) -> Column:  # answer: index of the largest value <= s, or -1
        if lo > hi:
            return F.lit(-1)
        if lo == hi:
            return F.when(F.lit(values[lo]) <= s, F.lit(lo)).otherwise(F.lit(-1))
        mid = (lo + hi + 1) // 2
        return F.when(F.lit(values[mid]) <= s, search(mid, hi)).otherwise(search(lo, mid - 1))

    shares = F.array(*[F.lit(share_at[v]) for v in values]) if values else F.array(F.lit(0.0))
    idx = search(0, len(values) - 1) if values else F.lit(-1)
    share = F.when(idx < 0, F.lit(0.0)).otherwise(F.element_at(shares, idx + 1))
    ahead = (
        F.when(s.isNull(), F.lit(float(n_num + n_nan)))
        .when(F.isnan(s), F.lit(0.0))
        .otherwise(F.lit(float(n_nan)) + F.lit(float(n_num)) * (F.lit(1.0) - share))
    )
    pct = ahead / F.lit(denom)
    return df.withColumn(out_col, pct)


def approx_risk_tiers(users: DataFrame, high: float = 0.20, medium: float = 0.50) -> DataFrame:
    """Risk tiers from the approximate percent rank; no global sort."""
    ranked = approx_percent_rank(users, SCORE_COLUMN, "risk_percentile")
    return ranked.withColumn(TIER_COLUMN, tier_from_percentile("risk_percentile", high, medium))


# Quantile cuts per group for the grouped rank; duplicates collapse.
GROUP_BUCKETS = 64
# Largest number of groups whose cuts are broadcast.
BROADCAST_GROUPS = 100_000


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on keys where NULL matches NULL; keeps the left side's key columns."""
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        part = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = part if cond is None else cond & part
    return left.join(renamed, cond).drop(*[f"__r_{k}" for k in keys])


def grouped_rows_ahead(counts: DataFrame, groups: list[str]) -> DataFrame:
    """Add ``rows_ahead`` (rows of the group with a higher score) and ``n_group`` to distinct scores.

    ``counts`` has one row per group and ``score`` with its number of rows,
    ``cnt``, and is read twice. The scores of a group are cut into range
    buckets at its approximate quantiles; rows ahead come from per-bucket
    offsets plus a running sum inside the bucket. No task holds a whole group,
    so a group with a third of the rows is spread over its buckets.
    """
    grid = [i / GROUP_BUCKETS for i in range(1, GROUP_BUCKETS)]
    per_group = counts.groupBy(*groups).agg(
        F.sum("cnt").alias("n_group"),
        F.array_sort(F.array_distinct(F.percentile_approx("score", grid, 10_000)), lambda a, b: F.when(a > b, -1).when(a < b, 1).otherwise(0)).alias("cuts"),
    )
    n_groups = per_group.count()
    per_group_b = F.broadcast(per_group) if n_groups <= BROADCAST_GROUPS else per_group
    bucketed = _join_null_safe(counts, per_group_b, groups).withColumn(
        "bucket",
        F.when(F.col("score").isNull(), F.lit(GROUP_BUCKETS + 1)).otherwise(
            F.size(F.filter(F.coalesce(F.col("cuts"), F.array().cast("array<double>")), lambda c: c > F.col("score")))
        ),
    )
    totals = bucketed.groupBy(*groups, "bucket").agg(F.sum("cnt").alias("bucket_rows"))
    # One row per (group, bucket): at most GROUP_BUCKETS + 2 rows in each window partition.
    offsets = totals.select(
        *groups,
        "bucket",
        F.coalesce(
            F.sum("bucket_rows").over(
                Window.partitionBy(*groups).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("offset"),
    )
    offsets = F.broadcast(offsets) if n_groups <= BROADCAST_GROUPS // (GROUP_BUCKETS + 2) else offsets
    within = Window.partitionBy(*groups, "bucket").orderBy(F.col("score").desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ahead = F.col("offset") + F.coalesce(F.sum("cnt").over(within), F.lit(0))
    return _join_null_safe(bucketed, offsets, [*groups, "bucket"]).select(
        *[F.col(c) for c in counts.columns], ahead.alias("rows_ahead"), "n_group"
    )


def grouped_percent_rank(
    df: DataFrame, groups: list[str], score_col: str = SCORE_COLUMN, out_col: str = "risk_percentile"
) -> DataFrame:
    """Percent rank by descending score within each group, distributed.

    The same scheme as the global rank, per group: distinct (group, score)
    counts are ranked and the result is joined back on (group, score). Equal
    scores share a value, NULL scores rank last, and a group of one row gets 0.
    """
    df = df.checkpoint(eager=True)
    counts = df.groupBy(*groups, F.col(score_col).alias("score")).agg(F.count(F.lit(1)).alias("cnt"))
    ranks = grouped_rows_ahead(counts.checkpoint(eager=True), groups).select(
        *[F.col(g).alias(f"__g_{g}") for g in groups],
        F.col("score").alias("__score"),
        (F.col("rows_ahead") / F.greatest(F.col("n_group") - 1, F.lit(1)).cast("double")).alias(out_col),
    )
    cond = F.col(score_col).eqNullSafe(F.col("__score"))
    for g in groups:
        cond = cond & F.col(g).eqNullSafe(F.col(f"__g_{g}"))
    joined = df.join(ranks, cond, "left")
    return joined.drop("__score", *[f"__g_{g}" for g in groups])
