"""Model-ready feature tables, label encodings, splits and their audits.

All of these are row-wise projections of the segmentation table plus small
aggregates; none needs a join, because the split is a pure function of the
user id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pulseboard.functions.encodings import (
    binary_label,
    gender_binary,
    gender_ternary,
    split_bucket,
    split_name,
    three_class_label,
)
from pulseboard.schemas import TIER_COLUMN

# Usage averages shared by every feature set, in the models' vector order.
USAGE_FEATURES = [
    "avg_daily_minutes",
    "avg_sessions_per_day",
    "avg_feed_time",
    "avg_reels_time",
    "avg_session_length",
]
# Seven features of the three-class tier forest.
TIER_FEATURES = USAGE_FEATURES + ["age", "gender_encoded"]
# Ten features of the binary high-risk models.
RATIO_FEATURES = USAGE_FEATURES + ["reels_ratio", "feed_ratio", "session_ratio", "age_scaled", "gender_encoded"]

RATIO_EPSILON = 1e-6
SPLIT_SEED = 42
TEST_FROM_BUCKET = 80


def high_risk_feature_table(seg: DataFrame) -> DataFrame:
    """Binary high-risk flag beside five usage averages and age."""
    return seg.select(
        binary_label(TIER_COLUMN).alias("is_high_risk"),
        "avg_daily_minutes",
        "avg_sessions_per_day",
        "avg_reels_time",
        "avg_feed_time",
        "avg_session_length",
        "age",
    )


def tier_feature_table(seg: DataFrame) -> DataFrame:
    """Seven features with the three-class tier label (Low 0, Medium 1, else 2)."""
    return seg.select(
        "user_id",
        *USAGE_FEATURES,
        "age",
        gender_ternary("gender").alias("gender_encoded"),
        three_class_label(TIER_COLUMN).alias("label"),
    )


def _ratio(num: str, eps: float) -> F.Column:
    return F.try_divide(F.col(num), F.col("avg_daily_minutes") + F.lit(eps))


def ratio_columns(eps: float = RATIO_EPSILON) -> dict:
    """Derived columns of the ten-feature binary table."""
    return {
        "reels_ratio": _ratio("avg_reels_time", eps),
        "feed_ratio": _ratio("avg_feed_time", eps),
        "session_ratio": _ratio("avg_session_length", eps),
        "age_scaled": F.col("age") / F.lit(100.0),
        "gender_encoded": gender_binary("gender"),
        "label": binary_label(TIER_COLUMN),
    }


def ratio_feature_table(seg: DataFrame, eps: float = RATIO_EPSILON) -> DataFrame:
    """Usage ratios, scaled age, gender flag and the binary high-risk label."""
    derived = ratio_columns(eps)
    return seg.select(
        "user_id",
        "country",
        "age",
        *USAGE_FEATURES,
        *[derived[c].alias(c) for c in ["reels_ratio", "feed_ratio", "session_ratio", "age_scaled", "gender_encoded", "label"]],
    )


def tier_label_audit(seg: DataFrame) -> DataFrame:
    """Rows per (tier, three-class label, binary label) combination."""
    return seg.groupBy(
        TIER_COLUMN,
        three_class_label(TIER_COLUMN).alias("three_class_label"),
        binary_label(TIER_COLUMN).alias("binary_label"),
    ).agg(F.count(F.lit(1)).alias("rows"))


def gender_encoding_audit(seg: DataFrame) -> DataFrame:
    """Rows per cleaned gender value with its ternary and binary codes."""
    return seg.groupBy(
        "gender",
        gender_ternary("gender").alias("ternary_code"),
        gender_binary("gender").alias("binary_code"),
    ).agg(F.count(F.lit(1)).alias("rows"))


def _with_share(counts: DataFrame, count_col: str, out: str, pct: bool = False) -> DataFrame:
    """Add each row's share of the total; ``counts`` is an already grouped, tiny table."""
    total = F.sum(count_col).over(Window.partitionBy())
    share = F.col(count_col) / total
    if pct:
        share = F.round(share * F.lit(100.0), 2)
    return counts.withColumn(out, share)


def binary_label_distribution(seg: DataFrame) -> DataFrame:
    """Class balance of the binary label: rows and share per value."""
    counts = seg.groupBy(binary_label(TIER_COLUMN).alias("is_high_risk")).agg(F.count(F.lit(1)).alias("rows"))
    return _with_share(counts, "rows", "share")


def with_split(df: DataFrame, seed: int = SPLIT_SEED, test_from: int = TEST_FROM_BUCKET) -> DataFrame:
    """Tag each row with its user's stable train/test split."""
    bucket = split_bucket("user_id", seed)
    return df.withColumn("split", split_name(bucket, test_from))


def keyed_split(users: DataFrame, seed: int = SPLIT_SEED, test_from: int = TEST_FROM_BUCKET) -> DataFrame:
    """One row per distinct user id (NULL once) with its hash bucket and split."""
    ids = users.select("user_id").distinct()
    bucket = split_bucket("user_id", seed)
    return ids.select("user_id", bucket.alias("bucket"), split_name(bucket, test_from).alias("split"))


def complete_features(features: list[str]) -> F.Column:
    """True when no feature is NULL (NaN counts as present)."""
    cond = F.lit(True)
    for c in features:
        cond = cond & F.col(c).isNotNull()
    return cond


def without_nan(features: list[str]) -> F.Column:
    """True when no feature is NaN."""
    cond = F.lit(True)
    for c in features:
        cond = cond & ~F.isnan(F.col(c).cast("double"))
    return cond


def missing_features(features: list[str]) -> F.Column:
    """Names of the NULL features, in feature order."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in features]))


def incomplete_feature_rows(ratio: DataFrame, features: list[str] = RATIO_FEATURES) -> DataFrame:
    """Rows that no model can use, naming the missing features."""
    return ratio.where(~complete_features(features)).select(
        "user_id", "country", "age", missing_features(features).alias("missing_features")
    )


def split_summary(ratio: DataFrame, features: list[str] = RATIO_FEATURES) -> DataFrame:
    """Per split: usable rows, skipped rows, positives and the majority-class rate."""
    ok = complete_features(features)
    per_split = with_split(ratio).groupBy("split").agg(
        F.count_if(ok).alias("rows"),
        F.count_if(~ok).alias("skipped_rows"),
        F.count_if(ok & (F.col("label") == 1)).alias("positive_rows"),
    )
    both = ratio.sparkSession.createDataFrame([("train",), ("test",)], "split string")
    out = both.join(per_split, "split", "left").select(
        "split",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["rows", "skipped_rows", "positive_rows"]],
    )
    majority = F.greatest(F.col("positive_rows"), F.col("rows") - F.col("positive_rows"))
    return out.withColumn("majority_rate", F.try_divide(majority.cast("double"), F.col("rows").cast("double")))


def assembled_features(ratio: DataFrame, features: list[str] = RATIO_FEATURES) -> DataFrame:
    """Complete rows with their ten features packed, in order, into one array."""
    packed = F.array(*[F.col(c).cast("double") for c in features])
    return with_split(ratio.where(complete_features(features))).select(
        "user_id", "country", packed.alias("features"), "label", "split"
    )


def random_row_split(ratio: DataFrame, weights=(0.8, 0.2), seed: int = SPLIT_SEED) -> DataFrame:
    """Random 80/20 row split with a seed, an alternative to the keyed split.

    ``ratio`` should be materialised first: a split of a recomputed input can
    lose or repeat rows when the recomputation orders them differently.
    """
    train, test = ratio.select("user_id", "country", "age", "label").randomSplit(list(weights), seed)
    return train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))
