"""Features and risk labels of users in successive spans of days, as known on a given date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.encodings import tier_from_percentile
from pulseboard.operators.features import RATIO_FEATURES, ratio_columns
from pulseboard.operators.ranking import grouped_percent_rank
from pulseboard.schemas import SCORE_COLUMN, TIER_COLUMN, USER_MEASURES

SPAN_DAYS = 28
#: The span learnt from, the present one, and the one to come.
SPANS = ["earlier", "present", "next"]


def span_features(silver: DataFrame, as_of: dt.date, days: int = SPAN_DAYS) -> DataFrame:
    """Per span and user: the ten model features, and ``high``, whether the user ranks among the span's high-risk ones.

    The next span starts at ``as_of``. The earlier two know only lines
    exported before that date (UTC), so what arrives later changes nothing in
    them. Age and gender come from the user's last line of the span.
    """
    begin = lambda k: as_of + dt.timedelta(days=(k - 2) * days)
    day = F.col("activity_date")
    span = F.lit(None).cast("string")
    for k, name in enumerate(SPANS):
        span = F.when((day >= F.lit(begin(k))) & (day < F.lit(begin(k + 1))), F.lit(name)).otherwise(span)
    cut = F.timestamp_seconds(F.lit((as_of - dt.date(1970, 1, 1)).days * 86400))
    known = (day >= F.lit(as_of)) | (F.col("exported_at") < cut)
    lines = silver.where(F.col("user_id").isNotNull() & (day >= F.lit(begin(0))) & (day < F.lit(begin(3))) & known)
    last = F.max_by(F.struct("age", "gender"), F.struct("activity_date", "exported_at", "record_id")).alias("last")
    users = (
        lines.groupBy(span.alias("span"), "user_id")
        .agg(*[F.avg(src).alias(out) for src, out in USER_MEASURES], last)
        .select("*", "last.*")
        .drop("last")
    )
    ranked = grouped_percent_rank(users, ["span"], SCORE_COLUMN).withColumn(TIER_COLUMN, tier_from_percentile("risk_percentile"))
    derived = ratio_columns()
    columns = [derived[c].alias(c) if c in derived else F.col(c) for c in RATIO_FEATURES]
    return ranked.select("span", "user_id", *columns, derived["label"].alias("high"))


def spans_side_by_side(spans: DataFrame) -> DataFrame:
    """One row per user: the features of the earlier and the present span as structs, and ``high`` of the present and next one."""
    of = lambda span, value: F.max(F.when(F.col("span") == span, value))
    features = F.struct(*RATIO_FEATURES)
    return spans.groupBy("user_id").agg(
        of("earlier", features).alias("earlier"),
        of("present", features).alias("present"),
        of("present", F.col("high")).alias("high_now"),
        of("next", F.col("high")).alias("actual_high"),
    )
