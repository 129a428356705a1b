"""Hand-written inputs for the cleaning, ranking, join and encoding rules.

All rows are made up for these tests.
"""

import math
import random

import pyspark.sql.functions as F
import pytest
from pyspark.sql import Window

from pulseboard.functions.cleaning import null_above, null_outside, title_case, yes_no
from pulseboard.functions.encodings import (
    age_band,
    binary_label,
    gender_binary,
    gender_ternary,
    split_bucket,
    three_class_label,
)
from pulseboard.operators import ranking
from pulseboard.operators.cleaning import clean_usage
from pulseboard.operators.features import ratio_columns
from pulseboard.operators.joins import attach_risk
from pulseboard.operators.rollups import country_engagement, country_engagement_by_user


def _values(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_flags(spark):
    assert _values(spark, [" Yes ", "Y", "TRUE", "1"], "string", yes_no) == [True] * 4
    assert _values(spark, ["no", "N", "False", "0"], "string", yes_no) == [False] * 4
    assert _values(spark, ["maybe", "t", "1.0", "", None, "f"], "string", yes_no) == [None] * 6


def test_categories(spark):
    got = _values(spark, [" non-binary ", "HIGH SCHOOL", "PhD", "", None], "string", title_case)
    assert got == ["Non-binary", "High School", "Phd", "", None]


def test_ranges(spark):
    assert _values(spark, [12, 13, 90, 91], "int", lambda c: null_outside(c, 13, 90)) == [None, 13, 90, None]
    bmi = _values(spark, [9.9, 10.0, 60.0, 60.1, float("nan")], "double", lambda c: null_outside(c, 10, 60))
    assert bmi == [None, 10.0, 60.0, None, None]
    assert _values(spark, [-5, 1440, 1441], "bigint", lambda c: null_above(c, 1440)) == [-5, 1440, None]


def test_cleaning_is_idempotent(spark, sf_small):
    raw = spark.read.parquet(sf_small + "/usage_records.parquet")
    once = clean_usage(raw)
    twice = clean_usage(once)
    assert once.count() == raw.count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def _rank(spark, scores):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(scores)], "id int, engagement_score double")
    out = ranking.risk_segmentation(df).orderBy("id").collect()
    return [r.risk_percentile for r in out], [r.addiction_risk_level for r in out]


def test_tiers_with_ties_and_null(spark):
    pct, tier = _rank(spark, [9.0, 9.0, 5.0, 4.0, 3.0, None])
    assert pct == [0.0, 0.0, 0.4, 0.6, 0.8, 1.0]
    assert tier == ["High", "High", "Medium", "Low", "Low", "Low"]


def test_eleven_scores_inclusive_cuts(spark):
    _, tier = _rank(spark, [float(x) for x in range(11)])
    assert sorted(tier).count("High") == 3 and tier.count("Medium") == 3 and tier.count("Low") == 5


@pytest.mark.parametrize("scores", [[4.0], [2.0, 2.0, 2.0]])
def test_single_row_or_all_equal(spark, scores):
    pct, tier = _rank(spark, scores)
    assert set(pct) == {0.0} and set(tier) == {"High"}


@pytest.mark.parametrize("seed,broadcast", [(1, True), (2, False), (3, True)])
def test_distributed_rank_equals_builtin_window(spark, seed, broadcast, monkeypatch):
    # Force several range buckets so the offsets path is exercised, and the
    # shuffle join back when the score table is not broadcast.
    monkeypatch.setattr(ranking, "TARGET_SCORES_PER_BUCKET", 7)
    if not broadcast:
        monkeypatch.setattr(ranking, "BROADCAST_SCORE_ROWS", 0)
    rnd = random.Random(seed)
    pool = [float(rnd.randint(0, 40)) for _ in range(30)] + [None, float("nan")]
    rows = [(i, rnd.choice(pool)) for i in range(400)]
    df = spark.createDataFrame(rows, "id int, engagement_score double").repartition(5)
    ours = {r.id: r.risk_percentile for r in ranking.global_percent_rank(df).collect()}
    w = Window.orderBy(F.col("engagement_score").desc())
    ref = {r.id: r.p for r in df.select("id", F.percent_rank().over(w).alias("p")).collect()}
    assert ours == ref


def test_approx_rank_within_bound(spark, monkeypatch):
    rnd = random.Random(7)
    rows = [(i, float(rnd.randint(0, 3000)) if i % 50 else None) for i in range(5000)]
    df = spark.createDataFrame(rows, "id int, engagement_score double")
    exact = {r.id: r.risk_percentile for r in ranking.global_percent_rank(df).collect()}
    approx = ranking.approx_risk_tiers(df).collect()
    worst = max(abs(r.risk_percentile - exact[r.id]) for r in approx)
    assert worst <= 0.01
    by_score = {}
    for r in approx:
        by_score.setdefault(r.engagement_score, set()).add(r.risk_percentile)
    assert all(len(v) == 1 for v in by_score.values())
    ordered = sorted((s, next(iter(v))) for s, v in by_score.items() if s is not None)
    assert all(a[1] >= b[1] for a, b in zip(ordered, ordered[1:]))


def _users(spark, rows):
    return spark.createDataFrame(
        rows,
        "user_id bigint, country string, age int, gender string, avg_daily_minutes double, "
        "avg_sessions_per_day double, avg_reels_time double, avg_feed_time double, avg_session_length double, "
        "engagement_score double, addiction_risk_level string",
    )


def test_join_fan_out_and_row_counting(spark):
    # One user at two ages, both High: k = 2 rows on each side.
    users = _users(spark, [(1, "X", 20, "Male", 1.0, 1.0, 1.0, 1.0, 1.0, 5.0, "High"),
                           (1, "X", 21, "Male", 1.0, 1.0, 1.0, 1.0, 1.0, 5.0, "High")])
    enriched = attach_risk(users, users)
    assert enriched.count() == 4
    assert country_engagement(enriched).first().high_risk_percentage == 400.0
    assert country_engagement_by_user(users).first().high_risk_percentage == 100.0


def test_one_high_among_three(spark):
    users = _users(spark, [(i, "X", 30, "Male", 1.0, 1.0, 1.0, 1.0, 1.0, 5.0, t)
                           for i, t in [(1, "High"), (2, "Low"), (3, "Medium")]])
    assert country_engagement_by_user(users).first().high_risk_percentage == 33.33


def test_null_ids_count_zero_users(spark):
    users = _users(spark, [(None, "X", 30, "Male", 1.0, 1.0, 1.0, 1.0, 1.0, 5.0, "High")])
    row = country_engagement_by_user(users).first()
    assert row.total_users == 0 and row.high_risk_percentage is None


def test_labels_and_codes(spark):
    tiers = ["Low", "Medium", "High", None]
    assert _values(spark, tiers, "string", binary_label) == [0, 0, 1, 0]
    assert _values(spark, tiers, "string", three_class_label) == [0, 1, 2, 2]
    genders = ["Male", "Female", "Non-binary", None, "male"]
    assert _values(spark, genders, "string", gender_ternary) == [1, 0, -1, -1, -1]
    assert _values(spark, genders, "string", gender_binary) == [1, 0, 0, 0, 0]
    bands = _values(spark, [13, 17, 18, 24, 25, 34, 35, 49, 50, 90, None], "int", age_band)
    assert bands == ["13-17", "13-17", "18-24", "18-24", "25-34", "25-34", "35-49", "35-49", "50+", "50+", "unknown"]


def test_ratios(spark):
    df = spark.createDataFrame(
        [(120.0, 30.0), (0.0, 30.0), (None, 30.0), (-0.000001, 30.0)], "avg_daily_minutes double, avg_reels_time double"
    )
    got = [r[0] for r in df.select(ratio_columns()["reels_ratio"]).collect()]
    assert math.isclose(got[0], 0.25, rel_tol=1e-6) and math.isclose(got[1], 3e7, rel_tol=1e-6)
    assert got[2] is None and got[3] is None


def test_split_bucket_is_the_md5_rule(spark):
    import hashlib

    ids = [1, 42, 100000000000007, 5005765032]
    got = _values(spark, ids, "bigint", split_bucket)
    want = [int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 100 for i in ids]
    assert got == want
    assert _values(spark, [None], "bigint", split_bucket) == [None]


@pytest.mark.parametrize("seed", [4, 5])
def test_grouped_rank_equals_builtin_window(spark, seed):
    rnd = random.Random(seed)
    pool = [float(rnd.randint(0, 60)) for _ in range(80)] + [None, float("nan")]
    # Made-up rows: group "a" holds most of them, "c" has one row, one group key is NULL.
    rows = [(i, rnd.choice(["a", "a", "a", "b", None]), rnd.choice(pool)) for i in range(600)] + [(999, "c", 1.0)]
    df = spark.createDataFrame(rows, "id int, g string, engagement_score double").repartition(4)
    ours = {r.id: r.risk_percentile for r in ranking.grouped_percent_rank(df, ["g"]).collect()}
    w = Window.partitionBy("g").orderBy(F.col("engagement_score").desc())
    ref = {r.id: r.p for r in df.select("id", F.percent_rank().over(w).alias("p")).collect()}
    assert ours == ref


def test_device_platform_reads_the_whole_text(spark):
    from pulseboard.operators.reports import device_platform

    # Made-up device descriptions, one of them a very long crash dump.
    dump = "SocialApp/crash-dump (" + ";".join(f"k{i}=v{i}" for i in range(5000)) + ")"
    texts = ["SocialApp/307.0 (Android 15; model QX-1; locale ja_JP; build 1)",
             "SocialApp/322.0 (Web; model QX-2; locale en_US; build 2)",
             "SocialApp/313.0 (iOS 18.3; model QX-3; locale de_DE; build 3)",
             dump, None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "device_info string")
    got = [r[0] for r in df.select(device_platform()).collect()]
    assert got == ["Android", "Web", "iOS", "unknown", "unknown", "unknown"]


def test_rank_with_many_nan_scores_and_buckets(spark, monkeypatch):
    # Made-up scores: a fifth are NaN, so the quantile grid returns NaN cuts.
    monkeypatch.setattr(ranking, "TARGET_SCORES_PER_BUCKET", 5)
    rows = [(i, float("nan") if i % 5 == 0 else float(i % 97)) for i in range(1000)]
    df = spark.createDataFrame(rows, "id int, engagement_score double")
    ours = {r.id: r.risk_percentile for r in ranking.global_percent_rank(df).collect()}
    w = Window.orderBy(F.col("engagement_score").desc())
    ref = {r.id: r.p for r in df.select("id", F.percent_rank().over(w).alias("p")).collect()}
    assert ours == ref
    approx = {r.id: r.risk_percentile for r in ranking.approx_percent_rank(df).collect()}
    assert max(abs(approx[i] - ref[i]) for i in ref) <= 0.01


def test_visits_cross_midnight(spark):
    import datetime as dt

    from pulseboard.operators.sessions import visits_by_gap

    def ts(day, hh, mm):
        return dt.datetime(2026, 1, day, hh, mm, tzinfo=dt.timezone.utc)

    # Made-up sessions of one user and device.
    rows = [
        (1, ts(1, 23, 50), ts(1, 23, 58)),   # visit A
        (2, ts(2, 0, 10), ts(2, 0, 20)),     # 12 minutes later: still A
        (3, ts(2, 2, 0), ts(2, 2, 5)),       # 100 minutes later: visit B
        (4, ts(2, 23, 0), ts(3, 1, 0)),      # visit C, runs past midnight
        (5, ts(3, 0, 30), ts(3, 0, 40)),     # starts inside session 4: still C
        (5, ts(3, 0, 30), ts(3, 0, 40)),     # the same session delivered twice
    ]
    df = spark.createDataFrame(
        [(sid, 7, "d", s, e, s) for sid, s, e in rows],
        "session_id long, user_id long, device_id string, started_at timestamp, ended_at timestamp, received_at timestamp",
    )
    got = sorted((r.visit_no, r.sessions) for r in visits_by_gap(df).collect())
    assert got == [(1, 2), (2, 1), (3, 2)]
