"""User history, erasure, forecasts and model reliability, each against a plain version over made-up or small inputs."""

import datetime as dt
import glob
import math
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pulseboard.functions.encodings import split_bucket
from pulseboard.operators.aging import month_features
from pulseboard.operators.features import RATIO_FEATURES, ratio_feature_table
from pulseboard.operators.forecast import span_features, spans_side_by_side
from pulseboard.operators.history import attribute_versions
from pulseboard.operators.ranking import risk_segmentation
from pulseboard.operators.reports import reliability_by_threshold, risk_by_feature_fifth
from pulseboard.operators.rollups import user_engagement
from pulseboard.plans import ml, users
from pulseboard.plans.layers import GOLD_COUNTRIES, silver_lines
from pulseboard.sources.lake import Lake

FIRST = dt.date(2026, 1, 1)


def test_versions_equal_a_walk_through_the_days(spark):
    rng = random.Random(8)
    rows = []
    for user in range(40):
        for day in sorted(rng.sample(range(60), rng.randint(1, 30))):
            rows.append((user, FIRST + dt.timedelta(day), rng.choice(["A", "B", None, ""]), rng.choice([20, None]), None if user % 5 == 0 else "F"))
    expected = []
    for user in range(40):
        mine = [list(r[1:]) for r in rows if r[0] == user]
        for c in (1, 2, 3):
            known = [r[c] for r in mine]
            for k, r in enumerate(mine):
                before = [v for v in known[: k + 1] if v is not None]
                after = [v for v in known[k:] if v is not None]
                r[c] = before[-1] if before else after[0] if after else None
        runs = []
        for day, *values in mine:
            if not runs or runs[-1][1] != values:
                runs.append([day, values, 0])
            runs[-1][2] += 1
        for k, (day, values, n) in enumerate(runs):
            end = runs[k + 1][0] - dt.timedelta(1) if k + 1 < len(runs) else None
            expected.append((user, day, end, end is None, *values, n))
    days = spark.createDataFrame(rows, "user_id long, activity_date date, country string, age int, gender string").repartition(7)
    got = [tuple(r) for r in attribute_versions(days, ["country", "age", "gender"]).collect()]
    assert len(got) == len(expected) and set(got) == set(expected)


def test_reliability_counts_every_threshold(spark):
    rng = random.Random(2)
    rows = [(p := rng.choice([rng.random(), 0.5, 0.05, 0.95, 1.0, 0.0]), int(rng.random() < p)) for _ in range(500)]
    scored = spark.createDataFrame([([1 - p, p], y) for p, y in rows], "probability array<double>, label int")
    got = {r.threshold_percent: r for r in reliability_by_threshold(scored).collect()}
    assert sorted(got) == list(range(5, 100, 5))
    for t, r in got.items():
        flagged = [y for p, y in rows if p > t / 100]
        assert (r.high_rows, r.flagged_rows, r.correct_rows) == (sum(y for _, y in rows), len(flagged), sum(flagged))
        assert r.precision == (sum(flagged) / len(flagged) if flagged else None)
        assert r.recall == sum(flagged) / r.high_rows and r.meets_goal == (bool(flagged) and r.precision >= 0.8)
    none = reliability_by_threshold(scored.limit(0)).collect()
    assert len(none) == 19 and all(r.precision is None and r.recall is None and not r.meets_goal and r.high_rows == 0 for r in none)


def test_fifths_by_value(spark):
    rng = random.Random(4)
    odd = [None, float("nan"), 0.0, -0.0, 1e9]
    rows = [(int(rng.random() < 0.3), rng.choice([rng.random(), *odd]), 7.0 if rng.random() < 0.9 else None) for _ in range(1000)]
    got = {(r.feature, r.fifth): r for r in risk_by_feature_fifth(spark.createDataFrame(rows, "label int, a double, b double"), ["a", "b"]).collect()}
    expected = {}
    for c, name in ((1, "a"), (2, "b")):
        order = lambda v: math.inf if math.isnan(v) else v
        known = [(order(r[c]), r[0]) for r in rows if r[c] is not None]
        for v, y in known:
            below = sum(w < v for w, _ in known)
            expected.setdefault((name, 1 + 5 * below // len(known)), []).append((v, y))
    assert set(got) == set(expected)
    for key, members in expected.items():
        r = got[key]
        values = [v for v, _ in members]
        seen = tuple(math.inf if math.isnan(v) else v for v in (r.min_value, r.max_value))
        assert (r.rows, r.high_risk_rows, *seen) == (len(members), sum(y for _, y in members), min(values), max(values))


def test_forecast_knows_nothing_of_later_exports(spark, sf_small):
    as_of = dt.date(2026, 5, 1)
    silver = silver_lines(spark, sf_small)
    late = F.timestamp_seconds(F.unix_timestamp(F.lit(str(as_of)), "yyyy-MM-dd"))
    known = silver.where((F.col("activity_date") >= F.lit(as_of)) | (F.col("exported_at") < late))
    # Made up: corrections of every earlier line that arrive on the day of the forecast.
    corrected = known.withColumn("exported_at", late).withColumn("user_engagement_score", F.lit(99.0)).withColumn("age", F.lit(90))
    columns = ["user_id", "earlier", "present", "high_now"]
    view = lambda lines: sorted(map(str, spans_side_by_side(span_features(lines, as_of)).select(*columns).where("present is not null").collect()))
    assert view(known.unionByName(corrected.where(F.col("activity_date") < F.lit(as_of)))) == view(known) != []


def test_forecast_ranks_later_high_risk_users_higher(spark, sf_mid):
    got = ml.early_risk_forecast(spark, sf_mid)
    assert got.count() == got.select("user_id").distinct().count() > 100
    assert got.where("high_risk_probability < 0 or high_risk_probability > 1 or high_now is null").isEmpty()
    mean = {r.actual_high: r.p for r in got.groupBy("actual_high").agg(F.avg("high_risk_probability").alias("p")).collect()}
    assert mean[1] > mean[0]


def test_forecast_without_history_is_the_present_state(spark, sf_small):
    first = silver_lines(spark, sf_small).agg(F.min("activity_date")).first()[0]
    got = ml.early_risk_forecast(spark, sf_small, first + dt.timedelta(20)).collect()
    assert got and all(r.high_risk_probability == r.high_now for r in got)


def test_a_months_features_are_those_of_its_lines_alone(spark, sf_small):
    lines = silver_lines(spark, sf_small)
    got = month_features(lines).checkpoint()
    columns = ["user_id", *RATIO_FEATURES, "label"]
    for (month,) in got.select("month").distinct().collect():
        alone = ratio_feature_table(risk_segmentation(user_engagement(lines.where(F.trunc("activity_date", "month") == F.lit(month)))))
        rounded = lambda df: sorted(repr([round(v, 9) if isinstance(v, float) else v for v in r]) for r in df.select(*columns).collect())
        assert rounded(got.where(F.col("month") == F.lit(month))) == rounded(alone)


def test_model_aging_tests_each_model_on_its_month_and_later_ones(spark, sf_mid):
    got = ml.model_aging(spark, sf_mid).collect()
    months = sorted({r.tested_month for r in got})
    assert len(months) > 1
    assert sorted((r.trained_month, r.tested_month) for r in got) == [(a, b) for a in months for b in months if a <= b]
    # What is tested does not depend on the model.
    assert len({(r.tested_month, r.rows, r.high_rows, r.majority_rate) for r in got}) == len(months)
    assert all(0 <= r.correct_rows <= r.rows and r.accuracy == r.correct_rows / r.rows for r in got)
    own = [r for r in got if r.trained_month == r.tested_month]
    assert sum(r.correct_rows for r in own) > sum(r.majority_rate * r.rows for r in own)


def ids_in_files(lake: Lake, table: str) -> set:
    """User ids in every data file below a table's folder, committed or not."""
    root = lake.path(table).removeprefix("file:")
    files = [f for f in glob.glob(root + "/**/*", recursive=True) if f.endswith(".parquet")]
    assert files
    return {i for f in files for i in pq.ParquetFile(f).read(["user_id"])["user_id"].to_pylist()}


@pytest.mark.parametrize("stop", ["copied silver_usage", "erased gold_user_engagement", "rebuilt gold_country_engagement", None])
def test_erasure_finishes_after_a_stop(spark, sf_small, scratch, stop, monkeypatch):
    lake = Lake.for_input(spark, sf_small, root=scratch)
    requests = users.read_sessions(spark, sf_small).where(split_bucket("user_id") % 4 == 1).select("user_id")
    if stop:
        with pytest.raises(users.ErasureStopped):
            users.run_erasure(spark, sf_small, lake, requests, stop_before=" ".join(stop.split()))
    else:  # stopped after the new version was written, before the earlier ones were emptied
        with monkeypatch.context() as m:
            m.setattr(Lake, "empty_earlier_versions", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
            with pytest.raises(OSError):
                users.run_erasure(spark, sf_small, lake, requests)
    report = {r.table_name: r for r in users.run_erasure(spark, sf_small, lake, requests).collect()}
    gone = {r.user_id for r in requests.distinct().collect()}
    assert set(report) == set(users.USER_TABLES) and len(gone) > 5
    for table, r in report.items():
        source = users.USER_TABLES[table](spark, sf_small)
        assert r.rows_before == source.count() == r.rows_removed + r.rows_after
        assert r.rows_removed == source.where(F.col("user_id").isin(list(gone))).count()
        assert not ids_in_files(lake, table) & gone
        assert users.erase_from(lake, table, requests) == 0
    assert report["bronze_usage"].rows_removed > 0
    kept = lake.read("bronze_usage").where("user_id is null").count()
    assert kept == users.USER_TABLES["bronze_usage"](spark, sf_small).where("user_id is null").count()
    countries = lake.read(GOLD_COUNTRIES).agg(F.sum("total_users")).first()[0]
    assert countries == lake.read("gold_user_engagement").select("country", "user_id").distinct().where("user_id is not null").count()
