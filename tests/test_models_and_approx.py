"""Model invariants and approximate aggregates."""

import math

import pyspark.sql.functions as F

from pulseboard.plans import gold, ml
from pulseboard.plans.layers import silver_lines


def test_models_beat_majority_at_sf01(spark, data_root):
    sf = data_root + "/sf0.1"
    for run in ml.model_evaluation_report(spark, sf).collect():
        assert 0 <= run.accuracy <= 1
        assert run.accuracy > run.majority_rate, run
    boosted = {r.split: r for r in ml.boosted_risk_training(spark, sf).collect()}
    split = {r.split: r for r in ml.split_summary(spark, sf).collect()}
    assert boosted["test"].accuracy > split["test"].majority_rate
    assert boosted["test"].rows == split["test"].rows


def test_scoring_invariants(spark, sf_mid):
    scored = ml.batch_scoring(spark, sf_mid).collect()
    assert scored
    for r in scored:
        p = r.risk_probability
        assert len(p) == 2 and math.isclose(sum(p), 1.0, abs_tol=1e-9)
        assert r.predicted_addiction_risk == (1.0 if p[1] > p[0] else 0.0)
        assert r.addiction_risk_label == ("High" if r.predicted_addiction_risk == 1.0 else "Low")
    assert all(r.same for r in ml.model_reload_check(spark, sf_mid).collect())
    n_test = [r for r in ml.split_summary(spark, sf_mid).collect() if r.split == "test"][0].rows
    assert len(scored) == n_test


def test_accuracy_counts_agree_with_matching_rows(spark, sf_mid):
    from pulseboard.operators.models import accuracy_by, matching_rows, score

    model, _ = ml.risk_forest(spark, sf_mid)
    rows = ml._ratio_input(spark, sf_mid).where("split = 'test'").dropna(subset=["avg_daily_minutes", "age"])
    scored = score(model, rows)
    acc = accuracy_by(scored).first()
    assert acc.correct == matching_rows(scored).count()


def test_importances(spark, sf_mid):
    for fn, n in ((ml.tier_feature_importance, 7), (ml.risk_forest_feature_importance, 10)):
        rows = fn(spark, sf_mid).collect()
        assert len(rows) == n and [r.rank_position for r in rows] == list(range(1, n + 1))
        assert math.isclose(sum(r.importance for r in rows), 1.0, abs_tol=1e-9)
        assert all(a.importance >= b.importance for a, b in zip(rows, rows[1:]))


def test_unified_predictions_cover_every_row(spark, sf_mid):
    unified = ml.unified_user_predictions(spark, sf_mid)
    seg = gold.risk_segmentation(spark, sf_mid)
    assert unified.count() == seg.count()
    assert unified.where("scored").count() == ml.batch_scoring(spark, sf_mid).count()


def test_random_split_is_complete(spark, sf_mid):
    split = ml.random_row_split(spark, sf_mid)
    n = split.count()
    test = split.where(F.col("split") == "test").count()
    assert n == ml.ratio_feature_table(spark, sf_mid).count()
    assert abs(test / n - 0.2) <= 3 * math.sqrt(0.16 / n)


def test_approx_distinct_users(spark, sf_mid):
    lines = spark.read.parquet(sf_mid + "/usage_records.parquet")
    exact = {r.country: r.n for r in lines.groupBy("country").agg(F.count_distinct("user_id").alias("n")).collect()}
    for r in gold.approx_distinct_users_by_country(spark, sf_mid).collect():
        e = exact[r.country]
        if e < 100:
            assert r.approx_users == e
        else:
            assert abs(r.approx_users - e) <= 0.05 * e


def test_approx_quantiles_rank_error(spark, sf_mid):
    minutes = {}
    for r in silver_lines(spark, sf_mid).select("country", "daily_active_minutes").collect():
        if r.daily_active_minutes is not None:
            minutes.setdefault(r.country, []).append(r.daily_active_minutes)
    for r in gold.approx_minutes_quantiles(spark, sf_mid).collect():
        vals = sorted(minutes.get(r.country, []))
        assert r.values == len(vals)
        if not vals:
            assert r.p50 is None
            continue
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(vals))
            ok = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ok and min(abs(i - target) for i in ok) <= 0.01 * len(vals) + 1e-9


def test_accuracy_by_segment_brute_force(spark, sf_mid):
    from collections import defaultdict

    from pulseboard.plans.ml import _scored_rows

    rows = _scored_rows(spark, sf_mid).select("country", "age", "gender", "label", "prediction").collect()

    def band(age):
        if age is None:
            return "unknown"
        for name, upper in (("13-17", 17), ("18-24", 24), ("25-34", 34), ("35-49", 49)):
            if age <= upper:
                return name
        return "50+"

    want = defaultdict(lambda: [0, 0])
    for r in rows:
        hit = int(r.prediction == float(r.label))
        for key in (("country", r.country), ("age_band", band(r.age)), ("gender", r.gender)):
            want[key][0] += 1
            want[key][1] += hit
    got = {(r.segment_type, r.segment_value): (r.rows, r.correct, r.accuracy)
           for r in ml.accuracy_by_segment(spark, sf_mid).collect()}
    assert set(got) == set(want)
    for key, (n, c) in want.items():
        assert got[key][:2] == (n, c) and math.isclose(got[key][2], c / n)


def test_prediction_label_counts_match_scoring(spark, sf_mid):
    dist = {r.addiction_risk_label: r.rows for r in ml.prediction_label_distribution(spark, sf_mid).collect()}
    scored = ml.batch_scoring(spark, sf_mid)
    assert sum(dist.values()) == scored.count()
    for label, n in dist.items():
        assert scored.where(F.col("addiction_risk_label") == label).count() == n


def test_approx_tiers_close_to_exact_on_the_tables(spark, sf_mid):
    keys = ["user_id", "country", "age", "gender"]
    exact = gold.risk_segmentation(spark, sf_mid).select(*keys, F.col("risk_percentile").alias("exact"))
    approx = gold.approx_risk_tiers(spark, sf_mid)
    joined = approx.join(exact, [approx[k].eqNullSafe(exact[k]) for k in keys])
    assert joined.count() == approx.count() == exact.count()
    worst = joined.agg(F.max(F.abs(F.col("risk_percentile") - F.col("exact")))).first()[0]
    assert worst <= 0.01


def test_missing_feature_rows_fail_only_when_asked(spark):
    import pytest
    from pyspark.ml.feature import VectorAssembler

    from pulseboard.operators.models import forest_pipeline

    # Made-up rows: one with a missing feature.
    df = spark.createDataFrame([(1.0, 2.0, 0), (None, 1.0, 1), (3.0, 1.0, 1)], "a double, b double, label int")
    skip = forest_pipeline(["a", "b"], num_trees=2, max_depth=2).getStages()[0]
    assert isinstance(skip, VectorAssembler) and skip.transform(df).count() == 2
    strict = forest_pipeline(["a", "b"], num_trees=2, max_depth=2, handle_invalid="error").getStages()[0]
    with pytest.raises(Exception):
        strict.transform(df).collect()
