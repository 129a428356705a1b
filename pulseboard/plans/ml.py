"""Feature tables, model training, evaluation and batch scoring jobs.

Training inputs are written to the gold layer once per application and read
back by every model that trains on them. Fitted models are saved below the
storage root; scoring jobs always load the saved model.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.encodings import gender_ternary, three_class_label
from pulseboard.operators import aging, forecast
from pulseboard.operators import features as feat
from pulseboard.operators import models as mdl
from pulseboard.operators import reports
from pulseboard.plans.layers import (
    GOLD_IMPORTANCE,
    GOLD_PREDICTIONS,
    GOLD_SEGMENTS,
    is_built,
    lake_for,
    mark_built,
    segmentation,
    silver_lines,
)
from pulseboard.schemas import TIER_COLUMN
from pulseboard.session import application_id
from pulseboard.sources.lake import Lake
from pulseboard.sources.tables import read_table

TIER_RUN = "RandomForest_Addiction_Risk"
RISK_RUN = "RandomForest_Binary_Risk"
RUNS_TABLE = "gold_model_runs"
SCORED_TABLE = "gold_user_scores"
AGING_TABLE = "gold_model_aging"
AGING_SCHEMA = (
    "trained_month date, tested_month date, rows bigint, high_rows bigint, correct_rows bigint, accuracy double, majority_rate double"
)
RATIO_INPUT = "gold_model_input_ten"
TIER_INPUT = "gold_model_input_seven"
PREDICTION_KEEP = [
    "user_id", "country", "avg_daily_minutes", "avg_sessions_per_day", "avg_feed_time",
    "avg_reels_time", "avg_session_length", "age", "gender_encoded",
]

# Models fitted in this application: (application, namespace, model, training input) -> model.
_fitted: dict[tuple[str, str, str, str], PipelineModel] = {}
# Summaries of those fits, keyed the same way.
_summaries: dict[tuple[str, str, str, str], dict] = {}


# -- feature tables -----------------------------------------------------

def high_risk_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary high-risk flag beside five usage averages and age."""
    return feat.high_risk_feature_table(segmentation(spark, data_dir))


def tier_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven-feature three-class training table."""
    return feat.tier_feature_table(segmentation(spark, data_dir))


def ratio_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten-feature binary training table (ratios, scaled age, gender flag, label)."""
    return feat.ratio_feature_table(segmentation(spark, data_dir))


def tier_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (tier, three-class label, binary label) combination."""
    return feat.tier_label_audit(segmentation(spark, data_dir))


def gender_encoding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned gender values with their ternary and binary codes and row counts."""
    return feat.gender_encoding_audit(segmentation(spark, data_dir))


def binary_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance of the binary high-risk label."""
    return feat.binary_label_distribution(segmentation(spark, data_dir))


def keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user id with its stable hash bucket and train/test split."""
    return feat.keyed_split(segmentation(spark, data_dir))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: usable rows, skipped rows, positives and the majority-class rate."""
    return feat.split_summary(ratio_feature_table(spark, data_dir))


def incomplete_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rows that cannot be used, naming the missing features."""
    return feat.incomplete_feature_rows(ratio_feature_table(spark, data_dir))


def assembled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed ten-feature training input, persisted in the gold layer."""
    lake = lake_for(spark, data_dir)
    return lake.overwrite(feat.assembled_features(ratio_feature_table(spark, data_dir)), "gold_assembled_features")


def random_row_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 row split of the materialised ten-feature table."""
    lake = lake_for(spark, data_dir)
    stored = lake.overwrite(ratio_feature_table(spark, data_dir), "gold_ratio_features")
    return feat.random_row_split(stored)


# -- training inputs ----------------------------------------------------

def seg_with_features(seg: DataFrame) -> DataFrame:
    """Segmentation rows with both feature sets, labels and the keyed split."""
    derived = feat.ratio_columns()
    out = seg.select(
        "*",
        *[derived[c].alias(c) for c in ["reels_ratio", "feed_ratio", "session_ratio", "age_scaled"]],
        derived["gender_encoded"].alias("gender_encoded"),
        derived["label"].alias("label"),
        gender_ternary("gender").alias("gender_ternary"),
        three_class_label(TIER_COLUMN).alias("tier_label"),
    )
    return feat.with_split(out)


def _ratio_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """All segmentation rows with the ten features, written once for each segmentation."""
    lake = lake_for(spark, data_dir)
    rows = segmentation(spark, data_dir)
    state = lake.current_path(GOLD_SEGMENTS)
    if not is_built(spark, lake, RATIO_INPUT, state):
        lake.overwrite(seg_with_features(rows), RATIO_INPUT)
        mark_built(spark, lake, RATIO_INPUT, state)
    return lake.read(RATIO_INPUT)


def tier_rows(rows: DataFrame) -> DataFrame:
    """Seven-feature rows: ternary gender code and three-class label."""
    return rows.select(
        "user_id", *feat.USAGE_FEATURES, "age",
        F.col("gender_ternary").alias("gender_encoded"), F.col("tier_label").alias("label"), "split",
    )


def _key(spark: SparkSession, lake: Lake, name: str) -> tuple[str, str, str, str]:
    return (application_id(spark), lake.namespace, name, lake.current_path(RATIO_INPUT))


def model_path(lake: Lake, name: str) -> str:
    """Where a named model of this input is saved."""
    return lake.path("models") + "/" + name


def _record_run(lake: Lake, rows: DataFrame) -> None:
    """Write run records; a rerun of a run name replaces its earlier record."""
    lake.overwrite_partitions(rows, RUNS_TABLE, ["run_key"])


def _train(spark, data_dir, name, pipeline, rows, features, num_classes, run_name=None):
    """Fit once for each stored training input; later calls reuse the fitted model."""
    lake = lake_for(spark, data_dir)
    key = _key(spark, lake, name)
    if key in _fitted and lake.exists("models/" + name + "/metadata"):
        return _fitted[key], _summaries[key]
    model, summary = train_and_save(spark, lake, name, pipeline, rows, features, num_classes, run_name)
    _fitted[key] = model
    _summaries[key] = summary
    return model, summary


def train_and_save(spark, lake, name, pipeline, rows, features, num_classes, run_name=None):
    """Fit on complete train rows, evaluate on complete test rows, save the model.

    The input is read from a stored table; rows with a missing feature are
    skipped and counted, never fatal. Trees cannot be fitted on NaN, so train
    rows with NaN count as skipped too; test rows with NaN are scored.
    """
    ok = feat.complete_features(features)
    usable = ok & ((F.col("split") != "train") | feat.without_nan(features))
    complete = rows.where(usable)
    train = complete.where(F.col("split") == "train")
    test = complete.where(F.col("split") == "test")
    model = mdl.fit(pipeline, train, num_classes)
    mdl.save_model(model, model_path(lake, name))
    counts = rows.groupBy().agg(
        F.count_if(usable & (F.col("split") == "train")).alias("train_rows"),
        F.count_if(usable & (F.col("split") == "test")).alias("test_rows"),
        F.count_if(~usable).alias("skipped_rows"),
    ).first().asDict()
    scored = mdl.score(model, test)
    acc = mdl.accuracy_by(scored).first()
    maj = mdl.majority_rate(test).first()[0]
    summary = {**counts, "accuracy": acc["accuracy"], "majority_rate": maj, "num_classes": num_classes}
    if run_name:
        record = spark.createDataFrame(
            [(name, run_name, 50, 10, counts["train_rows"], counts["test_rows"], counts["skipped_rows"],
              acc["accuracy"], maj)],
            "run_key string, run_name string, num_trees int, max_depth int, train_rows bigint, test_rows bigint, "
            "skipped_rows bigint, accuracy double, majority_rate double",
        )
        _record_run(lake, record)
    return model, summary


def tier_forest(spark: SparkSession, data_dir: str):
    """The three-class tier forest and its evaluation, fitted once per application."""
    return _train(
        spark, data_dir, "tier_forest", mdl.forest_pipeline(feat.TIER_FEATURES),
        tier_rows(_ratio_input(spark, data_dir)), feat.TIER_FEATURES, 3, TIER_RUN,
    )


def risk_forest(spark: SparkSession, data_dir: str):
    """The deployed binary forest and its evaluation, fitted once per application."""
    return _train(
        spark, data_dir, "risk_forest", mdl.forest_pipeline(feat.RATIO_FEATURES),
        _ratio_input(spark, data_dir), feat.RATIO_FEATURES, 2, RISK_RUN,
    )


def risk_gbt(spark: SparkSession, data_dir: str):
    """The boosted-tree model and its evaluation, fitted once per application."""
    return _train(
        spark, data_dir, "risk_gbt", mdl.gbt_pipeline(feat.RATIO_FEATURES),
        _ratio_input(spark, data_dir), feat.RATIO_FEATURES, 2, None,
    )


def _run_row(spark: SparkSession, run_name: str, summary: dict) -> DataFrame:
    return spark.createDataFrame(
        [(run_name, 50, 10, summary["train_rows"], summary["test_rows"], summary["skipped_rows"],
          summary["accuracy"], summary["majority_rate"])],
        "run_name string, num_trees int, max_depth int, train_rows bigint, test_rows bigint, "
        "skipped_rows bigint, accuracy double, majority_rate double",
    )


# -- training jobs --------------------------------------------------------

def tier_forest_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-class tier forest: fit, evaluate on held-out users, save, record."""
    _, summary = tier_forest(spark, data_dir)
    return _run_row(spark, TIER_RUN, summary)


def risk_forest_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deployed binary forest: fit, evaluate, save for batch scoring, record."""
    _, summary = risk_forest(spark, data_dir)
    return _run_row(spark, RISK_RUN, summary)


def boosted_risk_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees: accuracy on train and test rows side by side."""
    model, _ = risk_gbt(spark, data_dir)
    rows = _ratio_input(spark, data_dir).where(feat.complete_features(feat.RATIO_FEATURES))
    per_split = mdl.accuracy_by(mdl.score(model, rows), ["split"])
    both = spark.createDataFrame([("train",), ("test",)], "split string")
    return both.join(per_split, "split", "left").select(
        "split",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("correct", F.lit(0)).cast("bigint").alias("correct"),
        "accuracy",
    )


def _importance(spark: SparkSession, model: PipelineModel, names: list[str]) -> DataFrame:
    return spark.createDataFrame(
        mdl.feature_importance(model, names), "feature string, importance double, rank_position int"
    )


def tier_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold feature-importance table of the three-class tier forest."""
    model, _ = tier_forest(spark, data_dir)
    lake = lake_for(spark, data_dir)
    return lake.overwrite(_importance(spark, model, feat.TIER_FEATURES), GOLD_IMPORTANCE).orderBy("rank_position")


def risk_forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of impurity decrease of each of the binary forest's ten features."""
    model, _ = risk_forest(spark, data_dir)
    return _importance(spark, model, feat.RATIO_FEATURES).orderBy("rank_position")


def model_evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of every model beside the majority-class rate."""
    rows = []
    for run, fn, fs in (("tier_forest", tier_forest, "seven"), ("risk_gbt", risk_gbt, "ten"),
                        ("risk_forest", risk_forest, "ten")):
        _, s = fn(spark, data_dir)
        rows.append((run, fs, s["num_classes"], s["test_rows"], s["accuracy"], s["majority_rate"]))
    out = spark.createDataFrame(
        rows, "run_name string, feature_set string, num_classes int, test_rows bigint, accuracy double, majority_rate double"
    )
    lake = lake_for(spark, data_dir)
    return lake.overwrite(out, "gold_model_evaluation")


# -- scoring --------------------------------------------------------------

def _saved_risk_forest(spark: SparkSession, data_dir: str) -> PipelineModel:
    risk_forest(spark, data_dir)  # fits and saves once per application
    return mdl.load_model(model_path(lake_for(spark, data_dir), "risk_forest"))


def _scored_rows(spark: SparkSession, data_dir: str, test_only: bool = True) -> DataFrame:
    rows = _ratio_input(spark, data_dir).where(feat.complete_features(feat.RATIO_FEATURES))
    if test_only:
        rows = rows.where(F.col("split") == "test")
    return mdl.score(_saved_risk_forest(spark, data_dir), rows)


def batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score held-out users with the saved forest into the gold prediction table."""
    lake = lake_for(spark, data_dir)
    table = mdl.prediction_table(_scored_rows(spark, data_dir), PREDICTION_KEEP)
    return lake.overwrite(table, GOLD_PREDICTIONS)


def score_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every complete user row, train and test, with the saved forest."""
    lake = lake_for(spark, data_dir)
    scored = _scored_rows(spark, data_dir, test_only=False)
    table = mdl.prediction_table(scored, PREDICTION_KEEP + ["split"]).select(
        *PREDICTION_KEEP, "predicted_addiction_risk", "risk_probability", "addiction_risk_label", "split"
    )
    return lake.overwrite(table, SCORED_TABLE)


def prediction_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions per predicted risk label."""
    preds = mdl.prediction_table(_scored_rows(spark, data_dir), PREDICTION_KEEP)
    return preds.groupBy("addiction_risk_label").agg(F.count(F.lit(1)).alias("rows"))


def model_reload_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted and reloaded forest predict the same on every held-out row."""
    fitted, _ = risk_forest(spark, data_dir)
    reloaded = _saved_risk_forest(spark, data_dir)
    rows = _ratio_input(spark, data_dir).where(feat.complete_features(feat.RATIO_FEATURES) & (F.col("split") == "test"))
    a = mdl.score(fitted, rows).withColumnRenamed("prediction", "prediction_fitted").drop("probability")
    b = mdl.score(reloaded, a).withColumnRenamed("prediction", "prediction_reloaded")
    return b.select(
        "user_id", "country", "age", "prediction_fitted", "prediction_reloaded",
        (F.col("prediction_fitted") == F.col("prediction_reloaded")).alias("same"),
    )


def unified_user_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every segmentation row with its tier and, for scored rows, the prediction.

    Scoring is a projection over the segmentation rows, so scored and unscored
    rows are two filters of one table united again, with no join.
    """
    rows = _ratio_input(spark, data_dir)
    scorable = feat.complete_features(feat.RATIO_FEATURES) & (F.col("split") == "test")
    keep = ["user_id", "country", "age", "gender", "avg_daily_minutes", "avg_sessions_per_day", "avg_reels_time",
            "avg_feed_time", "avg_session_length", "engagement_score", "addiction_risk_level"]
    scored = mdl.score(_saved_risk_forest(spark, data_dir), rows.where(scorable)).select(
        *keep, F.lit(True).alias("scored"), F.col("prediction").alias("predicted_addiction_risk"),
        F.when(F.col("prediction") == 1, F.lit("High")).otherwise(F.lit("Low")).alias("addiction_risk_label_pred"),
    )
    unscored = rows.where(~scorable).select(
        *keep, F.lit(False).alias("scored"), F.lit(None).cast("double").alias("predicted_addiction_risk"),
        F.lit(None).cast("string").alias("addiction_risk_label_pred"),
    )
    out = scored.unionByName(unscored)
    # The prediction's label sits beside the exact tier under the published name.
    return out.select(*keep, "scored", "predicted_addiction_risk",
                      F.col("addiction_risk_label_pred").alias("addiction_risk_label"))


def prediction_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dashboard figure, taken from the stored predictions by their catalog name."""
    batch_scoring(spark, data_dir)
    lake = lake_for(spark, data_dir)
    return lake.overwrite(reports.prediction_dashboard(read_table(spark, lake.name(GOLD_PREDICTIONS))), "gold_prediction_dashboard")


def accuracy_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the deployed forest per country, age band and gender."""
    return reports.accuracy_by_segment(_scored_rows(spark, data_dir))


def reliability_goal_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the deployed forest finds high-risk users with 80 % precision, at each probability threshold."""
    return reports.reliability_by_threshold(_scored_rows(spark, data_dir))


def risk_driver_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-risk rate per fifth of every usage feature: does content type matter more than screen time?"""
    usage = [*feat.USAGE_FEATURES, "reels_ratio", "feed_ratio", "session_ratio"]
    return reports.risk_by_feature_fifth(_ratio_input(spark, data_dir), usage)


FORECAST_TABLE = "gold_early_risk_forecast"


def early_risk_forecast(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2026, 5, 1)) -> DataFrame:
    """Which users will be high risk in the four weeks from ``as_of``, beside what then happened.

    A forest learns how the features of one four-week span foretell who is
    high risk in the next, then scores the latest span before ``as_of``. With
    no user to learn from, the forecast is the present state.
    """
    lake = lake_for(spark, data_dir)
    spans = forecast.span_features(silver_lines(spark, data_dir), as_of)
    users = lake.overwrite(forecast.spans_side_by_side(spans), FORECAST_TABLE + "_input")
    usable = feat.complete_features(feat.RATIO_FEATURES)
    learn = users.where("high_now is not null").select("earlier.*", F.col("high_now").alias("label"))
    learn = learn.where(usable & feat.without_nan(feat.RATIO_FEATURES))
    present = users.select("user_id", "present.*", "high_now", "actual_high").where(usable)
    if learn.isEmpty():
        out = present.withColumn("high_risk_probability", F.col("high_now").cast("double"))
    else:
        model = mdl.fit(mdl.forest_pipeline(feat.RATIO_FEATURES), learn, 2)
        mdl.save_model(model, model_path(lake, "early_risk_forest"))
        out = mdl.score(model, present).withColumn("high_risk_probability", F.element_at("probability", 2))
    return lake.overwrite(out.select("user_id", "high_now", "high_risk_probability", "actual_high"), FORECAST_TABLE)


def model_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a risk forest trained on one month still works in that month and each later one.

    One forest is fitted for each month with train rows; the months are the
    only thing listed outside Spark.
    """
    lake = lake_for(spark, data_dir)
    usable = feat.complete_features(feat.RATIO_FEATURES)
    rows = lake.overwrite(aging.month_features(silver_lines(spark, data_dir)).where(usable), AGING_TABLE + "_input")
    train = rows.where((F.col("split") == "train") & feat.without_nan(feat.RATIO_FEATURES))
    test = rows.where("split = 'test'")
    out = spark.createDataFrame([], AGING_SCHEMA)
    for (month,) in train.select("month").distinct().orderBy("month").collect():
        model = mdl.fit(mdl.forest_pipeline(feat.RATIO_FEATURES), train.where(F.col("month") == F.lit(month)), 2)
        tested = aging.accuracy_by_month(mdl.score(model, test.where(F.col("month") >= F.lit(month))))
        out = out.unionByName(tested.withColumn("trained_month", F.lit(month)))
    return lake.overwrite(out, AGING_TABLE)
