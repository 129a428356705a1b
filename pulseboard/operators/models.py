"""Training, evaluating, saving and scoring the tree models with Spark ML.

Fitting is distributed by Spark ML (executors aggregate split statistics per
tree level; the driver only holds the trees). Scoring is a projection with
the model's trees inlined, so it adds no shuffle.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 42


def with_class_count(df: DataFrame, num_classes: int, label: str = "label") -> DataFrame:
    """Declare the label as nominal with ``num_classes`` values.

    The classifier then always emits one probability per class, even when a
    small training split happens to miss a class.
    """
    meta = {"ml_attr": {"type": "nominal", "num_vals": num_classes, "name": label}}
    return df.withColumn(label, F.col(label).cast("double").alias(label, metadata=meta))


def _assembler(features: list[str], handle_invalid: str) -> VectorAssembler:
    """Pack the features in order. "skip" drops rows with a missing feature
    (the jobs count them beforehand); "error" fails on the first such row."""
    return VectorAssembler(inputCols=features, outputCol="features", handleInvalid=handle_invalid)


def forest_pipeline(
    features: list[str], num_trees: int = 50, max_depth: int = 10, seed: int = SEED, handle_invalid: str = "skip"
) -> Pipeline:
    """Assembler plus random forest (Gini impurity), fitted and saved as one unit."""
    rf = RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=num_trees, maxDepth=max_depth, seed=seed, impurity="gini"
    )
    return Pipeline(stages=[_assembler(features, handle_invalid), rf])


def gbt_pipeline(
    features: list[str], max_iter: int = 50, max_depth: int = 5, step: float = 0.1, seed: int = SEED,
    handle_invalid: str = "skip",
) -> Pipeline:
    """Assembler plus gradient-boosted trees with logistic loss."""
    gbt = GBTClassifier(
        featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=max_depth, stepSize=step,
        lossType="logistic", seed=seed,
    )
    return Pipeline(stages=[_assembler(features, handle_invalid), gbt])


def fit(pipeline: Pipeline, train: DataFrame, num_classes: int) -> PipelineModel:
    return pipeline.fit(with_class_count(train, num_classes))


def save_model(model: PipelineModel, path: str) -> None:
    """Persist a fitted pipeline, replacing any model saved there before."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``prediction`` (double) and ``probability`` (array of class probabilities)."""
    # Rows with NaN are scored like any other; the model's own setting would drop them.
    keeping = model.copy()
    for stage in keeping.stages:
        if isinstance(stage, VectorAssembler):
            stage.setHandleInvalid("keep")
    out = keeping.transform(df)
    drop = [c for c in ("features", "rawPrediction") if c in out.columns and c not in df.columns]
    out = out.withColumn("probability", vector_to_array("probability"))
    return out.drop(*drop)


def matching_rows(df: DataFrame, left: str = "label", right: str = "prediction") -> DataFrame:
    """Rows where two columns agree, e.g. correctly predicted rows."""
    return df.filter(F.col(left).cast("double") == F.col(right).cast("double"))


def correct_flag() -> F.Column:
    return (F.col("prediction") == F.col("label").cast("double")).cast("int")


def accuracy_by(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Rows, correct predictions and accuracy, overall or per group."""
    grouped = scored.groupBy(*by) if by else scored
    out = grouped.agg(F.count(F.lit(1)).alias("rows"), F.sum(correct_flag()).cast("bigint").alias("correct"))
    out = out.withColumn("correct", F.coalesce("correct", F.lit(0)).cast("bigint"))
    return out.withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("rows").cast("double")))


def majority_rate(df: DataFrame) -> DataFrame:
    """Share of the most frequent label (one row; NULL on no rows)."""
    per_label = df.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    return per_label.agg(
        F.try_divide(F.max("n").cast("double"), F.sum("n").cast("double")).alias("majority_rate")
    )


def feature_importance(model: PipelineModel, names: list[str]):
    """(feature, importance, rank_position) rows: descending, ties in feature order.

    The importance vector has one entry per feature and lives on the driver
    with the model, so building this small table there is bounded.
    """
    imp = model.stages[-1].featureImportances.toArray().tolist()
    order = sorted(range(len(names)), key=lambda i: (-imp[i], i))
    return [(names[i], float(imp[i]), pos + 1) for pos, i in enumerate(order)]


def prediction_table(scored: DataFrame, keep: list[str]) -> DataFrame:
    """Published prediction columns with the risk label: 1 is High, else Low."""
    return scored.select(
        *keep,
        F.col("prediction").alias("predicted_addiction_risk"),
        F.col("probability").alias("risk_probability"),
        F.when(F.col("prediction") == 1, F.lit("High")).otherwise(F.lit("Low")).alias("addiction_risk_label"),
    )
