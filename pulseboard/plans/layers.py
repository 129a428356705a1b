"""Building (or reusing) the layers that several jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulseboard.operators.cleaning import clean_usage
from pulseboard.operators.ranking import risk_segmentation
from pulseboard.operators.rollups import user_engagement
from pulseboard.session import application_id
from pulseboard.sources.lake import Lake
from pulseboard.sources.tables import read_usage_lines, stored_state, table_path

# Table names of the layers in a namespace.
BRONZE = "bronze_usage"
SILVER = "silver_usage"
GOLD_USERS = "gold_user_engagement"
GOLD_SEGMENTS = "gold_user_risk_segmentation"
GOLD_COUNTRIES = "gold_country_engagement"
GOLD_IMPORTANCE = "gold_feature_importance"
GOLD_PREDICTIONS = "gold_user_addiction_predictions"

# Layers built in this application: (application, namespace, table) -> the input they were built from.
_built: dict[tuple[str, str, str], str] = {}


def lake_for(spark: SparkSession, data_dir: str) -> Lake:
    return Lake.for_input(spark, data_dir)


def silver_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned usage lines, computed on the fly (a projection of the scan)."""
    return clean_usage(read_usage_lines(spark, data_dir))


def user_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user rollup of the cleaned lines, computed on the fly."""
    return user_engagement(silver_lines(spark, data_dir))


def _key(spark: SparkSession, lake: Lake, table: str) -> tuple[str, str, str]:
    return (application_id(spark), lake.namespace, table)


def raw_state(spark: SparkSession, data_dir: str) -> str:
    """What the landed usage lines look like now; changes when files land or are replaced."""
    return stored_state(spark, table_path(data_dir, "usage_records"))


def segmentation(spark: SparkSession, data_dir: str, rebuild: bool = False) -> DataFrame:
    """The risk segmentation table: user rows with percentile and tier.

    Built once for each state of the input, written to the gold layer and read
    back by every report, so the global ranking runs again only when lines land.
    """
    lake = lake_for(spark, data_dir)
    key = _key(spark, lake, GOLD_SEGMENTS)
    state = raw_state(spark, data_dir)
    if rebuild or _built.get(key) != state or not lake.exists(GOLD_SEGMENTS):
        lake.drop_table(GOLD_SEGMENTS)
        lake.overwrite(risk_segmentation(user_rows(spark, data_dir)), GOLD_SEGMENTS)
        _built[key] = state
    return lake.read(GOLD_SEGMENTS)


def mark_built(spark: SparkSession, lake: Lake, table: str, state: str) -> None:
    """Remember which state of its input a layer was built from."""
    _built[_key(spark, lake, table)] = state


def is_built(spark: SparkSession, lake: Lake, table: str, state: str) -> bool:
    """Whether the stored layer was built from this state of its input."""
    return _built.get(_key(spark, lake, table)) == state and lake.exists(table)
