"""Physical plans: pruning, no Python UDFs, no single-partition sort of user rows."""

import pytest

from pulseboard.plans import gold, ingest, ml, sessions_jobs
from pulseboard.plans.layers import user_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rollup_reads_only_needed_columns(spark, sf_small):
    plan = _plan(user_rows(spark, sf_small))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "device_info" not in read_schema and "income_level" not in read_schema
    assert "user_engagement_score" in read_schema


def test_segmentation_has_no_single_partition_exchange(spark, sf_small):
    from pulseboard.operators.ranking import global_percent_rank

    ranked = global_percent_rank(user_rows(spark, sf_small))
    assert "SinglePartition" not in _plan(ranked)


@pytest.mark.parametrize("fn", [gold.country_risk_ranking, gold.daily_usage_trend, ml.ratio_feature_table,
                                sessions_jobs.surface_time_by_user, ingest.silver_clean, gold.export_manifest_audit])
def test_no_python_evaluation(spark, sf_small, fn):
    plan = _plan(fn(spark, sf_small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("fn", [gold.country_risk_ranking, gold.headline_kpis, sessions_jobs.hourly_active_users,
                                gold.daily_usage_trend, gold.top_users_by_lines])
def test_distinct_counts_do_not_replicate_rows(spark, sf_small, fn):
    assert "Expand" not in _plan(fn(spark, sf_small))
