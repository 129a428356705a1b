"""The command-line runner lists every job and runs one."""

from pulseboard.__main__ import main


def test_runs_a_job_to_parquet(spark, sf_small, scratch):
    main(["headline_kpis", sf_small, "--out", scratch + "/kpis"])
    assert spark.read.parquet(scratch + "/kpis").count() == 1
