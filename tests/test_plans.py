"""Plan shape of the core jobs: native expressions only, no cartesian products, pushed filters."""

from __future__ import annotations

import pytest

from stratus.plans import jobs
from tests.compare import assert_same_rows, spark_rows


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["flag_history", "score_live", "combine_daily", "dashboard_latest_reading"])
def test_no_python_or_cartesian(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plan contains {bad}"


def test_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    text = plan_text(jobs.normalize_layouts(spark, sf0001))
    assert "PushedFilters: [IsNotNull(datatype)" in text or "IsNotNull(datatype)" in text
    assert "ReadSchema: struct<station:string,year:string,month:string,day:string,datatype:string,value:double" in text


@pytest.mark.parametrize("name, scans", [("monthly_anomaly_counts", 0), ("flag_history", 6)])
def test_history_is_not_read_again_after_its_summary(spark, sf0001, name, scans):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    assert text.count("FileScan") <= scans


def test_dashboard_reads_the_chosen_year_of_a_stored_table(spark, sf0001, tmp_path):
    stored = str(tmp_path / "combined")
    jobs.store_combined(spark, sf0001, stored)
    for name in ("dashboard_period_table", "dashboard_latest_reading", "dashboard_flag_counts"):
        job = getattr(jobs, name)
        found, expected = job(spark, sf0001, stored=stored), job(spark, sf0001)
        assert found.dtypes == expected.dtypes
        assert_same_rows(spark_rows(found), spark_rows(expected), expected.columns)
    text = plan_text(jobs.dashboard_period_table(spark, sf0001, stored=stored))
    assert text.count("FileScan") == 1
    assert "PartitionFilters: [isnotnull(year" in text


def test_scoring_with_stored_baselines_reads_no_history(spark, sf0001, tmp_path):
    stored = str(tmp_path / "daily"), str(tmp_path / "monthly")
    jobs.daily_baseline(spark, sf0001, stored[0])
    jobs.monthly_baseline(spark, sf0001, stored[1])
    found, expected = jobs.score_live(spark, sf0001, stored=stored), jobs.score_live(spark, sf0001)
    assert plan_text(found).count("FileScan") == 3
    assert_same_rows(spark_rows(found), spark_rows(expected), expected.columns)
