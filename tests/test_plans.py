"""Physical plans: pruned scans, pushed filters, no row-at-a-time Python, bounded broadcasts."""

from __future__ import annotations

import pytest
from ridepulse.plans import dashboards, jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_status_counts_read_two_columns(spark, sf001):
    p = _plan(jobs.ride_status_counts(spark, sf001))
    assert "BatchEvalPython" not in p
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<ride_id:string,event_type:string>" in scan


def test_filters_reach_the_scan(spark, sf001):
    p = _plan(jobs.window_requests(spark, sf001))
    pushed = [line for line in p.splitlines() if "PushedFilters" in line][0]
    assert "EqualTo(event_type,RIDE_REQUESTED)" in pushed


def test_nested_fields_are_pruned(spark, sf001):
    p = _plan(jobs.window_revenue(spark, sf001))
    assert "ride_details:struct<total_fare:float>" in p


def test_no_python_udfs_in_analytics(spark, sf001):
    for name in ["ride_kpis", "driver_scorecard", "emission_sessions", "enrich_ride_events", "user_features",
                 "fraud_impossible_trips", "user_sessions", "rolling_efficiency"]:
        p = _plan(getattr(jobs, name)(spark, sf001))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p, name


def test_sessions_are_partitioned_by_key(spark, sf001):
    p = _plan(jobs.user_sessions(spark, sf001))
    assert "hashpartitioning(user_id" in p


@pytest.mark.parametrize(("job", "module", "scans"), [
    ("operations_dashboard_refresh", dashboards, 3), ("emissions_dashboard_refresh", dashboards, 1)])
def test_figures_share_their_scans_of_the_ride_events(spark, sf001, monkeypatch, job, module, scans):
    plans, saved_table = [], module.saved_table
    monkeypatch.setattr(module, "saved_table", lambda df, *name: plans.append(_plan(df)) or saved_table(df, *name))
    plans.append(_plan(getattr(jobs, job)(spark, sf001)))
    lines = [line for plan in plans for line in plan.splitlines()]
    assert sum("FileScan parquet" in line and "ride_events" in line for line in lines) == scans
