"""Plan checks: batch jobs stay in JVM code (no Python UDF operators) and push filters into scans."""

from __future__ import annotations

import pytest

from leadflow.plans import duplicates, reporting

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                    "FlatMapCoGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(reporting.SQL))
def test_report_plans_have_no_python(spark, small_tables, name):
    plan = _plan(getattr(reporting, name)(spark, small_tables))
    assert not any(op in plan for op in PYTHON_OPERATORS)


@pytest.mark.parametrize("name", sorted(duplicates.SQL) + ["suppress_repeat_sales"])
def test_duplicate_plans_have_no_python(spark, small_tables, name):
    plan = _plan(getattr(duplicates, name)(spark, small_tables))
    assert not any(op in plan for op in PYTHON_OPERATORS)


def test_day_filters_reach_the_scan(spark, small_tables):
    plan = _plan(reporting.daily_kpis(spark, small_tables))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan
    assert "ReadSchema: struct<backoffice_status:string,backoffice_at:timestamp>" in plan


@pytest.mark.parametrize("name", ["sla_breaches", "queue_depth", "daily_kpis", "agent_stats", "agent_snapshot"])
def test_lead_states_are_filtered_in_the_scan(spark, small_tables, name):
    plan = _plan(getattr(reporting, name)(spark, small_tables))
    pushed = [line for line in plan.split("\n") if "PushedFilters" in line]
    assert any("EqualTo(estado" in line or "In(estado" in line for line in pushed)
