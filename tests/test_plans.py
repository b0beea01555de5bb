"""Plan checks: no Python evaluation, Cartesian product or nested-loop join; filters reach the scans."""

from __future__ import annotations

import inspect

import pytest

from paysplit.plans import jobs

WRITES = {"audit_snapshot", "dated_landing", "payout_origin_roots", "source_validation"}
JOBS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in WRITES
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "base"]
)
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_slow_operators(spark, sf0001, name):
    plan = physical_plan(getattr(jobs, name)(spark, sf0001))
    for op in FORBIDDEN:
        assert op not in plan, f"{name}: {op}"


def test_window_and_eligibility_filters_reach_the_line_scan(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = physical_plan(jobs.production_extract(spark, sf0001))
    scan = [line for line in plan.splitlines() if "procedure_lines" in line and "PushedFilters" in line]
    assert scan and "GreaterThanOrEqual(performed_at" in scan[0] and "LessThanOrEqual(performed_at" in scan[0]
    assert "Not(EqualTo(proc_code,10104020))" in scan[0]


def test_line_scan_reads_only_needed_columns(spark, sf0001):
    plan = physical_plan(jobs.fee_codes(spark, sf0001))
    scan = [line for line in plan.splitlines() if "procedure_lines" in line and "ReadSchema" in line]
    assert scan and "ReadSchema: struct<line_id:bigint,fee_code_raw:string>" in scan[0]
