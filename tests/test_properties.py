"""Properties: lookups keep rows, results do not depend on partitioning, clear names never leave."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from paysplit.functions.text import mask_name
from paysplit.plans import jobs
from paysplit.sources.catalogue import Tables

LOOKUPS = ["dimension_lookups", "code_labels", "fee_codes", "party_names", "encounter_attributes",
           "billing_attributes", "package_flag", "package_rule_match"]


@pytest.mark.parametrize("name", LOOKUPS)
def test_lookups_keep_one_row_per_line(spark, sf001, name):
    out = getattr(jobs, name)(spark, sf001)
    lines = Tables(spark, sf001).procedure_lines
    assert out.count() == lines.count() == out.select("line_id").distinct().count()


def test_forecast_does_not_depend_on_partitioning(spark, sf0001):
    def rows(partitions):
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1" if partitions == 3 else "10485760")
        return Counter(map(tuple, jobs.payout_forecast(spark, sf0001).collect()))
    try:
        assert rows(1) == rows(3)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10485760")


@pytest.mark.parametrize("name", ["payout_forecast", "raw_extract", "production_extract", "forecast_by_rule_month"])
def test_clear_patient_names_never_leave(spark, sf0001, name):
    assert "patient_name" not in getattr(jobs, name)(spark, sf0001).columns


# Made-up names: particles in several cases, doubled and no-break spaces, one to five words.
MASKED = {
    "Ana": "A.", "Ana Lima": "A. L.", "  ana   de Lima ": "a. L.", "Ana Rosa da Silva": "Ana R. S.",
    "JOSÉ dos Santos Lima Sá": "JOSÉ S. L.", "Élio Da Cruz": "Élio D. C.", "Ana\u00a0Rosa\tLima": "Ana R. L.",
    "Rui das Neves": "Rui d. N.", "de": "", "": "", None: None,
}


def test_masked_names(spark):
    df = spark.createDataFrame([(name, masked) for name, masked in MASKED.items()], "name string, masked string")
    assert df.filter(~mask_name(F.col("name")).eqNullSafe(F.col("masked"))).collect() == []


@pytest.mark.parametrize("name", ["payout_release_lag", "account_stage_durations", "unreleased_payout_backlog",
                                  "changed_production", "latest_return", "payout_forecast", "change_time"])
def test_results_do_not_depend_on_the_session_time_zone(spark, sf001, name):
    def rows(zone):
        spark.conf.set("spark.sql.session.timeZone", zone)
        return Counter(map(tuple, getattr(jobs, name)(spark, sf001).collect()))
    try:
        assert rows("UTC") == rows("America/Sao_Paulo")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
