"""A landed forecast run holds the forecast, its rejects and the ledger, and commits last."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from paysplit.plans import forecast as fc
from paysplit.plans import jobs, runs
from paysplit.settings import DEFAULT_SETTINGS, RunSettings
from paysplit.sources import landing
from paysplit.sources.catalogue import Tables


def test_forecast_run_lands_and_commits(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    start = dt.datetime(2026, 7, 1, 3, 0)
    settings = RunSettings(institution="inst-test")
    run_id, counts = runs.forecast_run(spark, sf0001, out, start, settings)
    assert runs.committed_run_ids(spark, out) == {run_id}
    parts = fc.forecast_stages(Tables(spark, sf0001), settings)
    landed = landing.read_landed(spark, f"{out}/forecast", "csv", parts.forecast.schema, part="kind=forecast")
    assert Counter(map(tuple, landed.select(*parts.forecast.columns).collect())) == Counter(
        map(tuple, parts.forecast.collect()))
    rejects = landing.read_landed(spark, f"{out}/forecast", "csv", parts.forecast.schema, part="kind=reject")
    assert rejects.count() == parts.rejects.count() == counts["rejected"]
    assert counts["rows"] == parts.forecast.count() + parts.rejects.count()
    assert sum(v for k, v in counts.items() if k.startswith("mode_")) == parts.forecast.count()
    ledger = jobs.denial_ledger(spark, sf0001, settings)
    assert landing.read_landed(spark, f"{out}/denials", "csv", ledger.schema).count() == ledger.count()


def test_run_counts_add_up(spark, sf0001):
    counts = {(r["stage"], r["calc_mode"]): r["row_count"] for r in jobs.run_counts(spark, sf0001).collect()}
    modes = sum(v for (stage, _), v in counts.items() if stage == "mode")
    assert modes == counts[("forecast", None)]
    parts = fc.forecast_stages(Tables(spark, sf0001), DEFAULT_SETTINGS)
    for stage in ("extract", "payable", "forecast"):
        assert counts[(stage, None)] == getattr(parts, stage).count(), stage
    assert counts[("rejected", None)] == parts.rejects.count()


def test_snapshot_counts_match_inputs(spark, sf0001, tmp_path):
    out = jobs.audit_snapshot(spark, sf0001, root=str(tmp_path / "snap"), run_id="r1")
    got = {r["snapshot"]: r["row_count"] for r in out.collect()}
    t = Tables(spark, sf0001)
    assert got["rule_catalogue"] == t.payout_criteria.count()
    assert got["share_catalogue"] == t.rule_shares.count()
    assert got["production"] == fc.forecast_stages(t, RunSettings()).extract.count()


def test_snapshot_holds_masked_patient_names_only(spark, sf0001, tmp_path):
    jobs.audit_snapshot(spark, sf0001, root=str(tmp_path / "snap"), run_id="r1")
    kept = spark.read.parquet(str(tmp_path / "snap" / "production"))
    clear = {r[0].strip() for r in Tables(spark, sf0001).encounters.select("patient_name").collect()
             if r[0] and len(r[0].split()) > 1}
    texts = [c for c, kind in kept.dtypes if kind == "string"]
    assert "patient_name" not in kept.columns
    assert not clear & {value for row in kept.select(*texts).collect() for value in row}


def test_dated_landing_reads_back_the_forecast(spark, sf0001, tmp_path):
    for fmt in ("csv", "json", "parquet"):
        out = jobs.dated_landing(spark, sf0001, root=str(tmp_path / fmt), fmt=fmt, max_records=100)
        direct = jobs.payout_forecast(spark, sf0001).select(*runs.LANDED_COLUMNS)
        assert Counter(map(tuple, out.select(*runs.LANDED_COLUMNS).collect())) == Counter(
            map(tuple, direct.collect()))


def test_source_validation_reports_every_rule(spark, sf0001):
    out = jobs.source_validation(spark, sf0001).collect()
    by = {(r["table_name"], r["rule"]): r for r in out}
    assert ("procedure_lines", "duplicate_key") in by and ("rule_shares", "duplicate_key") not in by
    assert all(r["bad_rows"] <= r["total_rows"] for r in out)
    assert by[("procedure_lines", "null_key")]["bad_rows"] == 0


def test_repeated_rows_are_counted_exactly(spark, odd):
    from pyspark.sql import functions as F

    from paysplit.operators.validation import table_checks

    t = Tables(spark, odd)
    for name in ("return_denials", "audit_findings", "reference_codes", "procedure_lines"):
        df = getattr(t, name)
        expected = df.count() - df.distinct().count()
        got = table_checks(t, name).filter(F.col("rule") == "repeated_row").first()["bad_rows"]
        assert got == expected, name


def test_rows_that_break_rules_are_counted_and_quarantined(spark, tmp_path):
    """A payout batch delivered twice, another id used twice, a payout of a missing line and batch, and a null key."""
    from paysplit.operators.validation import source_validation
    from paysplit.sources.catalogue import TABLES
    from tests.builders import T0, table

    base = tmp_path / "tables"
    batch = dict(updated_at=T0, invoices=[], items=[], settlements=[])
    rows = {"payout_batches": [dict(batch, batch_id=1), dict(batch, batch_id=1), dict(batch, batch_id=2),
                               dict(batch, batch_id=2, status="x")],
            "payouts": [dict(payout_id=1, line_id=5, batch_id=1), dict(payout_id=2, batch_id=9), dict(payout_id=None)]}
    for name in TABLES:
        table(spark, name, rows.get(name, [])).write.parquet(str(base / f"{name}.parquet"))
    out = source_validation(spark, str(base), quarantine=str(tmp_path / "bad"))
    found = {(r["table_name"], r["rule"]): r["bad_rows"] for r in out.collect() if r["bad_rows"]}
    assert found == {("payout_batches", "duplicate_key"): 4, ("payout_batches", "repeated_row"): 1,
                     ("payouts", "null_key"): 1, ("payouts", "orphan"): 2}
    for (name, rule), n in found.items():
        assert spark.read.parquet(str(tmp_path / "bad" / name / rule)).count() == n
