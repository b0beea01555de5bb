"""Approximate jobs against exact counts, within their stated error."""

from __future__ import annotations

from pyspark.sql import functions as F

from paysplit.functions.times import month_start
from paysplit.plans import jobs
from paysplit.sources.catalogue import Tables


def test_distinct_encounters_within_error(spark, sf001):
    est = jobs.approx_distinct_encounters(spark, sf001)
    lines = Tables(spark, sf001).procedure_lines.filter(F.col("executor_id").isNotNull())
    exact = lines.groupBy("executor_id", month_start(F.col("performed_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("encounter_id").alias("exact"))
    joined = est.join(exact, ["executor_id", "month"], "full").collect()
    assert all(r["lines"] == r["n"] for r in joined)
    assert all(r["encounters_estimate"] == r["exact"] for r in joined if r["exact"] < 100)
    big = [r for r in joined if r["exact"] >= 100]
    ok = [r for r in big if abs(r["encounters_estimate"] - r["exact"]) <= 0.05 * r["exact"]]
    assert len(ok) >= 0.95 * len(big)


def test_quantiles_within_rank_error(spark, sf001):
    t = Tables(spark, sf001)
    got = {r["insurer_id"]: r for r in jobs.released_value_quantiles(spark, sf001).collect()}
    values = (t.payouts.filter(F.col("released_at").isNotNull() & F.col("released_value").isNotNull())
              .join(t.procedure_lines.select("line_id", "insurer_id"), "line_id")
              .groupBy("insurer_id").agg(F.sort_array(F.collect_list(F.col("released_value").cast("double"))).alias(
                  "v")).collect())
    for r in values:
        v, n = r["v"], len(r["v"])
        g = got[r["insurer_id"]]
        assert g["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = sum(1 for x in v if x < g[col])
            hi = sum(1 for x in v if x <= g[col])
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1


def test_heavy_executors(spark, sf001):
    lines = Tables(spark, sf001).procedure_lines.filter(F.col("executor_id").isNotNull())
    n = lines.count()
    exact = {r["executor_id"]: r["count"] for r in lines.groupBy("executor_id").count().collect()}
    got = {r["executor_id"]: r["lines_estimate"] for r in jobs.heavy_executors(spark, sf001).collect()}
    assert {e for e, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[e] >= 0.009 * n and abs(est - exact[e]) <= 0.001 * n for e, est in got.items())
