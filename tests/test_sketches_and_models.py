"""Approximate reports within their stated bounds; models and indexes sanity checks."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from authlens.plans import sketches
from authlens.plans.features import logins
from authlens.sources import tables


def test_distinct_estimates_within_five_percent(spark, sf001):
    rows = sketches.accepted_rows(tables.login_records(spark, sf001))
    exact = {r.country: r.n for r in rows.groupBy("country").agg(F.countDistinct("user_id").alias("n")).collect()}
    for r in sketches.approx_distinct_users_by_country(spark, sf001).collect():
        assert abs(r.users_estimate - exact[r.country]) <= 0.05 * exact[r.country]
    exact_ips = {r.user_id: r.n for r in rows.groupBy("user_id").agg(F.countDistinct("ip_text").alias("n")).collect()}
    for r in sketches.approx_distinct_ips_per_user(spark, sf001).collect():
        assert abs(r.ips_estimate - exact_ips[r.user_id]) <= 0.05 * exact_ips[r.user_id]


def test_heavy_addresses_bounds(spark, sf001):
    rows = sketches.accepted_rows(tables.login_records(spark, sf001))
    n = rows.count()
    counts = {r.ip_text: r["count"] for r in rows.groupBy("ip_text").count().collect()}
    got = {r.ip_address: r.logins_estimate for r in sketches.approx_heavy_ips(spark, sf001).collect()}
    assert {ip for ip, c in counts.items() if c >= 0.001 * n} <= set(got)
    assert all(counts[ip] >= 0.0005 * n and abs(est - counts[ip]) <= 0.0005 * n for ip, est in got.items())


def test_stratified_sample_size_and_reproducibility(spark, sf001):
    lg = logins(spark, sf001)
    sizes = {r.country: r["count"] for r in lg.groupBy("country").count().collect()}
    sample = sketches.stratified_login_sample(spark, sf001)
    got = {r.country: r["count"] for r in sample.groupBy("country").count().collect()}
    for c, n in sizes.items():
        assert abs(got.get(c, 0) - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1
    again = sketches.stratified_login_sample(spark, sf001)
    assert sorted(sample.collect()) == sorted(again.collect())


def test_quantiles_are_values_with_close_ranks(spark, sf001):
    from authlens.plans.reports import rtt_values

    vals = rtt_values(tables.login_records(spark, sf001))
    by_country = {}
    for r in vals.collect():
        by_country.setdefault(r.country, []).append(r.round_trip_ms)
    for r in sketches_quantiles(spark, sf001):
        xs = sorted(by_country[r.country])
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in xs
            lo = sum(1 for x in xs if x < v) / len(xs)
            hi = sum(1 for x in xs if x <= v) / len(xs)
            assert lo - 0.01 <= q <= hi + 0.01


def sketches_quantiles(spark, path):
    from authlens.plans.reports import rtt_quantiles_by_country

    return rtt_quantiles_by_country(spark, path).collect()


def test_sketches_of_users_with_few_addresses_are_small(spark, sf0001):
    plan = sketches.approx_distinct_ips_per_user(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "hll_sketch_agg" in plan.lower() and "approx_count_distinct" not in plan
