"""Estimates against exact counts, models against brute force and held-out accuracy,
and the laws of the correction and incremental jobs."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradelens import jobs
from tradelens.plans import estimates as E
from tradelens.plans import models as M
from tradelens.plans import revisions as V
from tradelens.plans.store import write_ranges
from tradelens.sources.sinks import new_run_dir


@pytest.fixture(scope="module")
def clean(spark, sf001):
    return jobs.clean_records(spark, sf001).cache()


def test_distinct_code_estimates_within_bounds(clean):
    est = {r.country: r for r in E.approx_distinct_commodities_per_country(clean).collect()}
    exact = {r.c: (r.d, r.n) for r in clean.groupBy(F.upper("country").alias("c")).agg(
        F.countDistinct("comm_code").alias("d"), F.count("*").alias("n")).collect()}
    assert set(est) == set(exact)
    for c, (d, n) in exact.items():
        assert est[c].exact_rows == n
        if d < 100:
            assert est[c].approx_codes == d
        assert abs(est[c].approx_codes - d) <= 0.1 * d


def test_distinct_country_estimates_within_bounds(clean):
    est = {r.year: r.approx_countries for r in E.approx_distinct_countries_per_year(clean).collect()}
    exact = {r.year: r.d for r in clean.groupBy("year").agg(F.countDistinct(F.upper("country")).alias("d")).collect()}
    assert set(est) == set(exact)
    for y, d in exact.items():
        assert est[y] == d if d < 100 else abs(est[y] - d) <= 0.05 * d


def test_quantiles_have_bounded_rank_error(clean):
    rows = E.approx_value_quantiles_per_flow(clean).collect()
    values = defaultdict(list)
    for r in clean.select("flow", "trade_usd").collect():
        values[r.flow].append(r.trade_usd)
    for r in rows:
        v = sorted(values[r.flow])
        n = len(v)
        assert r.n_values == n and r.q50 <= r.q90 <= r.q99
        for q, got in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 0.5)


def test_top_countries_include_the_hot_country(clean):
    top = E.approx_top_countries(clean, 5).collect()
    exact = Counter(r.c for r in clean.select(F.upper("country").alias("c")).collect())
    assert len(top) == 5
    assert top[0].country == exact.most_common(1)[0][0]
    for r in top:
        assert r.approx_lines == exact[r.country]


@pytest.mark.parametrize("fraction", [0.1, 0.5])
def test_sampled_counts_track_exact_counts(spark, sf001, fraction):
    lines = jobs.feed_lines(spark, sf001)
    sample = {r.year: r for r in E.sampled_transactions_per_year(lines, fraction).collect()}
    exact = {r.year: r.n_transactions for r in jobs.transactions_per_year(spark, sf001).collect()}
    for year, n in exact.items():
        # Five standard errors of a binomial count.
        assert abs((sample[year].sampled if year in sample else 0) - n * fraction) <= 5 * math.sqrt(n * fraction) + 1
    assert all(r.estimate == r.sampled / fraction for r in sample.values())
    again = E.sampled_transactions_per_year(lines.repartition(7), fraction)
    assert {r.year: r for r in again.collect()} == sample


def test_forecast_matches_a_shrunk_trend(clean):
    got = {r.country: r for r in M.trade_value_forecast(clean).collect()}
    totals = defaultdict(dict)
    for r in M.yearly_totals(clean).collect():
        totals[r.country][r.year] = r.total
    assert set(got) == set(totals)
    for country, series in totals.items():
        x, y = np.array(list(series), float), np.log1p(np.maximum(0, list(series.values())))
        slope = ((x - x.mean()) * (y - y.mean())).sum() / (((x - x.mean()) ** 2).sum() + M.TREND_PRIOR)
        want = max(0.0, math.expm1(y.mean() + slope * (x.max() + 1 - x.mean())))
        assert got[country].forecast_year == x.max() + 1
        assert math.isclose(got[country].forecast_value, want, rel_tol=1e-6, abs_tol=1e-6)
        assert got[country].forecast_value >= 0


def test_clusters_cover_every_country(spark, sf001, clean):
    codes = jobs.load_table(spark, sf001, "commodity_codes")
    out = M.country_trade_profile_clusters(clean, codes, k=4).collect()
    countries = {r.c for r in clean.where(F.col("category").isNotNull() & (F.col("trade_usd") > 0))
                 .select(F.upper("country").alias("c")).distinct().collect()}
    assert {r.country for r in out} == countries
    assert {r.cluster for r in out} <= {0, 1, 2, 3}
    assert all(0.0 <= r.top_share <= 1.0 for r in out)
    # Stable clusters: no country lies nearer to the mean of another cluster.
    shares = {r.country: r.features.toArray() for r in M.category_shares(clean, codes).collect()}
    means = {c: np.mean([shares[r.country] for r in out if r.cluster == c], axis=0) for c in {r.cluster for r in out}}
    for r in out:
        own = np.linalg.norm(shares[r.country] - means[r.cluster])
        assert math.isclose(own, r.distance, abs_tol=1e-3)
        assert own <= min(np.linalg.norm(shares[r.country] - m) for m in means.values()) + 1e-3


def test_category_model_held_out_accuracy(spark, sf001, clean):
    pred = jobs.category_from_description(spark, sf001).cache()
    sides = pred.where("comm_code is not null").groupBy("comm_code").agg(F.countDistinct("held_out").alias("n"))
    assert sides.where("n > 1").count() == 0
    missing = pred.where("category is null")
    assert missing.count() > 0 and missing.where("predicted is null").count() == 0
    held = pred.where("held_out").agg(F.avg(F.col("correct").cast("double")).alias("acc"), F.count("*").alias("n")).first()
    assert held.n > 100
    assert held.acc > 0.8


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_corrections_are_idempotent(spark, sf001, clean):
    revisions = jobs.load_table(spark, sf001, "trade_revisions")
    latest = V.latest_revision_per_record(revisions)
    once = V.apply_trade_revisions(clean, latest)
    twice = V.apply_trade_revisions(once, latest)
    assert _rows(once) == _rows(twice)
    # Resent copies never change the winner.
    doubled = V.latest_revision_per_record(revisions.unionByName(revisions))
    assert _rows(doubled) == _rows(latest)


def test_incremental_range_merge_equals_full_report_for_any_cutoff(spark, sf001):
    full = _rows(jobs.value_range_per_country_year(spark, sf001))
    for cutoff in ("2016-01-01 00:00:00", "2017-09-01 00:00:00", "2030-01-01 00:00:00"):
        assert _rows(jobs.incremental_value_range_merge(spark, sf001, cutoff)) == full
    store = new_run_dir(spark, "test-ranges")
    write_ranges(jobs.value_range_per_country_year(spark, sf001), store)
    untouched = {f for f in os.listdir(store.removeprefix("file:")) if f != "_SUCCESS"}
    for _ in range(2):
        assert _rows(jobs.merge_landed_ranges(spark, sf001, store, "2018-12-01 00:00:00")) == full
    assert untouched == {f for f in os.listdir(store.removeprefix("file:")) if f != "_SUCCESS"}
    ranges = jobs.value_range_per_country_year(spark, sf001)
    assert _rows(V.merge_value_ranges(V.merge_value_ranges(ranges, ranges), ranges)) == full


def test_each_non_header_line_is_clean_or_quarantined_once(spark, odd_dir):
    from tradelens.plans import audit as Q

    recs = jobs.feed_records(spark, odd_dir)
    classified = Q.classified_table(recs)
    typed, quarantined = Q.typed_part(classified), Q.quarantine_part(classified)
    assert typed.count() + quarantined.count() == recs.count()
    keys = typed.select("feed_file", "byte_offset").unionByName(quarantined.select("feed_file", "byte_offset"))
    assert keys.distinct().count() == recs.select("feed_file", "byte_offset").distinct().count()
    assert {r.reason for r in quarantined.select("reason").distinct().collect()} <= set(Q.QUARANTINE_REASONS)


def test_store_merge_empties_a_year_whose_records_are_all_withdrawn(spark, scratch_dir):
    import datetime
    import os
    import uuid

    from tradelens.plans.store import merge_corrections_into_store, write_store

    # Made-up typed rows and corrections for the test: 1999 has one record, withdrawn.
    base = spark.createDataFrame(
        [("f", 1, "Chile", 1999, "010101", "EXPORT", 10, None),
         ("f", 2, "Chile", 2000, "010101", "EXPORT", 20, None),
         ("f", 3, "Peru", 2000, "020202", "IMPORT", 30, None)],
        "feed_file string, byte_offset bigint, country string, year int, comm_code string, flow string, "
        "trade_usd bigint, revision_id bigint",
    )
    when = datetime.datetime(2018, 1, 1)
    revisions = spark.createDataFrame(
        [(7, "Chile", 1999, "010101", "Export", None, when), (8, "Peru", 2000, "020202", "Import", 33, when)],
        "revision_id bigint, country string, year int, comm_code string, flow string, trade_usd bigint, "
        "revised_at timestamp",
    )
    corrections = V.latest_revision_per_record(revisions)
    root = os.path.join(scratch_dir, f"store-{uuid.uuid4().hex}")
    write_store(base.unionByName(base.selectExpr("feed_file", "byte_offset", "country", "1950 as year", "comm_code", "flow", "trade_usd", "revision_id").limit(1)), f"{root}/typed")
    old = os.listdir(f"{root}/typed/year=1950")
    for i in range(2):
        merge_corrections_into_store(spark, f"{root}/typed", corrections, f"{root}/staging-{i}")
        got = sorted((r.country, r.year, r.trade_usd, r.revision_id) for r in spark.read.parquet(f"{root}/typed").collect())
        assert [r for r in got if r[1] != 1950] == [("Chile", 2000, 20, None), ("Peru", 2000, 33, 8)]
        assert os.listdir(f"{root}/typed/year=1950") == old  # a year without corrections is not rewritten
