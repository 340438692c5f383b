"""Price, weight, complexity, overlap, break and sampling analyses: against SQL or plain Python, and their laws."""

import itertools
import math
import os
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duckdb_rows
from tradelens import jobs
from tradelens.plans import analyses_sql as S
from tradelens.plans import audit_sample, breaks, complexity, overlaps, prices

CASES = {
    "export_price_index": (jobs.export_price_index, S.EXPORT_PRICE_INDEX_SQL),
    "estimated_net_weights": (jobs.estimated_net_weights, S.ESTIMATED_NET_WEIGHTS_SQL),
    "overlapping_files": (jobs.overlapping_files, S.OVERLAPPING_FILES_SQL),
    "correction_in_force_at_landing": (jobs.correction_in_force_at_landing, S.CORRECTION_IN_FORCE_AT_LANDING_SQL),
}
TYPED = "feed_file string, byte_offset bigint, country string, year int, comm_code string, flow string, trade_usd bigint, weight_kg double, category string"


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_analyses_match_reference_sql(spark, request, name, tables):
    tables_dir = request.getfixturevalue(tables)
    job, sql = CASES[name]
    df = job(spark, tables_dir)
    assert_same_rows([tuple(r) for r in df.collect()], duckdb_rows(tables_dir, sql, df.columns), f"{name}@{tables}")


@pytest.fixture(scope="module")
def records(spark, sf001):
    return jobs.records_once(spark, sf001).checkpoint()


def exports_of(spark, prices_by_year):
    """Made-up exports: {year: {code: (price, weight)}}."""
    rows = [("f", 0, "Chile", year, code, "EXPORT", int(p * w), float(w), None) for year, some in prices_by_year.items() for code, (p, w) in some.items()]
    return spark.createDataFrame(rows, TYPED)


def test_doubled_prices_double_the_index(spark):
    years = {2000: {"a": (10, 5), "b": (4, 7)}, 2001: {"a": (20, 90), "b": (8, 1), "new": (1, 1)}, 2003: {"a": (1, 1)}, 2004: {"a": (3, 9)}}
    rows = {r.year: r for r in prices.export_price_index(exports_of(spark, years)).where("country = 'CHILE'").collect()}
    assert (rows[2001].n_matched, rows[2001].price_change, rows[2001].price_index, rows[2001].base_year) == (2, 2, 200, 2000)
    assert (rows[2003].price_change, rows[2003].price_index, rows[2003].base_year) == (None, 100, 2003)
    assert rows[2004].price_index == pytest.approx(300)


def test_only_lines_that_may_be_exports_are_compared_for_repeats(spark):
    lines = ["Peru;2001;010600;Panels; eXport ;5", "Peru;2001;010600;Panels;Re-Export;5", "Peru;2001;010600;Panels;Import;5"]
    found = prices.possible_exports(spark.createDataFrame([(line,) for line in lines], "line string"))
    assert sorted(r.line for r in found.collect()) == sorted(lines[:2])


def test_price_changes_do_not_depend_on_units(spark, records):
    scaled = records.withColumn("trade_usd", F.col("trade_usd") * 1000).withColumn("weight_kg", F.col("weight_kg") / 8)
    rows = [{(r.country, r.year): r.price_change for r in prices.export_price_index(df).collect()} for df in (records, scaled)]
    assert rows[0].keys() == rows[1].keys()
    assert all(a == b or a == pytest.approx(b) for a, b in ((rows[0][k], rows[1][k]) for k in rows[0]))


def test_complexity_is_the_second_pattern_of_means(spark, records):
    sums = defaultdict(int)
    for r in records.where("flow = 'EXPORT' and trade_usd > 0 and category <> 'all_commodities'").collect():
        sums[r.country.upper(), r.category] += r.trade_usd
    countries, categories = (sorted({k[i] for k in sums}) for i in (0, 1))
    usd = np.array([[sums.get((a, b), 0) for b in categories] for a in countries], float)
    share = usd / usd.sum(1, keepdims=True) / (usd.sum(0) / usd.sum())
    links = (share >= 1 - 1e-9).astype(float)
    means = (links / links.sum(1, keepdims=True)) @ (links / links.sum(0)).T
    values, vectors = np.linalg.eig(means)
    second = vectors[:, np.argsort(-values.real)[1]].real
    second *= np.sign(np.corrcoef(second, links.sum(1))[0, 1])
    want = {"country": dict(zip(countries, second, strict=True)), "category": dict(zip(categories, second @ links / links.sum(0), strict=True))}
    rows = complexity.economic_complexity_ranking(records).collect()
    assert len(rows) == len(countries) + len(categories)
    for kind, found in want.items():
        numbers = np.array(list(found.values()))
        for r in rows:
            if r.kind == kind:
                assert r.complexity == pytest.approx((found[r.name] - numbers.mean()) / numbers.std(), abs=1e-6)
        assert sorted(r.position for r in rows if r.kind == kind) == list(range(1, len(found) + 1))


def test_complexity_needs_a_second_pattern(spark):
    df = exports_of(spark, {2000: {"a": (1, 1)}}).withColumn("category", F.lit("x"))
    assert [r.complexity for r in complexity.economic_complexity_ranking(df).collect()] == [None, None]
    assert complexity.economic_complexity_ranking(df, first_year=2001).count() == 0


def cost_of(x, y, cuts, penalty):
    """The cost of one way to cut a series, by ordinary line fits."""
    total = 0.0
    for a, b in itertools.pairwise([0, *cuts, len(x)]):
        total += penalty + np.sum((np.polyval(np.polyfit(x[a:b], y[a:b], 1), x[a:b]) - y[a:b]) ** 2)
    return total


@pytest.mark.parametrize("seed", range(8))
def test_breaks_are_the_cheapest_cut(seed):
    rng = np.random.default_rng(seed)
    x = np.sort(rng.choice(np.arange(1988, 2017), 11, replace=False)).astype(float)
    y = 20 + 0.1 * (x - 2000) + rng.normal(0, 0.4, 11) + 3 * (x > x[4]) * (seed % 2)
    ways = [c for k in range(4) for c in itertools.combinations(range(3, 9), k) if all(b - a >= 3 for a, b in itertools.pairwise([0, *c, 11]))]
    best = min(ways, key=lambda c: cost_of(x, y, c, 0.5))
    found = breaks.best_runs(x, y, 0.5)
    assert tuple(at for at, _ in found) == best
    edges = [0, *best, 11]
    for (at, jump), a, b in zip(found, edges, edges[2:], strict=False):
        before, after = (np.polyval(np.polyfit(x[i:j] - 2000, y[i:j], 1), x[at] - 2000) for i, j in ((a, at), (at, b)))
        assert jump == pytest.approx(math.exp(after - before))


def test_steady_growth_has_no_break(spark):
    rows = [("A", year, 1000 * 2 ** (year - 2000), None, None) for year in range(2000, 2012)] + [("B", year, 10 if year < 2006 else 10_000, None, None) for year in range(2000, 2012)]
    rows += [("C", year, 10 ** (year % 2 * 9), None, None) for year in range(2000, 2005)] + [("B", 1990, 0, None, None)]
    yearbook = spark.createDataFrame(rows, "country string, year int, total_usd long, category string, flow string")
    assert [(r.country, r.year, round(r.jump_factor, 6)) for r in breaks.reporting_breaks(yearbook).collect()] == [("B", 2006, 1000)]


def test_audit_sample_keeps_its_laws(spark, records):
    rows = audit_sample.value_weighted_audit_sample(records, n=12, seed=3).collect()
    values = defaultdict(list)
    for r in records.where("trade_usd > 0 and category is distinct from 'all_commodities'").collect():
        values[r.country.upper()].append(r.trade_usd)
    drawn = defaultdict(list)
    for r in rows:
        drawn[r.country].append(r)
    assert len({(r.feed_file, r.byte_offset) for r in rows}) == len(rows) and drawn.keys() == values.keys()
    for country, all_values in values.items():
        mine = drawn[country]
        assert len(mine) == min(12, len(all_values))
        assert sum(r.trade_usd / r.inclusion_probability for r in mine) == pytest.approx(sum(all_values))
    again = audit_sample.value_weighted_audit_sample(records.repartition(7), n=12, seed=3).collect()
    assert set(again) == set(rows)
    assert set(audit_sample.value_weighted_audit_sample(records, n=12, seed=4).collect()) != set(rows)


def test_records_are_drawn_as_often_as_their_probability_says(spark):
    """One made-up country for each of many draws, since a country's name changes its random numbers."""
    usd = [500, 60, 50, 40, 30, 20, 10, 5, 5]
    rows = [("f", 1000 * c + i, f"c{c}", 2000, "a", "EXPORT", v, 1.0, None) for c in range(3000) for i, v in enumerate(usd)]
    found = audit_sample.value_weighted_audit_sample(spark.createDataFrame(rows, TYPED).checkpoint(), n=4).collect()
    assert len(found) == 4 * 3000
    for i, v in enumerate(usd):
        chance = min(1, v * 3 / 220)
        drawn = [r.inclusion_probability for r in found if r.byte_offset % 1000 == i]
        assert all(p == pytest.approx(chance) for p in drawn)
        assert len(drawn) / 3000 == pytest.approx(chance, abs=0.04)


def test_audit_sample_of_values_near_the_largest_number(spark):
    rows = [("f", i, "a", 2000, "a", "EXPORT", 4 * 10**18 + i, 1.0, None) for i in range(9)]
    found = audit_sample.value_weighted_audit_sample(spark.createDataFrame(rows, TYPED).checkpoint(), n=3).collect()
    assert len(found) == 3
    assert all(r.inclusion_probability == pytest.approx(1 / 3) for r in found)


def test_overlaps_of_files_with_common_and_rare_lines(spark):
    rng = np.random.default_rng(2)
    files = {f"f{i:02}": {f"common {k}" for k in rng.choice(12, rng.integers(1, 9))} | {f"rare {k}" for k in rng.choice(200, rng.integers(0, 12))} for i in range(60)}
    rows = [(name, i, line, None) for name, lines in files.items() for i, line in enumerate(sorted(lines) * 2)]
    df = spark.createDataFrame(rows, "feed_file string, byte_offset bigint, line string, landed_at timestamp")
    for share in (0.0, 0.4, 0.5, 1.0):
        want = {(a, b): len(files[a] & files[b]) for a, b in itertools.combinations(files, 2) if len(files[a] & files[b]) >= max(1, share * min(len(files[a]), len(files[b])))}
        assert {(r.earlier_file, r.later_file): r.shared_lines for r in overlaps.overlapping_files(df, share).collect()} == want


def test_range_report_reads_the_feed_once_and_refuses_existing_folders(spark, sf001, scratch_dir):
    found = jobs.R.value_ranges_with_rejects(jobs.feed_records(spark, sf001))
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
    for taken in ("ranges", "ranges-rejects"):
        base = os.path.join(scratch_dir, f"refused-{taken}")
        os.makedirs(f"{base}/{taken}")
        with pytest.raises(FileExistsError):
            jobs.value_range_per_country_year(spark, sf001, path=f"{base}/ranges")
        assert os.listdir(base) == [taken]


def test_repeated_lines_are_compared_by_number_first(spark, sf001):
    plan = jobs.records_once(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Sort \[\w+#\d+L ASC[^,]*, line#", plan)
