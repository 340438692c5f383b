"""Report text of doubles against a brute-force rendering: shortest
round-trip digits (Python's repr) laid out as the JVM prints doubles."""

import math
from decimal import Decimal

from tradelens import jobs
from tradelens.functions.render import double_text


def jvm_text(x: float) -> str:
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    digits_tuple = Decimal(repr(abs(x))).normalize().as_tuple()
    digits = "".join(map(str, digits_tuple.digits))
    exp10 = len(digits) - 1 + digits_tuple.exponent  # position of the leading digit
    if 1e-3 <= abs(x) < 1e7:
        if exp10 >= 0:
            whole = digits[: exp10 + 1].ljust(exp10 + 1, "0")
            frac = digits[exp10 + 1:] or "0"
        else:
            whole, frac = "0", "0" * (-exp10 - 1) + digits
        return f"{sign}{whole}.{frac}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exp10}"


VALUES = [5.0, 106.25, 16514945.0, 1.0e-4, 0.001, 9999999.5, 1.0e7, 123456789.125, 2278699.4242424243,
          3.2788070945945945e7, -42.5, 1.0e-3 / 3, 0.30000000000000004, 2.0 ** 60, 1.0e23, -0.0,
          float("nan"), float("inf"), float("-inf")]


def test_brute_force_layout_examples():
    assert jvm_text(5.0) == "5.0" and jvm_text(106.25) == "106.25"
    assert jvm_text(16514945.0) == "1.6514945E7" and jvm_text(1.0e-4) == "1.0E-4"


def test_double_text_matches_brute_force(spark):
    df = spark.createDataFrame([(v,) for v in VALUES], "v double").select("v", double_text("v").alias("t"))
    for r in df.collect():
        assert r.t == jvm_text(r.v), r.v


def test_mean_report_text_matches_brute_force(spark, sf001):
    rows = jobs.render_key_value(spark, sf001).collect()
    means = {r.year: r.avg_value for r in jobs.country_avg_value_per_year(spark, sf001).collect()}
    assert rows
    for r in rows:
        assert r.text == f"{r.year}\t{jvm_text(means[r.year])}"


def test_single_precision_text(spark):
    df = spark.createDataFrame([(185235399101.0,), (5.0,)], "v double").select(double_text("v", single=True).alias("t"))
    assert [r.t for r in df.collect()] == ["1.85235407E11", "5.0"]
