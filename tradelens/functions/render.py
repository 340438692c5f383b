"""Report text formatting.

Doubles print the JVM way: the shortest digits that read back to the same
value, with at least one fraction digit, plain from 0.001 up to below 1e7
(``5.0``, ``106.25``), otherwise ``d.dddE<exp>`` (``1.6514945E7``); then
``NaN``, ``Infinity``, ``-Infinity``. Some JDKs' own double-to-text is not
always the shortest, so the digits are found directly: the value is
rounded to 1, 2, ... significant digits and the first text that parses back
to the same value wins. Everything stays in Spark expressions; it runs on
report results only, which have one row per group.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelens.functions.text import _col

# Significant digits that always suffice to read a double back exactly.
MAX_DIGITS_DOUBLE = 17


def _shortest_scientific(x: Column, max_digits: int, kind: str) -> Column:
    # Candidates with 1..max_digits significant digits, as an array so the
    # expression stays small; the first that reads back to x is the shortest.
    precisions = F.sequence(F.lit(0), F.lit(max_digits - 1))
    candidates = F.transform(
        precisions,
        lambda p: F.call_function("format_string", F.concat(F.lit("%."), p.cast("string"), F.lit("e")), x),
    )
    return F.get(F.filter(candidates, lambda c: c.cast(kind) == x), 0)


def double_text(value: Column | str, single: bool = False) -> Column:
    """Text of a double.

    With ``single`` the value is first rounded to float32 and printed as the
    JVM prints a float (``1.85235407E11``), the layout of the recorded
    single-precision reports.
    """
    x = _col(value)
    if single:
        return x.cast("float").cast("string")
    sci = _shortest_scientific(x, MAX_DIGITS_DOUBLE, "double")
    pattern = r"^(-?)([0-9])(?:\.([0-9]+))?e([+-][0-9]+)$"
    sign = F.regexp_extract(sci, pattern, 1)
    lead = F.regexp_extract(sci, pattern, 2)
    rest = F.regexp_replace(F.regexp_extract(sci, pattern, 3), "0+$", "")
    exp10 = F.regexp_extract(sci, pattern, 4).cast("int")
    digits = F.concat(lead, rest)
    n = F.length(digits)
    whole_width = exp10 + F.lit(1)
    plain_at_least_one = F.concat(
        F.substring(F.rpad(digits, F.greatest(n, whole_width), "0"), F.lit(1), whole_width),
        F.lit("."),
        F.when(n > whole_width, F.substring(digits, whole_width + F.lit(1), n)).otherwise(F.lit("0")),
    )
    plain_below_one = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp10 - F.lit(1)), digits)
    scientific = F.concat(lead, F.lit("."), F.when(rest == "", F.lit("0")).otherwise(rest), F.lit("E"), exp10.cast("string"))
    magnitude = F.abs(x)
    finite = F.when(
        (magnitude >= F.lit(1e-3)) & (magnitude < F.lit(1e7)),
        F.concat(sign, F.when(exp10 >= 0, plain_at_least_one).otherwise(plain_below_one)),
    ).otherwise(F.concat(sign, scientific))
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("NaN"))
        .when(x == F.lit(float("inf")), F.lit("Infinity"))
        .when(x == F.lit(float("-inf")), F.lit("-Infinity"))
        .when(x == F.lit(0.0), x.cast("double").cast("string"))
        .otherwise(finite)
    )
