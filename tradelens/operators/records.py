"""From landed lines to positional records, and the guards every report
applies to them.

``split_records`` gives the base shape of all reports: the raw, untrimmed
fields by position and the line's width. No field is trimmed, cased or typed
there, because each report accepts a different set of lines; the guards
below apply one report's rule at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.numbers import integer_value, real_value
from tradelens.functions.text import (
    field_array,
    field_at,
    field_count,
    is_four_digits,
    normalize,
    strip,
)

HEADER_PREFIX = "country_or_area"

# Names of the ten positional fields of a trade line, in order.
FIELD_NAMES = (
    "country",
    "year",
    "comm_code",
    "commodity",
    "flow",
    "value_text",
    "weight_text",
    "quantity_name",
    "quantity_text",
    "category",
)
FIELD_POSITION = {name: i + 1 for i, name in enumerate(FIELD_NAMES)}


def drop_header_lines(lines: DataFrame, prefix: str = HEADER_PREFIX, column: str = "line") -> DataFrame:
    """Drop every line that starts with ``prefix``, wherever it occurs.

    The test is case-sensitive and made on the untrimmed line, so a header in
    the middle of a file goes while `` country_or_area`` (leading blank) stays.
    """
    return lines.where(~F.col(column).startswith(prefix))


def split_records(lines: DataFrame, column: str = "line") -> DataFrame:
    """Add ``n_fields`` and the ten raw positional fields to each line.

    Fields past the width are null; an empty field inside it is ''. Fields
    past the tenth are counted in ``n_fields`` but not kept. All input
    columns are kept, so file name and offset travel with the record.
    """
    # The split runs once per line: the generator is a barrier that keeps
    # Catalyst from copying the split into every pushed-down predicate.
    with_fields = lines.select(*lines.columns, F.explode(F.array(field_array(F.col(column)))).alias("_fields"))
    out = with_fields.select(
        *[F.col(c) for c in lines.columns],
        field_count("_fields").cast("int").alias("n_fields"),
        *[field_at("_fields", i + 1).alias(name) for i, name in enumerate(FIELD_NAMES)],
    )
    return out


def width_at_least(n: int) -> Column:
    return F.col("n_fields") >= F.lit(n)


def width_exactly(n: int) -> Column:
    return F.col("n_fields") == F.lit(n)


def filter_field_count(records: DataFrame, at_least: int | None = 6, exactly: int | None = None) -> DataFrame:
    """Keep records by width: exactly ``exactly`` fields when given, else at least ``at_least``."""
    if exactly is not None:
        return records.where(width_exactly(exactly))
    if at_least is None:
        return records
    return records.where(width_at_least(at_least))


def normalize_key(records: DataFrame, field: str = "country", case: str | None = "upper", output: str = "key") -> DataFrame:
    """Add ``output`` = the field stripped of blanks, then cased.

    Only records whose width reaches the field are kept, since shorter lines
    have no such field.
    """
    if field not in FIELD_POSITION:
        raise ValueError(f"unknown field {field!r}")
    return records.where(width_at_least(FIELD_POSITION[field])).withColumn(output, normalize(field, case))


def matches(field: str, wanted: str) -> Column:
    """Whole-field match ignoring case and blank padding."""
    return normalize(field, "lower") == F.lower(F.lit(wanted))


def filter_matching(records: DataFrame, **wanted: str | None) -> DataFrame:
    """Keep records whose fields equal the given values as whole fields.

    ``filter_matching(df, country="Brazil", flow="Export")``; a value of
    None is not tested. ``Re-Export`` does not match ``Export``.
    """
    cond = F.lit(True)
    for field, value in wanted.items():
        if field not in FIELD_POSITION:
            raise ValueError(f"unknown field {field!r}")
        if value is not None:
            cond = cond & matches(field, value)
    return records.where(cond)


def valid_year(trim: bool = True) -> Column:
    year = strip("year") if trim else F.col("year")
    return is_four_digits(year)


def filter_valid_year(records: DataFrame, trim: bool = True, output: str | None = None) -> DataFrame:
    """Keep records whose year is exactly four ASCII digits.

    With ``trim`` the field is stripped first; the range report tests it
    raw, so a padded year fails there. No range check: ``0000`` passes.
    """
    out = records.where(width_at_least(2) & valid_year(trim))
    if output:
        out = out.withColumn(output, strip("year") if trim else F.col("year"))
    return out


def non_blank(field: str) -> Column:
    return width_at_least(FIELD_POSITION[field]) & (strip(field) != F.lit(""))


def filter_non_blank(records: DataFrame, field: str = "category", output: str | None = None) -> DataFrame:
    """Drop records whose field is missing or empty after stripping blanks."""
    if field not in FIELD_POSITION:
        raise ValueError(f"unknown field {field!r}")
    out = records.where(non_blank(field))
    if output:
        out = out.withColumn(output, strip(field))
    return out


def parse_real_values(records: DataFrame, output: str = "trade_value") -> DataFrame:
    """Add the real trade value and drop records where it is not a number."""
    return records.withColumn(output, real_value("value_text")).where(F.col(output).isNotNull())


def parse_integer_values(records: DataFrame, output: str = "trade_value") -> DataFrame:
    """Add the exact 64-bit trade value and drop records where it is not one."""
    return records.withColumn(output, integer_value("value_text")).where(F.col(output).isNotNull())


def range_report_candidate() -> Column:
    """Lines the range report looks at: width >= 6 and a raw four-digit year."""
    return width_at_least(6) & valid_year(trim=False)


def rejected_value_rows(records: DataFrame) -> DataFrame:
    """Lines the range report skips because the value is not a 64-bit integer.

    These pass the width and raw-year tests; their sixth field is padded, a
    fraction, an exponent, empty, a word, separated, out of range or in
    non-ASCII digits. The result is a table that can be as large as the
    input, so it is written, never collected.
    """
    return records.where(range_report_candidate() & integer_value("value_text").isNull())
