"""Strict value parsing for trade values.

Two rules exist because the reports disagree on what a value is:

* real values (mean and extremes reports) follow the JVM's
  ``Double.parseDouble`` grammar on the stripped field: decimal with optional
  sign, fraction, exponent and a ``f``/``F``/``d``/``D`` suffix, hex floats
  with a binary exponent, and exactly ``NaN`` or ``Infinity`` with an
  optional sign. Overflow gives Infinity.
* integer values (range report) are an optional sign and ASCII digits,
  unstripped, within signed 64-bit range.

Spark's own casts already implement the arithmetic; a regular expression
gates them so that spellings Spark accepts but the rule does not (``inf``,
``nan``, padded digits) become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelens.functions.text import _col, strip

# The JVM floating-point literal grammar, as published for Double.valueOf,
# without the surrounding blanks (those are stripped first).
_DIGITS = "[0-9]+"
_HEX = "[0-9a-fA-F]+"
_EXP = "[eE][+-]?" + _DIGITS
REAL_PATTERN = (
    r"\A[+-]?(NaN|Infinity|(("
    + f"({_DIGITS}\\.?({_DIGITS})?({_EXP})?)"
    + f"|(\\.{_DIGITS}({_EXP})?)"
    + f"|((0[xX]{_HEX}\\.?)|(0[xX]({_HEX})?\\.{_HEX}))[pP][+-]?{_DIGITS}"
    + r")[fFdD]?))\z"
)

# Optional sign, then ASCII digits only.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def real_value(value_text: Column | str) -> Column:
    """Double value of a trade value field, or null when it is not a number."""
    s = strip(value_text)
    return F.when(s.rlike(REAL_PATTERN), s.try_cast("double"))


def integer_value(value_text: Column | str) -> Column:
    """Exact 64-bit value of an unstripped integer field, or null.

    Padded text, fractions, exponents, separators, non-ASCII digits and
    values beyond 64 bits all give null. No floating type is involved.
    """
    c = _col(value_text)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))
