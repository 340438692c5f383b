"""Text expressions for raw trade lines.

A landed line is split on every ``;`` with no quoting rules; trailing empty
fields do not count, so ``a;b;;;`` has two fields, an empty line has one
(empty) field and a line of only ``;`` has none. Blanks are the characters
U+0000 to U+0020, the set that the classic JVM ``String.trim`` removes, so
tabs and control characters are trimmed but a non-breaking space is not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ";"

# Characters removed at both ends of a field: U+0000 through U+0020.
BLANKS = "".join(chr(c) for c in range(0x21))

# Exactly four ASCII digits and nothing else; \A and \z anchor the whole
# text (``$`` would also accept a trailing line terminator).
FOUR_DIGITS = r"\A[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove blanks (U+0000-U+0020) at both ends of a text column."""
    return F.btrim(_col(c), F.lit(BLANKS))


def normalize(c: Column | str, case: str | None = "upper") -> Column:
    """Strip blanks, then upper-case, lower-case or keep the case.

    Casing uses full Unicode mapping (``ß`` upper-cases to ``SS``).
    """
    s = strip(c)
    if case in (None, "none"):
        return s
    if case == "upper":
        return F.upper(s)
    if case == "lower":
        return F.lower(s)
    raise ValueError(f"case must be 'upper', 'lower' or 'none', not {case!r}")


def _without_trailing_separators(line: Column) -> Column:
    # Trimming looks at every character of a line, and few lines need it.
    return F.when(line.endswith(SEPARATOR), F.rtrim(line, F.lit(SEPARATOR))).otherwise(line)


def field_array(line: Column | str) -> Column:
    """The positional fields of a line, trailing empty fields removed.

    An empty line gives one empty field; a line of only separators gives
    none. Double quotes have no meaning.
    """
    line = _col(line)
    core = _without_trailing_separators(line)
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(core == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(core, SEPARATOR))
    )


def field_count(fields: Column | str) -> Column:
    """Width of a line: the size of its field array."""
    return F.size(_col(fields))


def field_at(fields: Column | str, position: int) -> Column:
    """Field ``position`` (1-based), or null past the end of the line."""
    return F.get(_col(fields), position - 1)


def is_four_digits(c: Column | str) -> Column:
    """True when the text is exactly four ASCII digits."""
    return _col(c).rlike(FOUR_DIGITS)
