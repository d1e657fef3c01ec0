"""Column expressions that conform raw text to typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words read as a true or a false flag, compared after trimming and lower-casing.
TRUE_WORDS = ["t", "true", "y", "yes", "1"]
FALSE_WORDS = ["f", "false", "n", "no", "0"]

# A number written as an optional sign, digits, and optionally '.' and digits.
NUMBER_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
INTEGER_PART = r"^([+-]?[0-9]+)"
DIGITS_TEXT = r"^[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove outer white space (not only spaces)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def flag_from_text(c) -> Column:
    """Lenient boolean: t/true/y/yes/1 and f/false/n/no/0, any case; else NULL."""
    s = F.lower(strip_ws(c))
    return F.when(s.isin(TRUE_WORDS), F.lit(True)).when(s.isin(FALSE_WORDS), F.lit(False))


def is_flag_text(c) -> Column:
    """True when a non-NULL text is one of the flag words."""
    s = F.lower(strip_ws(c))
    return s.isin(TRUE_WORDS + FALSE_WORDS)


def is_number_text(c) -> Column:
    """True when the trimmed text is an optional sign, digits and an optional fraction."""
    return strip_ws(c).rlike(NUMBER_TEXT)


def duration_from_text(c) -> Column:
    """Milliseconds from text: the fraction is dropped toward zero; bad text
    and values outside the 64-bit range give NULL."""
    s = strip_ws(c)
    return F.when(s.rlike(NUMBER_TEXT),
                  F.regexp_extract(s, INTEGER_PART, 1).try_cast("long"))


def digits_to_long(c) -> Column:
    """A string of digits (outer white space removed) as a long, else NULL."""
    s = strip_ws(c)
    return F.when(s.rlike(DIGITS_TEXT), s.try_cast("long"))
