"""Number cells of extracted grids, read the three ways the extractors read them.

All three share one grammar: an optional sign, digits with an optional fraction (or a
fraction alone), an optional exponent, any Unicode decimal digits, and a finite value.
Anything else is null, so junk such as ``1_000``, ``inf`` or ``5d`` never becomes a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesgrid.functions.text import ascii_digits, strip

NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Most cells are plain numbers. They need none of the cleaning that the general rules repeat for every test.
PLAIN_INTEGER = r"^[0-9][0-9,]{0,14}$"
PLAIN_PERCENT = r"^-?[0-9]{1,9}(\.[0-9]{1,5})?%?$"
# Cell texts that mean "no value" in the source tables.
BLANK_MARKERS = ["nan", "-", "n/a"]
LONG_LIMIT = 9.223372036854775807e18


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _finite_number(cleaned: Column) -> Column:
    digits = ascii_digits(cleaned)
    value = F.when(digits.rlike(NUMBER_PATTERN), digits.cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def _blank(cleaned: Column) -> Column:
    return (cleaned == "") | F.lower(cleaned).isin(BLANK_MARKERS)


def lenient_int(c) -> Column:
    """Units in report tables: strip, drop ',', ' ' and U+3000, truncate toward zero.

    Blank markers and anything holding '%' are null.
    """
    cleaned = F.regexp_replace(strip(_as_col(c)), r"[, \x{3000}]", "")
    value = _finite_number(cleaned)
    plain = F.when(_as_col(c).rlike(PLAIN_INTEGER), F.translate(_as_col(c), ",", "").cast("long"))
    return (
        plain.when(_blank(cleaned) | cleaned.contains("%"), F.lit(None).cast("long"))
        .when(F.abs(value) < LONG_LIMIT, value.cast("long"))
    )


def strict_int(c) -> Column:
    """Units in region tables: strip, drop ',' and ' ', then an optional sign and digits only."""
    cleaned = ascii_digits(F.regexp_replace(strip(_as_col(c)), "[, ]", ""))
    return F.when(cleaned.rlike(INTEGER_PATTERN), cleaned.try_cast("long"))


def percent(c) -> Column:
    """Shares and year-on-year changes: strip, drop '%', ',' and ' '; not divided by 100."""
    cleaned = F.regexp_replace(strip(_as_col(c)), "[%, ]", "")
    plain = F.when(_as_col(c).rlike(PLAIN_PERCENT), F.translate(_as_col(c), "%", "").cast("double"))
    return plain.when(_blank(cleaned), F.lit(None).cast("double")).otherwise(_finite_number(cleaned))


def pdf_units(c) -> Column:
    """Units in publication grids: strip, drop ',' and ' ', truncate toward zero."""
    cleaned = F.regexp_replace(strip(_as_col(c)), "[, ]", "")
    value = _finite_number(cleaned)
    return F.when(F.abs(value) < LONG_LIMIT, value.cast("long"))


def pdf_share(c) -> Column:
    """Shares in publication grids: drop '%' and ',', then strip; inner spaces stay."""
    cleaned = strip(F.regexp_replace(_as_col(c), "[%,]", ""))
    return _finite_number(cleaned)
