"""Reporting periods read from headings, header cells, file names and article titles.

Each reader is a column expression: a ``when`` chain over the twelve months in
calendar order, so the first month that matches wins, as in the source documents'
conventions (a heading word such as "summary" reads as March).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesgrid.functions.text import ascii_digits, rstrip_dots, strip

# English month names in calendar order; the 3-letter form is the first three letters.
MONTHS = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]

YEAR_WORD = r"(?U)\b(20\d{2})\b"


def _first_month(predicate) -> Column:
    """The number of the first month, in calendar order, for which ``predicate(name)`` holds."""
    expr = None
    for number, name in enumerate(MONTHS, start=1):
        cond = predicate(name)
        expr = F.when(cond, F.lit(number)) if expr is None else expr.when(cond, F.lit(number))
    return expr.otherwise(F.lit(None).cast("int"))


def year_word(text: Column) -> Column:
    """First whole-word year 20dd, or null."""
    found = F.regexp_extract(text, YEAR_WORD, 1)
    return F.when(found != "", ascii_digits(found).cast("int"))


def heading_period(text: Column) -> tuple[Column, Column]:
    """(year, month) of a report heading; month is the first name or 3-letter form found anywhere."""
    lower = F.lower(text)
    month = _first_month(lambda name: lower.contains(name[:3]))
    return year_word(lower), month


def month_label(text: Column) -> Column:
    """Month of a header cell: its text must start with a month's name or 3-letter form.

    Any '-' (a range such as "Jan.-Mar.") gives null.
    """
    cleaned = rstrip_dots(strip(F.lower(text)))
    month = _first_month(lambda name: cleaned.startswith(name[:3]))
    return F.when(~cleaned.contains("-"), month)


def header_period(text: Column) -> tuple[Column, Column]:
    """(year, month) of a flat header cell such as "Jan. 2024"; both or neither.

    Share, year-on-year and "Jan.-..." range headers give nulls.
    """
    lower = strip(F.lower(text))
    rejected = (
        lower.contains("share") | lower.contains("y-o-y") | lower.contains("yoy")
        | lower.rlike(r"(?U)jan\w*\.?\s*-\s*[a-z]")
    )
    year = year_word(lower)
    month = _first_month(lambda name: lower.rlike(rf"(?U)\b({name}|{name[:3]})\.?\b"))
    both = ~rejected & year.isNotNull() & month.isNotNull()
    return F.when(both, year), F.when(both, month)


def filename_period(name: Column) -> tuple[Column, Column]:
    """(year, month) of a publication file name: first four digits, first full month name; 0 when absent."""
    lower = F.lower(name)
    found = F.regexp_extract(lower, r"(?U)(\d{4})", 1)
    year = F.when(found != "", ascii_digits(found).cast("int")).otherwise(F.lit(0))
    month = F.coalesce(_first_month(lambda m: lower.contains(m)), F.lit(0))
    return year, month


def reporting_period(title: Column, published: Column) -> tuple[Column, Column]:
    """(year, month) an article reports on.

    A full month name and a 20dd year come from the title. A missing year is the
    publication year; a missing month is the month before publication, and for a
    January publication that is December of the year before when the year was not
    given otherwise.
    """
    lower = F.lower(F.coalesce(title, F.lit("")))
    t_month = _first_month(lambda m: lower.contains(m))
    t_year = year_word(F.coalesce(title, F.lit("")))
    p_year = F.year(published)
    p_month = F.month(published)
    filled_year = F.coalesce(t_year, p_year)
    january = p_month == 1
    year = (
        F.when(published.isNull(), t_year)
        .when(t_month.isNull() & january & (filled_year == p_year), p_year - 1)
        .otherwise(filled_year)
    )
    month = (
        F.when(published.isNull() | t_month.isNotNull(), t_month)
        .when(january, F.lit(12))
        .otherwise(p_month - 1)
    )
    return year, month


def iso_date_prefix(text: Column) -> Column:
    """Date of the first 10 characters when they are a valid yyyy-MM-dd date, else null."""
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


def period_label(year: Column, month: Column) -> Column:
    """'YYYY/MM' with a two-digit month."""
    return F.format_string("%04d/%02d", year, month)
