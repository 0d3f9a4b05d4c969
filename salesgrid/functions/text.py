"""Text cleaning as Spark column expressions.

Python's ``str.strip`` and ``int``/``float`` accept any Unicode white space and any
Unicode decimal digit. Spark's ``trim`` and casts do not, so the character classes
below are derived once from the Unicode database and applied with ``regexp_replace``
and ``translate``; everything stays inside whole-stage code generation.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


@functools.lru_cache(maxsize=1)
def _whitespace_class() -> str:
    chars = [chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace()]
    return "[" + "".join(f"\\x{{{ord(c):X}}}" for c in chars) + "]"


@functools.lru_cache(maxsize=1)
def unicode_digit_table() -> tuple[str, str]:
    """(non-ASCII decimal digits, their ASCII values), for ``translate``."""
    src, dst = [], []
    for code in range(sys.maxunicode + 1):
        ch = chr(code)
        if "0" <= ch <= "9":
            continue
        value = unicodedata.decimal(ch, None)
        if value is not None:
            src.append(ch)
            dst.append(str(value))
    return "".join(src), "".join(dst)


def strip(col: Column) -> Column:
    """Remove leading and trailing Unicode white space, as ``str.strip()`` does."""
    ws = _whitespace_class()
    return F.regexp_replace(col, f"^{ws}+|{ws}+$", "")


def ascii_digits(col: Column) -> Column:
    """Replace every Unicode decimal digit with its ASCII digit."""
    src, dst = unicode_digit_table()
    return F.translate(col, src, dst)


def rstrip_dots(col: Column) -> Column:
    return F.regexp_replace(col, r"\.+$", "")


def null_if_empty(col: Column) -> Column:
    return F.when(col != "", col)


def nfkc(col: Column) -> Column:
    """Text in compatibility form (NFKC): full-width, circled and other styled characters become plain ones."""

    @F.pandas_udf("string")
    def normalize(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: unicodedata.normalize("NFKC", text), na_action="ignore")

    return normalize(col)
