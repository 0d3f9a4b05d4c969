"""Links: cleaning, resolution against a base, and the names derived from them."""

from __future__ import annotations

from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sanitize_href(href: Column) -> Column:
    """Percent-encode the white space that appears in uploaded file names.

    U+202F (narrow no-break space), U+00A0 (no-break space) and the plain space.
    """
    out = F.replace(href, F.lit("\u202f"), F.lit("%E2%80%AF"))
    out = F.replace(out, F.lit("\u00a0"), F.lit("%C2%A0"))
    return F.replace(out, F.lit(" "), F.lit("%20"))


@F.pandas_udf(T.StringType())
def _urljoin(base: pd.Series, href: pd.Series) -> pd.Series:
    return pd.Series([_joined(b, h) for b, h in zip(base, href)], dtype=object)


def _joined(base: str | None, href: str | None) -> str | None:
    if base is None or href is None:
        return None
    try:
        return urljoin(base, href)
    except ValueError:
        return None


def resolve(base: Column, href: Column) -> Column:
    """``href`` resolved against ``base`` by standard relative resolution (RFC 3986).

    Absolute links stay as they are: the Python step gets nulls in their place. A link
    that can't be resolved, such as one with an unclosed bracket, gives null.
    """
    absolute = href.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://")
    relative = F.when(~absolute, href)
    return F.when(base.isNull(), F.lit(None).cast("string")).when(absolute, href).otherwise(_urljoin(base, relative))


def last_segment(url: Column) -> Column:
    return F.substring_index(url, "/", -1)


def slug(url: Column) -> Column:
    """Last path segment after removing trailing slashes."""
    return last_segment(F.regexp_replace(url, "/+$", ""))


def file_name(url: Column) -> Column:
    """Last path segment without any query string."""
    return F.substring_index(last_segment(url), "?", 1)


def snapshot_name(url: Column) -> Column:
    """Last path segment with '?' and '&' as '_', or 'current' when empty."""
    name = F.translate(last_segment(url), "?&", "__")
    return F.when(name == "", F.lit("current")).otherwise(name)


def percent_decode(text: Column) -> Column:
    """Percent-decoding as UTF-8; '+' stays '+', malformed escapes stay as they are."""
    decoded = F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.coalesce(decoded, text)
