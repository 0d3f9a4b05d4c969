"""Judges page addresses by rules and by the reputation of their hosts.

A host's record of good and bad pages is weighed against its registered domain's, the domain's against its
suffix's, and the suffix's against all pages. How much weight the wider level gets is estimated from the
data: where the hosts of a domain behave alike, a host with few pages is judged mostly by its domain.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.llm.tables import table, written


class Rule(NamedTuple):
    """Applies to ``host`` and its subdomains where the path starts with ``path``; of several, the longest wins."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)

#: What isn't text on a page: scripts, styles, comments and tags.
MARKUP = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"

#: Suffixes of two labels under which anyone can register a name: the common ones of the public suffix list.
TWO_LABEL_SUFFIXES = tuple(
    f"{label}.{country}"
    for country, labels in {
        "ar": "com gob org", "au": "com edu gov id net org", "br": "com edu gov net org", "cn": "com edu gov net org",
        "hk": "com edu gov org", "id": "ac co go or", "il": "ac co gov org", "in": "ac co gov net org",
        "jp": "ac co go ne or", "kr": "ac co go or", "mx": "com edu gob org", "my": "com edu gov org",
        "nz": "ac co govt net org", "sg": "com edu gov org", "th": "ac co go or", "tr": "com edu gov org",
        "tw": "com edu gov org", "ua": "com gov org", "uk": "ac co gov ltd me net org plc", "za": "ac co gov org",
    }.items()
    for label in labels.split()
)

LEVELS = ("_host", "_domain", "_suffix")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def last_labels(host: Column, more: int) -> Column:
    """The public suffix of ``host`` with ``more`` labels before it."""
    long = F.substring_index(host, ".", -2).isin(*TWO_LABEL_SUFFIXES)
    return F.when(long, F.substring_index(host, ".", -2 - more)).otherwise(F.substring_index(host, ".", -1 - more))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of its name and verdict; null if none fits."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        named = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        chosen = F.when(fits, named).otherwise(chosen)
    return chosen


def poor_page(html: Column, symbols: float = 0.03, capitals: float = 0.3, distinct_words: float = 0.2) -> Column:
    """Whether the text of a page is junk: many symbols, mostly capitals, or the same few words again and again.

    The limits are shares of its characters and of its words. A page without text is junk; null gives null.
    """
    text = F.trim(F.regexp_replace(html, MARKUP, " "))
    words = F.split(F.lower(text), r"\s+")
    size = F.length(text)
    return (
        (size == 0)
        | (F.regexp_count(text, F.lit(r"[%*#@^~|=&{}<>$+_\\]")) > symbols * size)
        | (F.regexp_count(text, F.lit(r"\p{Lu}")) > capitals * size)
        | (F.size(F.array_distinct(words)) < distinct_words * F.size(words))
    )


def prior_strength(groups: DataFrame) -> float:
    """How many pages the wider level's rate counts as, for ``groups`` of ``_n`` pages, ``_bad`` of them bad.

    By the method of moments for a beta-binomial: the more the groups' rates scatter around ``_expected``
    beyond what chance explains, the less the wider level says about them.
    """
    chance = F.col("_expected") * (1 - F.col("_expected"))
    scatter = F.pow(F.col("_bad") - F.col("_n") * F.col("_expected"), 2) / F.col("_n")
    excess, room = groups.agg(F.sum(scatter - chance), F.sum(chance * (F.col("_n") - 1))).first()
    correlation = min(0.99, max(0.001, excess / room)) if room else 0.5
    return 1 / correlation - 1


def host_reputation(outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """For each ``_host`` of ``outcomes`` (``_host``, ``_bad`` 0 or 1): the least share of bad pages to believe in.

    ``_bad_rate`` is the posterior mean and ``_bad_bound`` lies ``z`` standard deviations below it.
    """
    hosts = written(
        outcomes.groupBy("_host").agg(F.count("*").alias("_n"), F.sum("_bad").alias("_bad"))
        .withColumn("_domain", last_labels(F.col("_host"), 1))
        .withColumn("_suffix", last_labels(F.col("_host"), 0)),
        "hosts",
    )
    pages, bad = hosts.agg(F.sum("_n"), F.sum("_bad")).first()
    wider, on = None, []
    for level in reversed(LEVELS):
        keys = LEVELS[LEVELS.index(level):]
        groups = hosts.groupBy(*keys).agg(F.sum("_n").alias("_n"), F.sum("_bad").alias("_bad"))
        groups = groups.join(wider, on) if on else groups.withColumn("_expected", F.lit((bad or 0) / (pages or 1)))
        groups = written(groups, "reputation")
        strength = prior_strength(groups)
        rate = (F.col("_bad") + strength * F.col("_expected")) / (F.col("_n") + strength)
        groups = groups.withColumn("_rate", rate).withColumn("_weight", F.col("_n") + strength + 1)
        wider, on = groups.select(*keys, F.col("_rate").alias("_expected")), list(keys)
    bound = F.col("_rate") - z * F.sqrt(F.col("_rate") * (1 - F.col("_rate")) / F.col("_weight"))
    return groups.select("_host", F.col("_rate").alias("_bad_rate"), F.greatest(F.lit(0.0), bound).alias("_bad_bound"))


def judge_urls(
    pages: DataFrame, bad: Column, url: str = "url", rules: Sequence[Rule] = RULES, most_bad: float = 0.2
) -> DataFrame:
    """Adds ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_bound`` to every page.

    ``bad`` says of each page whether it turned out bad; null leaves the page out of the record. A page
    that no rule fits is blocked if its host's bound exceeds ``most_bad``. Addresses that are null or lack
    ``://`` have an empty host and path and are judged together as one host. Repeated rows count each time.
    Columns of ``pages`` that have these names are replaced.
    """
    pages = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url)), "_outcome": bad.cast("int")})
    record = pages.where("_outcome is not null").select(F.col("host").alias("_host"), F.col("_outcome").alias("_bad"))
    judged = (
        pages.drop("_outcome", "_host", "_bad_rate", "_bad_bound")
        .join(written(host_reputation(record), "reputation"), F.col("host") == F.col("_host"), "left")
        .withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    )
    by_record = F.when(F.col("_bad_bound") > most_bad, "block").otherwise("allow")
    return judged.withColumns({
        "rule": F.col("_rule.rule"),
        "verdict": F.coalesce(F.col("_rule.verdict"), by_record),
        "bad_rate": F.col("_bad_rate"),
        "bad_bound": F.col("_bad_bound"),
    }).drop("_rule", "_host", "_bad_rate", "_bad_bound")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every crawled page, by rules and by how many pages of its host are junk."""
    pages = table(spark, root, "pages").select("page_id", "url", "html")
    return judge_urls(pages, bad=poor_page(F.col("html"))).drop("url", "html")
