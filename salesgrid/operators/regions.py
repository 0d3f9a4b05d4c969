"""Grids of dated articles -> monthly sales by state and territory.

Region tables come as 4 columns (name, units, prior units, change) or as 9 columns
with the regions in column 5 beside a brand table. The region column is found per
grid from its headers or, failing that, from its contents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesgrid.functions.numbers import percent, strict_int
from salesgrid.functions.text import strip
from salesgrid.operators.merge import round_half_up, upsert

# State and territory names (lower case) and their abbreviations; 'total' is the national row.
REGIONS = {
    "australian capital territory": "ACT",
    "new south wales": "NSW",
    "northern territory": "NT",
    "queensland": "QLD",
    "south australia": "SA",
    "tasmania": "TAS",
    "victoria": "VIC",
    "western australia": "WA",
    "total": "TOTAL",
}
# Columns searched, in order, for region names when no header names the region column.
FALLBACK_COLUMNS = [0, 5, 6]
MIN_REGION_ROWS = 3


def _region_map() -> Column:
    return F.create_map(*[F.lit(x) for kv in REGIONS.items() for x in kv])


def region_key(cell: Column) -> Column:
    """The stripped, lower-cased label when it names a region or the total, else null."""
    key = strip(F.lower(F.coalesce(cell, F.lit("none"))))
    return F.when(F.array_contains(F.lit(list(REGIONS)), key), key)


def region_col(headers: Column, rows: Column) -> Column:
    """Index of the column holding region names, or null."""
    n = F.size(headers)
    idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    by_header = F.array_min(F.filter(idx, lambda i: F.lower(F.coalesce(F.get(headers, i), F.lit("none"))).contains("state")
                                     | F.lower(F.coalesce(F.get(headers, i), F.lit("none"))).contains("territory")))
    result = by_header
    fallback = None
    for c in reversed(FALLBACK_COLUMNS):
        hits = F.size(F.filter(rows, lambda r: (F.size(r) > c) & region_key(F.get(r, c)).isNotNull()))
        fallback = F.when(hits >= MIN_REGION_ROWS, F.lit(c)).otherwise(
            fallback if fallback is not None else F.lit(None).cast("int"))
    return F.coalesce(result, fallback)


def with_region_col(grids: DataFrame) -> DataFrame:
    return grids.withColumn("region_col", region_col(F.col("headers"), F.col("rows")))


def region_facts(grids: DataFrame) -> DataFrame:
    """One row per region or total row of each grid with ``region_col``; null units drop the row."""
    usable = grids.filter((F.size("headers") > 0) & (F.size("rows") > 0) & F.col("region_col").isNotNull())
    exploded = usable.select("*", F.posexplode("rows").alias("row_idx", "_r")).drop("rows", "headers")
    c = F.col("region_col")
    r = F.col("_r")
    raw = F.get(r, c)
    key = region_key(raw)

    def cell(k: int) -> Column:
        return F.when(F.size(r) > c + k, F.get(r, c + k))

    facts = exploded.filter((F.size(r) > c) & key.isNotNull()).select(
        *[x for x in exploded.columns if x not in ("_r",)],
        F.initcap(strip(raw)).alias("state"),
        _region_map()[key].alias("state_abbrev"),
        strict_int(cell(1)).alias("units_sold"),
        strict_int(cell(2)).alias("units_sold_prev_year"),
        percent(cell(3)).alias("yoy_pct"),
    )
    return facts.filter(F.col("units_sold").isNotNull()).withColumn("row_idx", F.col("row_idx").cast("int"))


def resolve_regions(grids: DataFrame) -> DataFrame:
    """Distinct raw region-column labels that name a region or the total, with canonical name and abbreviation."""
    cells = grids.filter(F.col("region_col").isNotNull()).select(
        F.explode(F.transform("rows", lambda r: F.get(r, F.col("region_col")))).alias("label"))
    labels = cells.filter(F.col("label").isNotNull()).distinct()
    key = region_key(F.col("label"))
    return labels.filter(key.isNotNull()).select(
        "label", F.initcap(strip(F.col("label"))).alias("state"), _region_map()[key].alias("state_abbrev"))


def merge_region_sales(facts: DataFrame) -> DataFrame:
    """region_sales: one row per (year, month, state), the last fact in source order winning.

    Source order: article publication date (nulls first), article URL, image order
    (HTML grids after images), table index, row.
    """
    ordered = facts.withColumn("_img", F.coalesce(F.col("image_order"), F.lit(2**31 - 1))).withColumn(
        "source_table_id", F.concat_ws(":", F.col("grid_source"), F.col("source_id").cast("string"),
                                       F.col("table_index").cast("string")))
    ordered = ordered.withColumn("_pub_null", F.col("published_date").isNotNull())
    merged = upsert(
        ordered,
        key=["year", "month", "state"],
        values=["state_abbrev", "units_sold", "units_sold_prev_year", "yoy_pct", "source_table_id"],
        order=["_pub_null", "published_date", "article_url", "_img", "table_index", "row_idx", "grid_source",
               "source_id"],
    )
    return merged.select(
        "year", "month", "state", "state_abbrev", "units_sold", "units_sold_prev_year",
        round_half_up(F.col("yoy_pct"), 6, 2).alias("yoy_pct"), "source_table_id",
    )
