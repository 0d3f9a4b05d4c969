"""The stored sales tables, as merges of extracted facts.

Fetch order of report pages is ``(fetched_at, page_id)``; within a page, facts come
in (section, table, row, column) order. The last fact of a key in that order wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesgrid.operators.merge import round_half_up, upsert

MAKE_SALES_COLUMNS = [
    "year", "month", "make", "units_sold", "market_share", "units_sold_prev_year", "yoy_pct",
    "source_url", "scrape_run_id",
]
TYPE_SALES_COLUMNS = [
    "year", "month", "vehicle_type", "units_sold", "units_sold_prev_year", "yoy_pct", "source_url", "scrape_run_id",
]
COMMENTARY_COLUMNS = ["year", "month", "report_date", "commentary", "source_url", "scrape_run_id"]


def merge_make_sales(facts: DataFrame) -> DataFrame:
    """make_sales: one row per (year, month, make) from the last fact in fetch order."""
    rows = facts.withColumn("scrape_run_id", F.col("run_id"))
    merged = upsert(
        rows,
        key=["year", "month", "make"],
        values=["units_sold", "market_share", "units_sold_prev_year", "yoy_pct", "source_url", "scrape_run_id"],
        order=["fetched_at", "page_id", "section_idx", "table_idx", "row_idx", "col_idx"],
    )
    return merged.select(
        "year", "month", "make", "units_sold",
        round_half_up(F.col("market_share"), 5, 1).alias("market_share"),
        "units_sold_prev_year",
        round_half_up(F.col("yoy_pct"), 6, 1).alias("yoy_pct"),
        "source_url", "scrape_run_id",
    )


def merge_type_sales(facts: DataFrame) -> DataFrame:
    """type_sales: one row per (year, month, vehicle_type) from the last fact in fetch order."""
    rows = facts.withColumn("scrape_run_id", F.col("run_id"))
    merged = upsert(
        rows,
        key=["year", "month", "vehicle_type"],
        values=["units_sold", "units_sold_prev_year", "yoy_pct", "source_url", "scrape_run_id"],
        order=["fetched_at", "page_id", "section_idx", "table_idx", "row_idx"],
    )
    return merged.select(
        "year", "month", "vehicle_type", "units_sold", "units_sold_prev_year",
        round_half_up(F.col("yoy_pct"), 6, 1).alias("yoy_pct"), "source_url", "scrape_run_id",
    )


def merge_commentary(rows: DataFrame) -> DataFrame:
    """commentary: one text per (year, month), from the latest page and its highest section."""
    rows = rows.withColumn("scrape_run_id", F.col("run_id"))
    return upsert(
        rows,
        key=["year", "month"],
        values=["report_date", "commentary", "source_url", "scrape_run_id"],
        order=["fetched_at", "page_id", "section_idx"],
    ).select(*COMMENTARY_COLUMNS)
