"""Landing tables: fetched pages, image answers, scanned files and run events.

Each table is read with a declared schema, so a changed or partial file fails loudly
instead of silently changing types, and Parquet column pruning and filter pushdown
apply to every read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REPORT_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

LISTING_PAGES = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

ARTICLE_PAGES = T.StructType([
    T.StructField("article_page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

IMAGE_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("image_url", T.StringType()),
    T.StructField("article_url", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("response", T.StringType()),
    T.StructField("error", T.StringType()),
])

BINARY_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

PDF_TABLES = T.StructType([
    T.StructField("filename", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("table_no", T.IntegerType()),
    T.StructField("extracted_at", T.TimestampType()),
    T.StructField("cells", T.ArrayType(T.ArrayType(T.StringType()))),
])

PDF_PAGE_TEXTS = T.StructType([
    T.StructField("filename", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("extracted_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
])

RUN_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("records_count", T.LongType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("content_hash", T.StringType()),
])

STORED_MAKE_SALES = T.StructType([
    T.StructField("stored_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("make", T.StringType()),
    T.StructField("units_sold", T.LongType()),
    T.StructField("market_share", T.DoubleType()),
    T.StructField("units_sold_prev_year", T.LongType()),
    T.StructField("yoy_pct", T.DoubleType()),
    T.StructField("source_url", T.StringType()),
    T.StructField("scrape_run_id", T.LongType()),
])

STORED_ARTICLES = (
    "stored_article_id long, url string, slug string, title string, published_date date, year int, month int, "
    "article_text string, is_sales_article boolean, scraped_at timestamp, scrape_run_id long"
)
STORED_PUBLICATIONS = (
    "publication_id long, year int, month int, filename string, url string, file_hash string, file_size_bytes long, "
    "downloaded_at timestamp, parsed boolean"
)

IMAGE_FILES = "image_file_id long, image_url string, downloaded_at timestamp, content binary"
RECORDED_REPLIES = "reply_id long, image_hash string, recorded_at timestamp, reply string, error string"

SCHEMAS: dict[str, T.StructType | str] = {
    "report_pages": REPORT_PAGES,
    "listing_pages": LISTING_PAGES,
    "article_pages": ARTICLE_PAGES,
    "image_responses": IMAGE_RESPONSES,
    "binary_files": BINARY_FILES,
    "pdf_tables": PDF_TABLES,
    "pdf_page_texts": PDF_PAGE_TEXTS,
    "run_events": RUN_EVENTS,
    "stored_make_sales": STORED_MAKE_SALES,
    "stored_articles": STORED_ARTICLES,
    "stored_publications": STORED_PUBLICATIONS,
    "image_files": IMAGE_FILES,
    "recorded_replies": RECORDED_REPLIES,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_landing(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landing table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Landing:
    """Lazy access to the landing tables of one folder, by attribute name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_landing(self.spark, self.root, name)
        raise AttributeError(name)
