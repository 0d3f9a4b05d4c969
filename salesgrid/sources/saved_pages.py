"""Saved report pages on disk: one ``*.html`` file per fetched page, its name the source URL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.functions.urls import percent_decode
from salesgrid.operators.sequence import global_sequence


def read_saved_pages(spark: SparkSession, path: str, glob: str = "*.html") -> DataFrame:
    """(url, html, fetch_seq): each file read whole as UTF-8; files numbered in name order.

    The file name, percent-decoded and without its ``.html`` suffix, is the page URL.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
        .select("path", F.decode("content", "UTF-8").alias("html"))
    )
    name = F.substring_index("path", "/", -1)
    pages = files.select(
        percent_decode(F.regexp_replace(name, r"\.html$", "")).alias("url"), "html", name.alias("_name"))
    return global_sequence(pages, ["_name"], "fetch_seq").select("url", "html", "fetch_seq")
