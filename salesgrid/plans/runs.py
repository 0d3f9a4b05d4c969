"""Run-ledger jobs: each public function takes ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.operators import runs as Ru
from salesgrid.sources.landing import Landing


def run_ledger(spark: SparkSession, root: str) -> DataFrame:
    return Ru.run_ledger(Landing(spark, root).run_events)


def recent_runs(spark: SparkSession, root: str) -> DataFrame:
    return Ru.recent_runs(run_ledger(spark, root))


def last_content_hash(spark: SparkSession, root: str) -> DataFrame:
    return Ru.last_content_hash(run_ledger(spark, root))


def batch_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    pages = Landing(spark, root).report_pages.filter(F.col("html").isNotNull())
    return Ru.batch_fingerprint(pages)
