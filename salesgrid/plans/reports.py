"""Report-page jobs over a folder of landing tables: each takes ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesgrid.functions.periods import header_period, month_label

from salesgrid.operators import reports as R
from salesgrid.operators import stores
from salesgrid.sources.landing import Landing


def _docs(spark: SparkSession, root: str) -> R.ReportDocs:
    return R.ReportDocs(Landing(spark, root).report_pages)


def report_sections(spark: SparkSession, root: str) -> DataFrame:
    return R.report_sections(_docs(spark, root))


def section_commentary(spark: SparkSession, root: str) -> DataFrame:
    return R.section_commentary(_docs(spark, root))


def classify_report_tables(spark: SparkSession, root: str) -> DataFrame:
    return R.classify_report_tables(_docs(spark, root))


def header_grids(spark: SparkSession, root: str) -> DataFrame:
    return R.header_grids(_docs(spark, root))


def period_columns(spark: SparkSession, root: str) -> DataFrame:
    return R.period_columns(_docs(spark, root))


def make_sales_facts(spark: SparkSession, root: str) -> DataFrame:
    return R.make_sales_facts(_docs(spark, root))


def type_sales_facts(spark: SparkSession, root: str) -> DataFrame:
    return R.type_sales_facts(_docs(spark, root))


def headless_sections(spark: SparkSession, root: str) -> DataFrame:
    return R.headless_sections(_docs(spark, root))


def heading_periods(spark: SparkSession, root: str) -> DataFrame:
    return R.heading_periods(_docs(spark, root))


def merge_make_sales(spark: SparkSession, root: str) -> DataFrame:
    return stores.merge_make_sales(R.make_facts_rows(_docs(spark, root)))


def merge_type_sales(spark: SparkSession, root: str) -> DataFrame:
    return stores.merge_type_sales(R.type_facts_rows(_docs(spark, root)))


def merge_commentary(spark: SparkSession, root: str) -> DataFrame:
    return stores.merge_commentary(R.commentary_rows(_docs(spark, root)))


def script_series(spark: SparkSession, root: str) -> DataFrame:
    return R.script_series(R.parsed_pages(Landing(spark, root).report_pages))


def align_tables(spark: SparkSession, root: str) -> DataFrame:
    return R.align_tables(R.parsed_pages(Landing(spark, root).report_pages))


def header_periods(spark: SparkSession, root: str) -> DataFrame:
    texts = R.header_cells(R.parsed_pages(Landing(spark, root).report_pages))
    flat_year, flat_month = header_period(F.col("text"))
    return texts.select("text", month_label(F.col("text")).alias("month_label"), flat_year.alias("flat_year"),
                        flat_month.alias("flat_month"))


COUNTS = ("sections", "commentaries", "make_facts", "type_facts")


def page_counts(report_pages: DataFrame) -> DataFrame:
    """What is read from each page: sections, commentaries, make and type facts."""
    docs = R.ReportDocs(report_pages)
    pages = report_pages.filter(F.col("html").isNotNull()).select("page_id", "url").dropDuplicates(["page_id"])
    flash = docs.pages.filter(F.col("has_flash")).select(
        "page_id", F.size("secs").cast("long").alias("n_sections"),
        F.size(F.filter("secs", lambda s: F.size(s["paragraphs"]) > 0)).cast("long").alias("n_comments"),
    ).dropDuplicates(["page_id"])
    headless = docs.headless.select("page_id", F.lit(1).cast("long").alias("n_headless"))
    kept = docs.pages.filter(F.col("has_flash")).select("page_id").unionByName(docs.headless.select("page_id")).distinct()
    makes = R.make_facts_rows(docs).groupBy("page_id", "section_idx", "table_idx").agg(
        F.count_distinct("row_idx", "col_idx").alias("m"))
    types = docs.facts.groupBy("page_id", "section_idx", "table_idx").agg(
        F.max(F.size(F.coalesce("type_facts", F.array()))).alias("t"))
    facts = types.join(makes, ["page_id", "section_idx", "table_idx"], "left").join(
        kept, "page_id", "left_semi").groupBy("page_id").agg(
        F.sum(F.coalesce("m", F.lit(0))).cast("long").alias("make_facts"), F.sum("t").cast("long").alias("type_facts"))
    per_page = pages.join(flash, "page_id", "left").join(headless, "page_id", "left").join(facts, "page_id", "left")
    return per_page.select(
        "page_id", "url",
        (F.coalesce("n_sections", F.lit(0)) + F.coalesce("n_headless", F.lit(0))).cast("long").alias("sections"),
        F.coalesce("n_comments", F.lit(0)).cast("long").alias("commentaries"),
        F.coalesce("make_facts", F.lit(0)).cast("long").alias("make_facts"),
        F.coalesce("type_facts", F.lit(0)).cast("long").alias("type_facts"),
    )


def extraction_counts(spark: SparkSession, root: str) -> DataFrame:
    """Dry run per page, with a grand total row."""
    per_page = page_counts(Landing(spark, root).report_pages)
    total = per_page.agg(
        F.lit(None).cast("long").alias("page_id"), F.lit(None).cast("string").alias("url"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in COUNTS]
    )
    return per_page.unionByName(total)


def regressions(fetches: DataFrame, ratio: float = 0.5) -> DataFrame:
    """Counts that fell below ``ratio`` times the last one above zero of the same ``url``.

    ``fetches`` has ``page_id``, ``url``, ``run_id``, ``fetched_at`` and the ``COUNTS``. A page fetched very often is not looked
    through in one task: each month of its fetches is, and takes over what the months before it ended with.
    """
    order = F.struct("fetched_at", "page_id")
    counted = fetches.withColumn("month", F.trunc("fetched_at", "month")).select(
        "page_id", "url", "run_id", "fetched_at", "month",
        F.explode(F.create_map(*(x for c in COUNTS for x in (F.lit(c), F.col(c))))).alias("what", "found"))
    known = F.when(F.col("found") > 0, F.struct(F.col("found").alias("baseline"), F.col("page_id").alias("baseline_page_id")))
    earlier = Window.partitionBy("url", "what").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = counted.groupBy("url", "what", "month").agg(F.max_by(known, F.when(known.isNotNull(), order)).alias("at_end"))
    months = months.withColumn("carried", F.last("at_end", ignorenulls=True).over(earlier)).drop("at_end")
    in_month = Window.partitionBy("url", "what", "month").orderBy("fetched_at", "page_id").rowsBetween(Window.unboundedPreceding, -1)
    compared = counted.withColumn("last", F.last(known, ignorenulls=True).over(in_month)).join(months, ["url", "what", "month"])
    return compared.withColumn("last", F.coalesce("last", "carried")).where(F.col("found") < ratio * F.col("last.baseline")).select(
        "page_id", "what", "url", "run_id", "fetched_at", "found", "last.*")


def page_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Fetches of report pages from which far less was read than from the same page before."""
    pages = Landing(spark, root).report_pages
    fetches = pages.select("page_id", "url", "run_id", "fetched_at").dropDuplicates(["page_id"])
    counts = page_counts(pages).drop("url")
    return regressions(fetches.join(counts, "page_id", "left").fillna(0, list(COUNTS)))


def load_report_pages(spark: SparkSession, root: str) -> DataFrame:
    return R.load_report_pages(Landing(spark, root).report_pages).pages
