"""Loading jobs that combine the extractors: incremental report ingest, checks, exports, updates.

Each public function takes ``(spark, root)`` where ``root`` is a folder of landing tables.
Jobs that store tables write them as Parquet snapshots under an output folder (by
default a fresh folder below the session's checkpoint folder) and return a small
summary DataFrame.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.functions.numbers import lenient_int, percent, strict_int
from salesgrid.operators import quality as Q
from salesgrid.operators import reports as R
from salesgrid.operators import runs as Ru
from salesgrid.operators import stores
from salesgrid.operators.sequence import global_sequence
from salesgrid.plans.articles import ArticleWork
from salesgrid.plans.files import PublicationLoad
from salesgrid.session import cut_lineage, shared_dir, small_table
from salesgrid.sources.landing import Landing

REPORT_BASE = "https://flash.autostat-sample.test/en/statistics/flash-sales/new-vehicle-sales-by-month"
HISTORICAL_TEMPLATE = "https://flash.autostat-sample.test/en/statistics/flash-sales/archive/sales-figures-{year}"
RECENT_YEARS = list(range(2019, 2027))
HISTORICAL_YEARS = list(range(2005, 2019))


# ---------------------------------------------------------------- incremental report ingest

def hashed_runs(report_pages: DataFrame) -> DataFrame:
    """Each run of ``report_pages`` with its ``first_fetch``, ``content_hash`` and number of ``pages``."""
    pages = report_pages.filter(F.col("html").isNotNull())
    starts = pages.groupBy("run_id").agg(F.min("fetched_at").alias("first_fetch"))
    return starts.join(Ru.batch_fingerprint(pages), "run_id")


def decide_runs(
    runs: DataFrame, run_events: DataFrame, skip_unchanged: bool = True, loaded: DataFrame | None = None
) -> DataFrame:
    """``runs``, as ``hashed_runs`` gives them, with whether each is ``skipped``.

    A run is skipped when its batch equals the last one recorded before its earliest fetch: by another of these runs
    or of ``loaded`` (``run_id``, ``started_at``, ``content_hash``), at its own earliest fetch, or by a completed ``reports``
    run of the ledger, when it completed. A skipped run had the same hash, so each decision is a comparison with the
    moment before it, with no sequential loop. Of several hashes at one moment, that of the highest run counts.
    """
    if not skip_unchanged:
        return runs.withColumn("skipped", F.lit(False))
    runs = cut_lineage(runs)
    ledger = Ru.run_ledger(run_events).filter((F.col("source") == "reports") & (F.col("status") == "completed"))
    events = runs.select(F.col("first_fetch").alias("t"), "run_id", "content_hash").unionByName(
        ledger.select(F.col("completed_at").alias("t"), "run_id", "content_hash"))
    if loaded is not None:
        events = events.unionByName(loaded.select(F.col("started_at").alias("t"), "run_id", "content_hash"))
    moments = events.where("t is not null and content_hash is not null").groupBy("t").agg(F.max_by("content_hash", "run_id").alias("hash"))
    ordered = global_sequence(moments, ["t"], "_seq")
    before = ordered.select((F.col("_seq") + 1).alias("_seq"), F.col("hash").alias("_hash_before"))
    decided = runs.join(ordered.join(before, "_seq").select(F.col("t").alias("first_fetch"), "_hash_before"), "first_fetch", "left")
    skipped = F.coalesce(F.col("_hash_before") == F.col("content_hash"), F.lit(False))
    return decided.withColumn("skipped", skipped).drop("_hash_before")


def without_skipped(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """``rows`` of the runs that are loaded; skipped runs are the rare case, so the small side can be broadcast."""
    return rows.join(runs.filter(F.col("skipped")).select("run_id"), "run_id", "left_anti")


class ReportIngest:
    """Report pages loaded run by run, without the runs that repeat the batch before them."""

    def __init__(self, spark: SparkSession, root: str, skip_unchanged: bool = True):
        landing = Landing(spark, root)
        self.runs = decide_runs(hashed_runs(landing.report_pages), landing.run_events, skip_unchanged)
        self.docs = R.ReportDocs(without_skipped(landing.report_pages, self.runs))
        self.make_sales = stores.merge_make_sales(R.make_facts_rows(self.docs))
        self.type_sales = stores.merge_type_sales(R.type_facts_rows(self.docs))
        self.commentary = stores.merge_commentary(R.commentary_rows(self.docs))

    def ledger(self) -> DataFrame:
        """Ledger rows of processed runs: started at the first fetch, completed with their record count and hash."""
        counts = R.make_facts_rows(self.docs).groupBy("run_id").agg(F.count(F.lit(1)).alias("records_count"))
        done = self.runs.filter(~F.col("skipped")).join(counts, "run_id", "left")
        return done.select(
            "run_id", F.lit("reports").alias("source"), F.col("first_fetch").alias("started_at"),
            F.col("first_fetch").alias("completed_at"), F.lit("completed").alias("status"),
            F.coalesce("records_count", F.lit(0)).cast("long").alias("records_count"),
            F.lit(None).cast("string").alias("error_message"), "content_hash",
        )


# ---------------------------------------------------------------- checks and coverage

def _make_facts(spark: SparkSession, root: str) -> DataFrame:
    return R.make_facts_rows(R.ReportDocs(Landing(spark, root).report_pages))


def _make_sales(spark: SparkSession, root: str) -> DataFrame:
    return stores.merge_make_sales(_make_facts(spark, root))


def _region_sales(spark: SparkSession, root: str, work: ArticleWork | None = None) -> DataFrame:
    from salesgrid.operators.regions import merge_region_sales
    return merge_region_sales((work or ArticleWork(spark, root)).region_facts)


def check_totals(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_totals(_make_sales(spark, root))


def check_low_counts(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_low_counts(_make_sales(spark, root))


def check_region_totals(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_region_totals(_region_sales(spark, root))


def check_duplicate_periods(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_duplicate_periods(ArticleWork(spark, root).stored_articles)


def _series(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The facts of each stored series: merging them changes no month that they cover."""
    return {"make_sales": _make_facts(spark, root), "region_sales": ArticleWork(spark, root).region_facts}


def latest_period(spark: SparkSession, root: str) -> DataFrame:
    return Q.latest_period(_make_facts(spark, root))


def _quality(spark: SparkSession, root: str, make_sales: DataFrame, region_sales: DataFrame,
             articles: DataFrame) -> DataFrame:
    return Q.quality_report(Q.check_totals(make_sales), Q.check_low_counts(make_sales),
                            Q.check_region_totals(region_sales), Q.check_duplicate_periods(articles))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    work = ArticleWork(spark, root)
    return _quality(spark, root, _make_sales(spark, root), _region_sales(spark, root, work), work.stored_articles)


def period_coverage(spark: SparkSession, root: str) -> DataFrame:
    return Q.period_coverage(_series(spark, root))


def coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    return Q.coverage_gaps(_series(spark, root))


# ---------------------------------------------------------------- cells, errors, catalogs

def number_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct grid cell read as a lenient integer, a strict integer and a percentage."""
    landing = Landing(spark, root)

    def cells_of(grids: DataFrame, rows: str) -> DataFrame:
        return grids.select(F.explode(F.flatten(F.filter(rows, lambda row: row.isNotNull()))).alias("cell"))

    pdf = cells_of(landing.pdf_tables, "cells")
    resp = cells_of(ArticleWork(spark, root).responses, "rows")
    cells = pdf.unionByName(resp).filter(F.col("cell").isNotNull()).distinct()
    return cells.select("cell", lenient_int(F.col("cell")).alias("lenient"), strict_int(F.col("cell")).alias("strict"),
                        percent(F.col("cell")).alias("percent"))


def split_errors(spark: SparkSession, root: str) -> DataFrame:
    landing = Landing(spark, root)
    reports = R.LoadedPages(landing.report_pages).errors
    articles = landing.article_pages.filter(F.col("html").isNull()).select(
        F.lit("article_page").alias("source"), F.col("article_page_id").alias("item_id"), F.col("url").alias("item"),
        F.lit("fetch failed: no page content").alias("message"))
    images = landing.image_responses.filter(F.col("error").isNotNull()).select(
        F.lit("image_response").alias("source"), F.col("response_id").alias("item_id"),
        F.col("image_url").alias("item"), F.col("error").alias("message"))
    return reports.unionByName(articles.unionByName(images).dropDuplicates(["source", "item_id"]))


def page_catalog(spark: SparkSession, root: str, mode: str = "full", as_of: str | None = None) -> DataFrame:
    """Report page URLs a full run or a monthly update must fetch, marking those already fetched."""
    def year_url(y: int) -> str:
        return f"{REPORT_BASE}-{y}" if y in RECENT_YEARS else HISTORICAL_TEMPLATE.format(year=y)

    if mode == "full":
        wanted = [(None, REPORT_BASE)] + [(y, year_url(y)) for y in RECENT_YEARS + HISTORICAL_YEARS]
    else:
        year = int((as_of or time.strftime("%Y-%m-%d"))[:4]) - 1
        wanted = [(None, REPORT_BASE), (year, year_url(year))]
    seen, rows = set(), []
    for y, url in wanted:
        if url not in seen:
            seen.add(url)
            rows.append((y, url))
    catalog = spark.createDataFrame(rows, "year int, url string")
    fetched = Landing(spark, root).report_pages.filter(F.col("html").isNotNull()).select("url").distinct().withColumn(
        "fetched", F.lit(True))
    return catalog.join(fetched, "url", "left").select("year", "url", F.coalesce("fetched", F.lit(False)).alias("fetched"))


# ---------------------------------------------------------------- stored tables, exports, scheduled runs

class StoredTables:
    """Every stored table as loaded from the whole input, built lazily."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.reports = ReportIngest(spark, root)
        self.articles = ArticleWork(spark, root)
        self.pubs = PublicationLoad(spark, root, mode="full")

    def tables(self) -> dict[str, DataFrame]:
        from salesgrid.operators.regions import merge_region_sales
        stored = self.articles.stored_articles
        kept = stored.select(F.col("url").alias("article_url"))
        return {
            "make_sales": self.reports.make_sales,
            "type_sales": self.reports.type_sales,
            "commentary": self.reports.commentary,
            "publications": self.pubs.publications,
            "model_sales": self.pubs.model_sales,
            "articles": stored.drop("article_page_id"),
            "images": self.articles.merged_images.join(kept, "article_url", "left_semi"),
            "grids": self.articles.merged_grids.join(kept, "article_url", "left_semi"),
            "region_sales": merge_region_sales(self.articles.region_facts),
        }


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    tables = StoredTables(spark, root).tables()
    names = ["make_sales", "type_sales", "commentary", "publications", "model_sales", "articles", "images", "grids"]
    counts = [tables[n].agg(F.count(F.lit(1)).alias(n)).withColumn("_k", F.lit(1)) for n in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.join(c, "_k")
    return out.select(*names)


#: The order of each exported dataset; the columns tell all its rows apart.
EXPORT_ORDER = {
    "make_sales": ["year", "month", "make"],
    "model_sales": ["year", "month", "make", "model", "segment"],
    "extracted_tables": ["year", "month", "table_index", "article_url", "image_url"],
    "region_sales": ["year", "month", "state_abbrev", "state"],
}


def export_datasets(spark: SparkSession, root: str, source: str = "all") -> dict[str, DataFrame]:
    """The export datasets picked by ``source``, each in its fixed order."""
    return {name: in_export_order(name, rows) for name, rows in dataset_rows(spark, root, source).items()}


def in_export_order(name: str, rows: DataFrame) -> DataFrame:
    return rows.orderBy(*(F.col(c).asc_nulls_last() for c in EXPORT_ORDER[name]))


def dataset_rows(spark: SparkSession, root: str, source: str) -> dict[str, DataFrame]:
    """The rows of the export datasets picked by ``source``, in no order yet."""
    t = StoredTables(spark, root)
    tables = t.tables()
    articles = tables["articles"].select(F.col("url").alias("article_url"), F.col("title").alias("article_title"))
    out: dict[str, DataFrame] = {}
    if source in ("reports", "all"):
        out["make_sales"] = tables["make_sales"]
    if source in ("publications", "all"):
        out["model_sales"] = tables["model_sales"]
    if source in ("articles", "all"):
        grids = tables["grids"].join(articles, "article_url", "left").join(
            t.articles.stored_articles.select(F.col("url").alias("article_url"), "year", "month"), "article_url", "left")
        out["extracted_tables"] = grids.select(
            "year", "month", "article_title", "article_url", "image_url", "table_index",
            "headers", "rows", "method", "confidence",
        )
        out["region_sales"] = tables["region_sales"]
    return out


def export_datasets_all(spark: SparkSession, root: str) -> DataFrame:
    """All export datasets stacked as JSON rows: dataset, position and the record."""
    frames = []
    for name, df in dataset_rows(spark, root, "all").items():
        record = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
        flags = {f"_no_{c}": F.col(c).isNull() for c in EXPORT_ORDER[name]}
        nulls_last = [column for c in EXPORT_ORDER[name] for column in (f"_no_{c}", c)]
        placed = global_sequence(df.withColumn("_record", record).withColumns(flags), nulls_last, "_position")
        frames.append(placed.select(F.lit(name).alias("dataset"), F.col("_position").alias("position"), F.col("_record").alias("record")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _csv_ready(df: DataFrame) -> DataFrame:
    """Arrays as JSON text, other columns as they are."""
    cols = []
    for field in df.schema.fields:
        if field.dataType.typeName() in ("array", "struct", "map"):
            cols.append(F.to_json(field.name).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def _write_exports(spark: SparkSession, root: str, fmt: str, out_dir: str | None, stamp: str | None) -> DataFrame:
    """Writes each non-empty dataset as a folder NAME.fmt and reports row counts.

    A dataset is computed once, into a table that is then counted by its footers and sorted. The parts of a folder are written in parallel and follow each other in the dataset's order by name.
    """
    out_dir = out_dir or shared_dir(spark, f"exports-{uuid.uuid4().hex}")
    summary = []
    for name, df in dataset_rows(spark, root, "all").items():
        held = small_table(df)
        rows = held.count()
        if rows == 0:
            continue
        file_name = f"{name}_{stamp}.{fmt}" if stamp else f"{name}.{fmt}"
        target, ordered = os.path.join(out_dir, file_name), in_export_order(name, held)
        if fmt == "csv":
            _csv_ready(ordered).write.mode("errorifexists").option("header", True).option(
                "escape", '"').option("nullValue", "").option("emptyValue", '""').csv(target)
        else:
            ordered.write.mode("errorifexists").option("ignoreNullFields", False).json(target)
        summary.append((name, file_name, rows))
    return spark.createDataFrame(summary, "dataset string, file_name string, row_count bigint")


def export_csv(spark: SparkSession, root: str, out_dir: str | None = None, stamp: str | None = None) -> DataFrame:
    return _write_exports(spark, root, "csv", out_dir, stamp)


def export_json(spark: SparkSession, root: str, out_dir: str | None = None, stamp: str | None = None) -> DataFrame:
    return _write_exports(spark, root, "json", out_dir, stamp)


def stream_report_pages(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Stored make sales after reading the report pages that have landed since the last call.

    ``state_dir`` keeps what was read; without one, everything is read anew into a fresh folder.
    """
    from salesgrid.streaming.reports import stored_tables, stream_report_pages as run_stream

    state_dir = state_dir or shared_dir(spark, f"report-stream-{uuid.uuid4().hex}")
    run_stream(spark, root, state_dir)
    return stored_tables(spark, root, state_dir)["make_sales"].select(*stores.MAKE_SALES_COLUMNS)
