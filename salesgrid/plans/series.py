"""Monthly series derived from stored and newly read make sales: each public function takes ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesgrid.functions.numbers import lenient_int
from salesgrid.functions.text import strip
from salesgrid.operators import quality as Q
from salesgrid.operators import reports as R
from salesgrid.operators import stores
from salesgrid.operators.files import with_roles
from salesgrid.operators.merge import upsert
from salesgrid.operators.regions import merge_region_sales
from salesgrid.plans.articles import ArticleWork
from salesgrid.sources.landing import Landing

KEY = ["year", "month", "make"]
VALUES = ["units_sold", "market_share", "units_sold_prev_year", "yoy_pct", "source_url", "scrape_run_id"]
FACT_ORDER = ["fetched_at", "page_id", "section_idx", "table_idx", "row_idx", "col_idx"]


def _facts(spark: SparkSession, root: str) -> DataFrame:
    return R.make_facts_rows(R.ReportDocs(Landing(spark, root).report_pages))


def current_stored(stored: DataFrame) -> DataFrame:
    """Stored make sales with one row per key, that of the highest ``stored_id``."""
    return upsert(stored, KEY, ["stored_id", *VALUES], ["stored_id"])


def update_stored(stored: DataFrame, merged: DataFrame) -> DataFrame:
    """``stored`` make sales after loading ``merged`` ones, which replace all values of the keys they have.

    Rows keep their ``stored_id``; new ones have none yet. Loading the same rows again changes nothing.
    """
    new = merged.select(
        *KEY, "units_sold", F.col("market_share").cast("double").alias("market_share"), "units_sold_prev_year",
        F.col("yoy_pct").cast("double").alias("yoy_pct"), "source_url", "scrape_run_id",
    )
    both = current_stored(stored).select(*KEY, "stored_id", F.struct(*VALUES).alias("old")).join(
        new.select(*KEY, F.struct(*VALUES).alias("new")), KEY, "full")
    return both.select("stored_id", *KEY, F.coalesce("new", "old").alias("v")).select("stored_id", *KEY, "v.*")


def update_stored_sales(spark: SparkSession, root: str) -> DataFrame:
    """The stored make sales after loading all report pages."""
    return update_stored(Landing(spark, root).stored_make_sales, stores.merge_make_sales(_facts(spark, root)))


def run_changes(stored: DataFrame, facts: DataFrame, runs: DataFrame) -> DataFrame:
    """What each of ``runs`` (``run_id``, ``run_at``) added to the stored make sales or restated, in order of time."""
    winners = upsert(facts, ["run_id", *KEY], ["units_sold"], FACT_ORDER).join(runs, "run_id")
    before = current_stored(stored).select(
        *KEY, "units_sold", F.lit(None).cast("long").alias("run_id"), F.lit(None).cast("timestamp").alias("run_at"))
    timeline = winners.select(before.columns).unionByName(before)
    in_turn = Window.partitionBy(*KEY).orderBy(F.col("run_at").asc_nulls_first(), F.col("run_id").asc_nulls_first())
    previous = F.lag(F.struct("units_sold")).over(in_turn)
    changed = timeline.withColumn("previous", previous).where(
        F.col("run_id").isNotNull()
        & (F.col("previous").isNull() | ~F.col("previous.units_sold").eqNullSafe(F.col("units_sold"))))
    return changed.select(
        "run_id", "run_at", *KEY, F.when(F.col("previous").isNull(), "new").otherwise("restated").alias("change"),
        F.col("previous.units_sold").alias("previous_units"), "units_sold",
    )


def per_run_changes(spark: SparkSession, root: str) -> DataFrame:
    """The make figures that each collecting run added or restated."""
    landing = Landing(spark, root)
    runs = landing.report_pages.where(F.col("html").isNotNull()).groupBy("run_id").agg(F.min("fetched_at").alias("run_at"))
    return run_changes(landing.stored_make_sales, _facts(spark, root), runs)


def trends(facts: DataFrame) -> DataFrame:
    """Per make and month: units with market share, year-on-year change, 12-month total and rank.

    Makes are compared in lower case. 'others' counts towards the market but has no row; 'total' is left out.
    """
    facts = facts.where(F.col("month").between(1, 12)).withColumn("make", F.lower("make")).where("make <> 'total'")
    merged = upsert(facts, KEY, ["units_sold"], FACT_ORDER).withColumn("_at", F.col("year") * 12 + F.col("month"))
    market = merged.groupBy("_at").agg(F.sum("units_sold").alias("_market"))
    makes = merged.where("make <> 'others'")
    year_ago = makes.select("make", (F.col("_at") + 12).alias("_at"), F.col("units_sold").alias("_year_ago"))
    joined = makes.join(market, "_at").join(year_ago, ["make", "_at"], "left")
    last_12 = Window.partitionBy("make").orderBy("_at").rangeBetween(-11, 0)
    in_month = Window.partitionBy("_at").orderBy(F.desc("units_sold"))
    return joined.select(
        *KEY, "units_sold",
        F.when(F.col("_market") > 0, 100 * F.col("units_sold") / F.col("_market")).alias("market_share"),
        F.when(F.col("_year_ago") > 0, 100 * (F.col("units_sold") - F.col("_year_ago")) / F.col("_year_ago")).alias("yoy_pct"),
        F.when(F.count(F.lit(1)).over(last_12) == 12, F.sum("units_sold").over(last_12)).alias("units_12m"),
        F.rank().over(in_month).alias("rank"),
    )


def market_trends(spark: SparkSession, root: str) -> DataFrame:
    """Time series of every make, read from all report pages."""
    return trends(_facts(spark, root))


def month_status(spark: SparkSession, root: str) -> DataFrame:
    """Which series cover each month, and which checks warn about it."""
    docs, work = R.ReportDocs(Landing(spark, root).report_pages), ArticleWork(spark, root)
    make_sales = stores.merge_make_sales(R.make_facts_rows(docs))
    region_sales, articles = merge_region_sales(work.region_facts), work.stored_articles
    issues = Q.quality_report(
        Q.check_totals(make_sales, limit=None), Q.check_low_counts(make_sales), Q.check_region_totals(region_sales),
        Q.check_duplicate_periods(articles),
    )
    series = {
        "make": make_sales, "region": region_sales, "commentary": stores.merge_commentary(R.commentary_rows(docs)),
        "article": articles.where("is_sales_article"),
    }
    found = None
    for name, rows in series.items():
        counted = ~F.col("make").isin(Q.EXCLUDED_MAKES) if name == "make" else F.lit(False)
        periods = rows.where(F.col("month").between(1, 12) & F.col("year").isNotNull()).groupBy("year", "month").agg(
            F.count(F.when(counted, 1)).alias("makes"))
        periods = periods.withColumn("series", F.lit(name))
        found = periods if found is None else found.unionByName(periods)
    covered = found.groupBy("year", "month").agg(
        F.sum("makes").alias("makes"), *(F.max(F.col("series") == name).alias(name) for name in list(series)[1:]))
    first_day = F.make_date("year", "month", F.lit(1))
    # One row, from the first to the last month.
    span = covered.agg(F.min(first_day).alias("first"), F.max(first_day).alias("last")).where("first is not null")
    months = span.select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("day")).select(
        F.year("day").alias("year"), F.month("day").alias("month"))
    warned = issues.groupBy("year", "month").agg(F.array_sort(F.collect_set("check")).alias("warnings"))
    none = F.array().cast("array<string>")
    return months.join(covered, ["year", "month"], "left").join(warned, ["year", "month"], "left").select(
        "year", "month", F.coalesce("makes", F.lit(0)).cast("long").alias("makes"),
        *(F.coalesce(name, F.lit(False)).alias(column) for name, column in
          [("region", "has_region_sales"), ("commentary", "has_commentary"), ("article", "has_article")]),
        F.coalesce("warnings", none).alias("warnings"), (F.size(F.coalesce("warnings", none)) > 0).alias("has_warnings"),
    )


def reconcile(totals: dict[str, DataFrame]) -> DataFrame:
    """National totals (``year``, ``month``, ``units``) side by side by source, and how far apart they are."""
    stacked = None
    for name, rows in totals.items():
        named = rows.where(F.col("month").between(1, 12) & F.col("units").isNotNull()).select(
            "year", "month", F.lit(name).alias("source"), F.col("units").cast("long").alias("units"))
        stacked = named if stacked is None else stacked.unionByName(named)
    months = stacked.groupBy("year", "month").agg(
        *(F.max(F.when(F.col("source") == name, F.col("units"))).alias(name) for name in totals),
        F.count_distinct("source").cast("int").alias("sources"), F.max("units").alias("_most"), F.min("units").alias("_least"))
    gap = F.col("_most") - F.col("_least")
    return months.select("year", "month", *totals, "sources", gap.alias("gap"), F.when(F.col("_most") > 0, 100 * gap / F.col("_most")).alias("gap_pct"))


def reconcile_totals(spark: SparkSession, root: str) -> DataFrame:
    """The national monthly total as make tables, type tables, page charts and region tables state it."""
    pages = Landing(spark, root).report_pages
    docs = R.ReportDocs(pages)
    fetched = pages.where(F.col("html").isNotNull()).select("page_id", "fetched_at").distinct()
    charts = R.script_series(R.parsed_pages(pages)).join(fetched, "page_id")

    def total(rows: DataFrame, column: str, name: str) -> DataFrame:
        return rows.where(F.col(column) == name).select("year", "month", F.col("units_sold").alias("units"))

    return reconcile({
        "make_total": total(stores.merge_make_sales(R.make_facts_rows(docs)), "make", "Total"),
        "type_total": total(stores.merge_type_sales(R.type_facts_rows(docs)), "vehicle_type", "Total"),
        "chart_total": upsert(charts, ["year", "month"], ["units"], ["fetched_at", "page_id"]),
        "region_total": total(merge_region_sales(ArticleWork(spark, root).region_facts), "state_abbrev", "TOTAL"),
    })


NO_MAKE = ("", "total", "grand total")


def article_makes(grids: DataFrame) -> DataFrame:
    """Units by make from dated article grids that have a make and a units column: ``article_units`` and ``article_url``.

    A make that a grid lists more than once is added up. Of several grids of a month, the last one with the make counts:
    by publication, article, place of the image (HTML tables last) and table.
    """
    grids = with_roles(grids, F.col("headers")).where("make_col is not null and units_col is not null")
    rows = grids.withColumn("row", F.explode("rows"))
    rows = rows.withColumns({"make": F.lower(strip(F.get("row", F.col("make_col")))), "units": lenient_int(F.get("row", F.col("units_col")))})
    place = ["published_date", "article_url", "image_order", "table_index", "source_id"]
    listed = rows.where(F.col("units").isNotNull() & ~F.col("make").isin(*NO_MAKE)).withColumn(
        "image_order", F.coalesce("image_order", F.lit(2**31 - 1)))
    in_grid = listed.groupBy(*KEY, "grid_source", *place).agg(F.sum("units").alias("article_units"))
    return upsert(in_grid, KEY, ["article_units", "article_url"], [*place, "grid_source"])


def article_make_sales(spark: SparkSession, root: str) -> DataFrame:
    """Make sales as news articles state them, beside those of the report pages."""
    reported = trends(_facts(spark, root)).select(*KEY, F.col("units_sold").alias("report_units"))
    return article_makes(ArticleWork(spark, root).dated).join(reported, KEY, "left").withColumn(
        "diff", F.col("article_units") - F.col("report_units"))


def best_of(sources: dict[str, DataFrame]) -> DataFrame:
    """One figure for each month and make from ``sources`` (``year``, ``month``, ``make``, ``units_sold``), the best source first.

    Makes are compared in lower case without surrounding space; totals and other makes are left out. ``source`` names where the
    figure is from, and ``sources`` counts those that have one.
    """
    stacked = None
    for rank, (name, rows) in enumerate(sources.items()):
        named = rows.select("year", "month", F.lower(strip("make")).alias("make"), "units_sold", F.lit(rank).alias("rank"), F.lit(name).alias("source"))
        stacked = named if stacked is None else stacked.unionByName(named)
    known = stacked.where(F.col("units_sold").isNotNull() & F.col("month").between(1, 12) & ~F.col("make").isin(*NO_MAKE, "others"))
    best = F.min_by(F.struct("units_sold", "source"), "rank").alias("best")
    return known.groupBy(*KEY).agg(best, F.count_distinct("rank").cast("int").alias("sources")).select(*KEY, "best.*", "sources")


def complete_make_sales(spark: SparkSession, root: str) -> DataFrame:
    """One series of make sales from report pages, the stored table and news articles together."""
    stored = Landing(spark, root).stored_make_sales.where("units_sold is not null").withColumn("make", F.lower(strip("make")))
    return best_of({
        "reports": trends(_facts(spark, root)),
        "stored": upsert(stored, KEY, ["units_sold"], ["stored_id"]),
        "articles": article_makes(ArticleWork(spark, root).dated).withColumnRenamed("article_units", "units_sold"),
    })


def totals_by_period(monthly: DataFrame) -> DataFrame:
    """Quarters and years of ``monthly`` (``series``, ``name``, ``year``, ``month``, ``units_sold``), with the change to a year before.

    A period is complete with all its months; only complete ones are compared.
    """
    day = F.make_date("year", "month", F.lit(1))
    grains = F.explode(F.array(*(F.struct(F.lit(g).alias("grain"), F.trunc(day, g).alias("period_start"), F.lit(n).alias("whole")) for g, n in [("quarter", 3), ("year", 12)])))
    months = monthly.where(F.col("month").between(1, 12) & F.col("units_sold").isNotNull()).select("series", "name", "month", "units_sold", grains.alias("g"))
    key = ["series", "name", "grain", "period_start"]
    periods = months.select("series", "name", "month", "units_sold", "g.*").groupBy(*key).agg(
        F.sum("units_sold").alias("units_sold"), F.count_distinct("month").cast("int").alias("months"), F.first("whole").alias("whole"),
    ).withColumn("complete", F.col("months") == F.col("whole")).drop("whole")
    year_ago = periods.where("complete and units_sold > 0").select(
        "series", "name", "grain", F.add_months("period_start", 12).alias("period_start"), F.col("units_sold").alias("before"))
    change = F.when(F.col("complete"), 100 * (F.col("units_sold") - F.col("before")) / F.col("before"))
    return periods.join(year_ago, key, "left").withColumn("yoy_pct", change).drop("before")


def period_totals(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly and yearly sales by make, vehicle type and region."""
    docs = R.ReportDocs(Landing(spark, root).report_pages)
    series = {
        "make": (trends(R.make_facts_rows(docs)), "make"),
        "type": (stores.merge_type_sales(R.type_facts_rows(docs)), "vehicle_type"),
        "region": (merge_region_sales(ArticleWork(spark, root).region_facts), "state"),
    }
    monthly = None
    for kind, (rows, name) in series.items():
        named = rows.select(F.lit(kind).alias("series"), F.col(name).alias("name"), "year", "month", F.col("units_sold").cast("long").alias("units_sold"))
        monthly = named if monthly is None else monthly.unionByName(named)
    return totals_by_period(monthly)
