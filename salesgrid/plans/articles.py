"""Article jobs over a folder of landing tables: each public function takes ``(spark, root)``."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.functions.grids import grid_to_json
from salesgrid.functions.periods import reporting_period
from salesgrid.functions.urls import file_name, resolve, sanitize_href, slug, snapshot_name
from salesgrid.operators import articles as A
from salesgrid.operators import images as I
from salesgrid.operators import regions as G
from salesgrid.operators.images import Extractor, no_model
from salesgrid.operators.merge import keep_latest, upsert
from salesgrid.operators.responses import response_grids as parse_response_grids
from salesgrid.session import cut_lineage, shared_dir, small_table
from salesgrid.sources.landing import Landing
from salesgrid.sources.store import read_written

ARTICLE_COLUMNS = [
    "url", "slug", "title", "published_date", "year", "month", "article_text", "is_sales_article",
    "scraped_at", "scrape_run_id",
]


class ArticleWork:
    """Shared article-side frames for one folder of landing tables."""

    def __init__(
        self, spark: SparkSession, root: str, article_pages: DataFrame | None = None, max_pages: int = 5,
        image_responses: DataFrame | None = None,
    ):
        self.max_pages = max_pages
        self.landing = Landing(spark, root)
        self.article_pages = self.landing.article_pages if article_pages is None else article_pages
        self.image_responses = self.landing.image_responses if image_responses is None else image_responses

    @cached_property
    def entries(self) -> DataFrame:
        return A.listing_entries(self.landing.listing_pages, self.max_pages)

    @cached_property
    def listings(self) -> DataFrame:
        return A.union_listings(self.entries)

    @cached_property
    def docs(self) -> DataFrame:
        """Parsed article pages, written once to the checkpoint folder: every article output starts here."""
        return cut_lineage(A.article_docs(self.article_pages))

    @cached_property
    def meta(self) -> DataFrame:
        return A.article_metadata(self.docs).dropDuplicates(["article_page_id"])

    @cached_property
    def images(self) -> DataFrame:
        return A.article_images(self.docs)

    @cached_property
    def html(self) -> DataFrame:
        return A.html_grids(self.docs).dropDuplicates(["article_page_id", "table_index"])

    @cached_property
    def responses(self) -> DataFrame:
        grids = parse_response_grids(self.image_responses).dropDuplicates(["response_id", "table_index"])
        # Answers name images with raw white space; article pages give them percent-encoded.
        return grids.withColumn("image_key", sanitize_href(F.col("image_url")))

    @cached_property
    def latest_fetch(self) -> DataFrame:
        """Per article URL, the article_page_id of its latest fetch (complete pages)."""
        return self.meta.groupBy("url").agg(
            F.max_by("article_page_id", F.struct("fetched_at", "article_page_id")).alias("article_page_id"))

    @cached_property
    def dated(self) -> DataFrame:
        """Grids of each URL's latest fetch whose article has a reporting year and month."""
        fetch = self.latest_fetch.join(self.meta, ["url", "article_page_id"]).filter(
            F.col("year").isNotNull() & F.col("month").isNotNull()
        ).select(F.col("url").alias("article_url"), "article_page_id", "published_date", "year", "month")
        images = self.images.join(fetch.select("article_page_id"), "article_page_id", "left_semi").select(
            F.col("url").alias("article_url"), "image_url", "image_order")
        latest_answers = self.responses.groupBy("article_url", F.col("image_key").alias("image_url"), "table_index").agg(
            F.max_by(F.struct("response_id", "headers", "rows"), F.struct("requested_at", "response_id")).alias("g"))
        image_grids = images.join(latest_answers, ["article_url", "image_url"]).join(fetch.drop("article_page_id"), "article_url").select(
            F.lit("response").alias("grid_source"), F.col("g.response_id").alias("source_id"), "table_index",
            "article_url", "image_url", "image_order", "published_date", "year", "month",
            F.col("g.headers").alias("headers"), F.col("g.rows").alias("rows"))
        html_grids = self.html.filter(F.size("rows") > 0).join(fetch, "article_page_id").select(
            F.lit("html").alias("grid_source"), F.col("article_page_id").alias("source_id"), "table_index",
            "article_url", F.lit(None).cast("string").alias("image_url"), F.lit(None).cast("int").alias("image_order"),
            "published_date", "year", "month", "headers", "rows")
        return image_grids.unionByName(html_grids)

    @cached_property
    def region_facts(self) -> DataFrame:
        return G.region_facts(G.with_region_col(self.dated))

    @cached_property
    def stored_articles(self) -> DataFrame:
        """Sales listings fetched at least once, with images or tables in their latest fetch."""
        sales = self.listings.filter(A.is_sales_title(F.col("title"))).select("url")
        fetched = self.article_pages.filter(F.col("html").isNotNull()).join(sales, "url", "left_semi")
        latest = fetched.groupBy("url").agg(
            F.max_by("article_page_id", F.struct("fetched_at", "article_page_id")).alias("article_page_id"))
        with_content = self.images.select("article_page_id").unionByName(
            self.html.filter(F.size("rows") > 0).select("article_page_id")).distinct()
        chosen = latest.join(with_content, "article_page_id", "left_semi")
        return chosen.join(self.meta.drop("url"), "article_page_id").select(
            "url", "slug", "title", "published_date", "year", "month", F.col("body_text").alias("article_text"),
            "is_sales_article", F.col("fetched_at").alias("scraped_at"), F.col("run_id").alias("scrape_run_id"),
            "article_page_id",
        )

    @cached_property
    def merged_images(self) -> DataFrame:
        return upsert(
            self.images.withColumnRenamed("url", "article_url"),
            key=["article_url", "image_url"],
            values=["image_order", "label"],
            order=["fetched_at", "article_page_id"],
            insert_only=["image_filename"],
        ).select("article_url", "image_url", "image_filename", "image_order", "label")

    @cached_property
    def merged_grids(self) -> DataFrame:
        known = self.merged_images.select("article_url", "image_url")
        answers = self.responses.drop("image_url").withColumnRenamed("image_key", "image_url")
        image_rows = answers.join(known, ["article_url", "image_url"], "left_semi").select(
            "article_url", "image_url", "table_index", "headers", "rows", "method", "confidence",
            F.lit(0).alias("_kind"), F.col("requested_at").alias("_t"), F.col("response_id").alias("_id"))
        html_rows = self.html.select(
            F.col("url").alias("article_url"), F.lit(None).cast("string").alias("image_url"), "table_index",
            "headers", "rows", F.lit("html_table").alias("method"), F.lit(0.95).cast("decimal(3,2)").alias("confidence"),
            F.lit(1).alias("_kind"), F.col("fetched_at").alias("_t"), F.col("article_page_id").alias("_id"))
        rows = image_rows.unionByName(html_rows).withColumn("_img_key", F.coalesce("image_url", F.lit("")))
        return upsert(
            rows.withColumn("_null_img", F.col("image_url").isNull()),
            key=["article_url", "_null_img", "_img_key", "table_index"],
            values=["image_url", "headers", "rows", "method", "confidence"],
            order=["_t", "_kind", "_id"],
        ).select("article_url", "image_url", "table_index", "headers", "rows", "method", "confidence")


# ---------------------------------------------------------------- queries

def listing_entries(spark: SparkSession, root: str) -> DataFrame:
    return ArticleWork(spark, root).entries.drop("fetched_at")


def union_listings(spark: SparkSession, root: str) -> DataFrame:
    return ArticleWork(spark, root).listings


def classify_titles(spark: SparkSession, root: str) -> DataFrame:
    return A.classify_titles(ArticleWork(spark, root).entries)


def new_articles(spark: SparkSession, root: str) -> DataFrame:
    w = ArticleWork(spark, root)
    known = w.landing.article_pages.filter(F.col("html").isNotNull()).select("url")
    return w.listings.filter(A.is_sales_title(F.col("title"))).join(known, "url", "left_anti").select(
        "url", "title", "date_text", "seq")


def article_metadata(spark: SparkSession, root: str) -> DataFrame:
    return ArticleWork(spark, root).meta.drop("run_id", "fetched_at")


def article_images(spark: SparkSession, root: str) -> DataFrame:
    return ArticleWork(spark, root).images.select("article_page_id", "image_order", "image_url", "image_filename", "label")


def html_grids(spark: SparkSession, root: str) -> DataFrame:
    return ArticleWork(spark, root).html.select("article_page_id", "table_index", "headers", "rows")


def response_grids(spark: SparkSession, root: str) -> DataFrame:
    return ArticleWork(spark, root).responses.select(
        "response_id", "image_url", "table_index", "headers", "rows", "csv", "method", "confidence")


def grid_csv(spark: SparkSession, root: str) -> DataFrame:
    return ArticleWork(spark, root).responses.select("response_id", "table_index", "csv")


def grid_json(spark: SparkSession, root: str) -> DataFrame:
    return ArticleWork(spark, root).responses.select(
        "response_id", "table_index", grid_to_json(F.col("headers")).alias("headers_json"),
        grid_to_json(F.col("rows")).alias("rows_json"))


def keep_latest_grids(spark: SparkSession, root: str) -> DataFrame:
    grids = ArticleWork(spark, root).responses.select("response_id", "image_url", "table_index", "headers", "rows")
    return keep_latest(grids, ["image_url", "table_index"], ["response_id"])


def route_articles(spark: SparkSession, root: str) -> DataFrame:
    w = ArticleWork(spark, root)
    return A.route_articles(w.meta, w.images, w.html)


def published_dates(spark: SparkSession, root: str) -> DataFrame:
    return ArticleWork(spark, root).meta.select("article_page_id", "published_date")


def reporting_periods(spark: SparkSession, root: str) -> DataFrame:
    rows = ArticleWork(spark, root).meta.select("title", "published_date").distinct()
    year, month = reporting_period(F.col("title"), F.col("published_date"))
    return rows.select("title", "published_date", year.alias("year"), month.alias("month"))


def url_parts(spark: SparkSession, root: str) -> DataFrame:
    w = ArticleWork(spark, root)
    pages = w.landing.article_pages.select(F.col("url").alias("base"), F.lit(None).cast("string").alias("href"))
    docs = w.docs.select(F.col("url").alias("base"), F.explode(F.filter("doc.nodes", lambda n: n["tag"] == "img")).alias("n"))
    imgs = docs.select("base", F.col("n.attrs")["src"].alias("href")).filter(F.col("href").isNotNull())
    links = pages.unionByName(imgs).filter(F.col("base").isNotNull()).distinct()
    url = F.when(F.col("href").isNull(), F.col("base")).otherwise(resolve(F.col("base"), sanitize_href(F.col("href"))))
    staged = links.withColumn("url", url)
    return staged.select("base", "href", "url", slug(F.col("url")).alias("slug"),
                         file_name(F.col("url")).alias("filename"), snapshot_name(F.col("url")).alias("snapshot"))


def merge_articles(spark: SparkSession, root: str) -> DataFrame:
    meta = ArticleWork(spark, root).meta
    return upsert(
        meta.withColumnRenamed("body_text", "article_text").withColumn("scraped_at", F.col("fetched_at"))
        .withColumn("scrape_run_id", F.col("run_id")),
        key=["url"],
        values=["title", "published_date", "year", "month", "article_text", "is_sales_article", "scraped_at",
                "scrape_run_id"],
        order=["fetched_at", "article_page_id"],
        insert_only=["slug"],
    ).select(*ARTICLE_COLUMNS)


def merge_article_images(spark: SparkSession, root: str) -> DataFrame:
    return ArticleWork(spark, root).merged_images


def merge_article_grids(spark: SparkSession, root: str) -> DataFrame:
    return ArticleWork(spark, root).merged_grids


def dated_grids(spark: SparkSession, root: str) -> DataFrame:
    return ArticleWork(spark, root).dated


def region_column(spark: SparkSession, root: str) -> DataFrame:
    w = ArticleWork(spark, root)
    resp = w.responses.select(F.lit("response").alias("grid_source"), F.col("response_id").alias("source_id"),
                              "table_index", "headers", "rows")
    html = w.html.select(F.lit("html").alias("grid_source"), F.col("article_page_id").alias("source_id"),
                         "table_index", "headers", "rows")
    return G.with_region_col(resp.unionByName(html)).select("grid_source", "source_id", "table_index", "region_col")


def resolve_regions(spark: SparkSession, root: str) -> DataFrame:
    w = ArticleWork(spark, root)
    grids = w.responses.select("headers", "rows").unionByName(w.html.select("headers", "rows"))
    return G.resolve_regions(G.with_region_col(grids))


def region_sales_facts(spark: SparkSession, root: str) -> DataFrame:
    return ArticleWork(spark, root).region_facts.select(
        "grid_source", "source_id", "table_index", "row_idx", "year", "month", "state", "state_abbrev",
        "units_sold", "units_sold_prev_year", "yoy_pct")


def rebuild_region_sales(spark: SparkSession, root: str) -> DataFrame:
    return G.merge_region_sales(ArticleWork(spark, root).region_facts)


def stream_article_pages(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Stored articles after reading the article pages that have landed since the last call.

    ``state_dir`` keeps what was read; without one, everything is read anew into a fresh folder.
    """
    import uuid

    from salesgrid.session import shared_dir
    from salesgrid.streaming.articles import stream_article_pages as run_stream

    state_dir = state_dir or shared_dir(spark, f"article-stream-{uuid.uuid4().hex}")
    return run_stream(spark, root, state_dir).stored_articles.select(*ARTICLE_COLUMNS)


def image_model_extraction(spark: SparkSession, root: str, extractor=None, out_dir: str | None = None) -> DataFrame:
    """One model answer (or error) per content image of the fetched articles, written before it is returned."""
    import os
    import uuid

    from salesgrid.operators.images import ask_model, image_requests, no_model
    from salesgrid.session import shared_dir

    w = ArticleWork(spark, root)
    answers = ask_model(image_requests(w.images, w.landing.binary_files), extractor or no_model)
    target = os.path.join(out_dir or shared_dir(spark, f"image-answers-{uuid.uuid4().hex}"), "answers")
    answers.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def image_answers(
    spark: SparkSession, root: str, extractor: Extractor = no_model, answers_dir: str | None = None, portions: int = 16
) -> DataFrame:
    """The best answer of the image-reading model for each content image of the fetched articles.

    Answers come from ``recorded_replies`` and from ``answers_dir``, which keeps those of earlier calls. Only images without
    one are sent to ``extractor``, in ``portions`` that are each stored at once: after an interruption, at most the images of
    one portion are sent again. Images that were never downloaded, or only as empty files, have neither answer nor hash.
    """
    answers_dir = answers_dir or shared_dir(spark, f"image-answers-{uuid.uuid4().hex}")
    work = ArticleWork(spark, root)
    firsts = work.images.groupBy("image_url").agg(
        F.min_by("url", F.struct("fetched_at", "article_page_id", "image_order")).alias("article_url"))
    images = cut_lineage(firsts.join(I.latest_images(work.landing.image_files), "image_url", "left"))

    def replies() -> DataFrame:
        recorded = work.landing.recorded_replies.select("image_hash", "recorded_at", "reply", "error")
        return recorded.unionByName(read_written(spark, answers_dir, I.REPLIES))

    if extractor is not no_model:
        waiting = small_table(I.unanswered_images(work.landing.image_files, images, replies()))
        for portion in range(portions):
            part = waiting.where(F.pmod(F.xxhash64("image_hash"), F.lit(portions)) == portion)
            I.ask_by_hash(part, extractor).write.mode("append").parquet(answers_dir)
    return images.join(I.best_replies(replies()), "image_hash", "left").select(
        "image_url", "article_url", "image_hash", "recorded_at", "reply", "error")
