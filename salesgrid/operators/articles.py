"""News listings and articles -> article metadata, content images, HTML table grids.

Listing pages link to articles; sales articles carry their figures either as images
(read later by an image model) or as HTML tables. Everything here is per page on the
flattened document, except the de-duplication of listings by URL and the cut-off of
a category crawl at its first bad page, which are small aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesgrid.functions.html import descendants, has_class, is_complete, parse_documents, stage, text_of, texts_of
from salesgrid.functions.periods import iso_date_prefix, reporting_period
from salesgrid.functions.urls import file_name, resolve, sanitize_href, slug
from salesgrid.operators.sequence import global_sequence

LISTING_BASE = "https://www.motor-council.test/news-and-media/"
CATEGORY_ORDER = ["media-release", "news"]

# Title phrases that mark a monthly sales release, and phrases that rule one out.
SALES_PHRASES = [
    "vehicle sales", "new car sales", "new vehicle", "sales results", "sales figures", "market update",
    "car market", "car sales", "motor industry", "record for", "sales record", "car industry",
]
EXCLUDE_PHRASES = [
    "motorcycle", "scooter", "atv", "road safety", "tyre stewardship", "recycling", "budget", "membership",
    "board", "court", "easter", "emissions", "infrastructure",
]

# Elements whose own text can label the image that follows them.
LABEL_TAGS = ["strong", "b", "h2", "h3", "h4", "h5", "h6"]
# Blocks that end the search for a label when they hold more than LABEL_STOP_CHARS characters.
LABEL_STOP_TAGS = ["p", "div", "table"]
LABEL_STOP_CHARS = 50
UPLOADS_MARKER = "wp-content/uploads"


def is_sales_title(title: Column, include: Sequence[str] = SALES_PHRASES,
                   exclude: Sequence[str] = EXCLUDE_PHRASES) -> Column:
    """True when the lower-cased title holds an include phrase and no exclude phrase (plain substrings)."""
    lower = F.lower(F.coalesce(title, F.lit("")))
    hit = F.lit(False)
    for phrase in include:
        hit = hit | lower.contains(phrase)
    miss = F.lit(False)
    for phrase in exclude:
        miss = miss | lower.contains(phrase)
    return hit & ~miss


def classify_titles(entries: DataFrame, include=SALES_PHRASES, exclude=EXCLUDE_PHRASES) -> DataFrame:
    return entries.select("title").distinct().select("title", is_sales_title(F.col("title"), include, exclude)
                                                     .alias("is_sales_article"))


# ---------------------------------------------------------------- listing pages

def _first(arr: Column) -> Column:
    return F.get(arr, 0)


def listing_entries(listing_pages: DataFrame, max_pages: int = 5, base: str = LISTING_BASE) -> DataFrame:
    """Article links of good listing pages, each category crawl cut at its first bad page."""
    docs = parse_documents(listing_pages.select("listing_id", "category", "page_no", "run_id", "fetched_at", "html"))
    nodes = F.col("doc.nodes")
    frags = F.col("doc.frags")
    container = _first(F.filter(nodes, lambda n: (n["tag"] == "div") & has_class(n, "search-filter-results")))
    docs = stage(docs.withColumn("_c", container))
    h3s = F.filter(descendants(nodes, F.col("_c")), lambda n: n["tag"] == "h3")
    docs = stage(docs.withColumn("_h3s", F.coalesce(h3s, F.array())))
    docs = docs.withColumn("good", F.col("_c").isNotNull() & (F.size("_h3s") > 0))

    def entry(h: Column) -> Column:
        link = _first(F.filter(descendants(nodes, h), lambda n: (n["tag"] == "a") & n["attrs"]["href"].isNotNull()))
        parent_end = F.coalesce(F.get(nodes, h["parent"])["end"], F.size(nodes) - 1)
        following = F.slice(nodes, h["end"] + 2, F.greatest(parent_end - h["end"], F.lit(0)))
        para = _first(F.filter(following, lambda n: (n["parent"] == h["parent"]) & (n["tag"] == "p")))
        return F.struct(
            link["attrs"]["href"].alias("href"),
            text_of(frags, link).alias("title"),
            F.coalesce(text_of(frags, para), F.lit("")).alias("date_text"),
        )

    docs = stage(docs.withColumn("_entries", F.filter(F.transform("_h3s", entry), lambda e: e["href"].isNotNull())))
    pages = docs.select("listing_id", "category", "page_no", "run_id", "fetched_at", "good", "_entries")
    first_bad = (
        pages.filter(~F.col("good")).groupBy("run_id", "category").agg(F.min("page_no").alias("_first_bad"))
    )
    kept = (
        pages.filter(F.col("good") & (F.col("page_no") <= max_pages))
        .join(first_bad, ["run_id", "category"], "left")
        .filter(F.col("_first_bad").isNull() | (F.col("page_no") < F.col("_first_bad")))
    )
    return kept.select(
        "listing_id", "run_id", "category", "page_no", "fetched_at", F.posexplode("_entries").alias("pos", "e")
    ).select(
        "listing_id", "run_id", "category", "page_no", F.col("pos").cast("int").alias("pos"),
        resolve(F.lit(base), F.col("e.href")).alias("url"), F.col("e.title").alias("title"),
        F.col("e.date_text").alias("date_text"), "fetched_at",
    )


def category_rank(category: Column, order: Sequence[str]) -> Column:
    rank = F.lit(len(order))
    for i, name in reversed(list(enumerate(order))):
        rank = F.when(category == name, F.lit(i)).otherwise(rank)
    return rank


def union_listings(entries: DataFrame, category_order: Sequence[str] = CATEGORY_ORDER) -> DataFrame:
    """One entry per URL, the first seen winning; ``seq`` numbers the result in seen order."""
    seen = entries.withColumn("_rank", category_rank(F.col("category"), category_order)).withColumn(
        "_cat", F.when(F.col("_rank") == len(category_order), F.col("category")))
    order = F.struct("_rank", "_cat", "page_no", "pos", "fetched_at", "listing_id")
    firsts = seen.groupBy("url").agg(F.min_by(F.struct(
        "_rank", "_cat", "page_no", "pos", "fetched_at", "listing_id", "category", "title", "date_text"), order).alias("w"))
    flat = firsts.select("url", "w.*")
    numbered = global_sequence(flat, ["_rank", "_cat", "page_no", "pos", "fetched_at", "listing_id"], "seq")
    return numbered.select("url", "seq", "category", "page_no", "pos", "title", "date_text", "listing_id")


# ---------------------------------------------------------------- article pages

def article_docs(article_pages: DataFrame) -> DataFrame:
    """Complete article pages with their flattened document and ``body`` node."""
    pages = article_pages.filter(is_complete(F.col("html"))).select(
        "article_page_id", "url", "run_id", "fetched_at", "html")
    docs = parse_documents(pages)
    nodes = F.col("doc.nodes")
    body = F.coalesce(
        _first(F.filter(nodes, lambda n: n["tag"] == "article")),
        _first(F.filter(nodes, lambda n: has_class(n, "entry-content"))),
    )
    return stage(docs.withColumn("body", body))


def article_metadata(docs: DataFrame) -> DataFrame:
    """Title, publication date, reporting period, body text and sales flag of each article page."""
    nodes = F.col("doc.nodes")
    frags = F.col("doc.frags")

    def first_tag(pred) -> Column:
        return _first(F.filter(nodes, pred))

    title_node = F.coalesce(
        first_tag(lambda n: has_class(n, "entry-title")),
        first_tag(lambda n: n["tag"] == "h2"),
        first_tag(lambda n: n["tag"] == "h1"),
        first_tag(lambda n: n["tag"] == "title"),
    )
    meta = first_tag(lambda n: (n["tag"] == "meta") & (n["attrs"]["property"] == "article:published_time"))
    time_el = first_tag(lambda n: (n["tag"] == "time") & n["attrs"]["datetime"].isNotNull())
    published = F.coalesce(iso_date_prefix(meta["attrs"]["content"]), iso_date_prefix(time_el["attrs"]["datetime"]))
    staged = stage(docs.select(
        "article_page_id", "url", "run_id", "fetched_at",
        F.coalesce(text_of(frags, title_node), F.lit("")).alias("title"),
        published.alias("published_date"),
        F.coalesce(F.array_join(texts_of(frags, F.col("body")), "\n"), F.lit("")).alias("body_text"),
    ))
    year, month = reporting_period(F.col("title"), F.col("published_date"))
    return staged.select(
        "article_page_id", "url", slug(F.col("url")).alias("slug"), "title", "published_date",
        year.alias("year"), month.alias("month"), "body_text",
        is_sales_title(F.col("title")).alias("is_sales_article"), "run_id", "fetched_at",
    )


def article_images(docs: DataFrame) -> DataFrame:
    """Content images of each article body: order, resolved URL, file name and nearby label."""
    nodes = F.col("doc.nodes")
    frags = F.col("doc.frags")
    imgs = F.filter(descendants(nodes, F.col("body")),
                    lambda n: (n["tag"] == "img") & F.coalesce(n["attrs"]["src"], F.lit("")).contains(UPLOADS_MARKER))

    def label(img: Column) -> Column:
        parent = F.get(nodes, img["parent"])
        grand = F.get(nodes, parent["parent"])
        lo = F.coalesce(grand["idx"] + 1, F.lit(0))
        before = F.filter(F.slice(nodes, lo + 1, F.greatest(parent["idx"] - lo, F.lit(0))),
                          lambda n: n["parent"] == parent["parent"])

        def probe(s: Column) -> Column:
            text = text_of(frags, s)
            bold = _first(F.filter(descendants(nodes, s), lambda n: n["tag"].isin("strong", "b")))
            bold_text = text_of(frags, bold)
            lab = (
                F.when(s["tag"].isin(LABEL_TAGS) & (text != ""), text)
                .when((s["tag"] == "p") & bold.isNotNull() & (bold_text != ""), bold_text)
            )
            stop = s["tag"].isin(LABEL_STOP_TAGS) & (F.length(text) > LABEL_STOP_CHARS)
            return F.struct(lab.alias("lab"), stop.alias("stop"))

        hit = _first(F.filter(F.transform(F.reverse(before), probe), lambda x: x["lab"].isNotNull() | x["stop"]))
        return F.coalesce(hit["lab"], F.lit(""))

    listed = F.transform(imgs, lambda i: F.struct(i["attrs"]["src"].alias("src"), label(i).alias("label")))
    staged = stage(docs.select("article_page_id", "url", "run_id", "fetched_at", listed.alias("_imgs")))
    exploded = staged.select("article_page_id", "url", "run_id", "fetched_at",
                             F.posexplode("_imgs").alias("pos", "i"))
    resolved = exploded.select(
        "article_page_id", "url", "run_id", "fetched_at", "pos", F.col("i.label").alias("label"),
        resolve(F.col("url"), sanitize_href(F.col("i.src"))).alias("image_url"),
    )
    # Keep the first occurrence of each image URL and number the kept images of a page.
    firsts = resolved.groupBy("article_page_id", "image_url").agg(
        F.min_by(F.struct("url", "run_id", "fetched_at", "label"), F.col("pos")).alias("w"),
        F.min("pos").alias("pos"),
    )
    ordered = firsts.withColumn(
        "image_order",
        (F.row_number().over(Window.partitionBy("article_page_id").orderBy("pos")) - 1).cast("int"),
    )
    return ordered.select(
        "article_page_id", "image_order", "image_url", file_name(F.col("image_url")).alias("image_filename"),
        F.col("w.label").alias("label"), F.col("w.url").alias("url"), F.col("w.run_id").alias("run_id"),
        F.col("w.fetched_at").alias("fetched_at"),
    )


def html_grids(docs: DataFrame) -> DataFrame:
    """Each table of an article body as a header list and ragged string rows (spans not expanded)."""
    nodes = F.col("doc.nodes")
    frags = F.col("doc.frags")
    tables = F.filter(descendants(nodes, F.col("body")), lambda n: n["tag"] == "table")

    def texts(cells: Column) -> Column:
        return F.transform(cells, lambda c: text_of(frags, c))

    def grid(t: Column) -> Column:
        inside = descendants(nodes, t)
        thead = _first(F.filter(inside, lambda n: n["tag"] == "thead"))
        first_tr = _first(F.filter(inside, lambda n: n["tag"] == "tr"))
        headers = F.when(
            thead.isNotNull(), texts(F.filter(descendants(nodes, thead), lambda n: n["tag"] == "th"))
        ).when(
            first_tr.isNotNull(), texts(F.filter(descendants(nodes, first_tr), lambda n: n["tag"] == "th"))
        ).otherwise(F.array().cast("array<string>"))
        tbody = F.coalesce(_first(F.filter(inside, lambda n: n["tag"] == "tbody")), t)
        trs = F.filter(descendants(nodes, tbody), lambda n: n["tag"] == "tr")
        rows = F.transform(trs, lambda tr: texts(F.filter(descendants(nodes, tr), lambda n: n["tag"].isin("td", "th"))))
        return F.struct(headers.alias("headers"), rows.alias("rows"))

    staged = stage(docs.select("article_page_id", "url", "run_id", "fetched_at",
                               F.transform(tables, grid).alias("_grids")))
    out = staged.select("article_page_id", "url", "run_id", "fetched_at",
                        F.posexplode("_grids").alias("table_index", "g"))
    headers = F.col("g.headers")
    rows = F.filter("g.rows", lambda r: (F.size(r) > 0) & ~(r == headers))
    return out.select(
        "article_page_id", F.col("table_index").cast("int").alias("table_index"), headers.alias("headers"),
        rows.alias("rows"), "url", "run_id", "fetched_at",
    )


def route_articles(meta: DataFrame, images: DataFrame, grids: DataFrame) -> DataFrame:
    """'images' when a page has content images, else 'html_table' when a table has rows, else 'skip'."""
    with_images = images.select("article_page_id").distinct().withColumn("_img", F.lit(True))
    with_rows = grids.filter(F.size("rows") > 0).select("article_page_id").distinct().withColumn("_tab", F.lit(True))
    routed = meta.select("article_page_id", "url").join(with_images, "article_page_id", "left").join(
        with_rows, "article_page_id", "left")
    route = F.when(F.col("_img"), "images").when(F.col("_tab"), "html_table").otherwise("skip")
    method = F.when(F.col("_img"), "vision_llm").when(F.col("_tab"), "html_table")
    confidence = F.when(F.col("_img"), F.lit(0.85)).when(F.col("_tab"), F.lit(0.95)).cast("decimal(3,2)")
    return routed.select("article_page_id", "url", route.alias("route"), method.alias("method"),
                         confidence.alias("confidence"))
