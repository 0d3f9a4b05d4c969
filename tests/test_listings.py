"""Listing pages, made up for these tests, give their articles in the order in which a reader meets them."""

import datetime as dt

from salesgrid.operators import articles as A

SCHEMA = "listing_id long, category string, page_no int, run_id long, fetched_at timestamp, html string"


def page(*entries):
    items = "".join(f'<div><h3><a href="{href}">{title}</a></h3><p>{date}</p></div>' for href, title, date in entries)
    return f'<html><body><div class="search-filter-results">{items}</div></body></html>'


def listings(spark, rows):
    at = dt.datetime(2024, 5, 1)
    return spark.createDataFrame([(i, category, number, 1, at, html) for i, (category, number, html) in enumerate(rows)], SCHEMA)


def test_entries_stop_at_the_first_bad_page(spark):
    first, second = A.CATEGORY_ORDER[:2]
    pages = listings(spark, [
        (first, 1, page(("/news/a", "Sales in April", "1 May"), ("/news/b", "A new office", "2 May"))),
        (first, 2, "<html><body>Not found</body></html>"),
        (first, 3, page(("/news/c", "Never reached", ""))),
        (second, 1, page(("/news/b", "A new office", "2 May"), ("/news/d", "Sales in March", "1 April"))),
        (second, 6, page(("/news/e", "Beyond the last page", ""))),
    ])
    entries = A.listing_entries(pages, max_pages=5, base="https://news.test/")
    assert sorted((r.category, r.page_no, r.pos, r.url, r.title, r.date_text) for r in entries.collect()) == sorted([
        (first, 1, 0, "https://news.test/news/a", "Sales in April", "1 May"),
        (first, 1, 1, "https://news.test/news/b", "A new office", "2 May"),
        (second, 1, 0, "https://news.test/news/b", "A new office", "2 May"),
        (second, 1, 1, "https://news.test/news/d", "Sales in March", "1 April"),
    ])
    union = A.union_listings(entries).orderBy("seq").collect()
    assert [(r.url[-1], r.category) for r in union] == [("a", first), ("b", first), ("d", second)]
    assert [r.seq - union[0].seq for r in union] == [0, 1, 2]


def test_routes_prefer_images_to_tables(spark):
    meta = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "article_page_id long, url string")
    images = spark.createDataFrame([(1,), (1,)], "article_page_id long")
    grids = spark.createDataFrame([(1, [["x"]]), (2, [["x"]]), (3, [])], "article_page_id long, rows array<array<string>>")
    routes = A.route_articles(meta, images, grids).orderBy("article_page_id").collect()
    assert [(r.route, r.method) for r in routes] == [("images", "vision_llm"), ("html_table", "html_table"), ("skip", None)]
