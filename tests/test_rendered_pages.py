"""Known facts are rendered into pages, in every table layout, and must come back from them."""

import datetime as dt

import pytest

from salesgrid.operators import articles as A
from salesgrid.operators import reports as R

PAGES = "page_id long, url string, run_id long, fetched_at timestamp, html string"
ARTICLES = "article_page_id long, url string, run_id long, fetched_at timestamp, html string"

#: Made-up sales: make, units, share, units a year before, change.
SALES = [("Altmark", 22545, 23.7, 20469, 10.1), ("Korvana", 12029, 12.7, 11000, 9.4), ("Total", 34574, 36.4, 31469, 9.9)]


def two_header_rows():
    return ('<tr><th rowspan="2">Maker/Brand</th><th colspan="2">2021</th><th colspan="2">2020</th><th rowspan="2">Y-o-Y</th></tr>'
            "<tr><th>Mar.</th><th>Share</th><th>Mar.</th><th>Share</th></tr>", "{0}|{1}|{2}|{3}|1.0%|{4}")


def repeated_header_cells():
    return ("<tr><th>Maker/Brand</th><th>2021</th><th>2021</th><th>2020</th><th>2021</th></tr>"
            "<tr><th>Maker/Brand</th><th>Mar.</th><th>Share</th><th>Mar.</th><th>Y-o-Y</th></tr>", "{0}|{1}|{2}|{3}|{4}")


@pytest.mark.parametrize("layout", [two_header_rows, repeated_header_cells])
def test_make_sales_come_back(spark, layout):
    header, row = layout()
    cells = [row.format(make, f"{units:,}", f"{share}%", f"{before:,}", f"{change}%").split("|") for make, units, share, before, change in SALES]
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in cells)
    html = f"<html><body><h3>Flash report, March 2021</h3><p>Text.</p><table>{header}{body}</table></body></html>"
    docs = R.ReportDocs(spark.createDataFrame([(1, "https://x.test/a", 1, dt.datetime(2021, 4, 1), html)], PAGES))
    facts = [f for f in R.make_sales_facts(docs).collect() if f.year == 2021]
    assert sorted((f.make, f.units_sold, f.market_share, f.units_sold_prev_year, f.yoy_pct) for f in facts) == sorted(SALES)
    assert {f.month for f in facts} == {3}


def test_articles_come_back(spark):
    html = """<html><head><title>t</title><meta property="article:published_time" content="2024-05-04T01:00:00Z"></head><body>
<h1 class="entry-title">April 2024 new vehicle sales</h1><article><p>First.</p><p><b>By state</b></p>
<p><img src="/wp-content/uploads/by state.png"></p><p><img src="/wp-content/uploads/by state.png"></p><p><img src="/icons/x.png"></p>
<table><thead><tr><th>State</th><th>Units</th></tr></thead><tbody><tr><td> Victoria </td><td>5</td></tr><tr><td>Tasmania</td></tr></tbody></table>
</article></body></html>"""
    docs = A.article_docs(spark.createDataFrame([
        (1, "https://x.test/news/april/", 1, dt.datetime(2024, 5, 5), html), (2, "https://x.test/b", 1, dt.datetime(2024, 5, 5), html[:300]),
    ], ARTICLES))
    meta = A.article_metadata(docs).collect()
    assert [(m.article_page_id, m.slug, m.title, m.published_date) for m in meta] == [
        (1, "april", "April 2024 new vehicle sales", dt.date(2024, 5, 4))]
    assert [(i.image_order, i.image_url, i.label) for i in A.article_images(docs).collect()] == [
        (0, "https://x.test/wp-content/uploads/by%20state.png", "By state")]
    assert [(g.headers, g.rows) for g in A.html_grids(docs).collect()] == [(["State", "Units"], [["Victoria", "5"], ["Tasmania"]])]
