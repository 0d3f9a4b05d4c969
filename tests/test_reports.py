"""Report-page extraction on small pages built here, including awkward layouts."""

import datetime as dt

from salesgrid.functions.html import flatten_html
from salesgrid.operators import reports as R
from salesgrid.operators import stores

SCHEMA = "page_id long, url string, run_id long, fetched_at timestamp, html string"

# A made-up flash page: a rowspan/colspan make header with a Y-o-Y column, a type table,
# full-width digits, a rank column and a second section whose table sits inside a div.
PAGE_A = """<!DOCTYPE html><html><body><div class="content">
<h3>Flash report, Nov 2019</h3>
<p>First paragraph.</p>
<table class="type"><tr><th>Type</th><th>Nov. 2019</th><th>Nov. 2018</th><th>Y-o-Y</th></tr>
<tr><td>Passenger</td><td>35,928</td><td>35,303</td><td>1.8%</td></tr>
<tr><td>SUV</td><td>-</td><td>42,680</td><td>5.2%</td></tr></table>
<table class="maker"><tr><th rowspan="2">-</th><th rowspan="2">Maker/Brand</th><th colspan="2">2019</th>
<th colspan="2">2018</th><th rowspan="2">Y-o-Y</th></tr>
<tr><th>Nov.</th><th>Share</th><th>Nov.</th><th>Share</th></tr>
<tr><td>1</td><td>Altmark</td><td>22,545</td><td>23.7%</td><td>20,469</td><td>21.1%</td><td>10.1%</td></tr>
<tr><td>2</td><td>Korvana</td><td>１２,０２９</td><td>12.7%</td><td>n/a</td><td>11.4%</td><td>-</td></tr>
<tr><td>3</td><td>123</td><td>5</td><td>1%</td><td>5</td><td>1%</td><td>0%</td></tr>
<tr><td></td><td>Total</td><td>34,574</td><td>100%</td><td>30,000</td><td>100%</td><td>15.2%</td></tr></table>
<p>After the tables.</p>
<h3>Flash report, October 2019</h3>
<div><table><tr><th>Maker</th><th>Oct. 2019</th></tr><tr><td>Altmark</td><td>21,000</td></tr></table></div>
<h3>Some other heading</h3>
<table><tr><th>Maker</th><th>Sep. 2019</th></tr><tr><td>Ignored</td><td>1</td></tr></table>
</div></body></html>"""

# A made-up old page without headings: one wide make table with a units column per month.
PAGE_B = """<html><body><table><tr><th>Maker</th><th>Jan. 2007</th><th>Feb. 2007</th></tr>
<tr><td>Altmark</td><td>100</td><td>110</td></tr><tr><td>Korvana</td><td>50</td><td></td></tr></table>
<script>var Data2007 = [
１
1234
2
99
];</script></body></html>"""

# Cut off mid-page: gives nothing.
PAGE_C = "<html><body><h3>Flash report, Jan 2020</h3><table><tr><th>Maker"


def _pages(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _rows(spark):
    t1 = dt.datetime(2020, 1, 1)
    t2 = dt.datetime(2020, 2, 1)
    return [
        (1, "https://example.test/a", 10, t1, PAGE_A),
        (1, "https://example.test/a", 10, t1, PAGE_A),  # re-delivered copy
        (2, "https://example.test/b", 11, t2, PAGE_B),
        (3, "https://example.test/c", 11, t2, PAGE_C),
        (4, "https://example.test/d", 11, t2, None),
    ]


def test_flatten_text_and_ranges():
    doc = flatten_html("<html><body><p>a <b>b</b> c</p><br><img src='x'><p>d&amp;e</p></body></html>")
    tags = [n["tag"] for n in doc["nodes"]]
    assert tags == ["html", "body", "p", "b", "br", "img", "p"]
    p = doc["nodes"][2]
    assert "".join(doc["frags"][p["fs"]:p["fe"]]) == "abc"
    assert doc["frags"][-1] == "d&e"
    assert doc["nodes"][0]["end"] == 6


def test_sections_tables_and_facts(spark):
    docs = R.ReportDocs(_pages(spark, _rows(spark)))
    sections = {(r.page_id, r.section_idx): r for r in R.report_sections(docs).collect()}
    assert set(sections) == {(1, 0), (1, 1)}
    assert sections[(1, 0)].paragraphs == ["First paragraph.", "After the tables."]
    assert sections[(1, 0)].table_count == 2 and sections[(1, 1)].table_count == 1

    kinds = {(r.page_id, r.section_idx, r.table_idx): r.kind for r in R.classify_report_tables(docs).collect()}
    assert kinds == {(1, 0, 0): "type", (1, 0, 1): "make", (1, 1, 0): "make", (2, 0, 0): "make"}

    grid = [r.header_grid for r in R.header_grids(docs).collect() if (r.page_id, r.section_idx) == (1, 0)][0]
    assert grid == [["-", "Maker/Brand", "2019", "2019", "2018", "2018", "Y-o-Y"],
                    ["-", "Maker/Brand", "Nov.", "Share", "Nov.", "Share", "Y-o-Y"]]

    cols = {r.col_idx: r for r in R.period_columns(docs).collect() if (r.page_id, r.section_idx) == (1, 0)}
    assert cols[2].share_idx == 3 and cols[2].prev_year_idx == 4 and cols[2].yoy_idx == 6
    assert cols[4].share_idx == 5 and cols[4].prev_year_idx is None

    facts = R.make_sales_facts(docs).collect()
    nov = {(f.make, f.col_idx): f for f in facts if f.page_id == 1 and f.section_idx == 0}
    assert nov[("Korvana", 2)].units_sold == 12029 and nov[("Korvana", 2)].units_sold_prev_year is None
    assert nov[("Altmark", 4)].is_comparative and nov[("Altmark", 4)].year == 2018
    # The prior-year column is a fact of its own and takes the following year-on-year cell.
    assert nov[("Altmark", 4)].yoy_pct == 10.1 and nov[("Altmark", 4)].units_sold_prev_year is None
    assert ("123", 2) not in nov and ("Total", 2) in nov

    headless = R.headless_sections(docs).collect()
    assert [(h.page_id, h.year, h.month, h.table_count, h.make_facts) for h in headless] == [(2, 2007, 1, 1, 3)]

    types = R.type_sales_facts(docs).collect()
    assert sorted((t.vehicle_type, t.units_sold, t.year, t.month) for t in types) == [
        ("Passenger", 35928, 2019, 11), ("SUV", None, 2019, 11)]


def test_merge_is_idempotent_and_last_wins(spark):
    rows = _rows(spark)
    later = (5, "https://example.test/a2", 12, dt.datetime(2020, 3, 1), PAGE_A.replace("22,545", "22,600"))
    docs = R.ReportDocs(_pages(spark, rows + [later]))
    merged = {(r.year, r.month, r.make): r for r in stores.merge_make_sales(R.make_facts_rows(docs)).collect()}
    assert merged[(2019, 11, "Altmark")].units_sold == 22600
    assert merged[(2019, 11, "Altmark")].source_url == "https://example.test/a2"
    twice = R.ReportDocs(_pages(spark, rows + [later] + [later] + rows))
    again = {(r.year, r.month, r.make): r for r in stores.merge_make_sales(R.make_facts_rows(twice)).collect()}
    assert again == merged


def test_script_series(spark):
    parsed = R.parsed_pages(_pages(spark, _rows(spark)))
    got = sorted(tuple(r) for r in R.script_series(parsed).collect())
    assert got == [(2, 2007, 1, 1234)]
