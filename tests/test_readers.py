"""Readers of single values, pages and answers on awkward input, made up for these tests."""

import pyarrow as pa
from pyspark.sql import functions as F

from salesgrid.functions.html import PASSED_ON, flatten_batches, flatten_html
from salesgrid.functions.text import nfkc
from salesgrid.functions.urls import resolve
from salesgrid.operators.responses import response_grids


def test_answers_must_be_one_json_object(spark):
    grid = '{"tables": [{"headers": ["State"], "rows": [["Victoria", 5]]}]}'
    answers = [grid, f"```json\n{grid}\n```", f"{grid} Hope this helps", f"{grid}, {grid}", f"[{grid}]", grid.replace('"', "'"), "", "{}"]
    rows = [(i, "image", "article", 1, None, a) for i, a in enumerate(answers)]
    df = spark.createDataFrame(rows, "response_id long, image_url string, article_url string, run_id long, requested_at timestamp, response string")
    assert {r.response_id: r.rows for r in response_grids(df).collect()} == {0: [["Victoria", "5"]], 1: [["Victoria", "5"]]}


def test_a_slash_in_an_unquoted_value_does_not_close_the_tag():
    for html, inside in [
        ("<a href=https://x/n/>Title</a>", ["Title"]), ('<a href="x"/>Title</a>', []), ("<a/>Title", []), ("<a href=x />Title", []), ("<a disabled/>Title", []),
    ]:
        doc = flatten_html(html)
        link = doc["nodes"][0]
        assert doc["frags"][link["fs"]:link["fe"]] == inside, html


def test_links_that_cannot_be_resolved_are_null(spark):
    links = ["http://[bad/x.png", "//[bad/x.png", "img/a.png", "https://y/b", None]
    df = spark.createDataFrame([("https://x/n/", h) for h in links], "base string, href string")
    out = [r[0] for r in df.select(resolve(F.col("base"), F.col("href"))).collect()]
    assert out == ["http://[bad/x.png", None, "https://x/n/img/a.png", "https://y/b", None]


def test_compatibility_forms(spark):
    df = spark.createDataFrame([("１２",), ("⑫",), ("²",), (None,)], "t string")
    assert [r[0] for r in df.select(nfkc(F.col("t"))).collect()] == ["12", "12", "2", None]


def test_documents_are_passed_on_while_pages_are_parsed():
    pages = [None if i == 7 else "<p>a</p>" * 20000 for i in range(30)]
    batch = pa.RecordBatch.from_pydict({"id": range(30), "html": pages})
    parsed = list(flatten_batches("html")([batch]))
    assert [i for part in parsed for i in part.column("id").to_pylist()] == list(range(30))
    assert [i for part in parsed for i, doc in zip(part.column("id"), part.column("doc")) if not doc.is_valid] == [pa.scalar(7)]
    assert max(part.column("doc").nbytes for part in parsed) < 2 * PASSED_ON
