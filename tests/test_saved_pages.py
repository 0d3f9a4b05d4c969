from urllib.parse import quote

from salesgrid.sources.saved_pages import read_saved_pages


def test_saved_pages_round_trip(spark, tmp_path):
    # Page addresses and contents are made up for this test.
    pages = {"https://example.test/b": "<html>b</html>", "https://example.test/a?x=1": "<html>ä</html>"}
    for url, html in pages.items():
        (tmp_path / (quote(url, safe="") + ".html")).write_text(html, encoding="utf-8")
    (tmp_path / "notes.txt").write_text("not a page")
    rows = read_saved_pages(spark, str(tmp_path)).collect()
    assert {r.url: r.html for r in rows} == pages
    assert sorted(r.fetch_seq for r in rows) == [1, 2]
