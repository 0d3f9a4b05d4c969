import datetime as dt

from salesgrid.plans.reports import regressions
from salesgrid.plans.series import article_makes, best_of, reconcile, run_changes, totals_by_period, trends, update_stored

STORED = "stored_id long, year int, month int, make string, units_sold long, market_share double, " \
         "units_sold_prev_year long, yoy_pct double, source_url string, scrape_run_id long"
FACTS = "year int, month int, make string, units_sold long, run_id long, fetched_at timestamp, page_id long, " \
        "section_idx int, table_idx int, row_idx int, col_idx int"


def facts(spark, rows):
    """Rows of (year, month, make, units, run); a later run fetches later."""
    return spark.createDataFrame(
        [(*r, dt.datetime(2024, 1, r[4]), r[4], 0, 0, i, 0) for i, r in enumerate(rows)], FACTS)


def test_loading_replaces_values_and_keeps_the_rest(spark):
    stored = spark.createDataFrame([
        (1, 2020, 1, "Altmark", 5, 1.0, 4, 2.0, "old", 7), (2, 2020, 1, "Altmark", 6, 1.5, 4, 2.0, "old", 7),
        (3, 2020, 1, "ALTMARK", 9, None, None, None, "old", 7),
    ], STORED)
    new = spark.createDataFrame([
        (None, 2020, 1, "Altmark", 8, None, None, 3.0, "new", 9), (None, 2020, 2, "Korvana", 1, 0.5, None, None, "new", 9),
    ], STORED).drop("stored_id")
    out = update_stored(stored, new)
    expected = {
        (2, 2020, 1, "Altmark", 8, None, None, 3.0, "new", 9), (3, 2020, 1, "ALTMARK", 9, None, None, None, "old", 7),
        (None, 2020, 2, "Korvana", 1, 0.5, None, None, "new", 9),
    }
    assert {tuple(r) for r in out.collect()} == expected
    assert {tuple(r) for r in update_stored(out, new).collect()} == expected
    assert {r.stored_id for r in update_stored(stored, new.limit(0)).collect()} == {2, 3}


def test_changes_are_told_run_by_run(spark):
    stored = spark.createDataFrame([(1, 2020, 1, "Altmark", 5, None, None, None, None, None)], STORED)
    rows = [(2020, 1, "Altmark", 5, 1), (2020, 1, "Altmark", 6, 2), (2020, 1, "Altmark", 6, 3), (2020, 1, "Altmark", 5, 4), (2020, 2, "Korvana", 3, 2)]
    runs = spark.createDataFrame([(i, dt.datetime(2024, 1, i)) for i in range(1, 5)], "run_id long, run_at timestamp")
    out = run_changes(stored, facts(spark, rows), runs).collect()
    assert sorted((r.run_id, r.make, r.change, r.previous_units, r.units_sold) for r in out) == [
        (2, "Altmark", "restated", 5, 6), (2, "Korvana", "new", None, 3), (4, "Altmark", "restated", 6, 5)]


def test_trends(spark):
    rows = [(2020 + m // 12, m % 12 + 1, "Altmark", 10 + m, 1) for m in range(13)]
    rows += [(2021, 1, "KORVANA", 1, 1), (2021, 1, "korvana", 22, 2), (2021, 1, "Others", 56, 1), (2021, 1, "Total", 999, 1), (2021, 13, "Altmark", 1, 1)]
    out = {(r.year, r.month, r.make): r for r in trends(facts(spark, rows)).collect()}
    assert len(out) == 14
    last = out[2021, 1, "altmark"]
    assert (last.market_share, last.yoy_pct, last.units_12m, last["rank"]) == (22.0, 120.0, sum(range(11, 23)), 1)
    assert out[2021, 1, "korvana"]["rank"] == 1 and out[2021, 1, "korvana"].units_12m is None
    assert out[2020, 11, "altmark"].units_12m is None and out[2020, 12, "altmark"].units_12m == sum(range(10, 22))


def test_totals_side_by_side(spark):
    one = spark.createDataFrame([(2020, 1, 100), (2020, 2, None), (2020, 13, 5)], "year int, month int, units long")
    two = spark.createDataFrame([(2020, 1, 90), (2020, 3, 0)], "year int, month int, units long")
    out = {r.month: tuple(r)[2:] for r in reconcile({"one": one, "two": two}).collect()}
    assert out == {1: (100, 90, 2, 10, 10.0), 3: (None, 0, 1, 0, None)}


GRIDS = "grid_source string, source_id long, table_index int, article_url string, image_order int, published_date date, year int, month int, " \
        "headers array<string>, rows array<array<string>>"


def test_makes_in_article_grids(spark):
    day = dt.date(2024, 2, 5)
    grids = spark.createDataFrame([
        ("response", 1, 0, "a", 0, None, 2024, 1, ["Brand", "Units"], [["Altmark", "1"], ["Korvana", "7"]]),
        ("response", 2, 0, "a", 0, day, 2024, 1, ["Make", "Volume"], [["ALTMARK ", "1,000"], ["altmark", "5"], ["Total", "9"], [None, "3"], ["Dorel", "n/a"], ["Dorel"]]),
        ("html", 3, 0, "a", None, day, 2024, 1, ["Make", "Volume"], [["Dorel", "4"]]),
        ("html", 4, 0, "a", None, day, 2024, 1, ["State", "Volume"], [["Dorel", "8"]]),
    ], GRIDS)
    assert {r.make: (r.article_units, r.article_url) for r in article_makes(grids).collect()} == {"altmark": (1005, "a"), "korvana": (7, "a"), "dorel": (4, "a")}


def test_the_best_source_wins(spark):
    schema = "year int, month int, make string, units_sold long"
    one = spark.createDataFrame([(2024, 1, "altmark", None), (2024, 2, " Altmark", 5), (2024, 2, "Others", 5), (2024, 13, "altmark", 5)], schema)
    two = spark.createDataFrame([(2024, 1, "ALTMARK", 3), (2024, 2, "altmark", 4), (2024, 2, "Total", 9)], schema)
    assert {tuple(r) for r in best_of({"one": one, "two": two}).collect()} == {(2024, 1, "altmark", 3, "two", 1), (2024, 2, "altmark", 5, "one", 2)}


def test_quarters_and_years(spark):
    rows = [("make", "a", 2023 + m // 12, m % 12 + 1, 10 if m < 12 else 15) for m in range(18)] + [("make", "b", 2023, 2, None), ("make", "b", 2023, 0, 5)]
    out = totals_by_period(spark.createDataFrame(rows, "series string, name string, year int, month int, units_sold long")).collect()
    found = {(r.grain, r.period_start.isoformat()): (r.units_sold, r.months, r.complete, r.yoy_pct) for r in out}
    assert len(out) == 8 and found["year", "2023-01-01"] == (120, 12, True, None) and found["year", "2024-01-01"] == (90, 6, False, None)
    assert found["quarter", "2024-04-01"] == (45, 3, True, 50.0) and found["quarter", "2023-04-01"] == (30, 3, True, None)


def test_pages_that_suddenly_give_less(spark):
    rows = [(1, "u", 1, 8, 0), (2, "u", 20, 3, 0), (3, "u", 40, 0, 0), (4, "u", 41, 4, 2), (5, "u", 75, 1, 1), (6, "v", 1, 0, 0), (7, "v", 2, 1, 0)]
    fetches = spark.createDataFrame(
        [(i, url, i, dt.datetime(2024, 1, 1) + dt.timedelta(days=day), n, 0, m, 0) for i, url, day, n, m in rows],
        "page_id long, url string, run_id long, fetched_at timestamp, sections long, commentaries long, make_facts long, type_facts long")
    found = {(r.page_id, r.what, r.found, r.baseline, r.baseline_page_id) for r in regressions(fetches).collect()}
    assert found == {(2, "sections", 3, 8, 1), (3, "sections", 0, 3, 2), (5, "sections", 1, 4, 4)}
