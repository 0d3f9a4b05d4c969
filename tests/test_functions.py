import csv
import io
import json

from pyspark.sql import functions as F

from salesgrid.functions.grids import grid_csv, grid_to_json, headers_from_json, rows_from_json
from salesgrid.functions.numbers import lenient_int, percent, strict_int
from salesgrid.functions.periods import filename_period, header_period, heading_period, month_label, reporting_period


def _eval(spark, values, fn, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_lenient_int(spark):
    cells = ["12,345", " 7 ", "12.7", "-3.9", "n/a", "-", "NaN", "5%", "", "１２３", "1_000", "inf", "5d", "1e3",
             "4　5", None]
    assert _eval(spark, cells, lenient_int) == [12345, 7, 12, -3, None, None, None, None, None, 123, None, None,
                                                None, 1000, 45, None]


def test_strict_int(spark):
    cells = ["1,234", "12.7", "+5", "-", "", " 9 ", None]
    assert _eval(spark, cells, strict_int) == [1234, None, 5, None, None, 9, None]


def test_percent(spark):
    cells = ["20.5%", "-3.5", "n/a", "1,2%", "abc", ".5", None]
    assert _eval(spark, cells, percent) == [20.5, -3.5, None, 12.0, None, 0.5, None]


def test_heading_period(spark):
    texts = ["Flash report, Dec 2023", "2023 May flash sales summary", "Flash report", "Market 2024"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    y, m = heading_period(F.col("s"))
    got = [(r[0], r[1]) for r in df.select(y, m).collect()]
    # "summary" holds "mar", which comes before May in calendar order.
    assert got == [(2023, 12), (2023, 3), (None, None), (2024, 3)]


def test_month_label_and_header_period(spark):
    texts = ["Nov.", "Jan.-Mar.", "Share", "Jan. 2024", "Jan.-Dec. 2024", "sept", "2024"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    y, m = header_period(F.col("s"))
    got = [tuple(r) for r in df.select(month_label(F.col("s")), y, m).collect()]
    assert got == [(11, None, None), (None, None, None), (None, None, None), (1, 2024, 1), (None, None, None),
                   (9, None, None), (None, None, None)]


def test_filename_period(spark):
    df = spark.createDataFrame([("july_2019_x.pdf",), ("random_file.pdf",)], "s string")
    y, m = filename_period(F.col("s"))
    assert [tuple(r) for r in df.select(y, m).collect()] == [(2019, 7), (0, 0)]


def test_reporting_period(spark):
    import datetime as dt
    rows = [("December sales", dt.date(2024, 1, 5)), ("Sales update", dt.date(2024, 1, 5)),
            ("March 2023 results", None), ("Sales update", dt.date(2024, 6, 5)), ("Sales", None)]
    df = spark.createDataFrame(rows, "t string, d date")
    y, m = reporting_period(F.col("t"), F.col("d"))
    assert [tuple(r) for r in df.select(y, m).collect()] == [(2024, 12), (2023, 12), (2023, 3), (2024, 5), (None, None)]


def test_grid_csv_round_trip(spark):
    grids = [
        (["a", "b,c"], [["1", 'say "hi"'], ["x\ny", None], [""], []]),
        ([], [["only"]]),
    ]
    df = spark.createDataFrame(grids, "h array<string>, r array<array<string>>")
    texts = [r[0] for r in df.select(grid_csv(F.col("h"), F.col("r"))).collect()]
    for (headers, rows), text in zip(grids, texts):
        expected = io.StringIO()
        writer = csv.writer(expected)
        writer.writerow(headers)
        writer.writerows(rows)
        assert text == expected.getvalue()
        back = list(csv.reader(io.StringIO(text)))
        assert back[0] == headers


def test_grid_json_round_trip(spark):
    grids = [(["a", None, "é"], [["1", None], []])]
    df = spark.createDataFrame(grids, "h array<string>, r array<array<string>>")
    out = df.select(grid_to_json(F.col("h")).alias("hj"), grid_to_json(F.col("r")).alias("rj"))
    row = out.collect()[0]
    assert json.loads(row.hj) == ["a", None, "é"] and "é" in row.hj
    back = out.select(headers_from_json(F.col("hj")), rows_from_json(F.col("rj"))).collect()[0]
    assert back[0] == ["a", None, "é"] and back[1] == [["1", None], []]


def test_iso_date_prefix(spark):
    import datetime as dt

    from salesgrid.functions.periods import iso_date_prefix

    values = ["2023-02-30T10:00", "2024-02-29", "2023-7-05", "", None, "2023-13-01", "2021-03-04T00:00:00+10:00"]
    assert _eval(spark, values, iso_date_prefix) == [None, dt.date(2024, 2, 29), None, None, None, None,
                                                     dt.date(2021, 3, 4)]
