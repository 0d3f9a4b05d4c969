"""Exports hold every dataset row in order, written so that readers get the values back."""

import csv
import glob
import json

from salesgrid.plans import updates

ROWS = [(2024, 2, "Aoki", None), (2024, 1, 'Say "Zed", Ltd', 7), (None, 1, "Undated", 1), (2024, 1, "Aoki", 12)]
IN_ORDER = [ROWS[3], ROWS[1], ROWS[0], ROWS[2]]


def export(spark, monkeypatch, tmp_path, job):
    """Exports two made-up datasets, one of them empty."""
    sales = spark.createDataFrame(ROWS, "year int, month int, make string, units_sold long").withColumn("tags", updates.F.array("make"))
    monkeypatch.setattr(updates, "dataset_rows", lambda *_: {"make_sales": sales, "region_sales": sales.limit(0)})
    summary = job(spark, "", out_dir=str(tmp_path / "out"), stamp="20240301_000000").collect()
    name = f"make_sales_20240301_000000.{job.__name__.split('_')[1]}"
    assert [tuple(r) for r in summary] == [("make_sales", name, 4)]
    return [open(part, newline="") for part in sorted(glob.glob(str(tmp_path / "out" / name / "part-*")))]


def test_csv(spark, monkeypatch, tmp_path):
    rows = [row for part in export(spark, monkeypatch, tmp_path, updates.export_csv) for row in csv.DictReader(part)]
    assert [(r["year"], r["month"], r["make"], r["units_sold"]) for r in rows] == [
        tuple("" if v is None else str(v) for v in row) for row in IN_ORDER]
    assert [json.loads(r["tags"]) for r in rows] == [[row[2]] for row in IN_ORDER]


def test_json(spark, monkeypatch, tmp_path):
    rows = [json.loads(line) for part in export(spark, monkeypatch, tmp_path, updates.export_json) for line in part]
    assert [(r["year"], r["month"], r["make"], r["units_sold"]) for r in rows] == IN_ORDER
