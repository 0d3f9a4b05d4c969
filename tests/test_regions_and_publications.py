"""Region sales, publication grids and quality checks on small made-up tables with stated results."""

import datetime as dt
from decimal import Decimal

from salesgrid.operators import files as Fi
from salesgrid.operators import regions as G

GRIDS = "id int, headers array<string>, rows array<array<string>>"


def test_region_column_and_facts(spark):
    states = [["Victoria", "1,200", "1,000", "20%"], ["NEW SOUTH WALES", "900", None, "-"], ["Total", "2,100", "1,900", "10.5%"], ["Elsewhere", "5"]]
    beside_brands = [["Altmark", "1", "2", "3", "", *row] for row in states]
    grids = spark.createDataFrame([
        (1, ["State/Territory", "Units", "Before", "Change"], states), (2, ["a"] * 9, beside_brands), (3, ["Make", "Units"], [["Altmark", "5"]]),
    ], GRIDS)
    found = G.with_region_col(grids)
    assert {r.id: r.region_col for r in found.collect()} == {1: 0, 2: 5, 3: None}
    facts = G.region_facts(found).collect()
    assert sorted((f.id, f.state, f.state_abbrev, f.units_sold, f.units_sold_prev_year) for f in facts) == [
        (i, *row) for i in (1, 2) for row in
        [("New South Wales", "NSW", 900, None), ("Total", "TOTAL", 2100, 1900), ("Victoria", "VIC", 1200, 1000)]]
    labels = {r.label: r.state_abbrev for r in G.resolve_regions(found).collect()}
    assert labels == {"Victoria": "VIC", "NEW SOUTH WALES": "NSW", "Total": "TOTAL"}


def test_model_sales_from_publications(spark):
    cells = [["Brand", "Nameplate", "Category", "Powertrain", "Volume", "Share"], ["Altmark", "One", "SUV", "Petrol", "1,000", "5.5%"],
             ["Altmark", "One", "SUV", "Hybrid", "200", "1.1%"], ["", "", "", "", "", ""], ["Grand Total", "", "", "", "9", ""], ["Korvana", "Two"]]
    rows = [("march_2024_new_vehicle_market_summary.pdf", 1, 0, dt.datetime(2024, 4, 1), cells)] * 2
    rows.append(("march_2024_new_vehicle_market_summary.pdf", 2, 0, dt.datetime(2024, 4, 1), [["x", "y"], ["1", "2"]]))
    tables = spark.createDataFrame(rows, "filename string, page_no int, table_no int, extracted_at timestamp, cells array<array<string>>")
    merged = Fi.merge_model_sales(Fi.model_sales_facts(Fi.header_roles(tables))).collect()
    assert sorted((m.year, m.month, m.make, m.model, m.fuel_type, m.units_sold, m.market_share) for m in merged)[0] == (
        2024, 3, "Altmark", "One", "Hybrid", 200, Decimal("1.10"))
    assert {m.make for m in merged} <= {"Altmark", "Korvana"}
