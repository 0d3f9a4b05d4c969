"""Jobs over the smallest test folder and the folder of odd rows, checked by brute force or by SQL."""

import hashlib
import os

import duckdb
import pyarrow.parquet as pq
import pytest

from salesgrid.oracles import ORACLE_SQL
from salesgrid.plans import reports, runs, updates

FOLDERS = ["sf0.001", "odd"]


def _duck(root):
    con = duckdb.connect()
    for name in ["run_events", "pdf_page_texts", "image_responses", "report_pages", "binary_files", "pdf_tables",
                 "article_pages"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(root, name + '.parquet')}')")
    return con


def _norm(rows):
    out = []
    for r in rows:
        vals = []
        for v in r:
            if hasattr(v, "tzinfo") and v.tzinfo is not None:
                v = v.replace(tzinfo=None)
            vals.append(tuple(v) if isinstance(v, list) else v)
        out.append(tuple(vals))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,job", [("batch_fingerprint", runs.batch_fingerprint),
                                      ("run_ledger", runs.run_ledger), ("last_content_hash", runs.last_content_hash),
                                      ("recent_runs", runs.recent_runs),
                                      ("split_errors", updates.split_errors),
                                      ("page_catalog", updates.page_catalog)])
def test_against_sql(spark, data_dir, folder, name, job):
    root = os.path.join(data_dir, folder)
    expected = _norm(_duck(root).execute(ORACLE_SQL[name]).fetchall())
    got = _norm([tuple(r) for r in job(spark, root).collect()])
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_batch_fingerprint_brute_force(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    pages = pq.read_table(os.path.join(root, "report_pages.parquet")).to_pylist()
    latest = {}
    for p in pages:
        if p["html"] is None:
            continue
        key = (p["run_id"], p["url"])
        order = (p["fetched_at"], p["page_id"])
        if key not in latest or order > latest[key][0]:
            latest[key] = (order, p["html"])
    expected = {}
    for (run, url), (_, html) in latest.items():
        expected.setdefault(run, []).append((url.encode(), url, html))
    want = {run: (hashlib.sha256("".join(u + h for _, u, h in sorted(e)).encode()).hexdigest(), len(e))
            for run, e in expected.items()}
    got = {r.run_id: (r.content_hash, r.pages) for r in runs.batch_fingerprint(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_merge_matches_replay(spark, data_dir, folder):
    """The merged table equals replaying every fact in fetch order as a row-by-row upsert."""
    root = os.path.join(data_dir, folder)
    facts = reports.make_sales_facts(spark, root).collect()
    pages = {}
    for p in pq.read_table(os.path.join(root, "report_pages.parquet")).to_pylist():
        pages[p["page_id"]] = (p["fetched_at"], p["page_id"])
    table = {}
    for f in sorted(facts, key=lambda f: (pages[f.page_id], f.section_idx, f.table_idx, f.row_idx, f.col_idx)):
        table[(f.year, f.month, f.make)] = f.units_sold
    got = {(r.year, r.month, r.make): r.units_sold for r in reports.merge_make_sales(spark, root).collect()}
    assert got == table
