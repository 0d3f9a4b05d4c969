"""Reference SQL (DuckDB dialect, over the landing tables registered as views) for queries it can state.

Used by the tests to check the Spark jobs; the jobs themselves never run this SQL.
"""

from __future__ import annotations

RUN_LEDGER_SQL = """
WITH ev AS (SELECT DISTINCT * FROM run_events),
s AS (SELECT run_id, arg_min(struct_pack(source := source, t := "at", msg := error_message), ("at", event_id)) AS v
      FROM ev WHERE event = 'start' GROUP BY run_id),
f AS (SELECT run_id, arg_max(struct_pack(source := source, t := "at", status := status, cnt := records_count,
                                         msg := error_message, h := content_hash), ("at", event_id)) AS v
      FROM ev WHERE event = 'finish' GROUP BY run_id),
ids AS (SELECT DISTINCT run_id FROM ev)
SELECT ids.run_id,
       coalesce(s.v.source, f.v.source) AS source,
       s.v.t AS started_at,
       f.v.t AS completed_at,
       coalesce(f.v.status, 'running') AS status,
       f.v.cnt AS records_count,
       f.v.msg AS error_message,
       CASE WHEN f.v.h <> '' THEN f.v.h END AS content_hash,
       CASE WHEN starts_with(s.v.msg, 'config:') THEN substr(s.v.msg, 8) END AS config_hash
FROM ids LEFT JOIN s USING (run_id) LEFT JOIN f USING (run_id)
"""

LAST_CONTENT_HASH_SQL = f"""
WITH ledger AS ({RUN_LEDGER_SQL})
SELECT source, arg_max(run_id, (completed_at, run_id)) AS run_id,
       arg_max(content_hash, (completed_at, run_id)) AS content_hash
FROM ledger WHERE status = 'completed' AND content_hash IS NOT NULL GROUP BY source
"""

RECENT_RUNS_SQL = f"""
WITH ledger AS ({RUN_LEDGER_SQL})
SELECT CAST(row_number() OVER (ORDER BY started_at DESC NULLS LAST, run_id DESC) AS INTEGER) AS rank,
       run_id, source, started_at, completed_at, status, records_count
FROM ledger ORDER BY started_at DESC NULLS LAST, run_id DESC LIMIT 10
"""

DOCUMENT_TEXT_SQL = """
WITH p AS (SELECT DISTINCT * FROM pdf_page_texts)
SELECT filename, extracted_at,
       coalesce(string_agg(CASE WHEN coalesce(text, '') <> '' THEN text END, chr(10) || chr(10)
                           ORDER BY page_no), '') AS text,
       list(coalesce(text, '') ORDER BY page_no) AS pages,
       CAST(count(*) AS INTEGER) AS page_count
FROM p GROUP BY filename, extracted_at
"""

SPLIT_ERRORS_IMAGE_SQL = """
SELECT DISTINCT 'image_response' AS source, response_id AS item_id, image_url AS item, error AS message
FROM image_responses WHERE error IS NOT NULL
"""

BATCH_FINGERPRINT_SQL = """
WITH p AS (SELECT DISTINCT page_id, url, run_id, fetched_at, html FROM report_pages WHERE html IS NOT NULL),
latest AS (SELECT run_id, url, arg_max(html, (fetched_at, page_id)) AS html FROM p GROUP BY run_id, url)
SELECT run_id, sha256(string_agg(url || html, '' ORDER BY url)) AS content_hash, count(*) AS pages
FROM latest GROUP BY run_id
"""

FILE_MANIFEST_SQL = """
WITH f AS (SELECT DISTINCT path, modification_time, content FROM binary_files),
named AS (SELECT path, modification_time, content, url_decode(regexp_extract(path, '[^/]*$')) AS filename FROM f)
SELECT path, modification_time, filename, sha256(content) AS file_hash, CAST(octet_length(content) AS BIGINT) AS size_bytes,
       CASE lower(CASE WHEN contains(filename, '.') THEN regexp_extract(filename, '[^.]*$') END)
            WHEN 'png' THEN 'image/png' WHEN 'jpg' THEN 'image/jpeg' WHEN 'jpeg' THEN 'image/jpeg'
            WHEN 'gif' THEN 'image/gif' WHEN 'webp' THEN 'image/webp' WHEN 'pdf' THEN 'application/pdf'
            ELSE 'image/png' END AS media_type
FROM named
"""

LATEST_FILE_HASH_SQL = f"""
WITH m AS ({FILE_MANIFEST_SQL}), p AS (SELECT * FROM m WHERE media_type = 'application/pdf')
SELECT filename, arg_max(file_hash, (modification_time, path, file_hash)) AS file_hash,
       arg_max(modification_time, (modification_time, path, file_hash)) AS downloaded_at
FROM p GROUP BY filename
"""

CHANGED_FILES_SQL = f"""
WITH m AS ({FILE_MANIFEST_SQL}),
p AS (SELECT filename, path, modification_time, file_hash, size_bytes,
             lag(file_hash) OVER (PARTITION BY filename ORDER BY modification_time, path, file_hash) AS prev
      FROM m WHERE media_type = 'application/pdf')
SELECT filename, path, modification_time, file_hash, size_bytes FROM p WHERE prev IS NULL OR prev <> file_hash
"""

PUBLICATION_CATALOG_SQL = f"""
WITH m AS ({FILE_MANIFEST_SQL}),
years AS (SELECT * FROM (VALUES (2024), (2023), (2022)) y(year)),
months AS (SELECT * FROM (VALUES ('january', 1), ('february', 2), ('march', 3), ('april', 4), ('may', 5),
           ('june', 6), ('july', 7), ('august', 8), ('september', 9), ('october', 10), ('november', 11),
           ('december', 12)) t(month_name, month_num)),
cat AS (SELECT CAST(year AS INTEGER) AS year, month_name, CAST(month_num AS INTEGER) AS month_num,
               month_name || '_' || year || '_new_vehicle_market_summary.pdf' AS filename
        FROM years, months)
SELECT year, month_name, month_num, filename,
       'https://www.motor-council.test/library/publication/' || filename AS url,
       filename IN (SELECT filename FROM m) AS on_disk
FROM cat
"""

MISSING_DOCUMENTS_SQL = f"""
SELECT year, month_name, month_num, filename, url FROM ({PUBLICATION_CATALOG_SQL}) WHERE NOT on_disk
"""

SPLIT_ERRORS_SQL = """
SELECT DISTINCT 'report_page' AS source, page_id AS item_id, url AS item, 'fetch failed: no page content' AS message
FROM report_pages WHERE html IS NULL
UNION ALL
SELECT DISTINCT 'article_page', article_page_id, url, 'fetch failed: no page content'
FROM article_pages WHERE html IS NULL
UNION ALL
SELECT DISTINCT 'image_response', response_id, image_url, error FROM image_responses WHERE error IS NOT NULL
"""

FILENAME_PERIODS_SQL = f"""
WITH m AS ({FILE_MANIFEST_SQL}),
names AS (SELECT filename FROM pdf_tables UNION SELECT filename FROM m WHERE media_type = 'application/pdf')
SELECT filename,
       coalesce(CAST(nullif(regexp_extract(lower(filename), '([0-9]{{4}})', 1), '') AS INTEGER), 0) AS year,
       CASE WHEN contains(lower(filename), 'january') THEN 1 WHEN contains(lower(filename), 'february') THEN 2
            WHEN contains(lower(filename), 'march') THEN 3 WHEN contains(lower(filename), 'april') THEN 4
            WHEN contains(lower(filename), 'may') THEN 5 WHEN contains(lower(filename), 'june') THEN 6
            WHEN contains(lower(filename), 'july') THEN 7 WHEN contains(lower(filename), 'august') THEN 8
            WHEN contains(lower(filename), 'september') THEN 9 WHEN contains(lower(filename), 'october') THEN 10
            WHEN contains(lower(filename), 'november') THEN 11 WHEN contains(lower(filename), 'december') THEN 12
            ELSE 0 END AS month
FROM names
"""

PAGE_CATALOG_SQL = """
WITH base AS (SELECT 'https://flash.autostat-sample.test/en/statistics/flash-sales/new-vehicle-sales-by-month' AS url),
wanted AS (
    SELECT CAST(NULL AS INTEGER) AS year, url FROM base
    UNION ALL
    SELECT CAST(range AS INTEGER), (SELECT url FROM base) || '-' || range FROM range(2019, 2027)
    UNION ALL
    SELECT CAST(range AS INTEGER),
           'https://flash.autostat-sample.test/en/statistics/flash-sales/archive/sales-figures-' || range
    FROM range(2005, 2019))
SELECT year, url, url IN (SELECT url FROM report_pages WHERE html IS NOT NULL) AS fetched FROM wanted
"""

ORACLE_SQL: dict[str, str] = {
    "split_errors": SPLIT_ERRORS_SQL,
    "page_catalog": PAGE_CATALOG_SQL,
    "batch_fingerprint": BATCH_FINGERPRINT_SQL,
    "run_ledger": RUN_LEDGER_SQL,
    "last_content_hash": LAST_CONTENT_HASH_SQL,
    "recent_runs": RECENT_RUNS_SQL,
}
