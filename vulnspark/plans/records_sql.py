"""Reference SQL (DuckDB dialect) stating what the record-file queries return.

A body is valid when it parses as a JSON object; the ID and state count only
when they are JSON strings.
"""

from __future__ import annotations

from vulnspark.plans.published_sql import id_year

_SCANNED = r"""scanned AS (
  SELECT file_path, landed_at,
         TRY_CAST(regexp_extract(file_path, '^cves/([0-9]+)/', 1) AS INTEGER) AS year_folder,
         valid,
         CASE WHEN valid AND json_type(body, '$.cveMetadata.cveId') = 'VARCHAR'
              THEN json_extract_string(body, '$.cveMetadata.cveId') END AS cve_id,
         CASE WHEN valid AND json_type(body, '$.cveMetadata.state') = 'VARCHAR'
              THEN json_extract_string(body, '$.cveMetadata.state') END AS state,
         body
  FROM (SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS valid
        FROM cve_records
        WHERE regexp_full_match(file_path, 'cves/[0-9]+/(.*/)?CVE-[^/]*\.json')))"""

SCAN_RECORDS = f"""
WITH {_SCANNED}
SELECT file_path, landed_at, year_folder, valid, cve_id, state, body FROM scanned
"""

QUARANTINE_INVALID_DOCUMENTS = rf"""
WITH {_SCANNED}
SELECT file_path, landed_at, reason FROM (
  SELECT file_path, landed_at,
         CASE WHEN NOT valid THEN 'invalid_json'
              WHEN cve_id IS NULL THEN 'missing_id'
              WHEN cve_id <> regexp_extract(file_path, '([^/]*)\.json$', 1) THEN 'id_mismatch' END AS reason
  FROM scanned) WHERE reason IS NOT NULL
"""

_CURRENT = f"""{_SCANNED},
current AS (
  SELECT cve_id, file_path, landed_at, state, versions FROM (
    SELECT *, row_number() OVER (PARTITION BY cve_id ORDER BY landed_at DESC, file_path DESC, body DESC) AS rn,
           count(*) OVER (PARTITION BY cve_id) AS versions
    FROM scanned WHERE valid AND cve_id IS NOT NULL) WHERE rn = 1)"""

DEDUPE_BY_ID = f"""
WITH {_CURRENT}
SELECT cve_id, file_path, landed_at, state, versions::BIGINT AS versions FROM current
"""

FILTER_PUBLISHED = f"""
WITH {_CURRENT}
SELECT cve_id, file_path, landed_at FROM current WHERE state = 'PUBLISHED'
"""

COUNTS_BY_YEAR = f"""
WITH {_CURRENT}
SELECT {id_year('cve_id')} AS id_year, count(*)::BIGINT AS records
FROM current WHERE state = 'PUBLISHED' GROUP BY 1
"""
