"""Reference SQL (DuckDB dialect) stating what the published-table queries return.

Each constant is one query over views named like the landing tables
(``published_rows``, ``kev_entries``, ``feed_batches``, ``run_ledger``,
``cve_records``).  They compute the expected answer straight from the base
columns, sharing no code with the Spark jobs, and the tests compare the two.
"""

from __future__ import annotations

# --- shared fragments -------------------------------------------------------


def _year_part(x: str) -> str:
    return f"split_part({x}, '-', 2)"


def id_year(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({_year_part(x)}, '[0-9]+') "
            f"THEN TRY_CAST({_year_part(x)} AS INTEGER) END")


def band(x: str) -> str:
    y = id_year(x)
    return (f"CASE WHEN {y} <= 2022 THEN 'cve_2022_and_before' WHEN {y} <= 2025 THEN "
            f"'cve_2023_to_2025' WHEN {y} IS NOT NULL THEN 'cve_2026_to_now' END")


def natural_order_keys(x: str) -> str:
    seq = f"regexp_extract({x}, '^[^-]*-[^-]*-(.*)$', 1)"
    ok = (f"(regexp_full_match({_year_part(x)}, '[0-9]+') AND regexp_full_match({seq}, '[0-9]+') "
          f"AND {x} LIKE '%-%-%')")
    return (f"CASE WHEN {ok} THEN CAST({_year_part(x)} AS HUGEINT) ELSE 1000000000 END, "
            f"CASE WHEN {ok} THEN CAST({seq} AS HUGEINT) ELSE 1000000000 END, {x}")


def as_date(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({x} AS DATE) END"


def as_score(x: str) -> str:
    return f"TRY_CAST({x} AS DOUBLE)"


def packed(x: str) -> str:
    return f"list_filter(string_split({x}, ' | '), lambda e: e <> '')"


CURRENT_ROWS = f"""current_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT p.*, row_number() OVER (PARTITION BY cve_id
        ORDER BY coalesce(shard = ({band('cve_id')}), false) DESC, shard DESC) AS rn
    FROM published_rows p) WHERE rn = 1)"""

_SEVERITY = ("CASE WHEN s IS NULL THEN NULL WHEN s = 0 THEN 'NONE' WHEN s > 0 AND s < 4 THEN 'LOW' "
             "WHEN s >= 4 AND s < 7 THEN 'MEDIUM' WHEN s >= 7 AND s < 9 THEN 'HIGH' "
             "WHEN s >= 9 AND s <= 10 THEN 'CRITICAL' END")

EXPORT_COLUMNS = ["cve_id", "assigner_short_name", "date_published", "date_updated", "title",
                  "description_en", "cvss_version", "cvss_base_score", "cvss_vector", "cvss_source",
                  "cwe_ids_all", "cisa_kev", "kev_date_added", "ssvc_exploitation", "ssvc_automatable",
                  "ssvc_technical_impact", "vendors", "products", "cpes"]


def _csv_field(x: str) -> str:
    v = f"coalesce({x}, '')"
    special = f"(contains({v}, ',') OR contains({v}, '\"') OR contains({v}, chr(13)) OR contains({v}, chr(10)))"
    return f"CASE WHEN {special} THEN '\"' || replace({v}, '\"', '\"\"') || '\"' ELSE {v} END"


CSV_RECORD = " || ',' || ".join(_csv_field(c) for c in EXPORT_COLUMNS)
HEADER = ",".join(EXPORT_COLUMNS)

LATEST_CATALOG = """latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cve_id ORDER BY entry_pos DESC) AS rn
    FROM kev_entries
    WHERE catalog_version = (SELECT max(catalog_version) FROM kev_entries)
      AND cve_id IS NOT NULL AND cve_id <> '') WHERE rn = 1)"""

# --- row filters ---------------------------------------------------------------

EXPLOITED_CRITICAL = f"""
SELECT cve_id, shard, {as_score('cvss_base_score')} AS cvss_base_score, products, description_en,
       {as_date('date_published')} AS date_published
FROM published_rows
WHERE cisa_kev = '1' AND {as_score('cvss_base_score')} >= 9.0
  AND {as_date('date_published')} >= DATE '2024-01-01'
"""

WEAKNESS_BY_VENDOR = """
SELECT cve_id, shard, cwe_ids_all, vendors FROM published_rows
WHERE contains(cwe_ids_all, 'CWE-416') AND contains(vendors, 'Nimbus')
"""

KEV_TIMELINE = f"""
SELECT cve_id, shard, {as_date('kev_date_added')} AS kev_date_added, vendors, products,
       row_number() OVER (ORDER BY {as_date('kev_date_added')} ASC NULLS LAST,
                          {natural_order_keys('cve_id')}, shard) AS position
FROM published_rows WHERE cisa_kev = '1'
"""

TOP_WEAKNESSES = f"""
WITH e AS (SELECT unnest(list_distinct({packed('cwe_ids_all')})) AS cwe FROM published_rows
           WHERE year({as_date('date_published')}) = 2025),
     c AS (SELECT cwe, count(*)::BIGINT AS records FROM e GROUP BY cwe)
SELECT cwe, records, CAST(row_number() OVER (ORDER BY records DESC, cwe) AS INTEGER) AS rank
FROM c ORDER BY records DESC, cwe LIMIT 10
"""

PRODUCT_EXPOSURE = f"""
SELECT cve_id, shard, products, cpes, cvss_base_score FROM published_rows
WHERE list_contains(list_transform({packed('products')}, lambda x: lower(x)), 'nimbus kernel')
   OR contains(lower(cpes), ':nimbus_kernel:')
"""

SCORE_PROVENANCE = f"""
WITH {LATEST_CATALOG}
SELECT k.cve_id, p.shard, p.cve_id IS NOT NULL AS found, p.cvss_version, p.cvss_base_score, p.cvss_source
FROM (SELECT DISTINCT cve_id FROM latest) k LEFT JOIN published_rows p ON p.cve_id = k.cve_id
"""

# --- per-row derivations ----------------------------------------------------------

SEVERITY_BANDS = f"""
SELECT cve_id, shard, s AS score, {_SEVERITY} AS severity
FROM (SELECT *, {as_score('cvss_base_score')} AS s FROM published_rows)
"""


def _vector_value(key: str) -> str:
    return (f"substr(list_filter(string_split(cvss_vector, '/'), lambda s: starts_with(s, '{key}:'))[1], "
            f"{len(key) + 2})")


VECTOR_SCREEN = f"""
SELECT cve_id, shard, av, ac, pr, ui, c, i, a,
       CASE WHEN cvss_version IN ('3.0', '3.1') THEN coalesce(av = 'N' AND ac = 'L' AND pr = 'N'
            AND ui = 'N' AND c = 'H' AND i = 'H' AND a = 'H', false) END AS remote_total
FROM (SELECT cve_id, shard, cvss_version, {_vector_value('AV')} AS av, {_vector_value('AC')} AS ac,
             {_vector_value('PR')} AS pr, {_vector_value('UI')} AS ui, {_vector_value('C')} AS c,
             {_vector_value('I')} AS i, {_vector_value('A')} AS a FROM published_rows)
"""

SSVC_TRIAGE = """
SELECT cve_id, shard, ssvc_exploitation, ssvc_automatable, ssvc_technical_impact,
       coalesce(ssvc_exploitation = 'active' AND ssvc_automatable = 'yes'
                AND ssvc_technical_impact = 'total', false) AS urgent,
       NOT (coalesce(ssvc_exploitation, '') = '' AND coalesce(ssvc_automatable, '') = ''
            AND coalesce(ssvc_technical_impact, '') = '') AS triaged
FROM published_rows
"""

VECTOR_VERSION_CHECK = """
SELECT cve_id, shard, cvss_version, v AS vector_version, coalesce(v = cvss_version, false) AS consistent
FROM (SELECT *, CASE WHEN starts_with(cvss_vector, 'CVSS:') THEN regexp_extract(cvss_vector, '^CVSS:([^/]*)', 1)
                     WHEN starts_with(cvss_vector, 'AV:') THEN '2.0' END AS v
      FROM published_rows WHERE coalesce(cvss_vector, '') <> '')
"""

TYPED_VIEW = f"""
SELECT shard, cve_id, {as_score('cvss_base_score')} AS cvss_base_score,
       TRY_CAST(cisa_kev AS BIGINT) AS kev_flag, {as_date('date_published')} AS date_published,
       {as_date('date_updated')} AS date_updated, {as_date('kev_date_added')} AS kev_date_added
FROM published_rows
"""

SCAN_SHARDS = "SELECT shard, " + ", ".join(f"coalesce({c}, '') AS {c}" for c in EXPORT_COLUMNS) + \
    " FROM published_rows"

NATURAL_ORDER = f"""
SELECT cve_id, row_number() OVER (ORDER BY {natural_order_keys('cve_id')}) AS position
FROM (SELECT DISTINCT cve_id FROM published_rows WHERE cve_id IS NOT NULL)
"""

ASSIGN_SHARDS = f"""
SELECT cve_id, {id_year('cve_id')} AS id_year, {band('cve_id')} AS shard
FROM (SELECT DISTINCT cve_id FROM published_rows)
"""

WRITE_SHARDS = f"""
SELECT shard, 0::BIGINT AS record_no, NULL AS cve_id, '{HEADER}' AS record
FROM (SELECT DISTINCT shard FROM published_rows)
UNION ALL
SELECT shard, row_number() OVER (PARTITION BY shard ORDER BY {natural_order_keys('cve_id')}, record) AS record_no,
       cve_id, record
FROM (SELECT shard, cve_id, {CSV_RECORD} AS record FROM published_rows)
"""

_PER_SHARD = f"""per_shard AS (
  SELECT shard, count(*)::BIGINT AS rows,
         (sum(strlen({CSV_RECORD}) + 1) + {len(HEADER) + 1})::BIGINT AS bytes,
         min({id_year('cve_id')}) AS year_min, max({id_year('cve_id')}) AS year_max
  FROM published_rows GROUP BY shard)"""

SHARD_STATS = f"""
WITH {_PER_SHARD}
SELECT * FROM per_shard
UNION ALL
SELECT NULL, sum(rows)::BIGINT, sum(bytes)::BIGINT, min(year_min), max(year_max) FROM per_shard
"""

OVERSIZE_SHARDS = f"""
WITH {_PER_SHARD}
SELECT shard, bytes, round(bytes / 1048576.0, 2) AS mib FROM per_shard WHERE bytes > 94371840
"""

# --- record-level reports ---------------------------------------------------------

PRIORITY_QUEUE = f"""
WITH {CURRENT_ROWS},
r AS (SELECT cve_id, shard, {as_score('cvss_base_score')} AS score, cisa_kev,
             coalesce(ssvc_exploitation = 'active' AND ssvc_automatable = 'yes'
                      AND ssvc_technical_impact = 'total', false) AS urgent,
             {as_date('date_published')} AS pub
      FROM current_rows)
SELECT CAST(row_number() OVER (ORDER BY (cisa_kev = '1') DESC, urgent DESC, score DESC NULLS LAST,
                                        pub DESC NULLS LAST, {natural_order_keys('cve_id')}) AS INTEGER) AS rank,
       cve_id, shard, score, cisa_kev
FROM r ORDER BY rank LIMIT 100
"""

COVERAGE_REPORT = f"""
WITH {CURRENT_ROWS}
SELECT assigner_short_name, count(*)::BIGINT AS records,
       count_if(description_en = '')::BIGINT AS no_description,
       count_if(cvss_base_score = '')::BIGINT AS no_score,
       count_if(cwe_ids_all = '')::BIGINT AS no_cwe,
       count_if(products = '')::BIGINT AS no_product,
       count_if(ssvc_exploitation = '' AND ssvc_automatable = '' AND ssvc_technical_impact = '')::BIGINT AS no_ssvc
FROM current_rows GROUP BY assigner_short_name
"""

SSVC_VS_KEV = f"""
WITH {CURRENT_ROWS}
SELECT ssvc_exploitation, cisa_kev, count(*)::BIGINT AS records FROM current_rows
GROUP BY ssvc_exploitation, cisa_kev
"""

CWE_TREND_BY_YEAR = f"""
WITH {CURRENT_ROWS},
e AS (SELECT year({as_date('date_published')}) AS year, unnest(list_distinct({packed('cwe_ids_all')})) AS cwe
      FROM current_rows)
SELECT year, cwe, count(*)::BIGINT AS records FROM e GROUP BY year, cwe
"""

VENDOR_EXPOSURE = f"""
WITH {CURRENT_ROWS},
e AS (SELECT unnest(list_distinct({packed('vendors')})) AS vendor, cisa_kev,
             {as_score('cvss_base_score')} AS s, {as_date('date_published')} AS pub FROM current_rows)
SELECT vendor, count(*)::BIGINT AS records, count_if(cisa_kev = '1')::BIGINT AS kev_records,
       count_if(coalesce(s >= 9.0, false))::BIGINT AS critical_records, max(s) AS max_score, max(pub) AS latest_published
FROM e GROUP BY vendor
"""

ASSIGNER_ACTIVITY = f"""
WITH {CURRENT_ROWS}
SELECT assigner_short_name, year({as_date('date_published')}) AS year, count(*)::BIGINT AS records,
       count_if(cvss_base_score <> '')::BIGINT AS scored, count_if(cwe_ids_all <> '')::BIGINT AS with_cwe,
       count_if(cpes <> '')::BIGINT AS with_cpe
FROM current_rows GROUP BY ALL
"""

SCORE_SOURCE_MIX = f"""
WITH {CURRENT_ROWS}
SELECT {id_year('cve_id')} AS id_year, cvss_source, cvss_version, count(*)::BIGINT AS records
FROM current_rows GROUP BY ALL
"""

KEV_LAG_DAYS = f"""
WITH {CURRENT_ROWS}
SELECT cve_id, {as_date('date_published')} AS date_published, {as_date('kev_date_added')} AS kev_date_added,
       CAST({as_date('kev_date_added')} - {as_date('date_published')} AS INTEGER) AS lag_days
FROM current_rows WHERE cisa_kev = '1'
"""

CWE_PAIRS = f"""
WITH {CURRENT_ROWS},
l AS (SELECT cve_id, list_distinct({packed('cwe_ids_all')}) AS cwes FROM current_rows),
x AS (SELECT cve_id, unnest(cwes) AS c FROM l)
SELECT a.c AS cwe_a, b.c AS cwe_b, count(*)::BIGINT AS records
FROM x a JOIN x b ON a.cve_id = b.cve_id AND a.c < b.c GROUP BY ALL
"""

SEVERITY_BY_YEAR = f"""
WITH {CURRENT_ROWS}
SELECT year, severity, count(*)::BIGINT AS records
FROM (SELECT year({as_date('date_published')}) AS year, {_SEVERITY} AS severity
      FROM (SELECT *, {as_score('cvss_base_score')} AS s FROM current_rows)) GROUP BY ALL
"""

VENDOR_NAME_VARIANTS = f"""
WITH n AS (SELECT cve_id, unnest(list_distinct({packed('vendors')})) AS name FROM published_rows),
k AS (SELECT cve_id, name,
             trim(regexp_replace(lower(name), '[\\s\\x{{0b}}\\x{{1c}}-\\x{{1f}}\\x{{85}}\\p{{Z}}]+', ' ', 'g')) AS vendor_key
      FROM n)
SELECT vendor_key, list_sort(list(DISTINCT name)) AS spellings, count(DISTINCT cve_id)::BIGINT AS records
FROM k GROUP BY vendor_key HAVING count(DISTINCT name) >= 2
"""

# --- catalog snapshots -----------------------------------------------------------------

_REDUCED = """reduced AS (
  SELECT catalog_version, cve_id, coalesce(date_added, '') AS date_added,
         coalesce(known_ransomware_campaign_use, '') AS ransomware, entry_pos, vendor_project
  FROM (SELECT *, row_number() OVER (PARTITION BY catalog_version, cve_id ORDER BY entry_pos DESC) AS rn
        FROM kev_entries WHERE cve_id IS NOT NULL AND cve_id <> '') WHERE rn = 1)"""

SCAN_KEV_CATALOG = f"""
WITH {_REDUCED},
released AS (SELECT catalog_version, max(nullif(date_released, '')) AS r FROM kev_entries GROUP BY 1)
SELECT catalog_version, cve_id, coalesce(r, catalog_version) AS catalog_date, date_added, ransomware, entry_pos
FROM reduced JOIN released USING (catalog_version)
"""

KEV_CATALOG_HISTORY = f"""
WITH {_REDUCED},
v AS (SELECT catalog_version, lag(catalog_version) OVER (ORDER BY catalog_version) AS previous_version
      FROM (SELECT DISTINCT catalog_version FROM reduced))
SELECT v.catalog_version, v.previous_version,
       (SELECT count(*) FROM reduced r WHERE r.catalog_version = v.catalog_version)::BIGINT AS entries,
       (SELECT count(*) FROM reduced c WHERE c.catalog_version = v.catalog_version AND (v.previous_version IS NULL
          OR NOT EXISTS (SELECT 1 FROM reduced p WHERE p.catalog_version = v.previous_version AND p.cve_id = c.cve_id)))::BIGINT AS added,
       (SELECT count(*) FROM reduced p WHERE p.catalog_version = v.previous_version
          AND NOT EXISTS (SELECT 1 FROM reduced c WHERE c.catalog_version = v.catalog_version AND c.cve_id = p.cve_id))::BIGINT AS dropped,
       (SELECT count(*) FROM reduced c JOIN reduced p ON p.cve_id = c.cve_id
          WHERE c.catalog_version = v.catalog_version AND p.catalog_version = v.previous_version
            AND (c.date_added <> p.date_added OR c.ransomware <> p.ransomware))::BIGINT AS changed
FROM v
"""

KEV_ORPHANS = f"""
WITH {LATEST_CATALOG}
SELECT DISTINCT cve_id, CASE WHEN regexp_full_match(cve_id, 'CVE-[0-9]{{4}}-[0-9]+') THEN 'absent'
                             ELSE 'malformed' END AS reason
FROM latest WHERE cve_id NOT IN (SELECT cve_id FROM published_rows WHERE cve_id IS NOT NULL)
"""

KEV_RANSOMWARE_SHARE = f"""
WITH {LATEST_CATALOG}
SELECT vendor_project, count(*)::BIGINT AS entries,
       count_if(coalesce(known_ransomware_campaign_use, '') = 'Known')::BIGINT AS known,
       count_if(coalesce(known_ransomware_campaign_use, '') = 'Known') / count(*) AS share
FROM latest GROUP BY vendor_project
"""

DIFF_KEV_SNAPSHOTS = f"""
WITH {_REDUCED},
prev_version AS (SELECT kev_catalog_version AS v FROM run_ledger ORDER BY run_id DESC LIMIT 1),
p AS (SELECT * FROM reduced WHERE catalog_version = (SELECT v FROM prev_version)),
c AS (SELECT * FROM reduced WHERE catalog_version = (SELECT max(catalog_version) FROM kev_entries))
SELECT coalesce(c.cve_id, p.cve_id) AS cve_id,
       CASE WHEN p.cve_id IS NULL THEN 'added' WHEN c.cve_id IS NULL THEN 'dropped' ELSE 'changed' END AS change,
       p.date_added AS prev_date_added, c.date_added, p.ransomware AS prev_ransomware, c.ransomware
FROM c FULL JOIN p ON c.cve_id = p.cve_id
WHERE p.cve_id IS NULL OR c.cve_id IS NULL OR c.date_added <> p.date_added OR c.ransomware <> p.ransomware
"""

KEV_COVERAGE_BY_BAND = f"""
WITH {CURRENT_ROWS}
SELECT {band('cve_id')} AS band, count(*)::BIGINT AS records, count_if(cisa_kev = '1')::BIGINT AS kev_records,
       count_if(cisa_kev = '1') / count(*) AS kev_share
FROM current_rows GROUP BY 1
"""

STALE_SHARD_ROWS = f"""
WITH k AS (SELECT cve_id, shard, {band('cve_id')} AS band FROM published_rows)
SELECT cve_id, shard, band,
       EXISTS (SELECT 1 FROM k k2 WHERE k2.cve_id = k.cve_id AND k2.shard = k2.band) AS has_band_row
FROM k WHERE band IS NULL OR shard <> band
"""
