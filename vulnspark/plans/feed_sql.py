"""Reference SQL (DuckDB dialect) stating what the feed and refresh queries return.

Views are named like the landing tables.  The cursor is the ledger row with
the greatest run_id.
"""

from __future__ import annotations

CURSOR = "(SELECT cursor_fetch_time FROM run_ledger ORDER BY run_id DESC LIMIT 1)"

_ITEMS = """items AS (
  SELECT * FROM (
    SELECT feed_file, landed_at, batch_pos, fetch_time, 'new' AS list, 0 AS list_order,
           CAST(generate_subscripts(new_items, 1) - 1 AS INTEGER) AS item_pos, unnest(new_items) AS item
    FROM feed_batches
    UNION ALL
    SELECT feed_file, landed_at, batch_pos, fetch_time, 'updated', 1,
           CAST(generate_subscripts(updated_items, 1) - 1 AS INTEGER), unnest(updated_items)
    FROM feed_batches)
  WHERE coalesce(item.cve_id, '') <> '' AND coalesce(item.github_link, '') <> '')"""

SCAN_CHANGE_FEED = f"""
WITH {_ITEMS}
SELECT feed_file, landed_at, batch_pos, fetch_time, list, item_pos, item.cve_id AS cve_id,
       item.github_link AS github_link, item.date_updated AS date_updated
FROM items
"""

FEED_CHURN = f"""
WITH {_ITEMS}
SELECT item.cve_id AS cve_id, count(DISTINCT fetch_time)::BIGINT AS batches,
       min(fetch_time) AS first_fetch_time, max(fetch_time) AS last_fetch_time,
       bool_or(list = 'new') AS listed_new
FROM items GROUP BY 1
"""

FEED_FILE_LAG = """
SELECT feed_file, landed_at, count(DISTINCT batch_pos)::BIGINT AS batches,
       max(nullif(fetch_time, '')) AS newest_fetch_time,
       (epoch_us(landed_at) - epoch_us(TRY_CAST(max(nullif(fetch_time, '')) AS TIMESTAMPTZ))) / 1000000.0
         AS lag_seconds
FROM feed_batches GROUP BY feed_file, landed_at
"""

FEED_COVERAGE = f"""
SELECT oldest, newest, cursor, table_present,
       CASE WHEN NOT table_present OR cursor IS NULL OR oldest IS NULL OR cursor < oldest
            THEN 'full' ELSE 'delta' END AS mode
FROM (SELECT min(nullif(fetch_time, '')) AS oldest, max(nullif(fetch_time, '')) AS newest,
             {CURSOR} AS cursor,
             (SELECT count(*) FROM published_rows) > 0 AS table_present
      FROM feed_batches)
"""

_PASSING = f"""passing AS (
  SELECT * FROM items WHERE fetch_time IS NULL OR {CURSOR} IS NULL OR fetch_time > {CURSOR})"""

CHANGES_SINCE = f"""
WITH {_ITEMS}, {_PASSING}
SELECT cve_id, github_link, last_fetch_time FROM (
  SELECT item.cve_id AS cve_id, item.github_link AS github_link,
         max(fetch_time) OVER (PARTITION BY item.cve_id) AS last_fetch_time,
         row_number() OVER (PARTITION BY item.cve_id ORDER BY landed_at DESC, feed_file DESC,
                            batch_pos DESC, list_order DESC, item_pos DESC) AS rn
  FROM passing) WHERE rn = 1
"""

FEED_ERRORS = f"""
SELECT error_item, count(*)::BIGINT AS occurrences FROM (
  SELECT unnest(error_items) AS error_item FROM feed_batches
  WHERE fetch_time IS NULL OR {CURSOR} IS NULL OR fetch_time > {CURSOR})
WHERE error_item IS NOT NULL GROUP BY error_item
"""
