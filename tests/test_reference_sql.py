"""Every deterministic query returns the same rows as its reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
import pytest

from vulnspark.plans import (feed, feed_sql, published, published_sql, records, records_sql,
                             refresh)

TABLES = ["cve_records", "kev_entries", "feed_batches", "published_rows", "run_ledger"]

CASES = {
    "scan_records": (records.scanned_record_files, records_sql.SCAN_RECORDS),
    "quarantine": (records.quarantined_documents, records_sql.QUARANTINE_INVALID_DOCUMENTS),
    "dedupe": (records.current_document_versions, records_sql.DEDUPE_BY_ID),
    "published": (records.published_document_list, records_sql.FILTER_PUBLISHED),
    "counts_by_year": (records.published_counts_by_year, records_sql.COUNTS_BY_YEAR),
    "kev_catalog": (published.kev_catalog_snapshots, published_sql.SCAN_KEV_CATALOG),
    "kev_history": (published.kev_catalog_changes, published_sql.KEV_CATALOG_HISTORY),
    "kev_orphans": (published.kev_orphan_report, published_sql.KEV_ORPHANS),
    "kev_ransomware": (published.kev_ransomware_report, published_sql.KEV_RANSOMWARE_SHARE),
    "kev_diff": (refresh.kev_snapshot_diff, published_sql.DIFF_KEV_SNAPSHOTS),
    "feed_items": (feed.feed_items, feed_sql.SCAN_CHANGE_FEED),
    "feed_churn": (feed.feed_churn_report, feed_sql.FEED_CHURN),
    "feed_file_lag": (feed.feed_file_lag_report, feed_sql.FEED_FILE_LAG),
    "feed_coverage": (refresh.feed_coverage_report, feed_sql.FEED_COVERAGE),
    "changes_since": (refresh.changed_ids, feed_sql.CHANGES_SINCE),
    "feed_errors": (refresh.feed_error_counts, feed_sql.FEED_ERRORS),
    "scan_shards": (published.stacked_shards, published_sql.SCAN_SHARDS),
    "typed_view": (published.typed_shards, published_sql.TYPED_VIEW),
    "natural_order": (published.natural_id_order, published_sql.NATURAL_ORDER),
    "assign_shards": (published.shard_assignment, published_sql.ASSIGN_SHARDS),
    "write_shards": (published.shard_file_records, published_sql.WRITE_SHARDS),
    "shard_stats": (published.shard_statistics, published_sql.SHARD_STATS),
    "oversize_shards": (published.oversize_shard_report, published_sql.OVERSIZE_SHARDS),
    "exploited_critical": (published.exploited_critical_report, published_sql.EXPLOITED_CRITICAL),
    "weakness_by_vendor": (published.weakness_vendor_matches, published_sql.WEAKNESS_BY_VENDOR),
    "kev_timeline": (published.kev_timeline_report, published_sql.KEV_TIMELINE),
    "top_weaknesses": (published.top_weakness_report, published_sql.TOP_WEAKNESSES),
    "product_exposure": (published.product_exposure_report, published_sql.PRODUCT_EXPOSURE),
    "score_provenance": (published.score_provenance_report, published_sql.SCORE_PROVENANCE),
    "severity_bands": (published.severity_band_report, published_sql.SEVERITY_BANDS),
    "vector_screen": (published.vector_screen_report, published_sql.VECTOR_SCREEN),
    "ssvc_triage": (published.ssvc_triage_report, published_sql.SSVC_TRIAGE),
    "priority_queue": (published.patch_priority_queue, published_sql.PRIORITY_QUEUE),
    "vendor_name_variants": (published.vendor_spelling_variants, published_sql.VENDOR_NAME_VARIANTS),
    "coverage_report": (published.assigner_coverage_report, published_sql.COVERAGE_REPORT),
    "vector_version_check": (published.vector_version_report, published_sql.VECTOR_VERSION_CHECK),
    "ssvc_vs_kev": (published.ssvc_kev_crosstab, published_sql.SSVC_VS_KEV),
    "cwe_trend_by_year": (published.weakness_trend_by_year, published_sql.CWE_TREND_BY_YEAR),
    "vendor_exposure": (published.vendor_exposure_report, published_sql.VENDOR_EXPOSURE),
    "assigner_activity": (published.assigner_activity_report, published_sql.ASSIGNER_ACTIVITY),
    "score_source_mix": (published.score_source_report, published_sql.SCORE_SOURCE_MIX),
    "kev_lag_days": (published.kev_lag_report, published_sql.KEV_LAG_DAYS),
    "cwe_pairs": (published.weakness_pair_counts, published_sql.CWE_PAIRS),
    "severity_by_year": (published.severity_by_year_report, published_sql.SEVERITY_BY_YEAR),
    "kev_coverage_by_band": (published.kev_coverage_by_band_report, published_sql.KEV_COVERAGE_BY_BAND),
    "stale_shard_rows": (published.stale_shard_report, published_sql.STALE_SHARD_ROWS),
}


def normalize(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def rows_of(records) -> list:
    return sorted((tuple(normalize(v) for v in r) for r in records), key=repr)


def duckdb_rows(base: str, sql: str) -> tuple[list, list]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(base, table)}.parquet')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, rows_of(result.fetchall())


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("case", sorted(CASES))
def test_matches_reference_sql(spark, folder, case, request):
    base = request.getfixturevalue(folder)
    query, sql = CASES[case]
    df = query(spark, base)
    columns, expected = duckdb_rows(base, sql)
    assert df.columns == columns
    assert rows_of(df.collect()) == expected
