"""Cursor rules of change capture on small frames built here (made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest

from vulnspark.operators import changes
from vulnspark.streaming.feed_stream import FEED_BATCH_SCHEMA

LANDED = dt.datetime(2026, 6, 25, 7, 0)


def _item(cve_id, link="https://example.invalid/x"):
    return {"cve_id": cve_id, "github_link": link, "cve_org_link": None, "date_updated": None}


def _batches(spark, rows):
    data = [("feed.json", LANDED, pos, fetch, None, new, upd, errs) for pos, (fetch, new, upd, errs) in enumerate(rows)]
    return spark.createDataFrame(data, FEED_BATCH_SCHEMA)


def _ledger(spark, cursor):
    return spark.createDataFrame([(1, cursor, "2026.06.24")],
                                 "run_id bigint, cursor_fetch_time string, kev_catalog_version string")


@pytest.mark.parametrize("cursor,mode", [
    ("2026-06-20T00:00:00.000Z", "full"),   # before the oldest batch: the feed has a gap
    ("2026-06-21T00:00:00.000Z", "delta"),  # exactly the oldest batch: covered
    ("2026-06-22T00:00:00.000Z", "delta"),
    (None, "full"),
])
def test_feed_coverage_decides_mode(spark, cursor, mode):
    batches = _batches(spark, [("2026-06-21T00:00:00.000Z", [], [], []),
                               ("2026-06-23T00:00:00.000Z", [], [], []),
                               ("", [], [], []), (None, [], [], [])])
    table = spark.createDataFrame([("CVE-2024-1",)], "cve_id string")
    row = changes.feed_coverage(batches, _ledger(spark, cursor), table).first()
    assert (row["oldest"], row["newest"], row["mode"]) == \
        ("2026-06-21T00:00:00.000Z", "2026-06-23T00:00:00.000Z", mode)


def test_empty_table_means_full(spark):
    batches = _batches(spark, [("2026-06-21T00:00:00.000Z", [], [], [])])
    empty = spark.createDataFrame([], "cve_id string")
    row = changes.feed_coverage(batches, _ledger(spark, "2026-06-22T00:00:00.000Z"), empty).first()
    assert (row["table_present"], row["mode"]) == (False, "full")


def test_changes_since_cursor_boundary(spark):
    cursor = "2026-06-24T07:00:41.207Z"
    batches = _batches(spark, [
        (cursor, [_item("CVE-2024-1")], [], ['{"e": 1}']),                 # at the cursor: skipped
        ("2026-06-24T07:00:41.208Z", [_item("CVE-2024-2")], [_item("CVE-2024-3", "")], []),
        (None, [], [_item("CVE-2024-4"), _item("CVE-2024-2", "https://example.invalid/late")], ['{"e": 2}', None]),
    ])
    got = {r["cve_id"]: (r["github_link"], r["last_fetch_time"]) for r in changes.changes_since(batches, cursor).collect()}
    assert got == {"CVE-2024-2": ("https://example.invalid/late", "2026-06-24T07:00:41.208Z"),
                   "CVE-2024-4": ("https://example.invalid/x", None)}
    errors = {r["error_item"]: r["occurrences"] for r in changes.feed_errors(batches, cursor).collect()}
    assert errors == {'{"e": 2}': 1}
