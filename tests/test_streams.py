"""Streams over a feed folder that grows between runs (all feed rows are made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest

from vulnspark.streaming.feed_stream import (FEED_BATCH_SCHEMA, alert_exploited_changes, count_changes_by_hour,
                                             read_feed_stream)


def _land(spark, folder, minute, batches):
    """Add one feed file with (fetch_time, IDs) batches."""
    landed = dt.datetime(2026, 6, 25, 7, minute)
    rows = [(f"feed-{minute}.json", landed, pos, fetch, len(ids), [(i, "https://example.invalid/x", None, None) for i in ids],
             [], []) for pos, (fetch, ids) in enumerate(batches)]
    spark.createDataFrame(rows, FEED_BATCH_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture
def feed_dir(spark, tmp_path):
    folder = str(tmp_path / "feed")
    _land(spark, folder, 1, [("2026-06-25T05:10:00.000Z", ["CVE-2026-1", "CVE-2026-2"]), (None, ["CVE-2026-3"]),
                             ("2026-06-24T00:00:00.000Z", ["CVE-2026-4"])])
    return folder


def _land_more(spark, folder):
    """A copy of an earlier batch, a late one and a new one."""
    _land(spark, folder, 2, [("2026-06-25T05:10:00.000Z", ["CVE-2026-1", "CVE-2026-2"]),
                             ("2026-06-25T05:00:00.000Z", ["CVE-2026-1"]), ("2026-06-25T06:59:59.999Z", ["CVE-2026-5"])])


def test_each_alert_is_raised_once(spark, tmp_path, feed_dir):
    catalog = spark.createDataFrame([("CVE-2026-1",), ("CVE-2026-3",), ("CVE-2026-4",), ("CVE-2026-5",)], "cve_id string")

    def run():
        alerts = alert_exploited_changes(read_feed_stream(spark, feed_dir), "2026-06-25T00:00:00.000Z", catalog,
                                         str(tmp_path / "alerts"))
        return {r["cve_id"]: (r["first_fetch_time"], r["epoch"]) for r in alerts.collect()}

    first = {"CVE-2026-1": ("2026-06-25T05:10:00.000Z", 0), "CVE-2026-3": (None, 0)}
    assert run() == first
    assert run() == first
    _land_more(spark, feed_dir)
    assert run() == {"CVE-2026-1": ("2026-06-25T05:00:00.000Z", 0), "CVE-2026-3": (None, 0),
                     "CVE-2026-5": ("2026-06-25T06:59:59.999Z", 1)}


def test_hourly_counts_go_on_after_a_restart(spark, tmp_path, feed_dir):
    def run():
        counts = count_changes_by_hour(read_feed_stream(spark, feed_dir), str(tmp_path / "hours"))
        return {r["hour"]: r["changed_ids"] for r in
                counts.selectExpr("date_format(window_start, 'dd HH:mm') AS hour", "changed_ids").collect()}

    assert run() == {"25 05:00": 2, "24 00:00": 1}
    _land_more(spark, feed_dir)
    assert run() == {"25 05:00": 2, "24 00:00": 1, "25 06:00": 1}


def test_small_files_share_a_micro_batch(spark, tmp_path, feed_dir):
    """Five files that landed before the stream starts are counted in one micro-batch."""
    for minute in range(2, 6):
        _land(spark, feed_dir, minute, [("2026-06-25T05:00:00.000Z", [f"CVE-2026-{minute}"])])
    out = tmp_path / "hours"
    counts = count_changes_by_hour(read_feed_stream(spark, feed_dir), str(out))
    assert {r["changed_ids"] for r in counts.collect()} == {5, 1}
    assert [p.name for p in (out / "results").iterdir()] == ["epoch=0"]
