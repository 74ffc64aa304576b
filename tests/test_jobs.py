"""End-to-end jobs: rebuild, refresh, rerun and streaming agree with the lazy plans."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pyarrow.compute as pc
from pyspark.sql import functions as F

from vulnspark.operators import changes
from vulnspark.plans import jobs, records, refresh
from vulnspark.sources.landing import Landing
from vulnspark.streaming.refresh_stream import StreamingRefresh


def _keys(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_full_rebuild_commits_the_catalog(spark, small_dir):
    out = tempfile.mkdtemp(prefix="rebuild-")
    result = jobs.run_full_rebuild(spark, small_dir, out)
    store = jobs.Store(spark, out)
    table = store.committed("table")
    lazy = records.catalog_rows(spark, small_dir)
    assert table.count() == result["rows"] == lazy.count()
    assert _keys(table, "cve_id", "cvss_score_text", "cisa_kev") == _keys(lazy, "cve_id", "cvss_score_text", "cisa_kev")
    ledger = store.last_run()
    assert ledger["run_mode"] == "full" and ledger["added"] == result["rows"]
    manifest = store.committed("shard_manifest")
    assert sum(r["rows"] for r in manifest.collect()) == result["rows"]


def test_refresh_law_and_rerun(spark, small_dir):
    out = tempfile.mkdtemp(prefix="refresh-")
    first = jobs.run_incremental_refresh(spark, small_dir, out)
    store = jobs.Store(spark, out)
    row = store.last_run()
    old_ids = Landing(spark, small_dir).published_rows().select("cve_id").distinct().count()
    assert row["total_rows"] == old_ids + row["added"] - row["removed"]
    merged = jobs.current_published(spark, store, Landing(spark, small_dir).published_rows())
    assert row["total_rows"] == merged.select("cve_id").distinct().count()
    log = spark.read.parquet(first["change_set"] + "/log")
    assert log.count() == log.select("cve_id").distinct().count()
    # A second run of the same run id reuses the saved change set.
    plan = refresh.RefreshPlan(spark, small_dir)
    assert jobs._change_set(spark, store, row["run_id"], plan) == first["change_set"]


def test_merge_is_idempotent(spark, small_dir):
    plan = refresh.RefreshPlan(spark, small_dir)
    merged = plan.merged.drop("origin")
    again = changes.merge_changes(merged, plan.classified, plan.new_rows, plan.patches).drop("origin")
    assert _keys(again, *merged.columns) == _keys(merged, *merged.columns)


def _stage(base_dir: str) -> str:
    """Split the feed table into one file per landed feed file, stamped with its landing time."""
    folder = tempfile.mkdtemp(prefix="feed-files-")
    table = pq.read_table(os.path.join(base_dir, "feed_batches.parquet"))
    keys = sorted({(r["feed_file"], r["landed_at"]) for r in table.select(["feed_file", "landed_at"]).to_pylist()},
                  key=lambda k: (k[1], k[0]))
    for n, (name, landed) in enumerate(keys):
        part = table.filter(pc.and_(pc.equal(table["feed_file"], name), pc.equal(table["landed_at"], landed)))
        path = os.path.join(folder, f"{n:05d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (landed.timestamp(), landed.timestamp()))
    return folder


def test_streaming_refresh_equals_batch_and_survives_restart(spark, small_dir):
    feed_dir = _stage(small_dir)
    out = tempfile.mkdtemp(prefix="stream-")
    job = StreamingRefresh(spark, small_dir, out)
    job.run(feed_dir, files_per_trigger=3)
    streamed = job.current_table()
    # A restarted query finds every file consumed and changes nothing.
    StreamingRefresh(spark, small_dir, out).run(feed_dir, files_per_trigger=3)
    assert _keys(StreamingRefresh(spark, small_dir, out).current_table(), "shard", "cve_id") == \
        _keys(streamed, "shard", "cve_id")
    batch = refresh.merged_table_keys(spark, small_dir)
    cols = ["shard", "cve_id", "date_updated", "cisa_kev"]
    assert _keys(streamed, *cols) == _keys(batch, *cols)


def test_replayed_refresh_changes_nothing(spark, small_dir):
    out = tempfile.mkdtemp(prefix="replay-")
    jobs.run_incremental_refresh(spark, small_dir, out)
    store = jobs.Store(spark, out)
    first = store.last_run()
    cols = ["shard", "cve_id", "cisa_kev", "kev_date_added", "cvss_base_score"]
    before = _keys(jobs.current_published(spark, store, Landing(spark, small_dir).published_rows()), *cols)
    jobs.run_incremental_refresh(spark, small_dir, out, run_utc="2026-07-02T07:00:00+00:00")
    second = store.last_run()
    after = _keys(jobs.current_published(spark, store, Landing(spark, small_dir).published_rows()), *cols)
    assert second["run_id"] == first["run_id"] + 1
    assert (second["added"], second["removed"]) == (0, 0)
    assert second["cursor_fetch_time"] == first["cursor_fetch_time"]
    assert after == before


def test_refresh_preview_is_the_head_of_the_classification(spark, small_dir):
    preview = jobs.preview_refresh(spark, small_dir, limit=5).collect()
    full = refresh.RefreshPlan(spark, small_dir).classified
    assert [r["position"] for r in preview] == list(range(1, min(5, full.count()) + 1))
    def natural(cve_id):
        parts = cve_id.split("-", 2)
        if len(parts) == 3 and parts[1].isdigit() and parts[2].isdigit():
            return int(parts[1]), int(parts[2]), cve_id
        return 10 ** 9, 10 ** 9, cve_id

    ids = sorted((r["cve_id"] for r in full.collect()), key=natural)
    assert [r["cve_id"] for r in preview] == ids[:5]


def test_refreshes_keep_the_bounds_and_read_only_their_own_parts_for_statistics(spark, small_dir):
    store = jobs.Store(spark, tempfile.mkdtemp(prefix="bounds-"))
    jobs.run_full_rebuild(spark, small_dir, store.root, uppers=[2024, 2021, 2024], description_limit=40)
    assert store.last_run()["band_uppers"] == [2021, 2024]
    before = {r["_part"]: r["location"] for r in store.committed("table_manifest").collect()}
    # A made-up part size shows whether the refresh takes it over or counts again.
    false_sizes = store.committed("part_stats").withColumn("rows", F.lit(1000).cast("long")).collect()
    schema = store.committed("part_stats").schema
    spark.createDataFrame(false_sizes, schema).write.mode("overwrite").parquet(store.last_run()["location"] + "/part_stats")

    landing = Landing(spark, small_dir)
    start = changes.latest_run(landing.run_ledger())
    jobs.apply_refresh(store, refresh.RefreshPlan(
        spark, landing, published=jobs.current_published(spark, store, landing.published_rows()), uppers=[2021, 2024],
        cursor=start["cursor_fetch_time"], previous_version=start["kev_catalog_version"]))
    assert store.last_run()["band_uppers"] == [2021, 2024]
    after = {r["_part"]: r["location"] for r in store.committed("table_manifest").collect()}
    kept = {part for part in after if after[part] == before.get(part)}
    sizes = {r["_part"]: r["rows"] for r in store.committed("part_stats").collect()}
    assert kept and kept != set(after) and {part for part, rows in sizes.items() if rows == 1000} == kept
    rows = jobs.current_catalog(store).select("id_year", "shard", F.length("description_en").alias("length")).collect()
    assert max(r["length"] or 0 for r in rows) == 41
    for r in rows:
        assert r["shard"] == ("cve_2021_and_before" if r["id_year"] <= 2021 else
                              "cve_2022_to_2024" if r["id_year"] <= 2024 else "cve_2025_to_now")
    names = {os.path.basename(r["location"]) for r in store.committed("shard_manifest").collect()}
    assert names == {"cve_2021_and_before.csv", "cve_2022_to_2024.csv", "cve_2025_to_now.csv"}


def test_a_refresh_reports_what_it_wrote(spark, small_dir):
    log = jobs.written_change_log(spark, small_dir).orderBy("position").collect()
    expected = refresh.refresh_change_log(spark, small_dir)
    assert sorted((r["cve_id"], r["change_type"], r["shard"]) for r in log) == _keys(expected, "cve_id", "change_type", "shard")
    assert [r["position"] for r in log] == list(range(1, len(log) + 1))
    row = jobs.refresh_ledger_row(spark, small_dir).collect()
    assert len(row) == 1 and row[0]["added"] + row[0]["updated"] + row[0]["removed"] == len(log)
    merged = refresh.RefreshPlan(spark, small_dir).merged.groupBy("shard").count()
    sizes = {r["shard"]: r["count"] for r in merged.collect()}
    touched = {r["shard"]: (r["rows"], r["deleted"]) for r in jobs.touched_shard_report(spark, small_dir).collect()}
    assert touched == {shard: (sizes.get(shard, 0), shard not in sizes) for shard in {r["shard"] for r in log}}
