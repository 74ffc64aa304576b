"""Table comparison finds planted faults; a refresh replays without a change."""

from __future__ import annotations

import tempfile
import threading

from pyspark.sql import functions as F

from vulnspark.functions.lists import capped_list
from vulnspark.operators.compare import compare_tables
from vulnspark.plans import audit, jobs, records, refresh
from vulnspark.session import saved
from vulnspark.sources.landing import Landing


def test_planted_faults_are_found(spark):
    schema = "shard string, cve_id string, title string, cpes string"
    expected = spark.createDataFrame([("s", str(i), f"t{i}", None) for i in range(9)], schema)
    # Made-up faults: one row gone, one too many, one in another shard, two changed.
    table = (expected.where("cve_id <> '1'").withColumn("shard", F.when(F.col("cve_id") == "2", "old").otherwise(F.col("shard")))
             .withColumn("title", F.when(F.col("cve_id") == "3", None).otherwise(F.col("title")))
             .withColumn("cpes", F.when(F.col("cve_id").isin("3", "4"), "").otherwise(F.col("cpes")))
             .unionByName(spark.createDataFrame([("s", "99", "x", None)], schema)))
    found = {(r.shard, r.cve_id): (r.drift, r.differing) for r in
             compare_tables(table, expected, ["shard", "cve_id"], ["title", "cpes"]).collect()}
    assert found == {("s", "1"): ("missing", None), ("s", "2"): ("missing", None), ("old", "2"): ("extra", None),
                     ("s", "99"): ("extra", None), ("s", "3"): ("differs", ["title", "cpes"]), ("s", "4"): ("differs", ["cpes"])}


def test_long_lists_are_cut_with_a_marker(spark):
    rows = spark.range(1).select(*[capped_list(F.sequence(F.lit(1), F.lit(n)).cast("array<string>")).alias(str(n)) for n in (1, 50, 53)])
    one, fifty, more = rows.first()
    assert one == "1" and fifty.endswith("| 50") and more.endswith("| 50 | …(+3)")


def test_replay_changes_nothing(spark, small_dir):
    rows = audit.refresh_replay_check(spark, small_dir).collect()
    assert rows and all(r.holds and r.replay_updated == r.added + r.updated
                        and r.rows_after == r.rows_replayed == r.rows_before + r.added - r.removed for r in rows)
    assert sum(r.added + r.updated for r in rows) > 0


def test_typed_table_lives_through_a_refresh(spark, small_dir):
    table = jobs.maintained_catalog(spark, small_dir).cache()
    rebuilt = records.catalog_rows(spark, small_dir).where("cve_id rlike '^CVE-[0-9]+-'")
    assert table.columns == jobs.REBUILD_COLUMNS
    assert table.count() == table.select("cve_id").distinct().count()
    ids = {r.cve_id for r in rebuilt.select("cve_id").collect()}
    assert {r.cve_id for r in table.select("cve_id").collect()} == ids


def test_typed_changes_touch_only_their_rows(spark, odd_dir):
    """Made-up changes to a table whose records have 55 CPEs each."""
    cpes = F.sequence(F.lit(1), F.lit(55)).cast("array<string>")
    rows = saved(jobs.catalog_columns(records.catalog_rows(spark, odd_dir).withColumn("cpes", cpes)), "typed-rows")
    gone, patched, updated = (r.cve_id for r in rows.where("not cisa_kev").orderBy("cve_id").limit(3).collect())
    first, second = (tempfile.mkdtemp(prefix="typed-") for _ in range(2))
    manifest = saved(jobs.write_typed_parts(rows, first + "/run"), "typed-manifest")
    jobs.merge_typed_parts(
        manifest, second + "/run",
        spark.createDataFrame([(gone, "removed"), (updated, "updated")], "cve_id string, change_type string"),
        rows.where(F.col("cve_id") == updated).withColumn("title", F.lit("new")).drop("id_year", "shard"),
        spark.createDataFrame([(patched, True, None)], "cve_id string, cisa_kev boolean, kev_date_added date"))
    found = jobs.read_typed_table(spark.read.parquet(second + "/run/typed_manifest"))
    expected = (rows.where(F.col("cve_id") != gone)
                .withColumn("title", F.when(F.col("cve_id") == updated, "new").otherwise(F.col("title")))
                .withColumn("cisa_kev", F.col("cisa_kev") | (F.col("cve_id") == patched))
                .withColumn("kev_date_added", F.when(F.col("cve_id") != patched, F.col("kev_date_added"))))
    assert found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0


def test_catch_up_resumes_where_it_stopped(spark, odd_dir):
    first, second = (tempfile.mkdtemp(prefix="catch-up-") for _ in range(2))
    columns = ["run_utc", "added", "updated", "removed", "unresolved", "table_rows", "kev_catalog_version"]

    def runs(store):
        return sorted(tuple(r) for r in store.ledger().select(*columns).collect())

    start = "2026-06-29T07:00:00+00:00"
    jobs.run_catch_up(spark, odd_dir, first, start, 1)
    resumed = runs(jobs.run_catch_up(spark, odd_dir, first, start, 3))
    assert resumed == runs(jobs.run_catch_up(spark, odd_dir, second, start, 3))
    rows = [Landing(spark, odd_dir).published_rows().count()] + [r[5] for r in resumed]
    assert [b - a for a, b in zip(rows, rows[1:])] == [r[1] - r[3] for r in resumed]


def test_a_rebuild_keeps_unresolved_changes(spark, odd_dir):
    store = jobs.Store(spark, tempfile.mkdtemp(prefix="retry-"))
    jobs.run_incremental_refresh(spark, odd_dir, store.root, mode="delta")
    left = {r.cve_id for r in store.committed("retry").collect()}
    jobs.run_full_rebuild(spark, odd_dir, store.root)
    assert left and left <= {r.cve_id for r in store.committed("retry").collect()}


def test_the_next_missed_run_is_prepared_while_one_is_written(spark, odd_dir, tmp_path, monkeypatch):
    prepared, begun = set(), threading.Event()
    prepare, write = refresh.RefreshPlan.prepare_records, jobs._write_refresh

    def preparing(plan):
        prepared.add(plan.run_utc)
        if len(prepared) == 2:
            begun.set()
        prepare(plan)

    def writing(*args):
        assert begun.wait(60)
        return write(*args)

    monkeypatch.setattr(refresh.RefreshPlan, "prepare_records", preparing)
    monkeypatch.setattr(jobs, "_write_refresh", writing)
    assert jobs.run_catch_up(spark, odd_dir, str(tmp_path), runs=2).ledger().count() == 2


def test_the_ledger_is_read_again_only_after_a_commit(spark, tmp_path, monkeypatch):
    store, other = jobs.Store(spark, str(tmp_path)), jobs.Store(spark, str(tmp_path))
    reads, ledger = [], jobs.Store.ledger
    monkeypatch.setattr(jobs.Store, "ledger", lambda self: reads.append(1) or ledger(self))
    assert store.last_run() is None
    for run_id in (1, 2):
        other.commit({"run_id": run_id})
        assert [store.last_run()["run_id"] for _ in range(3)] == [run_id] * 3
    assert len(reads) == 2
