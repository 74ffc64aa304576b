"""The catalog's end-to-end jobs: full rebuild, incremental refresh and capped preview.

Storage below an output root.  Every folder is written once and never
changed; the ledger row appended last is the commit point, so readers follow
the ledger and never see a half-written run:

    runs/<run>-<attempt>/table/id_year=<y>/   typed catalog parts this run wrote, by ID year
    runs/<run>-<attempt>/typed_manifest/      where each part of the typed catalog is
    runs/<run>-<attempt>/published/           the all-text table parts this run wrote
    runs/<run>-<attempt>/table_manifest/      where each ID-year part of the text table is
    runs/<run>-<attempt>/shards/<b>.csv       exported CSV of the shards written
    runs/<run>-<attempt>/shard_manifest/      where each live shard's file is
    runs/<run>-<attempt>/kev_snapshot/        the catalog the run used
    runs/<run>-<attempt>/quarantine/          record files set aside (rebuild)
    runs/<run>-<attempt>/part_stats/          rows, bytes and years per part and shard
    runs/<run>-<attempt>/shard_stats/         the same per shard
    runs/<run>-<attempt>/change_log/          change log CSV (header only if suppressed)
    runs/<run>-<attempt>/retry/               changed IDs whose record was unusable
    changesets/run=<run>/<attempt>/           a refresh's change set, reused on rerun
    ledger/                                   one row per committed run

The typed catalog begins with a rebuild, and every refresh after it updates it and
derives the text rows from it.  A catalog that was taken over as text has only its
text table until then.

A refresh rewrites only the ID-year parts of the tables and the shards
it touched; the manifests point untouched parts and shards at their existing
files, and a part or shard left empty drops out of its manifest.  No file of
an earlier run or attempt is changed or removed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, IntegerType, LongType,
                               StringType, StructField, StructType,
                               TimestampType)

from vulnspark.functions.ids import DEFAULT_BAND_UPPERS, band_of_id, id_year, natural_key
from vulnspark.operators import changes, documents, flatten, kev, layout
from vulnspark.operators.ordering import top_k, with_position
from vulnspark.plans.records import published_document_list, published_documents
from vulnspark.plans.refresh import CHANGE_LOG_MAX_ROWS, DEFAULT_RUN_UTC, RefreshPlan
from vulnspark.session import list_dirs, list_files, new_output_dir, path_exists, run_concurrently, saved
from vulnspark.sources import kev as kev_source
from vulnspark.sources.landing import Landing, as_landing
from vulnspark.sources.records import scan_records
from vulnspark.sources.shards import export_shard_files

LEDGER_SCHEMA = StructType([
    StructField("run_id", LongType()), StructField("run_utc", TimestampType()),
    StructField("run_mode", StringType()), StructField("added", LongType()),
    StructField("updated", LongType()), StructField("removed", LongType()),
    StructField("total_rows", LongType()), StructField("suppressed", BooleanType()),
    StructField("cursor_fetch_time", StringType()), StructField("kev_catalog_version", StringType()),
    StructField("band_uppers", ArrayType(IntegerType())), StructField("location", StringType()),
    StructField("epoch", LongType()), StructField("unresolved", LongType()),
    StructField("table_rows", LongType()), StructField("description_limit", IntegerType()),
])

REBUILD_COLUMNS = ["cve_id", "id_year", "shard"] + flatten.CATALOG_COLUMNS[1:]

# Lets a refresh decide between "full" and "delta".
AUTO = "auto"

# Default size of a capped preview build.
PREVIEW_ROWS = 1000


def _instant(run_utc: str) -> dt.datetime:
    return dt.datetime.fromisoformat(run_utc).astimezone(dt.timezone.utc)


def join_path(*parts: str) -> str:
    """Join folder names with ``/`` whatever the file system (local, HDFS, object store)."""
    return "/".join([parts[0].rstrip("/")] + [p.strip("/") for p in parts[1:]])


class Store:
    """The output root of one catalog: its ledger and committed runs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._last_run: tuple[list[str], dict | None] = ([], None)

    @property
    def ledger_path(self) -> str:
        return join_path(self.root, "ledger")

    def ledger(self) -> DataFrame | None:
        if not path_exists(self.spark, self.ledger_path):
            return None
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path)

    def last_run(self) -> dict | None:
        """The latest committed run; the ledger is read only when it has got new files."""
        files = list_files(self.spark, self.ledger_path)
        if files != self._last_run[0]:
            rows = self.ledger().orderBy(F.col("run_id").desc()).limit(1).collect()
            self._last_run = (files, rows[0].asDict() if rows else None)
        return self._last_run[1]

    def next_run_id(self, floor: int = 0) -> int:
        last = self.last_run()
        return max(floor, 0 if last is None else int(last["run_id"])) + 1

    def new_attempt(self, run_id: int) -> str:
        """A fresh folder for one attempt at a run; never reused."""
        return join_path(self.root, "runs", f"{run_id}-{uuid.uuid4().hex[:12]}")

    def committed(self, kind: str) -> DataFrame:
        """Output ``kind`` of the latest committed run."""
        return self.spark.read.parquet(join_path(self.last_run()["location"], kind))

    def previous(self, kind: str) -> DataFrame | None:
        """Output ``kind`` of the latest committed run; None without such a run or output."""
        last = self.last_run()
        if last is None or not path_exists(self.spark, join_path(last["location"], kind)):
            return None
        return self.spark.read.parquet(join_path(last["location"], kind))

    def commit(self, row: dict) -> None:
        """Append the run's ledger row: its last write and its commit point."""
        full = {field.name: row.get(field.name) for field in LEDGER_SCHEMA.fields}
        self.spark.createDataFrame([full], LEDGER_SCHEMA).write.mode("append").parquet(self.ledger_path)


def _export(rows: DataFrame, run_dir: str, previous_manifest: DataFrame | None,
            touched: list[str] | None) -> None:
    """Export shards for a run and write the manifest of live shard files.

    With ``touched`` None (or no earlier manifest) every shard is exported;
    otherwise only the touched shards, and untouched ones keep their files.
    """
    export_dir = join_path(run_dir, "shards")
    everything = touched is None or previous_manifest is None
    if not everything and not touched:
        previous_manifest.write.parquet(join_path(run_dir, "shard_manifest"))
        return
    to_write = rows if everything else rows.where(F.col("shard").isin(touched))
    manifest = (to_write.groupBy("shard").agg(F.count(F.lit(1)).alias("rows"))
                .withColumn("location", F.concat(F.lit(export_dir + "/"), F.col("shard"), F.lit(".csv"))))
    if not everything:
        kept = previous_manifest.where(~F.col("shard").isin(touched)).select("shard", "rows", "location")
        manifest = manifest.unionByName(kept)
    run_concurrently(lambda: export_shard_files(to_write, export_dir),
                     lambda: manifest.write.parquet(join_path(run_dir, "shard_manifest")))


def write_shard_stats(store: Store, run_dir: str, schema: StructType) -> None:
    """Write the shard statistics of a run's text table, reading only the parts that the run wrote.

    Those of untouched parts are taken over from the last run.
    """
    spark, earlier = store.spark, store.previous("part_stats")
    manifest = spark.read.parquet(join_path(run_dir, "table_manifest"))
    own = F.col("location").startswith(run_dir) if earlier is not None else F.lit(True)
    sizes = layout.shard_sizes(read_table(spark, manifest.where(own), schema).withColumn(PART, _part_of_id()), PART)
    if earlier is not None:
        sizes = sizes.unionByName(earlier.join(manifest.where(~own).select(PART), PART, "left_semi"))
    sizes.write.parquet(join_path(run_dir, "part_stats"))
    layout.merge_sizes(spark.read.parquet(join_path(run_dir, "part_stats"))).write.parquet(join_path(run_dir, "shard_stats"))


# --- the published text table, stored in ID-year parts ---------------------------

# Part of the text table a row is stored in: its ID year, or "none".
PART = "_part"


def _part_of_id() -> F.Column:
    return F.coalesce(id_year(F.col("cve_id")).cast("string"), F.lit("none"))


def write_table_parts(rows: DataFrame, run_dir: str) -> DataFrame:
    """Write text rows into ID-year parts of the run; return manifest entries for them.

    Each part is its own folder; the part value is also kept inside the files,
    so a table can be read back from any list of part folders.
    """
    spark = rows.sparkSession
    base = join_path(run_dir, "published")
    keyed = rows.withColumn(PART, _part_of_id())
    keyed.withColumn("part_dir", F.col(PART)).write.partitionBy("part_dir").parquet(base)
    # Read back with the known schema: a run that leaves every touched part
    # empty writes no part folder at all.
    written = (spark.read.schema(keyed.schema).parquet(base)
               .groupBy(PART).agg(F.count(F.lit(1)).alias("rows")))
    return written.withColumn("location", F.concat(F.lit(base + "/part_dir="), F.col(PART)))


def read_table(spark: SparkSession, manifest: DataFrame, schema) -> DataFrame:
    """The text table made of the part folders a manifest lists (none: empty)."""
    locations = [r["location"] for r in manifest.select("location").collect()]
    if not locations:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*locations).select(*schema.fieldNames())


def _table_manifest(spark: SparkSession, run: dict | None) -> DataFrame | None:
    if run is None or not path_exists(spark, join_path(run["location"], "table_manifest")):
        return None
    return spark.read.parquet(join_path(run["location"], "table_manifest"))


def current_published(spark: SparkSession, store: "Store", fallback: DataFrame) -> DataFrame:
    """The committed text table of ``store``, or ``fallback`` before its first run."""
    manifest = _table_manifest(spark, store.last_run())
    if manifest is None:
        return fallback
    return read_table(spark, manifest, fallback.schema)


# --- the typed table, stored in the same parts -------------------------------------

def write_typed_parts(rows: DataFrame, run_dir: str) -> DataFrame:
    """Write typed rows by ID year; return a manifest entry for each part."""
    base = join_path(run_dir, "table")
    rows.write.partitionBy("id_year").parquet(base)
    written = rows.sparkSession.read.schema(rows.schema).parquet(base)
    part = F.col("id_year").cast("string")
    return (written.groupBy(part.alias(PART)).agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("location", F.concat(F.lit(base + "/id_year="), F.col(PART))))


def read_typed_table(manifest: DataFrame) -> DataFrame:
    """The typed catalog made of the part folders a manifest lists."""
    spark = manifest.sparkSession
    stored = StructType([f for f in _typed_schema(spark) if f.name != "id_year"])
    locations = [r["location"] for r in manifest.select("location").collect()]
    rows = spark.read.schema(stored).parquet(*locations) if locations else spark.createDataFrame([], stored)
    # The folder name holds the year, which the ID gives as well.
    return rows.withColumn("id_year", id_year(F.col("cve_id"))).select(*REBUILD_COLUMNS)


def _typed_schema(spark: SparkSession) -> StructType:
    empty = spark.createDataFrame([], "cve_id string, body string")
    return catalog_columns(flatten.flatten_documents(empty).withColumns(
        {"cisa_kev": F.lit(False), "kev_date_added": F.lit(None).cast("date")})).schema


def merge_typed_parts(manifest: DataFrame, run_dir: str, classified: DataFrame, rows: DataFrame,
                      patches: DataFrame, uppers: Sequence[int] = DEFAULT_BAND_UPPERS,
                      n_changes: int | None = None) -> tuple[DataFrame, list[str]]:
    """Apply a run's changes to the typed table, rewriting only the ID years they touch.

    Changed IDs take all values of their new row, patched ones just the two KEV
    columns, and removed ones vanish.  Writes the new manifest and returns the
    rewritten parts and their names.  ``n_changes`` is the number of changes and
    patches, where it is known.
    """
    ids = classified.select("cve_id").unionByName(patches.select("cve_id"))
    touched = [r[PART] for r in ids.select(_part_of_id().alias(PART)).distinct().collect()]
    old = read_typed_table(manifest.where(F.col(PART).isin(touched)))
    patched = patches.select("cve_id", F.lit(True).alias("patched"), F.col("cisa_kev").alias("new_kev"),
                             F.col("kev_date_added").alias("new_date"))
    kept = (old.join(changes.change_lookup(classified.select("cve_id").distinct(), n_changes), "cve_id", "left_anti")
            .join(changes.change_lookup(patched, n_changes), "cve_id", "left")
            .withColumn("cisa_kev", F.when(F.col("patched"), F.col("new_kev")).otherwise(F.col("cisa_kev")))
            .withColumn("kev_date_added", F.when(F.col("patched"), F.col("new_date")).otherwise(F.col("kev_date_added"))))
    fresh = catalog_columns(rows.join(classified.where(F.col("change_type") != changes.REMOVED).select("cve_id"),
                                      "cve_id", "left_semi"), uppers)
    written = write_typed_parts(kept.select(*REBUILD_COLUMNS).unionByName(fresh), run_dir)
    new_manifest = written.unionByName(manifest.where(~F.col(PART).isin(touched)).select(PART, "rows", "location"))
    new_manifest.write.parquet(join_path(run_dir, "typed_manifest"))
    saved_manifest = manifest.sparkSession.read.parquet(join_path(run_dir, "typed_manifest"))
    return read_typed_table(saved_manifest.where(F.col(PART).isin(touched))), touched


def current_catalog(store: "Store") -> DataFrame:
    """The typed catalog as the last committed run left it."""
    return read_typed_table(store.committed("typed_manifest"))


def merge_into_parts(spark: SparkSession, store: "Store", run_dir: str, base: DataFrame,
                     log: DataFrame, classified: DataFrame, new_rows: DataFrame,
                     patches: DataFrame, n_changes: int | None = None) -> DataFrame:
    """Merge a run's changes into the table, rewriting only the ID-year parts they touch.

    Untouched parts keep their folders (the new manifest points at them); a
    part left empty drops out of the manifest.  Before the first committed
    run, every part is written.  Returns the whole merged table.  ``n_changes`` is
    the number of rows in ``log``, where it is known.
    """
    manifest_before = _table_manifest(spark, store.last_run())
    if manifest_before is None:
        merged = changes.merge_changes(base, classified, new_rows, patches, n_changes).drop("origin")
        manifest = write_table_parts(merged, run_dir)
    else:
        touched = [r[PART] for r in log.select(_part_of_id().alias(PART)).distinct().collect()]
        old = read_table(spark, manifest_before.where(F.col(PART).isin(touched)), base.schema)
        merged = changes.merge_changes(old, classified, new_rows, patches, n_changes).drop("origin")
        manifest = write_table_parts(merged, run_dir).unionByName(
            manifest_before.where(~F.col(PART).isin(touched)).select(PART, "rows", "location"))
    manifest.write.parquet(join_path(run_dir, "table_manifest"))
    return read_table(spark, spark.read.parquet(join_path(run_dir, "table_manifest")), base.schema)


def total_after(last: dict | None, table: DataFrame, by_type: dict[str, int]) -> int:
    """Records after a run's changes; ``table`` is counted only before the first committed run."""
    before = last["total_rows"] if last else table.select("cve_id").distinct().count()
    return before + by_type.get(changes.ADDED, 0) - by_type.get(changes.REMOVED, 0)


# --- full rebuild -------------------------------------------------------------

def limit_descriptions(rows: DataFrame, limit: int | None) -> DataFrame:
    """``rows`` with descriptions above ``limit`` characters cut there and marked with an ellipsis."""
    text = F.col("description_en")
    return rows if limit is None else rows.withColumn("description_en", F.when(
        F.length(text) > limit, F.concat(F.substring(text, 1, limit), F.lit("…"))).otherwise(text))


def catalog_columns(rows: DataFrame, uppers: Sequence[int] = DEFAULT_BAND_UPPERS) -> DataFrame:
    """Typed catalog rows with their ID year and band; IDs without an integer year give no row."""
    return (rows.withColumn("id_year", id_year(F.col("cve_id")))
            .withColumn("shard", band_of_id(F.col("cve_id"), uppers))
            .where(F.col("id_year").isNotNull())
            .select(*REBUILD_COLUMNS))


def rebuild_rows(spark: SparkSession, source: str | Landing, uppers: Sequence[int] = DEFAULT_BAND_UPPERS) -> DataFrame:
    """The whole catalog from every landed record, with ID year and band.

    IDs without an integer year are set aside and give no row.
    """
    landing = as_landing(spark, source)
    flat = flatten.flatten_documents(published_documents(spark, landing))
    catalog, bound = kev_source.latest_snapshot_sized(landing.kev_entries())
    return catalog_columns(kev.enrich_kev(flat, catalog, bound), uppers)


def run_full_rebuild(spark: SparkSession, source: str | Landing, out_dir: str,
                     run_utc: str = DEFAULT_RUN_UTC, cursor: str | None = None,
                     uppers: Sequence[int] = DEFAULT_BAND_UPPERS, description_limit: int | None = None) -> dict:
    """Rebuild everything from the landed records and commit it as one run.

    The typed table is written first; the quarantine, the catalog snapshot,
    the export and its statistics are independent and are written as
    concurrent jobs; the ledger row is appended last.  The feed cursor moves to the
    newest feed time, or to ``cursor`` where it is given.  Changed IDs whose record
    has not landed yet stay to be retried, also those that the last run left.
    ``uppers`` are the last years of the shards but the newest, in any order, and
    ``description_limit`` cuts longer descriptions; later refreshes keep both.
    """
    uppers = sorted(set(uppers))
    landing = as_landing(spark, source)
    store = Store(spark, out_dir)
    last = store.last_run()
    run_id = store.next_run_id()
    run_dir = store.new_attempt(run_id)
    version, _ = kev_source.latest_version_and_size(landing.kev_entries())

    # Range-partitioned on (year, ID): each task holds a contiguous slice, so a
    # year is written as a few large files sorted by ID rather than one small
    # file per task.  The rows are saved first, because finding the ranges reads
    # them once more, which would parse every document twice.
    rows = saved(limit_descriptions(rebuild_rows(spark, landing, uppers), description_limit), "catalog-rows")
    write_typed_parts(rows.repartitionByRange("id_year", "cve_id"), run_dir).write.parquet(join_path(run_dir, "typed_manifest"))
    table = spark.read.parquet(join_path(run_dir, "table"))

    def quarantine() -> dict:
        documents.quarantine_reasons(scan_records(landing.records())).write.parquet(
            join_path(run_dir, "quarantine"))
        counts = documents.quarantine_counts(spark.read.parquet(join_path(run_dir, "quarantine")))
        return {r["reason"]: r["files"] for r in counts.collect()}

    def catalog_snapshot() -> None:
        kev_source.snapshot(landing.kev_entries(), version).write.parquet(join_path(run_dir, "kev_snapshot"))

    def export() -> int:
        text = layout.export_text(table).withColumn("shard", band_of_id(F.col("cve_id"), uppers))
        write_table_parts(text, run_dir).write.parquet(join_path(run_dir, "table_manifest"))
        published = read_table(spark, spark.read.parquet(join_path(run_dir, "table_manifest")), text.schema)
        run_concurrently(lambda: _export(published, run_dir, None, None),
                         lambda: write_shard_stats(store, run_dir, text.schema))
        return published.count()

    state = {} if last is None else {"cursor": last["cursor_fetch_time"]}
    feed = RefreshPlan(spark, landing, run_utc, retry_ids=store.previous("retry"), materialize=False, **state)

    def retries() -> int:
        feed.unresolved.write.parquet(join_path(run_dir, "retry"))
        return spark.read.parquet(join_path(run_dir, "retry")).count()

    quarantined, _, total, unresolved, newest = run_concurrently(
        quarantine, catalog_snapshot, export, retries, lambda: feed.new_cursor)
    store.commit({
        "run_id": run_id, "run_utc": _instant(run_utc), "run_mode": changes.FULL,
        "added": total, "updated": 0, "removed": 0, "total_rows": total, "suppressed": False,
        "unresolved": unresolved, "table_rows": total, "cursor_fetch_time": cursor or newest, "kev_catalog_version": version,
        "band_uppers": uppers, "description_limit": description_limit, "location": run_dir})
    return {"run_id": run_id, "location": run_dir, "rows": total, "quarantined": quarantined}


def rebuilt_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run a full rebuild into a fresh output folder and return the committed table."""
    store = Store(spark, new_output_dir(spark, "rebuild"))
    run_full_rebuild(spark, base_dir, store.root)
    return store.committed("table").select(*REBUILD_COLUMNS)


def requested_rebuild(spark: SparkSession, base_dir: str, uppers: Sequence[int] = (2021, 2024),
                      description_limit: int = 500) -> DataFrame:
    """Rebuild with the caller's shard bounds and description limit, whatever the feed covers."""
    store = Store(spark, new_output_dir(spark, "requested"))
    run_full_rebuild(spark, base_dir, store.root, uppers=uppers, description_limit=description_limit)
    return store.committed("table").select("cve_id", "id_year", "shard", "description_en")


# --- incremental refresh --------------------------------------------------------

def _change_set(spark: SparkSession, store: Store, run_id: int, plan: RefreshPlan) -> str:
    """The folder of a complete change set for ``run_id``, computing it only once.

    An earlier attempt's complete change set is reused, so a rerun after a stop
    classifies nothing again (an ``added`` record would otherwise come back as
    ``updated``).
    """
    base = join_path(store.root, "changesets", f"run={run_id}")
    for attempt in list_dirs(spark, base):
        if path_exists(spark, join_path(base, attempt, "done", "_SUCCESS")):
            return join_path(base, attempt)
    folder = join_path(base, uuid.uuid4().hex[:12])
    changed_rows = plan.resolved_rows.join(plan.classified.select("cve_id"), "cve_id", "left_semi")
    run_concurrently(lambda: plan.log.write.parquet(join_path(folder, "log")),
                     lambda: changed_rows.write.parquet(join_path(folder, "rows")),
                     lambda: plan.patches.write.parquet(join_path(folder, "patches")),
                     lambda: plan.unresolved.write.parquet(join_path(folder, "retry")))
    # Written last: marks the change set complete for a rerun to reuse, with the feed
    # cursor and catalog that it covers.
    spark.createDataFrame([(plan.new_cursor, plan.current_version)], "cursor string, catalog string").write.parquet(
        join_path(folder, "done"))
    return folder


def run_incremental_refresh(spark: SparkSession, source: str | Landing, out_dir: str,
                            run_utc: str = DEFAULT_RUN_UTC,
                            max_log_rows: int = CHANGE_LOG_MAX_ROWS, mode: str = AUTO) -> dict:
    """Apply feed and catalog changes to the published table and commit the run.

    With ``mode`` "auto" the run falls back to a full rebuild when the feed no longer
    covers the cursor; "full" and "delta" decide instead.  IDs left unresolved by the
    last committed run are retried, and its shard bounds and description limit stay.
    """
    if mode not in (AUTO, changes.FULL, changes.DELTA):
        raise ValueError(f"mode must be auto, full or delta, not {mode!r}")
    landing = as_landing(spark, source)
    store = Store(spark, out_dir)
    last = store.last_run()
    # The store's own ledger, once it has one, holds the cursor and catalog of
    # the last committed run; before that, the landing's ledger does.
    ledger = store.ledger() if last is not None else landing.run_ledger()
    table = current_published(spark, store, landing.published_rows())
    if mode == AUTO:
        mode = changes.feed_coverage(landing.feed_batches(), ledger, table).first()["mode"]
    uppers = last["band_uppers"] if last else DEFAULT_BAND_UPPERS
    if mode == changes.FULL:
        return run_full_rebuild(spark, landing, out_dir, run_utc, uppers=uppers,
                                description_limit=last["description_limit"] if last else None)

    state = {} if last is None else {"cursor": last["cursor_fetch_time"],
                                     "previous_version": last["kev_catalog_version"]}
    plan = RefreshPlan(spark, landing, run_utc, retry_ids=store.previous("retry"), published=table, uppers=uppers, **state)
    return apply_refresh(store, plan, max_log_rows)


def apply_refresh(store: Store, plan: RefreshPlan, max_log_rows: int = CHANGE_LOG_MAX_ROWS,
                  meanwhile: Callable[[DataFrame, str | None], object] | None = None) -> dict:
    """Write all results of a planned refresh as one run and commit it.

    ``meanwhile`` is called while the results are written, with the IDs left unresolved
    and the version of the catalog used, to prepare what comes after the run.
    """
    plan.prepare()
    run_id = store.next_run_id(int(plan.last_run["run_id"] or 0))
    folder = _change_set(store.spark, store, run_id, plan)
    covered = store.spark.read.parquet(join_path(folder, "done")).first()
    result, *_ = run_concurrently(
        lambda: _write_refresh(store, plan, run_id, folder, covered, max_log_rows),
        lambda: meanwhile and meanwhile(store.spark.read.parquet(join_path(folder, "retry")), covered["catalog"]))
    return result


def _write_refresh(store: Store, plan: RefreshPlan, run_id: int, folder: str, covered: Row, max_log_rows: int) -> dict:
    """Write the results of the change set in ``folder``, which reaches as far as ``covered``, and commit the run."""
    spark, landing, last = store.spark, plan.landing, store.last_run()
    table = plan.published
    log = spark.read.parquet(join_path(folder, "log"))
    patches = spark.read.parquet(join_path(folder, "patches"))
    changed_rows = limit_descriptions(spark.read.parquet(join_path(folder, "rows")), last["description_limit"] if last else None)
    classified = log.join(patches.select("shard", "cve_id"), ["shard", "cve_id"], "left_anti")
    retry = spark.read.parquet(join_path(folder, "retry"))
    by_type, touched = Counter(), set()
    for tally in log.groupBy("shard", "change_type").count().collect():
        by_type[tally["change_type"]] += tally["count"]
        touched.add(tally["shard"])
    n_changes = by_type.total()

    run_dir = store.new_attempt(run_id)
    typed_manifest = store.previous("typed_manifest")
    if typed_manifest is None:
        new_rows = layout.export_text(changed_rows).withColumn("shard", band_of_id(F.col("cve_id"), plan.uppers))
        merged = merge_into_parts(spark, store, run_dir, table, log, classified, new_rows, patches, n_changes)
    else:
        rewritten, parts = merge_typed_parts(typed_manifest, run_dir, classified, changed_rows, patches, plan.uppers, n_changes)
        text = layout.export_text(rewritten).withColumn("shard", band_of_id(F.col("cve_id"), plan.uppers))
        write_table_parts(text, run_dir).unionByName(
            store.committed("table_manifest").where(~F.col(PART).isin(parts)).select(PART, "rows", "location")
        ).write.parquet(join_path(run_dir, "table_manifest"))
        merged = read_table(spark, spark.read.parquet(join_path(run_dir, "table_manifest")), text.schema)
    previous_manifest = store.previous("shard_manifest")

    suppressed = n_changes > max_log_rows

    def change_log_file() -> None:
        text = log.select("cve_id", "change_type",
                          F.coalesce(F.date_format("date_updated", "yyyy-MM-dd"), F.lit("")).alias("date_updated"),
                          "shard", "run_utc")
        if suppressed:
            text = text.limit(0)
        (text.repartition(1).sortWithinPartitions(natural_key(F.col("cve_id")))
         .write.option("header", True).option("escape", '"').option("emptyValue", "")
         .option("lineSep", "\n").csv(join_path(run_dir, "change_log")))

    total, unresolved, table_rows, *_ = run_concurrently(
        lambda: total_after(last, table, by_type),
        retry.count,
        lambda: spark.read.parquet(join_path(run_dir, "table_manifest")).agg(F.sum("rows")).first()[0] or 0,
        lambda: _export(merged, run_dir, previous_manifest, sorted(touched)),
        change_log_file,
        lambda: kev_source.snapshot(landing.kev_entries(), covered["catalog"]).write.parquet(join_path(run_dir, "kev_snapshot")),
        lambda: retry.write.parquet(join_path(run_dir, "retry")),
        lambda: write_shard_stats(store, run_dir, merged.schema))
    store.commit({
        "run_id": run_id, "run_utc": _instant(plan.run_utc), "run_mode": changes.DELTA,
        "added": by_type.get(changes.ADDED, 0), "updated": by_type.get(changes.UPDATED, 0),
        "removed": by_type.get(changes.REMOVED, 0), "total_rows": total, "suppressed": suppressed,
        "unresolved": unresolved, "table_rows": table_rows,
        "cursor_fetch_time": covered["cursor"], "kev_catalog_version": covered["catalog"],
        "band_uppers": list(plan.uppers), "description_limit": last["description_limit"] if last else None,
        "location": run_dir})
    return {"run_id": run_id, "location": run_dir, "change_set": folder,
            "suppressed": suppressed, "touched": sorted(touched)}


def refreshed_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run a refresh into a fresh output folder and return its committed change log."""
    store = Store(spark, new_output_dir(spark, "refresh"))
    result = run_incremental_refresh(spark, base_dir, store.root)
    if "change_set" not in result:
        # The feed no longer covered the cursor: a full rebuild ran, which logs no rows.
        return spark.createDataFrame([], "cve_id string, change_type string, date_updated date, "
                                         "shard string, run_utc string")
    return (spark.read.parquet(join_path(result["change_set"], "log"))
            .select("cve_id", "change_type", "date_updated", "shard", "run_utc"))


# --- a table kept through its life, and runs that were missed -----------------------------

def maintained_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the typed catalog as of the last run, refresh it once, and return it.

    The build sees the records that had landed by the ledger's cursor, and the
    catalog of known-exploited records that the last run used.
    """
    last = changes.latest_run(Landing(spark, base_dir).run_ledger())
    before = Landing(spark, base_dir, changes.cursor_instant(last["cursor_fetch_time"]),
                     F.col("catalog_version") == F.lit(last["kev_catalog_version"]))
    store = Store(spark, new_output_dir(spark, "maintained"))
    run_full_rebuild(spark, before, store.root, cursor=last["cursor_fetch_time"])
    run_incremental_refresh(spark, base_dir, store.root, mode=changes.DELTA)
    return current_catalog(store)


# Missed daily runs that the landing allows to replay.
FIRST_MISSED, MISSED_RUNS = "2026-06-25T07:00:00+00:00", 11


def run_catch_up(spark: SparkSession, landing_dir: str, out_dir: str, first: str = FIRST_MISSED,
                 runs: int = MISSED_RUNS) -> Store:
    """Replay ``runs`` missed daily refreshes from ``first`` on, each seeing only what had landed by its time.

    A change is due in the first run that sees it, or later while its record is
    missing.  Runs that the store has committed are not repeated, so a stopped
    catch-up goes on where it ended.  While a run writes its results, the records of
    the next one are resolved already.
    """
    whole, store = Landing(spark, landing_dir), Store(spark, out_dir)
    start = changes.latest_run(whole.run_ledger())
    times = [_instant(first) + dt.timedelta(days=day) for day in range(runs)]
    last = store.last_run()
    # Spark returns timestamps in the machine's own zone.
    done = 0 if last is None else sum(time <= last["run_utc"].astimezone(dt.timezone.utc) for time in times)
    plans: dict[int, RefreshPlan] = {}

    def plan_run(day: int, retry: DataFrame | None, catalog: str | None) -> None:
        if day < runs:
            landing = Landing(spark, landing_dir, times[day], F.col("catalog_version") <= f"{times[day]:%Y.%m.%d}")
            plans[day] = RefreshPlan(
                spark, landing, times[day].isoformat(), retry_ids=retry, cursor=start["cursor_fetch_time"],
                previous_version=catalog, seen=Landing(spark, landing_dir, times[day - 1]).feed_batches() if day else None)
            plans[day].prepare_records()

    plan_run(done, store.previous("retry"), (last or start)["kev_catalog_version"])
    for day in range(done, runs):
        table = current_published(spark, store, whole.published_rows())
        apply_refresh(store, plans.pop(day).against(table), meanwhile=partial(plan_run, day + 1))
    return store


def caught_up_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catch up in a fresh output folder and return one row per run."""
    ledger = run_catch_up(spark, base_dir, new_output_dir(spark, "catch-up")).ledger()
    return ledger.select(F.to_date("run_utc").alias("run_date"), F.col("kev_catalog_version").alias("catalog_version"),
                         "added", "updated", "removed", "unresolved", "table_rows")


# --- what a refresh writes, read back after it --------------------------------------------

def _refreshed(spark: SparkSession, base_dir: str) -> tuple[Store, dict]:
    """Refresh the landing's published table into a fresh output folder."""
    store = Store(spark, new_output_dir(spark, "refresh"))
    return store, run_incremental_refresh(spark, base_dir, store.root, mode=changes.DELTA)


def touched_shard_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh, and per shard it touched: rows of its new file, and whether it emptied and has none."""
    store, result = _refreshed(spark, base_dir)
    touched = spark.read.parquet(join_path(result["change_set"], "log")).select("shard").distinct()
    return (touched.join(store.committed("shard_manifest").select("shard", "rows"), "shard", "left")
            .select("shard", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
            .withColumn("deleted", F.col("rows") == 0))


def written_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh, and the change log file it wrote, in natural ID order (empty when suppressed)."""
    _, result = _refreshed(spark, base_dir)
    columns = ["cve_id", "change_type", "date_updated", "shard", "run_utc"]
    log = (spark.read.schema(", ".join(f"{c} string" for c in columns)).option("header", True).option("escape", '"')
           .csv(join_path(result["location"], "change_log")).withColumn("date_updated", F.coalesce("date_updated", F.lit(""))))
    return with_position(log, [natural_key(F.col("cve_id"))]).select("position", *columns)


def refresh_ledger_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh, and the row that it appended to the ledger after all its other writes."""
    store, _ = _refreshed(spark, base_dir)
    return store.ledger().select("run_id", "run_utc", "run_mode", "added", "updated", "removed", "total_rows", "suppressed",
                                 "cursor_fetch_time", "kev_catalog_version", "band_uppers")


# --- capped preview -------------------------------------------------------------------

def preview_build(spark: SparkSession, base_dir: str, limit: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``limit`` published records in natural ID order; nothing is written."""
    ids = published_document_list(spark, base_dir).select("cve_id")
    head = top_k(ids, [natural_key(F.col("cve_id"))], limit, name="position")
    return head.select("cve_id", F.col("position").cast("bigint"),
                       band_of_id(F.col("cve_id")).alias("shard"))


def preview_refresh(spark: SparkSession, base_dir: str, limit: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``limit`` changes of a refresh in natural ID order; nothing is written.

    A capped run is a preview: it neither applies catalog-only patches nor
    moves the cursor, so only feed-driven changes are listed.
    """
    plan = RefreshPlan(spark, base_dir).prepare()
    head = top_k(plan.classified, [natural_key(F.col("cve_id"))], limit, name="position")
    return head.select(F.col("position").cast("bigint"), "cve_id", "change_type", "date_updated", "shard")
