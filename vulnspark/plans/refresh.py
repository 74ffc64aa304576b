"""The incremental refresh, as one lazily built plan.

``RefreshPlan`` gathers every intermediate DataFrame of a refresh from a
landing folder: the feed changes since the ledger's cursor, the records
fetched for them, their classification against the published table, the KEV
changes since the last snapshot, the merged table and the change log.  The
query functions below return one of them each; the refresh job in
``vulnspark.plans.jobs`` writes them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnspark.functions.ids import DEFAULT_BAND_UPPERS, band_of_id, natural_key
from vulnspark.functions.text import date_text, strict_date
from vulnspark.operators import changes, flatten, kev
from vulnspark.operators.layout import export_text
from vulnspark.operators.ordering import with_position
from vulnspark.sources import kev as kev_source
from vulnspark.sources.landing import Landing, as_landing
from vulnspark.sources.records import scan_records
from vulnspark.session import run_concurrently

# Run time of the refresh reproduced from the landing tables.
DEFAULT_RUN_UTC = "2026-07-01T07:00:00+00:00"

# Above this many changes the per-row change log is suppressed (header only).
CHANGE_LOG_MAX_ROWS = 50_000


class RefreshPlan:
    """All DataFrames of one refresh over a landing folder."""

    _UNSET = object()

    def __init__(self, spark: SparkSession, base_dir: str | Landing, run_utc: str = DEFAULT_RUN_UTC,
                 retry_ids: DataFrame | None = None, batches: DataFrame | None = None,
                 published: DataFrame | None = None, cursor=_UNSET, previous_version=_UNSET,
                 resolve_after=_UNSET, materialize: bool = True, seen: DataFrame | None = None,
                 uppers: Sequence[int] = DEFAULT_BAND_UPPERS):
        """A refresh of the landing in ``base_dir``.

        ``batches``, ``published``, ``cursor`` and ``previous_version`` replace
        the landing's feed rows, table, ledger cursor and ledger catalog, as a
        streaming micro-batch does; ``resolve_after`` is the instant after which
        re-fetched records count (by default the cursor).  ``seen`` are feed rows
        whose items earlier runs have handled, and ``uppers`` the bounds of the
        table's shards.
        """
        self.spark = spark
        self.landing = as_landing(spark, base_dir)
        self._seen = seen
        self.uppers = uppers
        self.run_utc = run_utc
        self.retry_ids = retry_ids
        self._batches = batches
        self._published = published
        self._cursor = cursor
        self._previous_version = previous_version
        self._resolve_after = resolve_after
        self.materialize = materialize

    def prepare(self) -> "RefreshPlan":
        """Compute the plan's scalars and shared checkpoints, independent ones concurrently.

        Each group depends only on the groups before it, so no two concurrent
        steps build the same intermediate.
        """
        run_concurrently(lambda: self.last_run, lambda: self._latest, lambda: self.new_cursor)
        if self.materialize:
            self.prepare_records()
            run_concurrently(lambda: self.classified, lambda: self.patches)
        return self

    def prepare_records(self) -> None:
        """Compute what does not depend on the published table."""
        run_concurrently(lambda: self._latest, lambda: self.new_cursor)
        run_concurrently(lambda: self.resolved_rows, lambda: self.kev_diff)

    def against(self, published: DataFrame) -> "RefreshPlan":
        """This plan for the table ``published``, before anything is classified."""
        self._published = published
        return self

    # --- scalars from the ledger and catalog ------------------------------

    @cached_property
    def last_run(self) -> dict:
        return changes.latest_run(self.landing.run_ledger())

    @property
    def cursor(self) -> str | None:
        if self._cursor is not RefreshPlan._UNSET:
            return self._cursor
        return self.last_run["cursor_fetch_time"]

    @property
    def previous_version(self) -> str | None:
        if self._previous_version is not RefreshPlan._UNSET:
            return self._previous_version
        return self.last_run["kev_catalog_version"]

    @property
    def resolve_after(self) -> str | None:
        if self._resolve_after is not RefreshPlan._UNSET:
            return self._resolve_after
        return self.cursor

    @cached_property
    def _latest(self) -> tuple[str | None, int]:
        return kev_source.latest_version_and_size(self.landing.kev_entries())

    @property
    def current_version(self) -> str | None:
        return self._latest[0]

    @cached_property
    def new_cursor(self) -> str | None:
        """The newest non-empty feed time, which becomes the cursor after the run."""
        times = self.landing.feed_batches().select(F.nullif("fetch_time", F.lit("")).alias("t"))
        return times.agg(F.max("t").alias("t")).first()["t"]

    # --- inputs ------------------------------------------------------------

    @property
    def published(self) -> DataFrame:
        return self._published if self._published is not None else self.landing.published_rows()

    @property
    def batches(self) -> DataFrame:
        return self._batches if self._batches is not None else self.landing.feed_batches()

    @cached_property
    def catalog(self) -> DataFrame:
        return kev_source.snapshot(self.landing.kev_entries(), self.current_version)

    @cached_property
    def previous_catalog(self) -> DataFrame:
        return kev_source.snapshot(self.landing.kev_entries(), self.previous_version)

    # --- change capture ----------------------------------------------------

    @cached_property
    def changed(self) -> DataFrame:
        """Distinct changed IDs since the cursor, plus IDs left to retry."""
        changed = changes.changes_since(self.batches, self.cursor, self._seen)
        if self.retry_ids is not None:
            retry = (self.retry_ids.select("cve_id", F.lit(None).cast("string").alias("github_link"),
                                           "last_fetch_time")
                     .join(changed.select("cve_id"), "cve_id", "left_anti"))
            changed = changed.unionByName(retry)
        return changed

    @cached_property
    def errors(self) -> DataFrame:
        return changes.feed_errors(self.batches, self.cursor)

    @cached_property
    def resolved(self) -> DataFrame:
        """Each changed ID with its status and, when resolved, its document.

        With ``materialize`` the result (and the flattened rows, the
        classification and the KEV patches built on it) is checkpointed to the
        shared folder, so the several writes of a run read it instead of
        recomputing it.
        """
        scanned = scan_records(self.landing.records())
        resolved = changes.resolve_changed_records(self.changed, scanned,
                                                   changes.cursor_instant(self.resolve_after))
        return resolved.checkpoint(eager=True) if self.materialize else resolved

    @cached_property
    def catalog_lookup(self) -> DataFrame:
        """The latest catalog as a join side, size-checked once for broadcasting."""
        return kev.kev_lookup(self.catalog, self._latest[1])

    @cached_property
    def resolved_rows(self) -> DataFrame:
        """Typed catalog rows of the resolved documents, marked against the latest catalog."""
        docs = self.resolved.where(F.col("status") == changes.RESOLVED).select("cve_id", "body")
        return self._kept(kev.enrich_with_lookup(flatten.flatten_documents(docs), self.catalog_lookup))

    def _kept(self, df: DataFrame) -> DataFrame:
        """``df`` checkpointed when the plan is materialized, as is otherwise."""
        return df.checkpoint(eager=True) if self.materialize else df

    @cached_property
    def classified(self) -> DataFrame:
        dates = self.resolved_rows.select("cve_id", "date_updated")
        return self._kept(changes.classify_changes(self.resolved, self.published, dates, self.uppers))

    @cached_property
    def kev_diff(self) -> DataFrame:
        diff = kev.diff_snapshots(self.previous_catalog, self.catalog)
        if self.previous_version is not None and self.previous_version == self.current_version:
            # The same snapshot on both sides: nothing can differ.
            return diff.where(F.lit(False))
        return self._kept(diff)

    @cached_property
    def patches(self) -> DataFrame:
        return self._kept(changes.refresh_kev_flags(self.kev_diff, self.resolved, self.published,
                                                    self.catalog_lookup, self.uppers))

    @cached_property
    def unresolved(self) -> DataFrame:
        return changes.unresolved_changes(self.resolved, self.changed)

    # --- results -------------------------------------------------------------

    @cached_property
    def new_rows(self) -> DataFrame:
        """Exported text rows (with shard) of the resolved documents."""
        text = export_text(self.resolved_rows)
        return text.withColumn("shard", band_of_id(F.col("cve_id"), self.uppers))

    @cached_property
    def merged(self) -> DataFrame:
        return changes.merge_changes(self.published, self.classified, self.new_rows, self.patches)

    @cached_property
    def log(self) -> DataFrame:
        return changes.change_log(self.classified, self.patches, self.run_utc)


# --- query functions -----------------------------------------------------------

def feed_coverage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed bounds, cursor and the full-or-delta decision."""
    land = Landing(spark, base_dir)
    return changes.feed_coverage(land.feed_batches(), land.run_ledger(), land.published_rows())


def changed_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct IDs changed since the cursor, with the link to fetch each."""
    return RefreshPlan(spark, base_dir).changed


def feed_error_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error items of feed batches newer than the cursor, with their counts."""
    return RefreshPlan(spark, base_dir).errors


def resolved_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each changed ID with the status of the record fetched for it."""
    return RefreshPlan(spark, base_dir).prepare().resolved.drop("body")


def classified_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each resolved changed record classified as added, updated or removed."""
    return RefreshPlan(spark, base_dir).prepare().classified


def kev_flag_patches(spark: SparkSession, base_dir: str) -> DataFrame:
    """KEV-only patches to published rows whose record was not refreshed."""
    return RefreshPlan(spark, base_dir).prepare().patches


def unresolved_change_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changed IDs to retry next run, with their status and last feed time."""
    return RefreshPlan(spark, base_dir).prepare().unresolved


def merged_table_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """The merged table's keys with origin, typed date_updated and KEV flag text."""
    merged = RefreshPlan(spark, base_dir).prepare().merged
    return merged.select("shard", "cve_id", "origin",
                         strict_date(F.col("date_updated")).alias("date_updated"), "cisa_kev")


def refresh_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The refresh's change log: classified changes then KEV-only patches."""
    return RefreshPlan(spark, base_dir).prepare().log


def kev_snapshot_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog entries added, dropped or changed since the previous run's snapshot."""
    return RefreshPlan(spark, base_dir).kev_diff
