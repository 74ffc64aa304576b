"""Change capture: which records changed since the last run, and what to do about them.

The feed cursor is text (feed times are compared as ISO text).  Every step is a
join or aggregation keyed by record ID, so the work spreads evenly across
executors; only a handful of scalars (cursor, catalog versions) reach the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnspark.functions.ids import DEFAULT_BAND_UPPERS, band_of_id
from vulnspark.functions.text import blank_to_null, strict_date
from vulnspark.operators.kev import well_formed
from vulnspark.session import broadcast_if_small, broadcast_within
from vulnspark.sources.feed import feed_error_items, scan_change_feed

FULL = "full"
DELTA = "delta"

RESOLVED = "resolved"
MISSING = "missing"
UNPARSABLE = "unparsable"
MISMATCH = "mismatch"

ADDED = "added"
UPDATED = "updated"
REMOVED = "removed"

ORIGIN_OLD = "old"
ORIGIN_NEW = "new"
ORIGIN_PATCHED = "patched"


def latest_run(ledger: DataFrame) -> dict:
    """Cursor and catalog version of the ledger row with the greatest run_id."""
    row = (ledger.select("run_id", "cursor_fetch_time", "kev_catalog_version")
           .orderBy(F.col("run_id").desc()).limit(1).collect())
    if not row:
        return {"run_id": None, "cursor_fetch_time": None, "kev_catalog_version": None}
    return row[0].asDict()


def cursor_instant(cursor: str | None) -> dt.datetime | None:
    """The cursor text read as a UTC instant (ISO-8601, ``Z`` or offset)."""
    if cursor is None:
        return None
    value = dt.datetime.fromisoformat(cursor.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value


def feed_coverage(batches: DataFrame, ledger: DataFrame, published: DataFrame) -> DataFrame:
    """Oldest and newest feed time, the cursor, and whether a delta run is possible.

    The three inputs are stacked and reduced in one aggregation, so the answer
    is a single row computed without any join.
    """
    times = batches.select(blank_to_null(F.col("fetch_time")).alias("fetch_time"),
                           F.lit(None).cast("bigint").alias("run_id"),
                           F.lit(None).cast("string").alias("cursor"),
                           F.lit(False).alias("table_row"))
    runs = ledger.select(F.lit(None).cast("string").alias("fetch_time"), "run_id",
                         F.col("cursor_fetch_time").alias("cursor"), F.lit(False).alias("table_row"))
    table = published.select(F.lit(None).cast("string").alias("fetch_time"),
                             F.lit(None).cast("bigint").alias("run_id"),
                             F.lit(None).cast("string").alias("cursor"),
                             F.lit(True).alias("table_row")).limit(1)
    stacked = times.unionByName(runs).unionByName(table)
    summary = stacked.agg(
        F.min("fetch_time").alias("oldest"), F.max("fetch_time").alias("newest"),
        F.max_by(F.struct("cursor"), "run_id")["cursor"].alias("cursor"),
        F.coalesce(F.max("table_row"), F.lit(False)).alias("table_present"))
    mode = (F.when(~F.col("table_present") | F.col("cursor").isNull() | F.col("oldest").isNull()
                   | (F.col("cursor") < F.col("oldest")), F.lit(FULL)).otherwise(F.lit(DELTA)))
    return summary.select("oldest", "newest", "cursor", "table_present", mode.alias("mode"))


def passing_batches(batches: DataFrame, cursor: str | None) -> DataFrame:
    """Batch rows newer than the cursor (as text); rows with no time always pass."""
    if cursor is None:
        return batches
    return batches.where(F.col("fetch_time").isNull() | (F.col("fetch_time") > F.lit(cursor)))


def changes_since(batches: DataFrame, cursor: str | None, seen: DataFrame | None = None) -> DataFrame:
    """Distinct IDs changed after the cursor, with the link of their last item.

    Items whose ID and feed time also stand in the batches ``seen`` are left out.
    """
    items = scan_change_feed(passing_batches(batches, cursor))
    if seen is not None:
        old = (scan_change_feed(passing_batches(seen, cursor))
               .select(F.col("cve_id").alias("seen_id"), F.col("fetch_time").alias("seen_time")).distinct())
        items = items.join(old, (F.col("cve_id") == F.col("seen_id"))
                           & F.col("fetch_time").eqNullSafe(F.col("seen_time")), "left_anti")
    order = F.struct("landed_at", "feed_file", "batch_pos", "list_order", "item_pos")
    return (items.groupBy("cve_id")
            .agg(F.max_by("github_link", order).alias("github_link"),
                 F.max("fetch_time").alias("last_fetch_time")))


def feed_errors(batches: DataFrame, cursor: str | None) -> DataFrame:
    """Occurrences of each error item in batch rows newer than the cursor."""
    return (feed_error_items(passing_batches(batches, cursor))
            .groupBy("error_item").agg(F.count(F.lit(1)).alias("occurrences")))


def feed_churn(batches: DataFrame) -> DataFrame:
    """Per changed ID: distinct batch times naming it, first and last, and whether listed new."""
    items = scan_change_feed(batches)
    return items.groupBy("cve_id").agg(
        F.count_distinct("fetch_time").alias("batches"),
        F.min("fetch_time").alias("first_fetch_time"),
        F.max("fetch_time").alias("last_fetch_time"),
        F.max(F.col("list") == F.lit("new")).alias("listed_new"))


def feed_file_lag(batches: DataFrame) -> DataFrame:
    """Per landed feed file: batches held and seconds from its newest batch to landing."""
    newest = F.max(blank_to_null(F.col("fetch_time")))
    grouped = batches.groupBy("feed_file", "landed_at").agg(
        F.count_distinct("batch_pos").alias("batches"), newest.alias("newest_fetch_time"))
    instant = F.try_to_timestamp(F.col("newest_fetch_time"))
    lag = F.unix_micros(F.col("landed_at")) - F.unix_micros(instant)
    return grouped.select("feed_file", "landed_at", "batches", "newest_fetch_time",
                          (lag / 1_000_000.0).alias("lag_seconds"))


def resolve_changed_records(changed: DataFrame, scanned: DataFrame,
                            after: dt.datetime | None) -> DataFrame:
    """Pair each changed ID with the record fetched for it after ``after``.

    Candidates are record files named ``<ID>.json`` that landed after the
    cursor instant.  The latest valid candidate naming the ID resolves it;
    otherwise the latest candidate says why not (``unparsable`` or
    ``mismatch``), and an ID with no candidate is ``missing``.  Returns the
    status, landing time and state, plus the resolved ``body``.
    """
    files = scanned.withColumn("file_id", F.regexp_extract("file_path", r"([^/]*)\.json$", 1))
    if after is not None:
        files = files.where(F.col("landed_at") > F.lit(after))
    candidates = changed.select("cve_id").join(
        files.select(F.col("file_id").alias("cve_id"), "landed_at", "file_path", "body", "valid",
                     F.col("cve_id").alias("named_id"), "state"),
        "cve_id", "left")
    good = F.col("valid") & (F.col("named_id") == F.col("cve_id"))
    latest_good = F.max(F.when(good, F.struct("landed_at", "file_path", "body", "state")))
    latest_any = F.max(F.when(F.col("landed_at").isNotNull(),
                              F.struct("landed_at", "file_path", "body", "valid")))
    agg = candidates.groupBy("cve_id").agg(latest_good.alias("g"), latest_any.alias("a"))
    status = (F.when(F.col("g").isNotNull(), F.lit(RESOLVED))
              .when(F.col("a").isNull(), F.lit(MISSING))
              .when(~F.col("a.valid"), F.lit(UNPARSABLE))
              .otherwise(F.lit(MISMATCH)))
    return agg.select("cve_id", status.alias("status"),
                      F.coalesce(F.col("g.landed_at"), F.col("a.landed_at")).alias("landed_at"),
                      F.col("g.state").alias("state"), F.col("g.body").alias("body"))


def classify_changes(resolved: DataFrame, published: DataFrame, dates: DataFrame,
                     uppers: Sequence[int] = DEFAULT_BAND_UPPERS) -> DataFrame:
    """Added, updated or removed, for each resolved ID against the published table.

    ``present`` means a published row with this ID in its own band shard;
    rows in other shards do not count.  ``dates`` holds ``date_updated`` of
    each resolved document (by cve_id).
    """
    ids = (resolved.where(F.col("status") == RESOLVED)
           .select("cve_id", "state", band_of_id(F.col("cve_id"), uppers).alias("shard"))
           .where(F.col("shard").isNotNull()))
    # The table is large and the change set small: only the table rows of
    # changed IDs are kept (against a size-checked broadcast of the IDs)
    # before any distinct, so the table itself is never shuffled.
    changed = broadcast_if_small(ids.select("cve_id", "shard"))
    keys = (published.select("cve_id", "shard").join(changed, ["cve_id", "shard"], "left_semi")
            .distinct().withColumn("present", F.lit(True)))
    joined = ids.join(keys, ["cve_id", "shard"], "left").join(dates, "cve_id", "left")
    present = F.coalesce(F.col("present"), F.lit(False))
    published_now = F.col("state") == F.lit("PUBLISHED")
    change = (F.when(published_now & ~present, F.lit(ADDED))
              .when(published_now & present, F.lit(UPDATED))
              .when(~published_now & present, F.lit(REMOVED)))
    return (joined.select("cve_id", change.alias("change_type"),
                          F.when(published_now, F.col("date_updated")).alias("date_updated"),
                          "shard")
            .where(F.col("change_type").isNotNull()))


def refresh_kev_flags(kev_diff: DataFrame, resolved: DataFrame, published: DataFrame,
                      lookup: DataFrame, uppers: Sequence[int] = DEFAULT_BAND_UPPERS) -> DataFrame:
    """KEV-only patches: rows whose catalog entry changed but whose record did not refresh.

    Only well-formed IDs that have a published row in their band shard are
    patched; nothing is ever inserted.
    """
    handled = resolved.where(F.col("status") == RESOLVED).select("cve_id")
    ids = (kev_diff.select("cve_id").where(well_formed(F.col("cve_id")))
           .join(handled, "cve_id", "left_anti")
           .withColumn("shard", band_of_id(F.col("cve_id"), uppers)))
    rows = published.select("cve_id", "shard", F.col("date_updated").alias("old_date_updated"))
    kept = (rows.join(broadcast_if_small(ids), ["cve_id", "shard"], "inner")
            .dropDuplicates(["cve_id", "shard"]))
    patched = kept.join(lookup, "cve_id", "left")
    return patched.select(
        "cve_id", F.lit(UPDATED).alias("change_type"),
        F.coalesce(F.col("in_kev"), F.lit(False)).alias("cisa_kev"),
        "kev_date_added",
        strict_date(F.col("old_date_updated")).alias("date_updated"),
        "shard")


def unresolved_changes(resolved: DataFrame, changed: DataFrame) -> DataFrame:
    """Changed IDs whose record could not be used, to be retried by the next run."""
    return (resolved.where(F.col("status") != RESOLVED).select("cve_id", "status")
            .join(changed.select("cve_id", "last_fetch_time"), "cve_id", "left"))


def change_lookup(rows: DataFrame, n_changes: int | None) -> DataFrame:
    """``rows`` of a change set as a join side, counted only when ``n_changes`` does not bound them."""
    return broadcast_if_small(rows) if n_changes is None else broadcast_within(rows, n_changes)


def merge_changes(published: DataFrame, classified: DataFrame, new_rows: DataFrame,
                  patches: DataFrame, n_changes: int | None = None) -> DataFrame:
    """Apply classified changes and KEV patches to the text table, keyed by (shard, cve_id).

    ``new_rows`` are the exported text rows (with ``shard``) of the added and
    updated records; removed keys are deleted; patched rows keep their values
    but take the new KEV columns.  Everything else stays, stale shards
    included.  The result carries ``origin`` (old, new or patched).  Applying
    the same inputs to the result again gives the same table.  ``n_changes``, where
    the caller knows it, is the number of changes and patches.
    """
    # Both change inputs are small next to the table: they are broadcast after
    # a size check, so the table streams through the merge without a shuffle.
    changed_keys = change_lookup(classified.select("shard", "cve_id").distinct(), n_changes)
    kept = published.join(changed_keys, ["shard", "cve_id"], "left_anti")
    patch_cols = patches.select(
        "shard", "cve_id", F.lit(True).alias("_patched"),
        F.when(F.col("cisa_kev"), F.lit("1")).otherwise(F.lit("0")).alias("_kev"),
        F.coalesce(F.date_format("kev_date_added", "yyyy-MM-dd"), F.lit("")).alias("_kev_date"))
    kept = kept.join(change_lookup(patch_cols, n_changes), ["shard", "cve_id"], "left")
    is_patched = F.coalesce(F.col("_patched"), F.lit(False))
    old = kept.select(
        *[F.when(is_patched, F.col("_kev")).otherwise(F.col(c)).alias(c) if c == "cisa_kev" else
          F.when(is_patched, F.col("_kev_date")).otherwise(F.col(c)).alias(c) if c == "kev_date_added" else
          F.col(c) for c in published.columns],
        F.when(is_patched, F.lit(ORIGIN_PATCHED)).otherwise(F.lit(ORIGIN_OLD)).alias("origin"))
    fresh = (new_rows.join(classified.where(F.col("change_type") != REMOVED)
                           .select("shard", "cve_id"), ["shard", "cve_id"], "left_semi")
             .select(*published.columns).withColumn("origin", F.lit(ORIGIN_NEW)))
    return old.unionByName(fresh)


def change_log(classified: DataFrame, patches: DataFrame, run_utc: str) -> DataFrame:
    """The run's change log: classified changes, then KEV-only patches."""
    cols = ["cve_id", "change_type", "date_updated", "shard"]
    return (classified.select(*cols).unionByName(patches.select(*cols))
            .withColumn("run_utc", F.lit(run_utc)))


def passes_cursor(fetch_time: Column, cursor: str | None) -> Column:
    """True for an item newer than the cursor, or with no time."""
    if cursor is None:
        return F.lit(True)
    return fetch_time.isNull() | (fetch_time > F.lit(cursor))
