"""Joins and comparisons against the known-exploited (KEV) catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulnspark.functions.ids import CVE_ID_PATTERN
from vulnspark.functions.text import iso_date
from vulnspark.session import broadcast_if_small, broadcast_within

ADDED = "added"
DROPPED = "dropped"
CHANGED = "changed"


def kev_lookup(catalog: DataFrame, rows_bound: int | None = None) -> DataFrame:
    """The columns a record takes from a reduced catalog snapshot.

    The catalog is a few thousand IDs; it is broadcast once its size is proven
    small (by ``rows_bound`` when the caller knows one, else by a bounded
    count), so the record side is never shuffled for this join.
    """
    lookup = catalog.select("cve_id", F.lit(True).alias("in_kev"),
                            iso_date(F.col("date_added")).alias("kev_date_added"))
    if rows_bound is not None:
        return broadcast_within(lookup, rows_bound)
    return broadcast_if_small(lookup)


def enrich_kev(rows: DataFrame, catalog: DataFrame, rows_bound: int | None = None) -> DataFrame:
    """Add ``cisa_kev`` and ``kev_date_added`` from one reduced snapshot.

    An ID is in the catalog when it equals a catalog ID exactly, even when the
    entry has no date.  KEV data embedded in a record is never used.
    """
    return enrich_with_lookup(rows, kev_lookup(catalog, rows_bound))


def enrich_with_lookup(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """``enrich_kev`` with a lookup already built by ``kev_lookup``."""
    joined = rows.join(lookup, "cve_id", "left")
    return (joined.withColumn("cisa_kev", F.coalesce(F.col("in_kev"), F.lit(False)))
            .drop("in_kev"))


def diff_snapshots(previous: DataFrame, current: DataFrame) -> DataFrame:
    """IDs that entered, left, or changed date or ransomware flag between snapshots.

    Both inputs are reduced snapshots (``scan_kev_catalog``).  Equal entries
    give no row.
    """
    prev = previous.select("cve_id", F.col("date_added").alias("prev_date_added"),
                           F.col("ransomware").alias("prev_ransomware"), F.lit(True).alias("in_prev"))
    cur = current.select("cve_id", "date_added", "ransomware", F.lit(True).alias("in_cur"))
    both = prev.join(cur, "cve_id", "full_outer")
    change = (F.when(F.col("in_prev").isNull(), F.lit(ADDED))
              .when(F.col("in_cur").isNull(), F.lit(DROPPED))
              .when((F.col("prev_date_added") != F.col("date_added"))
                    | (F.col("prev_ransomware") != F.col("ransomware")), F.lit(CHANGED)))
    return (both.select("cve_id", change.alias("change"), "prev_date_added", "date_added",
                        "prev_ransomware", "ransomware")
            .where(F.col("change").isNotNull()))


def well_formed(cve_id_col) -> F.Column:
    """True when an ID has the exact shape ``CVE-<4 digits>-<digits>``."""
    return cve_id_col.rlike(CVE_ID_PATTERN)


def catalog_history(reduced: DataFrame) -> DataFrame:
    """Per snapshot: entries, and IDs added, dropped or changed since the one before.

    ``reduced`` holds every snapshot reduced by ``scan_kev_catalog``.  Each
    snapshot is re-keyed to the version that follows it, so one full outer join
    on (version, ID) compares every snapshot with its predecessor at once.
    """
    versions = reduced.select("catalog_version").distinct()
    # One row per snapshot: bounded by the number of catalog versions.
    chain = versions.select(
        "catalog_version",
        F.lag("catalog_version").over(Window.orderBy("catalog_version")).alias("previous_version"),
        F.lead("catalog_version").over(Window.orderBy("catalog_version")).alias("next_version"))
    chain = F.broadcast(chain)
    cur = reduced.select("catalog_version", "cve_id", "date_added", "ransomware",
                         F.lit(True).alias("in_cur"))
    prev = (reduced.join(chain.select("catalog_version", "next_version"), "catalog_version")
            .where(F.col("next_version").isNotNull())
            .select(F.col("next_version").alias("catalog_version"), "cve_id",
                    F.col("date_added").alias("prev_date_added"),
                    F.col("ransomware").alias("prev_ransomware"), F.lit(True).alias("in_prev")))
    both = cur.join(prev, ["catalog_version", "cve_id"], "full_outer")
    added = F.col("in_cur") & F.col("in_prev").isNull()
    dropped = F.col("in_prev") & F.col("in_cur").isNull()
    changed = (F.col("in_cur") & F.col("in_prev")
               & ((F.col("prev_date_added") != F.col("date_added"))
                  | (F.col("prev_ransomware") != F.col("ransomware"))))
    counts = both.groupBy("catalog_version").agg(
        F.count_if(F.col("in_cur")).alias("entries"),
        F.count_if(added).alias("added"),
        F.count_if(dropped).alias("dropped"),
        F.count_if(changed).alias("changed"))
    return (chain.join(counts, "catalog_version", "left")
            .select("catalog_version", "previous_version",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("entries", "added", "dropped", "changed")]))


def orphans(catalog: DataFrame, published: DataFrame) -> DataFrame:
    """Catalog IDs matching no published row: malformed, or absent from the table.

    The table is first reduced to the catalog's IDs, so that only those are shuffled.
    """
    ids = catalog.select("cve_id").distinct()
    table_ids = published.select("cve_id").join(broadcast_if_small(ids), "cve_id", "left_semi").distinct()
    missing = ids.join(table_ids, "cve_id", "left_anti")
    return missing.select("cve_id", F.when(well_formed(F.col("cve_id")), F.lit("absent"))
                          .otherwise(F.lit("malformed")).alias("reason"))


def ransomware_share(catalog: DataFrame) -> DataFrame:
    """Per catalog vendor: entries and the share known to be used in ransomware."""
    return (catalog.groupBy("vendor_project")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.count_if(F.col("ransomware") == "Known").cast("bigint").alias("known"))
            .withColumn("share", F.col("known") / F.col("entries")))
