"""Known-exploited (KEV) catalog snapshots as lookups from record ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from vulnspark.functions.text import iso_date, null_to_blank


def scan_kev_catalog(entries: DataFrame) -> DataFrame:
    """One row per (catalog_version, cve_id): the snapshot's entry for that ID.

    Entries without an ID are dropped.  IDs are compared exactly as written.
    When an ID repeats within one snapshot, the greatest ``entry_pos`` wins.
    ``catalog_date`` is the snapshot's release time, or its version when the
    snapshot has none.  Missing date and ransomware values become blank.
    """
    kept = entries.where(F.col("cve_id").isNotNull() & (F.col("cve_id") != ""))
    winners = (kept.groupBy("catalog_version", "cve_id")
               .agg(F.max_by(F.struct(
                   F.col("entry_pos"),
                   null_to_blank(F.col("date_added")).alias("date_added"),
                   null_to_blank(F.col("known_ransomware_campaign_use")).alias("ransomware"),
                   F.col("vendor_project")), F.col("entry_pos")).alias("w")))
    released = (entries.groupBy("catalog_version")
                .agg(F.max(F.nullif(F.col("date_released"), F.lit(""))).alias("released")))
    # One row per snapshot: bounded by the number of catalog versions.
    released = F.broadcast(released)
    return (winners.join(released, "catalog_version")
            .select("catalog_version", "cve_id",
                    F.coalesce("released", "catalog_version").alias("catalog_date"),
                    F.col("w.date_added").alias("date_added"),
                    F.col("w.ransomware").alias("ransomware"),
                    F.col("w.entry_pos").alias("entry_pos"),
                    F.col("w.vendor_project").alias("vendor_project")))


def snapshot(entries: DataFrame, version: str | None) -> DataFrame:
    """The reduced entries of one snapshot; empty when ``version`` is None."""
    if version is None:
        return scan_kev_catalog(entries.where(F.lit(False)))
    return scan_kev_catalog(entries.where(F.col("catalog_version") == F.lit(version)))


def latest_version_and_size(entries: DataFrame) -> tuple[str | None, int]:
    """The greatest catalog_version and its number of raw entries, in one job.

    The raw count is an upper bound on the reduced snapshot's rows, so it
    proves the size of any lookup built from that snapshot.
    """
    rows = (entries.groupBy("catalog_version").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("catalog_version").desc_nulls_last()).limit(1).collect())
    if not rows:
        return None, 0
    return rows[0]["catalog_version"], int(rows[0]["n"])


def latest_snapshot(entries: DataFrame) -> DataFrame:
    """The reduced entries of the greatest catalog_version.

    The version is found first, so the reduction reads only that snapshot:
    the filter reaches the Parquet scan as a pushed predicate.
    """
    return latest_snapshot_sized(entries)[0]


def latest_snapshot_sized(entries: DataFrame) -> tuple[DataFrame, int]:
    """``latest_snapshot`` with an upper bound on its rows."""
    version, size = latest_version_and_size(entries)
    return snapshot(entries, version), size


def due_dates(entries: DataFrame, version: str | None) -> DataFrame:
    """The remediation due date of each ID in one snapshot; of repeated entries the last counts."""
    kept = entries.where(F.col("cve_id").isNotNull() & (F.col("cve_id") != "") & (F.col("catalog_version") == F.lit(version)))
    return kept.groupBy("cve_id").agg(iso_date(F.max_by("due_date", "entry_pos")).alias("due_date"))


# One catalog file: snapshot header and its entries, in the upstream spelling.
_CATALOG_FILE = StructType([
    StructField("catalogVersion", StringType()), StructField("dateReleased", StringType()),
    StructField("vulnerabilities", ArrayType(StructType([
        StructField(name, StringType()) for name in (
            "cveID", "vendorProject", "product", "vulnerabilityName", "dateAdded",
            "shortDescription", "requiredAction", "dueDate", "knownRansomwareCampaignUse", "notes")]
        + [StructField("cwes", ArrayType(StringType()))]))),
])


def entries_from_files(spark: SparkSession, root: str) -> DataFrame:
    """Read landed catalog JSON files (one snapshot each) as ``kev_entries`` rows.

    Each file is one JSON object with a declared schema; every element of its
    ``vulnerabilities`` array becomes a row, with its position in the array.
    """
    snapshots = spark.read.schema(_CATALOG_FILE).option("multiLine", True).json(root)
    entries = snapshots.select("catalogVersion", "dateReleased",
                               F.posexplode("vulnerabilities").alias("entry_pos", "v"))
    return entries.select(
        F.col("catalogVersion").alias("catalog_version"), F.col("dateReleased").alias("date_released"),
        F.col("entry_pos").cast("bigint"), F.col("v.cveID").alias("cve_id"),
        F.col("v.vendorProject").alias("vendor_project"), F.col("v.product").alias("product"),
        F.col("v.vulnerabilityName").alias("vulnerability_name"), F.col("v.dateAdded").alias("date_added"),
        F.col("v.shortDescription").alias("short_description"),
        F.col("v.requiredAction").alias("required_action"), F.col("v.dueDate").alias("due_date"),
        F.col("v.knownRansomwareCampaignUse").alias("known_ransomware_campaign_use"),
        F.col("v.notes").alias("notes"), F.col("v.cwes").alias("cwes"))
