"""From landed files to current documents: quarantine, dedup and state filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnspark.session import broadcast_if_small, saved

INVALID_JSON = "invalid_json"
MISSING_ID = "missing_id"
ID_MISMATCH = "id_mismatch"


def quarantine_reasons(scanned: DataFrame) -> DataFrame:
    """Record files that cannot be used, with the first reason that applies.

    Reasons, in order: the body is not a JSON object; it names no text ID; its
    ID differs from the file name without ``.json``.
    """
    name = F.regexp_extract("file_path", r"([^/]*)\.json$", 1)
    reason = (F.when(~F.col("valid"), F.lit(INVALID_JSON))
              .when(F.col("cve_id").isNull(), F.lit(MISSING_ID))
              .when(F.col("cve_id") != name, F.lit(ID_MISMATCH)))
    return (scanned.select("file_path", "landed_at", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def quarantine_counts(quarantined: DataFrame) -> DataFrame:
    """Number of quarantined files per reason."""
    return quarantined.groupBy("reason").agg(F.count(F.lit(1)).alias("files"))


def dedupe_by_id(scanned: DataFrame) -> DataFrame:
    """One current document per record ID: its latest valid landed version.

    The winner has the greatest landed_at, then file_path, then body text, so
    exact repeats collapse and a cut-off newer download never replaces an older
    valid one.  ``versions`` counts the valid files naming the ID.

    Documents are hash-partitioned by ID, which the aggregation then reuses.
    IDs are spread evenly by hash; no ID has more than a handful of versions,
    so no task receives an outsized group.
    """
    valid = scanned.where(F.col("valid") & F.col("cve_id").isNotNull())
    # An explicit partition count: adaptive execution would otherwise merge this
    # shuffle's output into a few tasks by byte size, but the document parse that
    # follows is CPU-bound, so it keeps the full parallelism of the cluster.
    parts = int(scanned.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    winner = F.max(F.struct("landed_at", "file_path", "body", "state"))
    return (valid.repartition(parts, "cve_id").groupBy("cve_id")
            .agg(winner.alias("w"), F.count(F.lit(1)).alias("versions"))
            .select("cve_id",
                    F.col("w.file_path").alias("file_path"),
                    F.col("w.landed_at").alias("landed_at"),
                    F.col("w.state").alias("state"),
                    "versions",
                    F.col("w.body").alias("body")))


def version_keys(scanned: DataFrame) -> DataFrame:
    """The newest valid version of each ID without its document, and whether its state is ``contested``.

    Several files can share a path and landing time.  Which of them is current depends
    on their documents, but that matters here only if their states differ.
    """
    valid = scanned.where(F.col("valid") & F.col("cve_id").isNotNull())
    files = valid.groupBy("cve_id", "landed_at", "file_path").agg(
        F.max("state").alias("state"), F.count(F.lit(1)).alias("files"),
        (F.coalesce(F.min("state") != F.max("state"), F.lit(False))
         | F.count("state").between(1, F.count(F.lit(1)) - 1)).alias("contested"))
    newest = F.max(F.struct("landed_at", "file_path", "state", "contested"))
    return (files.groupBy("cve_id").agg(newest.alias("w"), F.sum("files").alias("versions"))
            .select("cve_id", "w.file_path", "w.landed_at", "w.state", "versions", "w.contested"))


def current_versions(scanned: DataFrame) -> DataFrame:
    """What ``dedupe_by_id`` returns, without the documents, which are not shuffled either.

    The documents of contested IDs are read again to choose among them.
    """
    keys = saved(version_keys(scanned), "document-versions")
    contested = keys.where("contested").select("cve_id")
    settled = keys.where("not contested").drop("contested")
    if contested.isEmpty():
        return settled
    chosen = dedupe_by_id(scanned.join(broadcast_if_small(contested), "cve_id", "left_semi"))
    return settled.unionByName(chosen.drop("body"))


def filter_published(current: DataFrame) -> DataFrame:
    """Current documents whose state is exactly ``PUBLISHED``."""
    return current.where(F.col("state") == F.lit("PUBLISHED"))
