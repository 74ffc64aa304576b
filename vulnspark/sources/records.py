"""Scanning landed record files.

Landed files arrive either as a table of (file_path, landed_at, source, body)
rows or as a folder tree of ``cves/<year>/…/CVE-*.json`` files.  Both become the
same DataFrame, so every later step works on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnspark.operators.parse import parse_header
from vulnspark.session import spread

# A record file: a CVE-*.json file at any depth below an all-digit year folder.
RECORD_FILE_PATTERN = r"^cves/[0-9]+/(.*/)?CVE-[^/]*\.json$"


def landed_from_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read a record tree from disk as landed rows.

    Every file below ``root`` is read whole; ``file_path`` is the path from the
    ``cves/`` folder on, and ``landed_at`` the file's modification time.
    """
    raw = (spark.read.option("wholetext", True).option("recursiveFileLookup", True)
           .text(root)
           .select(F.col("value").alias("body"),
                   F.col("_metadata.file_path").alias("full_path"),
                   F.col("_metadata.file_modification_time").alias("landed_at")))
    rel = F.regexp_extract("full_path", r"(cves/.*)$", 1)
    return raw.select(rel.alias("file_path"), "landed_at",
                      F.lit("clone").alias("source"), "body")


def record_files(landed: DataFrame) -> DataFrame:
    """Keep the record files of a landing, with their year folder.

    Other files of the tree (the feed log, backups, READMEs) are dropped by
    their path alone, before any body is parsed.
    """
    return (spread(landed.where(F.col("file_path").rlike(RECORD_FILE_PATTERN)), "file_path")
            .withColumn("year_folder",
                        F.regexp_extract("file_path", r"^cves/([0-9]+)/", 1).try_cast("int")))


def scan_records(landed: DataFrame) -> DataFrame:
    """One row per record file, repeats included, with the ID and state it names.

    ``valid`` tells whether the body is a JSON object; ``cve_id`` and ``state``
    are the JSON's own text values, NULL when missing or not text.
    """
    # The header is produced by a one-row generator: filters on valid, cve_id or
    # state can then never be pushed below it, so each body is parsed once,
    # after the scan has been spread over the cluster.
    files = record_files(landed)
    return files.select(
        "file_path", "landed_at", "year_folder", "body",
        F.inline(F.array(parse_header("body")))).select(
        "file_path", "landed_at", "year_folder", "valid", "cve_id", "state", "body")
