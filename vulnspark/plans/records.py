"""Record-level jobs over a landing folder: scan, dedup, flatten, enrich.

Each function takes a session and the landing folder and returns a lazy
DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnspark.functions.ids import id_year
from vulnspark.operators import documents, flatten, history, kev
from vulnspark.sources import kev as kev_source
from vulnspark.sources.landing import Landing, as_landing
from vulnspark.sources.records import scan_records


def scanned_record_files(spark: SparkSession, base_dir: str | Landing) -> DataFrame:
    """Every record file of the landed tree with its ID, state and validity."""
    return scan_records(as_landing(spark, base_dir).records())


def quarantined_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record files set aside: invalid JSON, missing ID or ID not matching the name."""
    return documents.quarantine_reasons(scanned_record_files(spark, base_dir))


def current_documents(spark: SparkSession, base_dir: str | Landing) -> DataFrame:
    """One current document per record ID (with its body)."""
    return documents.dedupe_by_id(scanned_record_files(spark, base_dir))


def current_document_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current document of each ID and how many valid versions landed."""
    return documents.current_versions(scanned_record_files(spark, base_dir))


def published_documents(spark: SparkSession, base_dir: str | Landing) -> DataFrame:
    """Current documents in state PUBLISHED (with their body)."""
    return documents.filter_published(current_documents(spark, base_dir))


def published_document_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current published documents: cve_id, file_path, landed_at."""
    return documents.filter_published(current_document_versions(spark, base_dir)).select("cve_id", "file_path", "landed_at")


def _derive(spark: SparkSession, base_dir: str, step: str) -> DataFrame:
    return flatten.derive(published_documents(spark, base_dir), step)


def record_identity(spark: SparkSession, base_dir: str) -> DataFrame:
    """ID, cleaned assigner and CNA title of each published record."""
    return _derive(spark, base_dir, "identity")


def record_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publication date and latest real change date of each published record."""
    return _derive(spark, base_dir, "dates")


def record_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The joined English CNA description of each published record."""
    return _derive(spark, base_dir, "description")


def record_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chosen CVSS version, score, vector and source of each published record."""
    return _derive(spark, base_dir, "cvss")


def record_weaknesses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct weakness IDs of each published record."""
    return _derive(spark, base_dir, "cwes")


def record_ssvc(spark: SparkSession, base_dir: str) -> DataFrame:
    """CISA's SSVC triage values of each published record."""
    return _derive(spark, base_dir, "ssvc")


def record_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Affected vendors and products named by each published record's CNA."""
    return _derive(spark, base_dir, "affected")


def record_cpes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct CPE strings of each published record, with their count."""
    return _derive(spark, base_dir, "cpes").withColumn("cpe_count", F.size("cpes"))


def record_kev_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """KEV membership and date added of each published record, latest catalog."""
    landing = Landing(spark, base_dir)
    ids = published_document_list(spark, base_dir).select("cve_id")
    catalog, bound = kev_source.latest_snapshot_sized(landing.kev_entries())
    return kev.enrich_kev(ids, catalog, bound).select("cve_id", "cisa_kev", "kev_date_added")


def catalog_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed catalog row of every current published record."""
    landing = Landing(spark, base_dir)
    flat = flatten.flatten_documents(published_documents(spark, base_dir))
    catalog, bound = kev_source.latest_snapshot_sized(landing.kev_entries())
    return kev.enrich_kev(flat, catalog, bound).select(*flatten.CATALOG_COLUMNS)


def published_counts_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current published records per ID year, the NULL year included."""
    ids = published_document_list(spark, base_dir).select(id_year(F.col("cve_id")).alias("id_year"))
    return ids.groupBy("id_year").agg(F.count(F.lit(1)).alias("records"))


def record_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full history of every record: one row per period in which its content stayed the same."""
    return history.record_history(scanned_record_files(spark, base_dir))
