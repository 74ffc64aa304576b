"""Queries over the published text table of a landing folder.

Each function reads ``published_rows`` (and, where stated, the KEV catalog)
and returns a lazy DataFrame answering one analyst question.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vulnspark.operators import analytics, approx, families, layout, models
from vulnspark.operators.kev import catalog_history, orphans, ransomware_share
from vulnspark.operators.ordering import natural_order
from vulnspark.session import new_output_dir
from vulnspark.sources import kev as kev_source
from vulnspark.sources import shards
from vulnspark.sources.landing import Landing


def _rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return Landing(spark, base_dir).published_rows()


def stacked_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All published shards as one all-text table."""
    return shards.scan_shards(_rows(spark, base_dir))


def typed_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The published table with score, KEV flag and dates typed."""
    return shards.typed_view(_rows(spark, base_dir))


def natural_id_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every published ID with its position in natural order."""
    return natural_order(_rows(spark, base_dir))


def shard_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every published ID with its ID year and export band."""
    return layout.assign_shards(_rows(spark, base_dir).select("cve_id").distinct())


def shard_file_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export every shard to a fresh folder; return its records, header first, rows in natural ID order."""
    return shards.write_shard_files(_rows(spark, base_dir), new_output_dir(spark, "shards"))


def shard_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, file bytes and ID-year range per shard, plus a total row."""
    return layout.shard_stats(_rows(spark, base_dir))


def oversize_shard_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shards whose file exceeds the 90 MiB budget."""
    return layout.oversize_shards(layout.shard_stats(_rows(spark, base_dir)))


def exploited_critical_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known-exploited records scored 9.0 or more, published since 2024-01-01, newest first."""
    return analytics.exploited_critical(_rows(spark, base_dir))


def weakness_vendor_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Use-after-free (CWE-416) records of vendor Nimbus."""
    return analytics.weakness_by_vendor(_rows(spark, base_dir))


def kev_timeline_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known-exploited rows in catalog order, with positions."""
    return analytics.kev_timeline(_rows(spark, base_dir))


def top_weakness_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most common weakness IDs among rows published in 2025."""
    return analytics.top_weaknesses(_rows(spark, base_dir))


def product_exposure_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows naming the product 'nimbus kernel' by name or CPE."""
    return analytics.product_exposure(_rows(spark, base_dir))


def score_provenance_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score version, value and source of every ID in the latest KEV catalog."""
    land = Landing(spark, base_dir)
    catalog = kev_source.latest_snapshot(land.kev_entries())
    return analytics.score_provenance(land.published_rows(), catalog)


def severity_band_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each row's score and its severity word."""
    return analytics.severity_bands(_rows(spark, base_dir))


def vector_screen_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded CVSS vector metrics and the remote full-impact flag."""
    return analytics.vector_screen(_rows(spark, base_dir))


def ssvc_triage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each row's SSVC values, urgency and whether it was triaged."""
    return analytics.ssvc_triage(_rows(spark, base_dir))


def patch_priority_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 records to patch first."""
    return analytics.priority_queue(_rows(spark, base_dir))


def vendor_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vendor names spelled several ways that differ only in case or spacing."""
    return analytics.vendor_name_variants(_rows(spark, base_dir))


def assigner_coverage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per assigner, records lacking a description, score, weakness, product or triage."""
    return analytics.coverage_report(_rows(spark, base_dir))


def vector_version_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each vector string matches the CVSS version its record claims."""
    return analytics.vector_version_check(_rows(spark, base_dir))


def ssvc_kev_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per SSVC exploitation value and KEV flag."""
    return analytics.ssvc_vs_kev(_rows(spark, base_dir))


def weakness_trend_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per weakness ID per publication year."""
    return analytics.cwe_trend_by_year(_rows(spark, base_dir))


def vendor_exposure_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vendor: records, KEV records, critical records, top score, latest date."""
    return analytics.vendor_exposure(_rows(spark, base_dir))


def assigner_activity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per assigner and year: records and how many carry a score, weakness, CPE."""
    return analytics.assigner_activity(_rows(spark, base_dir))


def score_source_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per ID year, score source and CVSS version."""
    return analytics.score_source_mix(_rows(spark, base_dir))


def kev_lag_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from publication to catalog entry for each known-exploited record."""
    return analytics.kev_lag_days(_rows(spark, base_dir))


def weakness_pair_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records reporting each pair of two different weakness IDs."""
    return analytics.cwe_pairs(_rows(spark, base_dir))


def severity_by_year_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per publication year and severity band."""
    return analytics.severity_by_year(_rows(spark, base_dir))


def kev_orphan_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest-catalog IDs with no published row, by reason."""
    land = Landing(spark, base_dir)
    return orphans(kev_source.latest_snapshot(land.kev_entries()), land.published_rows())


def kev_ransomware_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per catalog vendor, entries and ransomware share in the latest catalog."""
    return ransomware_share(kev_source.latest_snapshot(Landing(spark, base_dir).kev_entries()))


def kev_catalog_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every catalog snapshot reduced to one entry per ID."""
    return (kev_source.scan_kev_catalog(Landing(spark, base_dir).kev_entries())
            .drop("vendor_project"))


def kev_catalog_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per snapshot, entries and changes since the previous snapshot."""
    return catalog_history(kev_source.scan_kev_catalog(Landing(spark, base_dir).kev_entries()))


def current_published_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One published row per ID (its band shard's, else the greatest shard's)."""
    return analytics.current_rows(_rows(spark, base_dir))



def vendor_cpe_estimates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct CPE strings per vendor."""
    return approx.approx_distinct_cpes_by_vendor(_rows(spark, base_dir))


def score_quantiles_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of scores per ID year."""
    return approx.approx_score_quantiles(_rows(spark, base_dir))


def product_families(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records grouped into families connected by shared CPE strings."""
    return families.cpe_family_components(_rows(spark, base_dir))


def kev_likelihood_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learned probability of each record being known-exploited."""
    return models.kev_likelihood(_rows(spark, base_dir))


def suggested_weaknesses(spark: SparkSession, base_dir: str) -> DataFrame:
    """A learned weakness ID for every record with a description."""
    return models.cwe_classifier(_rows(spark, base_dir))


def imputed_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A learned score for every record without one."""
    return models.score_imputation(_rows(spark, base_dir))


def kev_coverage_by_band_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known-exploited share of the records of each export band."""
    return analytics.kev_coverage_by_band(_rows(spark, base_dir))


def stale_shard_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published rows outside their ID's band shard."""
    return analytics.stale_shard_rows(_rows(spark, base_dir))
