"""Analyst questions over the published all-text table.

The input is the exported table: the 19 text columns plus ``shard``, with
blanks as empty strings and lists packed with ``" | "``.  Functions that ask
about records rather than rows first reduce the table to one row per ID
(``current_rows``), because an ID can linger in a stale shard.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnspark.functions.ids import band_of_id, id_year, natural_key
from vulnspark.functions.lists import unpack
from vulnspark.functions.text import strict_date
from vulnspark.operators.ordering import top_k, with_position
from vulnspark.session import broadcast_if_small

TEXT_COLUMNS = [
    "cve_id", "assigner_short_name", "date_published", "date_updated", "title",
    "description_en", "cvss_version", "cvss_base_score", "cvss_vector", "cvss_source",
    "cwe_ids_all", "cisa_kev", "kev_date_added", "ssvc_exploitation", "ssvc_automatable",
    "ssvc_technical_impact", "vendors", "products", "cpes",
]

# Severity words and their score ranges: [low, high) except CRITICAL, whose
# upper bound 10.0 is inclusive.
SEVERITY_BANDS = (
    ("LOW", 0.0, 4.0),
    ("MEDIUM", 4.0, 7.0),
    ("HIGH", 7.0, 9.0),
)

# CVSS metrics decoded from a vector string.
VECTOR_METRICS = ("AV", "AC", "PR", "UI", "C", "I", "A")


def score(col: Column) -> Column:
    """Stored score text as a double; blank, unreadable or NaN gives NULL."""
    value = col.try_cast("double")
    return F.when(~F.isnan(value), value)


def is_kev(rows_col: Column) -> Column:
    return rows_col == F.lit("1")


def severity(score_col: Column) -> Column:
    """The qualitative band of a score: NONE, LOW, MEDIUM, HIGH or CRITICAL."""
    expr = F.when(score_col == 0.0, F.lit("NONE"))
    for word, low, high in SEVERITY_BANDS:
        expr = expr.when((score_col > low if low == 0.0 else score_col >= low) & (score_col < high),
                         F.lit(word))
    return expr.when((score_col >= 9.0) & (score_col <= 10.0), F.lit("CRITICAL"))


def published_year(rows_col: Column) -> Column:
    return F.year(strict_date(rows_col))


def current_rows(rows: DataFrame) -> DataFrame:
    """One row per cve_id: the row in its ID's band shard, else the greatest shard.

    The winning shard is chosen from the (cve_id, shard) pairs alone and the
    table is then semi-joined to it, so a report that needs two columns reads
    and shuffles only those two columns plus the key, never the long text
    columns.  A (cve_id, shard) pair names at most one row of the table.
    """
    in_band = F.coalesce(F.col("shard") == band_of_id(F.col("cve_id")), F.lit(False))
    winners = (rows.select("cve_id", "shard").groupBy("cve_id")
               .agg(F.max_by("shard", F.struct(in_band, F.col("shard"))).alias("shard")))
    return rows.join(winners, ["cve_id", "shard"], "left_semi")


# --- row filters ------------------------------------------------------------

def exploited_critical(rows: DataFrame, min_score: float = 9.0,
                       since: str = "2024-01-01") -> DataFrame:
    """Known-exploited rows scored at least ``min_score``, published on or after ``since``."""
    since_date = dt.date.fromisoformat(since)
    s = score(F.col("cvss_base_score"))
    published = strict_date(F.col("date_published"))
    return (rows.where(is_kev(F.col("cisa_kev")) & (s >= min_score) & (published >= F.lit(since_date)))
            .select("cve_id", "shard", s.alias("cvss_base_score"), "products", "description_en",
                    published.alias("date_published"))
            .orderBy(F.col("date_published").desc(), natural_key(F.col("cve_id")), "shard"))


def weakness_by_vendor(rows: DataFrame, cwe: str = "CWE-416", vendor: str = "Nimbus") -> DataFrame:
    """Rows whose weakness and vendor lists contain the given substrings (case-sensitive)."""
    return (rows.where(F.col("cwe_ids_all").contains(cwe) & F.col("vendors").contains(vendor))
            .select("cve_id", "shard", "cwe_ids_all", "vendors"))


def kev_timeline(rows: DataFrame) -> DataFrame:
    """Known-exploited rows in the order the catalog added them, with positions."""
    kev_rows = rows.where(is_kev(F.col("cisa_kev"))).select(
        "cve_id", "shard", strict_date(F.col("kev_date_added")).alias("kev_date_added"),
        "vendors", "products")
    return with_position(kev_rows, [F.col("kev_date_added").asc_nulls_last(),
                                    natural_key(F.col("cve_id")), F.col("shard")])


def product_exposure(rows: DataFrame, term: str = "nimbus kernel") -> DataFrame:
    """Rows naming a product, by product name or by product identifier (CPE)."""
    wanted = term.strip().lower()
    cpe_part = ":" + wanted.replace(" ", "_") + ":"
    by_name = F.exists(unpack(F.col("products")), lambda p: F.lower(p) == F.lit(wanted))
    by_cpe = F.lower(F.col("cpes")).contains(cpe_part)
    return (rows.where(by_name | by_cpe)
            .select("cve_id", "shard", "products", "cpes", "cvss_base_score"))


def score_provenance(rows: DataFrame, requested: DataFrame) -> DataFrame:
    """Version, score and source of each requested ID, or ``found = false``.

    The table is first reduced to the requested IDs, so that only their rows are shuffled.
    """
    ids = requested.select("cve_id").distinct()
    found = (rows.join(broadcast_if_small(ids), "cve_id", "left_semi")
             .select("cve_id", "shard", "cvss_version", "cvss_base_score", "cvss_source", F.lit(True).alias("found")))
    return (ids.join(found, "cve_id", "left")
            .select("cve_id", "shard", F.coalesce("found", F.lit(False)).alias("found"),
                    "cvss_version", "cvss_base_score", "cvss_source"))


# --- per-row derivations ------------------------------------------------------

def severity_bands(rows: DataFrame) -> DataFrame:
    s = score(F.col("cvss_base_score"))
    return rows.select("cve_id", "shard", s.alias("score"), severity(s).alias("severity"))


def _vector_value(segments: Column, key: str) -> Column:
    """Value of the first ``KEY:VALUE`` segment whose key is exactly ``key``."""
    first = F.get(F.filter(segments, lambda s: s.startswith(key + ":")), 0)
    return F.substring(first, len(key) + 2, 1 << 20)


def vector_screen(rows: DataFrame) -> DataFrame:
    """Decode AV, AC, PR, UI, C, I, A from each vector; flag remote full-impact v3 records."""
    segments = F.split(F.col("cvss_vector"), "/")
    decoded = rows.select("cve_id", "shard", "cvss_version", *[
        _vector_value(segments, key).alias(key.lower()) for key in VECTOR_METRICS])
    wanted = {"av": "N", "ac": "L", "pr": "N", "ui": "N", "c": "H", "i": "H", "a": "H"}
    all_match = None
    for col, value in wanted.items():
        test = F.coalesce(F.col(col) == value, F.lit(False))
        all_match = test if all_match is None else all_match & test
    remote = F.when(F.col("cvss_version").isin("3.0", "3.1"), all_match)
    return decoded.select("cve_id", "shard", *[k.lower() for k in VECTOR_METRICS],
                          remote.alias("remote_total"))


def urgent_flag() -> Column:
    """Active exploitation, automatable and total impact, compared exactly."""
    return F.coalesce((F.col("ssvc_exploitation") == "active") & (F.col("ssvc_automatable") == "yes")
                      & (F.col("ssvc_technical_impact") == "total"), F.lit(False))


def ssvc_triage(rows: DataFrame) -> DataFrame:
    untriaged = ((F.coalesce(F.col("ssvc_exploitation"), F.lit("")) == "")
                 & (F.coalesce(F.col("ssvc_automatable"), F.lit("")) == "")
                 & (F.coalesce(F.col("ssvc_technical_impact"), F.lit("")) == ""))
    return rows.select("cve_id", "shard", "ssvc_exploitation", "ssvc_automatable",
                       "ssvc_technical_impact", urgent_flag().alias("urgent"),
                       (~untriaged).alias("triaged"))


def vector_version_check(rows: DataFrame) -> DataFrame:
    """Whether each vector string is of the CVSS version its record claims."""
    vector = F.col("cvss_vector")
    version = (F.when(vector.startswith("CVSS:"), F.regexp_extract(vector, r"^CVSS:([^/]*)", 1))
               .when(vector.startswith("AV:"), F.lit("2.0")))
    return (rows.where(F.coalesce(vector, F.lit("")) != "")
            .select("cve_id", "shard", "cvss_version", version.alias("vector_version"),
                    F.coalesce(version == F.col("cvss_version"), F.lit(False)).alias("consistent")))


# --- record-level reports -----------------------------------------------------

def priority_queue(rows: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` records to patch first: KEV, then SSVC-urgent, then score and recency."""
    ranked = current_rows(rows).select("cve_id", "shard",
                                       score(F.col("cvss_base_score")).alias("score"),
                                       "cisa_kev", urgent_flag().alias("urgent"),
                            strict_date(F.col("date_published")).alias("published"))
    order = [is_kev(F.col("cisa_kev")).desc(), F.col("urgent").desc(),
             F.col("score").desc_nulls_last(), F.col("published").desc_nulls_last(),
             natural_key(F.col("cve_id"))]
    return top_k(ranked, order, k).select(F.col("rank").cast("int"), "cve_id", "shard", "score",
                                          "cisa_kev")


def _blank(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit("")) == ""


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("bigint")


def coverage_report(rows: DataFrame) -> DataFrame:
    """Per assigner: records lacking a description, score, weakness, product or triage."""
    current = current_rows(rows)
    return current.groupBy("assigner_short_name").agg(
        F.count(F.lit(1)).alias("records"),
        _count_if(_blank("description_en")).alias("no_description"),
        _count_if(_blank("cvss_base_score")).alias("no_score"),
        _count_if(_blank("cwe_ids_all")).alias("no_cwe"),
        _count_if(_blank("products")).alias("no_product"),
        _count_if(_blank("ssvc_exploitation") & _blank("ssvc_automatable")
                  & _blank("ssvc_technical_impact")).alias("no_ssvc"))


def ssvc_vs_kev(rows: DataFrame) -> DataFrame:
    return (current_rows(rows).groupBy("ssvc_exploitation", "cisa_kev")
            .agg(F.count(F.lit(1)).alias("records")))


def _distinct_elements(col: str) -> Column:
    return F.array_distinct(unpack(F.col(col)))


def cwe_trend_by_year(rows: DataFrame) -> DataFrame:
    current = current_rows(rows).select(published_year(F.col("date_published")).alias("year"),
                                        F.explode(_distinct_elements("cwe_ids_all")).alias("cwe"))
    return current.groupBy("year", "cwe").agg(F.count(F.lit(1)).alias("records"))


def top_weaknesses(rows: DataFrame, year: int = 2025, k: int = 10) -> DataFrame:
    """The ``k`` weakness IDs most often reported on rows published in ``year``."""
    counted = (rows.where(published_year(F.col("date_published")) == year)
               .select(F.explode(_distinct_elements("cwe_ids_all")).alias("cwe"))
               .groupBy("cwe").agg(F.count(F.lit(1)).alias("records")))
    ranked = top_k(counted, [F.col("records").desc(), F.col("cwe")], k)
    return ranked.select("cwe", "records", F.col("rank").cast("int"))


def vendor_exposure(rows: DataFrame) -> DataFrame:
    current = current_rows(rows).select(
        F.explode(_distinct_elements("vendors")).alias("vendor"), "cisa_kev",
        score(F.col("cvss_base_score")).alias("score"),
        strict_date(F.col("date_published")).alias("published"))
    return current.groupBy("vendor").agg(
        F.count(F.lit(1)).alias("records"),
        _count_if(is_kev(F.col("cisa_kev"))).alias("kev_records"),
        _count_if(F.col("score") >= 9.0).alias("critical_records"),
        F.max("score").alias("max_score"),
        F.max("published").alias("latest_published"))


def assigner_activity(rows: DataFrame) -> DataFrame:
    current = current_rows(rows).withColumn("year", published_year(F.col("date_published")))
    return current.groupBy("assigner_short_name", "year").agg(
        F.count(F.lit(1)).alias("records"),
        _count_if(~_blank("cvss_base_score")).alias("scored"),
        _count_if(~_blank("cwe_ids_all")).alias("with_cwe"),
        _count_if(~_blank("cpes")).alias("with_cpe"))


def score_source_mix(rows: DataFrame) -> DataFrame:
    current = current_rows(rows).withColumn("id_year", id_year(F.col("cve_id")))
    return (current.groupBy("id_year", "cvss_source", "cvss_version")
            .agg(F.count(F.lit(1)).alias("records")))


def kev_lag_days(rows: DataFrame) -> DataFrame:
    current = current_rows(rows).where(is_kev(F.col("cisa_kev")))
    published = strict_date(F.col("date_published"))
    added = strict_date(F.col("kev_date_added"))
    return current.select("cve_id", published.alias("date_published"), added.alias("kev_date_added"),
                          F.datediff(added, published).cast("int").alias("lag_days"))


def cwe_pairs(rows: DataFrame) -> DataFrame:
    """How many records report each unordered pair of two different weaknesses.

    Pairs are formed inside one record's own short weakness list, never across
    records, so the work per row is bounded by that list.
    """
    cwes = _distinct_elements("cwe_ids_all")

    def pairs_of(arr: Column) -> Column:
        return F.flatten(F.transform(arr, lambda x, i: F.transform(
            F.filter(arr, lambda y, j: j > i),
            lambda y: F.struct(F.least(x, y).alias("cwe_a"), F.greatest(x, y).alias("cwe_b")))))

    exploded = current_rows(rows).select(F.explode(pairs_of(cwes)).alias("p"))
    return (exploded.groupBy(F.col("p.cwe_a").alias("cwe_a"), F.col("p.cwe_b").alias("cwe_b"))
            .agg(F.count(F.lit(1)).alias("records")))


def severity_by_year(rows: DataFrame) -> DataFrame:
    current = current_rows(rows).select(
        published_year(F.col("date_published")).alias("year"),
        severity(score(F.col("cvss_base_score"))).alias("severity"))
    return current.groupBy("year", "severity").agg(F.count(F.lit(1)).alias("records"))


def vendor_name_variants(rows: DataFrame) -> DataFrame:
    """Vendor names spelled several ways that differ only in case or spacing.

    A hot vendor can own a large share of the rows, so the record count is
    taken in two steps: distinct (key, ID) pairs spread by both columns, then a
    partial count per key.  Spellings per key are few and are gathered from
    the distinct (key, spelling) pairs.
    """
    names = rows.select("cve_id", F.explode(_distinct_elements("vendors")).alias("name"))
    keyed = names.withColumn(
        "vendor_key", F.trim(F.regexp_replace(F.lower(F.col("name")), r"(?U)[\s\x1c-\x1f]+", " ")))
    spellings = (keyed.select("vendor_key", "name").distinct()
                 .groupBy("vendor_key")
                 .agg(F.array_sort(F.collect_list("name")).alias("spellings"))
                 .where(F.size("spellings") >= 2))
    records = (keyed.select("vendor_key", "cve_id").distinct()
               .groupBy("vendor_key").agg(F.count(F.lit(1)).alias("records")))
    return spellings.join(records, "vendor_key").select("vendor_key", "spellings", "records")


def kev_coverage_by_band(rows: DataFrame) -> DataFrame:
    """Per export band: records, known-exploited records and their share.

    Each record counts once, in the band of its ID (its current row).
    """
    current = current_rows(rows).withColumn("band", band_of_id(F.col("cve_id")))
    return (current.groupBy("band")
            .agg(F.count(F.lit(1)).alias("records"),
                 _count_if(is_kev(F.col("cisa_kev"))).alias("kev_records"))
            .withColumn("kev_share", F.col("kev_records") / F.col("records")))


def stale_shard_rows(rows: DataFrame) -> DataFrame:
    """Published rows that sit in a shard other than their ID's band.

    Such rows linger after a change of band bounds; each is reported with its
    band and whether the band shard also holds the ID.
    """
    keyed = rows.select("cve_id", "shard", band_of_id(F.col("cve_id")).alias("band"))
    in_band = keyed.where(F.col("shard") == F.col("band")).select("cve_id", F.lit(True).alias("has_band_row")) \
        .distinct()
    stale = keyed.where(F.col("band").isNull() | (F.col("shard") != F.col("band")))
    return (stale.join(in_band, "cve_id", "left")
            .select("cve_id", "shard", "band",
                    F.coalesce(F.col("has_band_row"), F.lit(False)).alias("has_band_row")))
