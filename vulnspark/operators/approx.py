"""Approximate aggregates over the published table.

Both use mergeable sketches (HyperLogLog for distinct counts, a quantile
summary for percentiles), so each executor summarises its share and only the
sketches cross the shuffle: a vendor or year holding a third of all rows
costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnspark.functions.ids import id_year
from vulnspark.functions.lists import unpack, unpack_values
from vulnspark.operators.analytics import current_rows, score

# Log2 of the number of HyperLogLog buckets: 2^14 buckets, about 0.8% error.
SKETCH_LG_K = 14

# Accuracy of the quantile summary (1/accuracy is the relative rank error).
QUANTILE_ACCURACY = 10_000


def approx_distinct_cpes_by_vendor(rows: DataFrame) -> DataFrame:
    """Estimated distinct CPE strings per vendor over the vendor's records.

    Each record's CPEs are summarised in one HyperLogLog sketch; each vendor
    then unions the sketches of its records.  Vendor and CPE lists are never
    crossed, so a record naming many of both costs no more than its lists.
    A vendor whose records name no CPE still appears, with 0.
    """
    current = current_rows(rows).select("cve_id", "vendors", "cpes")
    sketches = (current.select("cve_id", F.explode(unpack_values(F.col("cpes"))).alias("cpe"))
                .groupBy("cve_id").agg(F.hll_sketch_agg("cpe", SKETCH_LG_K).alias("sketch")))
    vendors = current.select("cve_id", F.explode(F.array_distinct(unpack(F.col("vendors")))).alias("vendor"))
    merged = (vendors.join(sketches, "cve_id", "left")
              .groupBy("vendor").agg(F.hll_union_agg("sketch").alias("sketch")))
    estimate = F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("double")
    return merged.select("vendor", estimate.alias("approx_cpes"))


def approx_score_quantiles(rows: DataFrame) -> DataFrame:
    """Median and 90th percentile of scores per ID year, with the exact count."""
    scored = (current_rows(rows)
              .select(id_year(F.col("cve_id")).alias("id_year"),
                      score(F.col("cvss_base_score")).alias("score"))
              .where(F.col("id_year").isNotNull() & F.col("score").isNotNull()))
    quantiles = F.percentile_approx("score", [0.5, 0.9], QUANTILE_ACCURACY)
    return (scored.groupBy("id_year")
            .agg(F.count(F.lit(1)).alias("scored"), quantiles.alias("q"))
            .select("id_year", "scored", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))
