"""Match installed software against the product identifiers (CPEs) of the catalog.

Records are counted per product before the inventory comes in.  A product with very
many records then is a few rows, and a product on very many hosts meets these rows,
not the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnspark.functions.lists import unpack_values
from vulnspark.operators.analytics import current_rows, is_kev, score
from vulnspark.session import broadcast_if_small, saved

# A colon that no backslash escapes separates two fields.
FIELD_END = r"(?<!\\):"
ANY_VERSION = "*"


def product_key(cpe: Column) -> Column:
    """Part, vendor and product of a CPE in lower case; null unless all three are there."""
    fields = F.transform(F.slice(F.split(cpe, FIELD_END), 3, 3), F.lower)
    return F.when((F.size(fields) == 3) & ~F.array_contains(fields, ""), fields)


def version_key(cpe: Column) -> Column:
    """The version field of a CPE in lower case; blank where it has none."""
    return F.coalesce(F.lower(F.get(F.split(cpe, FIELD_END), 5)), F.lit(""))


def _totals(records: DataFrame, *keys: str) -> DataFrame:
    """Per key: its records, exploited ones, highest score and earliest due date."""
    return records.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("records"), F.count_if("exploited").alias("kev_records"),
        F.max("score").alias("max_score"), F.min("due_date").alias("next_due"))


def cpe_exposure(installed: DataFrame, published: DataFrame, due_dates: DataFrame) -> DataFrame:
    """What the catalog says about each distinct CPE of ``installed``.

    A record concerns a CPE when it lists that CPE, or any CPE of the same part,
    vendor and product.  ``same_version`` counts those that list the CPE itself, its
    version or all versions of the product.  A CPE without records has zeros.
    """
    records = current_rows(published).select(
        "cve_id", is_kev(F.col("cisa_kev")).alias("exploited"), score(F.col("cvss_base_score")).alias("score"), "cpes")
    listed = saved(records.join(broadcast_if_small(due_dates), "cve_id", "left").select(
        "cve_id", "exploited", "score", "due_date", F.explode(F.array_distinct(unpack_values(F.col("cpes")))).alias("cpe"))
        .withColumn("product", product_key(F.col("cpe"))).withColumn("version", version_key(F.col("cpe"))), "listed-cpes")

    # One row per record and product, with all versions that it lists.
    of_product = saved(listed.where("product is not null").groupBy("product", "cve_id").agg(
        F.max("exploited").alias("exploited"), F.max("score").alias("score"), F.min("due_date").alias("due_date"),
        F.collect_set("version").alias("versions")), "product-records")
    every = F.array_contains("versions", ANY_VERSION)
    products = _totals(of_product, "product").join(
        of_product.where(every).groupBy("product").agg(F.count(F.lit(1)).alias("all_versions")), "product", "left")
    versions = (of_product.where(~every).select("product", F.explode("versions").alias("version"))
                .groupBy("product", "version").agg(F.count(F.lit(1)).alias("one_version")))
    # CPEs that name no product match only themselves.
    alone = _totals(listed.where("product is null"), "cpe").withColumn("same_version", F.col("records"))

    def none(column: str) -> Column:
        return F.coalesce(column, F.lit(0)).cast("bigint")

    wanted = installed.select("cpe").distinct().withColumn("product", product_key(F.col("cpe")))
    known = (wanted.where("product is not null").withColumn("version", version_key(F.col("cpe")))
             .join(products, "product", "left").join(versions, ["product", "version"], "left")
             .withColumn("same_version", F.when(F.col("version") == ANY_VERSION, none("all_versions"))
                         .otherwise(none("all_versions") + none("one_version"))))
    columns = ["cpe", none("records").alias("records"), none("same_version").alias("same_version"),
               none("kev_records").alias("kev_records"), "max_score", "next_due"]
    return known.select(*columns).unionByName(
        wanted.where("product is null").select("cpe").join(alone, "cpe", "left").select(*columns))


def inventory_exposure(installed: DataFrame, published: DataFrame, due_dates: DataFrame) -> DataFrame:
    """Each row of ``installed`` (a host's columns and ``cpe``) with its CPE's records, worst score and next deadline.

    A CPE on very many hosts is no hot key: the counts are broadcast while they are
    small, and a larger join is split by adaptive execution.
    """
    exposure = saved(cpe_exposure(installed, published, due_dates), "cpe-exposure")
    return installed.join(broadcast_if_small(exposure), "cpe", "left")
