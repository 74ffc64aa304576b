"""Product families: records connected through shared CPE strings.

Each CPE names the first of its records; every record with that CPE is linked to
it.  The connected components of these links are the families.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnspark.functions.ids import natural_key
from vulnspark.functions.lists import unpack_values
from vulnspark.operators.analytics import current_rows
from vulnspark.operators.components import connected_components
from vulnspark.session import saved


def connected_families(records: DataFrame) -> DataFrame:
    """Each record with its family (the first ID of its component) and the family size.

    ``records`` has ``cve_id`` and a ``cpes`` array.  First means natural ID order.
    """
    nodes = saved(records.select("cve_id", natural_key(F.col("cve_id")).alias("label"), "cpes"), "family-records")
    shared = nodes.select("label", F.explode(F.array_distinct("cpes")).alias("cpe")).where(F.col("cpe").isNotNull())
    firsts = shared.groupBy("cpe").agg(F.min("label").alias("first"), F.max("label").alias("last")).where("first <> last")
    links = shared.join(firsts, "cpe").select(F.col("label").alias("a"), F.col("first").alias("b"))
    families = saved(nodes.select("cve_id", "label").join(connected_components(links), F.col("label") == F.col("node"), "left")
                     .select("cve_id", F.coalesce("component", "label").getField("text").alias("family")), "families")
    sizes = families.groupBy("family").agg(F.count(F.lit(1)).alias("family_size"))
    return families.join(sizes, "family").select("cve_id", "family", "family_size")


def cpe_family_components(rows: DataFrame) -> DataFrame:
    """Product families of the published table, one row per record."""
    records = current_rows(rows).select("cve_id", unpack_values(F.col("cpes")).alias("cpes"))
    return connected_families(records)
