"""The upstream change feed as landed: batches of new, updated and error items.

A landed feed file is a rolling window of recent batches, so one batch usually
appears in several files.  The readers here unnest items without dedup; the
change-capture operators decide what counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, StringType, StructField,
                               StructType)

NEW = "new"
UPDATED = "updated"

ITEM = StructType([StructField(name, StringType()) for name in
                   ("cve_id", "github_link", "cve_org_link", "date_updated")])

# The schema of a feed_batches row (one batch of one landed feed file).
FEED_BATCH_COLUMNS = ["feed_file", "landed_at", "batch_pos", "fetch_time", "number_of_changes",
                      "new_items", "updated_items", "error_items"]

# One landed feed file: a JSON array of batches, in the upstream spelling.
_FEED_FILE_SCHEMA = ArrayType(StructType([
    StructField("fetchTime", StringType()),
    StructField("numberOfChanges", IntegerType()),
    StructField("new", ArrayType(StructType([StructField(n, StringType()) for n in
                                             ("cveId", "githubLink", "cveOrgLink", "dateUpdated")]))),
    StructField("updated", ArrayType(StructType([StructField(n, StringType()) for n in
                                                 ("cveId", "githubLink", "cveOrgLink", "dateUpdated")]))),
    StructField("error", ArrayType(StringType())),
]))


def batches_from_files(spark: SparkSession, root: str) -> DataFrame:
    """Read landed feed files (each one JSON array of batches) as feed_batches rows.

    The file is read whole with a declared schema; error items stay JSON text.
    """
    raw = (spark.read.option("wholetext", True).option("recursiveFileLookup", True).text(root)
           .select(F.col("_metadata.file_name").alias("feed_file"),
                   F.col("_metadata.file_modification_time").alias("landed_at"),
                   F.from_json("value", _FEED_FILE_SCHEMA).alias("batches")))

    def items(col):
        return F.transform(col, lambda i: F.struct(
            i["cveId"].alias("cve_id"), i["githubLink"].alias("github_link"),
            i["cveOrgLink"].alias("cve_org_link"), i["dateUpdated"].alias("date_updated")))

    return (raw.select("feed_file", "landed_at", F.posexplode("batches").alias("batch_pos", "b"))
            .select("feed_file", "landed_at", F.col("batch_pos").cast("int"),
                    F.col("b.fetchTime").alias("fetch_time"),
                    F.col("b.numberOfChanges").alias("number_of_changes"),
                    items(F.col("b.new")).alias("new_items"),
                    items(F.col("b.updated")).alias("updated_items"),
                    F.col("b.error").alias("error_items")))


def _tagged(items, list_name: str, order: int):
    empty = F.array().cast(ArrayType(ITEM))
    return F.transform(F.coalesce(items, empty), lambda item, pos: F.struct(
        F.lit(list_name).alias("list"), F.lit(order).alias("list_order"),
        pos.alias("item_pos"), item.alias("item")))


def scan_change_feed(batches: DataFrame) -> DataFrame:
    """One row per usable item of every landed batch row: new items, then updated.

    ``item_pos`` is the 0-based position in its list before dropping items
    without an ID or a link.  Items are unnested in one pass over the rows.
    """
    both = F.concat(_tagged(F.col("new_items"), NEW, 0), _tagged(F.col("updated_items"), UPDATED, 1))
    exploded = batches.select("feed_file", "landed_at", "batch_pos", "fetch_time",
                              F.explode(both).alias("t"))
    item = F.col("t.item")
    usable = (item["cve_id"].isNotNull() & (item["cve_id"] != "")
              & item["github_link"].isNotNull() & (item["github_link"] != ""))
    return (exploded.where(usable)
            .select("feed_file", "landed_at", "batch_pos", "fetch_time",
                    F.col("t.list").alias("list"), F.col("t.list_order").alias("list_order"),
                    F.col("t.item_pos").alias("item_pos"),
                    item["cve_id"].alias("cve_id"), item["github_link"].alias("github_link"),
                    item["date_updated"].alias("date_updated")))


def feed_error_items(batches: DataFrame) -> DataFrame:
    """Every non-null error item of every batch row, kept as JSON text."""
    return (batches.select("feed_file", "landed_at", "batch_pos", "fetch_time",
                           F.explode(F.coalesce("error_items", F.array().cast("array<string>")))
                           .alias("error_item"))
            .where(F.col("error_item").isNotNull()))
