"""Structured Streaming over the landed change feed.

The feed is a folder of Parquet files, or one file, with the ``feed_batches``
columns.  The file source hands files out oldest first, as many at a time as make up
a micro-batch worth its fixed cost; a checkpoint records which files each micro-batch consumed, so a
restarted query resumes where it stopped.

Each micro-batch writes the result so far into a new folder
(``results/epoch=<n>``); the latest folder is the current answer.  Nothing is
collected to the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, StringType, StructField,
                               StructType, TimestampType)

from vulnspark.operators.changes import latest_run, passes_cursor
from vulnspark.session import broadcast_if_small, is_folder, list_dirs, new_output_dir, path_exists
from vulnspark.sources import kev as kev_source
from vulnspark.sources.feed import ITEM, scan_change_feed
from vulnspark.sources.landing import FEED_BATCHES, Landing

FEED_BATCH_SCHEMA = StructType([
    StructField("feed_file", StringType()), StructField("landed_at", TimestampType()),
    StructField("batch_pos", IntegerType()), StructField("fetch_time", StringType()),
    StructField("number_of_changes", IntegerType()),
    StructField("new_items", ArrayType(ITEM)), StructField("updated_items", ArrayType(ITEM)),
    StructField("error_items", ArrayType(StringType())),
])


# Size of the feed files that one micro-batch takes, in bytes.
BATCH_BYTES = 256 * 1024 * 1024


def read_feed_stream(spark: SparkSession, feed: str, files_per_trigger: int | None = None) -> DataFrame:
    """The feed's rows as a stream, oldest file first.

    ``feed`` is a folder of Parquet files or a single one, which is then streamed
    from its folder by name.  A micro-batch takes files up to ``BATCH_BYTES``, or
    ``files_per_trigger`` of them where it is given, so that the number of
    micro-batches follows the size of the feed and not its number of files.
    """
    reader = spark.readStream.schema(FEED_BATCH_SCHEMA)
    reader = (reader.option("maxBytesPerTrigger", BATCH_BYTES) if files_per_trigger is None
              else reader.option("maxFilesPerTrigger", files_per_trigger))
    if is_folder(spark, feed):
        return reader.parquet(feed)
    folder, name = feed.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def hourly_change_counts(feed: DataFrame) -> DataFrame:
    """Distinct changed IDs per whole UTC hour of feed time.

    Windows are cut on epoch seconds, so they are whole UTC hours whatever
    the session time zone.

    Items repeated by overlapping or re-landed files are dropped by a
    (hour, ID) dedup, whose state keeps every pair seen, so no item is ever
    dropped for arriving late and none is counted twice.
    """
    items = scan_change_feed(feed)
    instant = F.try_to_timestamp(F.col("fetch_time"))
    keyed = (items.where(instant.isNotNull())
             .select(F.timestamp_seconds(F.floor(F.unix_seconds(instant) / 3600) * 3600)
                     .alias("window_start"), "cve_id"))
    return (keyed.dropDuplicates(["window_start", "cve_id"])
            .groupBy("window_start").agg(F.count(F.lit(1)).alias("changed_ids")))


def exploited_changes(feed: DataFrame, cursor: str | None, catalog_ids: DataFrame) -> DataFrame:
    """Records changed after the cursor that are in the catalog, with their least feed time."""
    items = scan_change_feed(feed).where(passes_cursor(F.col("fetch_time"), cursor))
    return (items.join(catalog_ids, "cve_id")
            .groupBy("cve_id").agg(F.min("fetch_time").alias("first_fetch_time")))


def latest_result(spark: SparkSession, out_dir: str, before: int | None = None) -> str | None:
    """Folder of the newest complete micro-batch result below ``out_dir`` (of one earlier than ``before``)."""
    base = f"{out_dir}/results"
    epochs = sorted((int(name.split("=")[1]) for name in list_dirs(spark, base)), reverse=True)
    for epoch in epochs:
        if before is not None and epoch >= before:
            continue
        for attempt in list_dirs(spark, f"{base}/epoch={epoch}"):
            if path_exists(spark, f"{base}/epoch={epoch}/{attempt}/_SUCCESS"):
                return f"{base}/epoch={epoch}/{attempt}"
    return None


def _run(stream: DataFrame, mode: str, out_dir: str, result_of: Callable[[DataFrame, int], DataFrame]) -> str | None:
    """Run ``stream`` over everything available; return the latest result folder.

    Each micro-batch writes its result to a fresh attempt folder, so a
    micro-batch re-run after a failure never mixes with a partial write.
    """

    def save(batch: DataFrame, epoch: int) -> None:
        result_of(batch, epoch).write.parquet(f"{out_dir}/results/epoch={epoch}/{uuid.uuid4().hex[:12]}")

    query = (stream.writeStream.outputMode(mode).foreachBatch(save)
             .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return latest_result(stream.sparkSession, out_dir)


def count_changes_by_hour(feed: DataFrame, out_dir: str) -> DataFrame:
    """Run ``hourly_change_counts`` over what has landed; return the counts so far.

    A later run with the same ``out_dir`` goes on with the next feed files.
    """
    counts = hourly_change_counts(feed)
    found = _run(counts, "complete", out_dir, lambda batch, _: batch)
    spark = feed.sparkSession
    return spark.read.schema(counts.schema).parquet(found) if found else spark.createDataFrame([], counts.schema)


def alert_exploited_changes(feed: DataFrame, cursor: str | None, catalog_ids: DataFrame, out_dir: str) -> DataFrame:
    """Alert once for each changed record that is in the known-exploited catalog.

    Returns all alerts so far: cve_id, first_fetch_time and epoch, the
    micro-batch that raised the alert.  The new alerts of a micro-batch are the
    rows of its epoch; a record seen again keeps its epoch, also after a restart.
    The table never has more rows than the catalog.
    """
    spark = feed.sparkSession
    watched = broadcast_if_small(catalog_ids.select("cve_id").distinct())
    schema = "cve_id string, first_fetch_time string, epoch long"

    def alerts(batch: DataFrame, epoch: int) -> DataFrame:
        seen = exploited_changes(batch, cursor, watched).withColumn("epoch", F.lit(epoch).cast("long"))
        earlier = latest_result(spark, out_dir, before=epoch)
        if earlier is None:
            return seen
        return (spark.read.schema(schema).parquet(earlier).unionByName(seen).groupBy("cve_id")
                .agg(F.min("first_fetch_time").alias("first_fetch_time"), F.min("epoch").alias("epoch")))

    found = _run(feed, "append", out_dir, alerts)
    return spark.read.schema(schema).parquet(found) if found else spark.createDataFrame([], schema)


# --- query functions -----------------------------------------------------------

def hourly_change_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct changed records per hour, from a stream over the landed feed."""
    feed = read_feed_stream(spark, Landing(spark, base_dir).path(FEED_BATCHES))
    return count_changes_by_hour(feed, new_output_dir(spark, "hourly-changes"))


def exploited_change_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts for changed records in the latest catalog, from a stream over the landed feed."""
    landing = Landing(spark, base_dir)
    cursor = latest_run(landing.run_ledger())["cursor_fetch_time"]
    feed = read_feed_stream(spark, landing.path(FEED_BATCHES))
    alerts = alert_exploited_changes(feed, cursor, kev_source.latest_snapshot(landing.kev_entries()),
                                     new_output_dir(spark, "exploited-changes"))
    return alerts.select("cve_id", "first_fetch_time")
