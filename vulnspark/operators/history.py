"""The history of every record: periods in which its content stayed the same."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulnspark.operators.flatten import RECORD_COLUMNS, flatten_documents

PUBLISHED = "PUBLISHED"


def record_versions(scanned: DataFrame) -> DataFrame:
    """One version per record ID and landing time, with its state and, if published, its catalog columns.

    Of files that landed at the same time, the one with the greatest path, then
    text, counts.  Files are dealt by ID once; the aggregation and the comparison of
    neighbouring versions both use that partitioning.
    """
    valid = scanned.where(F.col("valid") & F.col("cve_id").isNotNull())
    parts = int(scanned.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chosen = (valid.repartition(parts, "cve_id").groupBy("cve_id", "landed_at")
              .agg(F.max(F.struct("file_path", "body", "state")).alias("file")))
    published = F.col("file.state") == PUBLISHED
    # Only published bodies are parsed again.
    documents = chosen.select("cve_id", "landed_at", F.col("file.state").alias("state"),
                              F.when(published, F.col("file.body")).alias("body"))
    flat = flatten_documents(documents, keep=("cve_id", "landed_at", "state"))
    return flat.select("cve_id", "landed_at", "state",
                       *[F.when(F.col("state") == PUBLISHED, F.col(c)).alias(c) for c in RECORD_COLUMNS])


def record_periods(versions: DataFrame) -> DataFrame:
    """Join neighbouring versions (cve_id, landed_at and content columns) of equal content into periods.

    A period lasts from ``valid_from`` until the next one begins (``valid_to``, null
    for the last).  Null equals null.  Content that returns later is a new period.
    """
    content = [c for c in versions.columns if c not in ("cve_id", "landed_at")]
    in_time = Window.partitionBy("cve_id").orderBy("landed_at")
    state = F.struct(*content)
    before = F.lag(F.struct(state.alias("content"))).over(in_time)
    starts = (versions.withColumn("before", before)
              .where(F.col("before").isNull() | ~F.col("before.content").eqNullSafe(state)))
    return starts.select("cve_id", F.row_number().over(in_time).alias("version"), F.col("landed_at").alias("valid_from"),
                         F.lead("landed_at").over(in_time).alias("valid_to"), *content)


def content_as_of(periods: DataFrame, instant) -> DataFrame:
    """The period of each record that held at ``instant``; records that had not landed by then give no row."""
    at = F.lit(instant).cast("timestamp")
    return periods.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def record_history(scanned: DataFrame) -> DataFrame:
    """Every period of every record of a scanned landing."""
    return record_periods(record_versions(scanned))
