"""Ordering operators: natural ID order, global positions and bounded top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnspark.functions.ids import natural_key
from vulnspark.session import saved


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number the rows 1..n in ``order`` without funnelling them through one task.

    Rows are range-partitioned and sorted on the order.  Inside a partition the
    row number is the low bits of ``monotonically_increasing_id``, whose high
    bits are the partition's number.  These numbered rows are written once: range
    bounds come from a sample, so a second pass could cut the partitions
    elsewhere.  Each row is then shifted by the row counts of the partitions
    before it.  ``order`` must be a total order (end it with a unique column) for
    the numbering to be repeatable.
    """
    # Without a fixed number, adaptive execution merges neighbouring ranges that are small.
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = saved(ranged.withColumn("_mid", F.monotonically_increasing_id()), "numbered-rows")
    local = (numbered.withColumn("_part", F.shiftright("_mid", 33))
             .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)) + 1))
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_rows").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    # One row per shuffle partition: bounded by the partition count, not the data.
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_mid", "_part", "_local", "_offset"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank 1..k.

    The limit plans as a per-partition top-k followed by a merge of at most
    ``k`` rows per partition, so the final numbering touches ``k`` rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def natural_order(ids: DataFrame, column: str = "cve_id") -> DataFrame:
    """Each distinct ID with its position 1..n in natural order."""
    distinct = ids.select(column).where(F.col(column).isNotNull()).distinct()
    return with_position(distinct, [natural_key(F.col(column))])
