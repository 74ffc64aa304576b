"""Queries over the landed change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vulnspark.operators import changes
from vulnspark.sources.feed import scan_change_feed
from vulnspark.sources.landing import Landing


def feed_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per usable changed-record item of every landed batch row."""
    items = scan_change_feed(Landing(spark, base_dir).feed_batches())
    return items.drop("list_order")


def feed_churn_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per changed record: distinct batches naming it, first and last time."""
    return changes.feed_churn(Landing(spark, base_dir).feed_batches())


def feed_file_lag_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed feed file: batches and delay after its newest batch."""
    return changes.feed_file_lag(Landing(spark, base_dir).feed_batches())
