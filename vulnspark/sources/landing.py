"""The landing zone: where the catalog's input tables are found.

A landing folder holds one Parquet dataset per table (``cve_records``,
``kev_entries``, ``feed_batches``, ``published_rows``, ``run_ledger``).  The
reader never infers anything from the data; Parquet carries the schema.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS = "cve_records"
KEV_ENTRIES = "kev_entries"
FEED_BATCHES = "feed_batches"
PUBLISHED_ROWS = "published_rows"
RUN_LEDGER = "run_ledger"


class Landing:
    """Readers for the tables of one landing folder."""

    def __init__(self, spark: SparkSession, base_dir: str, landed_by: dt.datetime | None = None,
                 catalogs: Column | None = None):
        """``landed_by`` shows records and feed files as they had landed at that time.

        ``catalogs`` is a condition on ``catalog_version`` that limits the known-exploited snapshots.
        """
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")
        self._landed_by = landed_by
        self._catalogs = catalogs

    def path(self, name: str) -> str:
        return os.path.join(self.base_dir, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def _landed(self, rows: DataFrame) -> DataFrame:
        return rows if self._landed_by is None else rows.where(F.col("landed_at") <= F.lit(self._landed_by))

    def records(self) -> DataFrame:
        """Landed record files: file_path, landed_at, source, body."""
        return self._landed(self.table(RECORDS))

    def kev_entries(self) -> DataFrame:
        """One row per entry of each known-exploited catalog snapshot."""
        entries = self.table(KEV_ENTRIES)
        return entries if self._catalogs is None else entries.where(self._catalogs)

    def feed_batches(self) -> DataFrame:
        """Change-feed batches as landed, one row per batch per feed file."""
        return self._landed(self.table(FEED_BATCHES))

    def published_rows(self) -> DataFrame:
        """The previous run's exported shards as an all-text table."""
        return self.table(PUBLISHED_ROWS)

    def run_ledger(self) -> DataFrame:
        """One row per earlier run, with its cursor and catalog version."""
        return self.table(RUN_LEDGER)


def as_landing(spark: SparkSession, source: str | Landing) -> Landing:
    """``source`` itself when it is a landing already, else the landing in that folder."""
    return source if isinstance(source, Landing) else Landing(spark, source)
