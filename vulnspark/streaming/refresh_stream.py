"""The daily poll-and-resume refresh as a Structured Streaming query.

Each micro-batch holds the rows of newly landed feed files.  Feed batches at or
before the cursor at which the stream started are dropped, and so are copies of
those applied before; the rest, however late they land, are applied with the
same rules as the batch refresh.  IDs whose record has not landed yet are tried
again with every later micro-batch.  The micro-batch commits a ledger row that
moves the cursor.  The ledger row carries the stream epoch, so a micro-batch
replayed after a failure finds its epoch committed and changes nothing; the
stream's checkpoint makes a restarted query resume with the next file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnspark.functions.ids import DEFAULT_BAND_UPPERS
from vulnspark.functions.text import strict_date
from vulnspark.operators import changes
from vulnspark.plans.jobs import Store, join_path, current_published, merge_into_parts, total_after
from vulnspark.plans.refresh import RefreshPlan
from vulnspark.session import new_output_dir, run_concurrently
from vulnspark.sources.landing import FEED_BATCHES, Landing
from vulnspark.streaming.feed_stream import read_feed_stream

# What makes two landed copies of a feed batch the same batch.
BATCH_CONTENT = ["fetch_time", "new_items", "updated_items", "error_items"]


class StreamingRefresh:
    """Applies feed micro-batches to the catalog kept in ``out_dir``."""

    def __init__(self, spark: SparkSession, landing_dir: str, out_dir: str):
        self.spark = spark
        self.landing_dir = landing_dir
        self.landing = Landing(spark, landing_dir)
        self.store = Store(spark, out_dir)
        start = changes.latest_run(self.landing.run_ledger())
        self.start_cursor = start["cursor_fetch_time"]
        self.start_catalog = start["kev_catalog_version"]
        self.start_run_id = int(start["run_id"] or 0)

    def _state(self) -> tuple[str | None, str | None, DataFrame, int]:
        last = self.store.last_run()
        table = current_published(self.spark, self.store, self.landing.published_rows())
        if last is None:
            return self.start_cursor, self.start_catalog, table, self.start_run_id + 1
        return last["cursor_fetch_time"], last["kev_catalog_version"], table, int(last["run_id"]) + 1

    def apply(self, batch: DataFrame, epoch: int) -> None:
        """Apply one micro-batch of feed rows; a replayed epoch is a no-op.

        Only the ID-year parts of the table that the micro-batch touches are
        rewritten.
        """
        last = self.store.last_run()
        if last is not None and last.get("epoch") is not None and last["epoch"] >= epoch:
            return
        cursor, catalog, table, run_id = self._state()
        rows = batch.withColumn("content", F.xxhash64(*BATCH_CONTENT)).persist()
        applied = self.store.previous("applied")
        fresh = rows if applied is None else rows.join(applied, "content", "left_anti")
        contents = rows.select("content") if applied is None else rows.select("content").unionByName(applied)
        try:
            newest = rows.agg(F.max(F.nullif("fetch_time", F.lit(""))).alias("t"),
                              F.max("landed_at").alias("landed")).first()
            landed = newest["landed"] or dt.datetime.now(dt.timezone.utc)
            run_utc = landed.astimezone(dt.timezone.utc).replace(microsecond=0).isoformat()
            plan = RefreshPlan(self.spark, self.landing_dir, run_utc, batches=fresh, published=table,
                               retry_ids=self.store.previous("retry"), cursor=self.start_cursor,
                               previous_version=catalog, materialize=True)
            plan.prepare()
            run_dir = self.store.new_attempt(run_id)
            run_concurrently(lambda: plan.log.write.parquet(join_path(run_dir, "change_log")),
                             lambda: plan.unresolved.write.parquet(join_path(run_dir, "retry")),
                             lambda: contents.distinct().write.parquet(join_path(run_dir, "applied")))
            log = self.spark.read.parquet(join_path(run_dir, "change_log"))
            merge_into_parts(self.spark, self.store, run_dir, table, log, plan.classified,
                             plan.new_rows, plan.patches)
            by_type = {r["change_type"]: r["count"] for r in log.groupBy("change_type").count().collect()}
            total = total_after(last, table, by_type)
            new_cursor = max([c for c in (cursor, newest["t"]) if c is not None], default=None)
            self.store.commit({
                "run_id": run_id, "run_utc": dt.datetime.fromisoformat(run_utc), "run_mode": changes.DELTA,
                "added": by_type.get(changes.ADDED, 0), "updated": by_type.get(changes.UPDATED, 0),
                "removed": by_type.get(changes.REMOVED, 0), "total_rows": total, "suppressed": False,
                "cursor_fetch_time": new_cursor, "kev_catalog_version": plan.current_version,
                "band_uppers": list(DEFAULT_BAND_UPPERS), "location": run_dir, "epoch": epoch})
        finally:
            rows.unpersist()

    def run(self, feed_dir: str, files_per_trigger: int | None = None) -> None:
        """Process every landed feed file not yet consumed, then stop."""
        stream = read_feed_stream(self.spark, feed_dir, files_per_trigger)
        query = (stream.writeStream.foreachBatch(self.apply)
                 .option("checkpointLocation", join_path(self.store.root, "_stream_checkpoint"))
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def current_table(self) -> DataFrame:
        """The table after the last committed micro-batch: key, date_updated, KEV flag."""
        table = current_published(self.spark, self.store, self.landing.published_rows())
        return table.select("shard", "cve_id", strict_date(F.col("date_updated")).alias("date_updated"),
                            "cisa_kev")


def streamed_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The table after a stream over the landed feed, kept in a fresh output folder."""
    job = StreamingRefresh(spark, base_dir, new_output_dir(spark, "stream-refresh"))
    job.run(job.landing.path(FEED_BATCHES))
    return job.current_table()
