"""Audits of the refreshed table: what refreshes missed, and whether a replay changes anything."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnspark.functions.ids import band_of_id
from vulnspark.functions.lists import capped_list, unpack
from vulnspark.operators import changes
from vulnspark.operators.compare import compare_tables
from vulnspark.operators.layout import EXPORT_COLUMNS, export_text
from vulnspark.plans.jobs import rebuild_rows
from vulnspark.plans.refresh import RefreshPlan
from vulnspark.session import saved

KEY = ["shard", "cve_id"]
CONTENT = EXPORT_COLUMNS[1:]


def table_drift(refreshed: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Rows that refreshes have missed, kept too long or left outdated, compared with a rebuild.

    Both are text tables with a shard; the key is (shard, cve_id).
    """
    return compare_tables(refreshed, rebuilt, KEY, CONTENT)


def refresh_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """The refreshed table of a landing against a rebuild from the same landing."""
    merged = RefreshPlan(spark, base_dir).prepare().merged
    # Stored rows have their long lists cut already.
    cut = F.when(F.col("origin") == changes.ORIGIN_NEW, capped_list(unpack(F.col("cpes")))).otherwise(F.col("cpes"))
    rebuilt = (export_text(rebuild_rows(spark, base_dir)).withColumn("shard", band_of_id(F.col("cve_id")))
               .withColumn("cpes", capped_list(unpack(F.col("cpes")))))
    return table_drift(merged.withColumn("cpes", cut), rebuilt)


def replay_report(before: DataFrame, first: DataFrame, replayed: DataFrame, first_log: DataFrame,
                  replay_log: DataFrame) -> DataFrame:
    """Per shard: rows and changes of a refresh and of its replay, and whether the replay changed nothing.

    ``before``, ``first`` and ``replayed`` are the table before the refresh, after it
    and after the replay; the logs have change_type and shard.
    """
    types = (changes.ADDED, changes.UPDATED, changes.REMOVED)

    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).withColumn("what", F.lit(name))

    def changed(log: DataFrame, prefix: str) -> DataFrame:
        return (log.groupBy("shard", "change_type").agg(F.count(F.lit(1)).alias("n"))
                .select("shard", "n", F.concat(F.lit(prefix), "change_type").alias("what")))

    tables = {"rows_before": before, "rows_after": first, "rows_replayed": replayed}
    altered = compare_tables(replayed, first, KEY, CONTENT)
    parts = [counted(rows, name) for name, rows in tables.items()]
    parts += [changed(first_log, ""), changed(replay_log, "replay_"), counted(altered, "altered")]
    names = [*tables, *types, *(f"replay_{t}" for t in types), "altered"]
    totals = reduce(DataFrame.unionByName, parts).groupBy("shard").agg(
        *[F.coalesce(F.sum(F.when(F.col("what") == name, F.col("n"))), F.lit(0)).alias(name) for name in names])
    return (totals.where(F.greatest(*tables) > 0)
            .withColumn("holds", (F.col("replay_added") == 0) & (F.col("replay_removed") == 0) & (F.col("altered") == 0)))


def refresh_replay_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh a landing's table, apply the same feed and catalog again, and compare."""
    first = RefreshPlan(spark, base_dir).prepare()
    after = saved(first.merged.drop("origin"), "refreshed")
    again = RefreshPlan(spark, first.landing, published=after).prepare()
    replayed = saved(again.merged.drop("origin"), "replayed")
    return replay_report(first.published, after, replayed, first.log, again.log)
