"""Global positions and connected components at sizes where partitions matter."""

from __future__ import annotations

from pyspark.sql import functions as F

from vulnspark.operators.components import connected_components
from vulnspark.operators.ordering import with_position


def test_positions_are_gapless_and_ordered_on_many_rows(spark):
    n = 300_000
    rows = spark.range(n).select(((F.col("id") * 7919) % n).alias("key"), F.uuid().alias("extra"))
    wrong = with_position(rows, [F.col("key")]).where(F.col("position") != F.col("key") + 1)
    assert wrong.count() == 0
    assert with_position(rows, [F.col("key")]).select("position").distinct().count() == n


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i + 1, i) for i in range(50)]
    star = [(100, 100 + i) for i in range(1, 30)]
    edges = spark.createDataFrame(chain + star + [(200, 200), (300, None)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(51), 0), **dict.fromkeys(range(100, 130), 100)}
