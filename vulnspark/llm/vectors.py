"""Link vectors that point almost the same way, by a join on parts of them.

Unit vectors with a cosine of at least t are at a squared distance of at most
2 - 2t.  After a rotation, which leaves distances alone, vectors are split into
blocks of dimensions, and the squared distance is split into equal budgets.  If
two vectors are close, they keep within the budget in at least one block.  Only
vectors that do are compared whole, so no link is missed.

The vectors of one label are dealt to groups of bounded size, and each pair of
groups is one piece of work.  A vector is therefore sent once per group of its
label, not once per block or cell.  Equal vectors take part once, with their number
as weight.  A pair of groups returns link counts and one edge per vector towards
the others it is connected with, never its pairs.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnspark.llm.text import read_table, saved
from vulnspark.operators.components import connected_components
from vulnspark.session import broadcast_if_small

LEAST_COSINE = 0.98
BLOCKS = 8
# Vectors of one group; a task holds two groups.
GROUP_VECTORS = 30_000
# Vectors compared at a time within a task.
ROWS, COLUMNS = 256, 2048


@lru_cache(maxsize=8)
def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def _units(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _block_factors(units: np.ndarray, blocks: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Two matrices per block, whose product is minus half the squared distance of each two vectors there."""
    left, right = [], []
    for part in np.array_split(units @ _rotation(units.shape[1]), min(blocks, units.shape[1]), axis=1):
        half = -(part ** 2).sum(1, keepdims=True) / 2
        one = np.ones_like(half)
        left.append(np.hstack([part, half, one]).astype(np.float32))
        right.append(np.ascontiguousarray(np.hstack([part, one, half]).T, np.float32))
    return left, right


def _local_components(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Least node reachable from each of ``n`` nodes over the edges a-b."""
    label = np.arange(n)
    while True:
        least = label.copy()
        np.minimum.at(least, a, label[b])
        np.minimum.at(least, b, label[a])
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _link_groups(units: np.ndarray, copies: np.ndarray, first: int, same: bool, least_cosine: float,
                 blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Per vector: the copies it is linked with, and the least vector it is connected with.

    The ``first`` vectors meet those after them, or each other when ``same``.
    """
    n = len(units)
    links, root = np.zeros(n, np.int64), np.arange(n)
    left, right = _block_factors(units, blocks)
    # Half the budget, with room for the rounding of single precision.
    budget = (1 - least_cosine) / len(left) + 1e-5
    for top in range(0, first, ROWS):
        rows = slice(top, min(top + ROWS, first))
        for start in range(top if same else first, n, COLUMNS):
            columns = slice(start, start + COLUMNS)
            nearest = left[0][rows] @ right[0][:, columns]
            for u, v in zip(left[1:], right[1:]):
                np.maximum(nearest, u[rows] @ v[:, columns], out=nearest)
            within = nearest >= -budget
            a, b = top + np.flatnonzero(within.any(1)), start + np.flatnonzero(within.any(0))
            if not len(a):
                continue
            linked = units[a] @ units[b].T >= least_cosine
            if same:
                linked &= a[:, None] < b
            i, j = np.nonzero(linked)
            i, j = a[i], b[j]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            apart = root[i] != root[j]
            if apart.any():
                root = _local_components(root[i[apart]], root[j[apart]], n)[root]
    return links, root


def link_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE, blocks: int = BLOCKS,
                 tile: int = GROUP_VECTORS) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding, label): vec_id, n_links, component_id, kept.

    Vectors are linked when their labels are equal and their cosine reaches
    ``least_cosine``.  Null, zero and non-finite vectors, and those without a label
    or id, link with nothing.  Repeated rows count once.  Rows that share a vec_id
    but not the rest are vectors of their own that belong together: their links
    are summed and they are in one component.  ``kept`` marks the least id of each
    component.  ``tile`` is the number of vectors in a group.
    """
    def finite(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    if vectors.schema["embedding"].dataType.simpleString() != "array<float>":
        vectors = vectors.withColumn("embedding", F.col("embedding").cast("array<double>"))
    # 128 bits of hashes stand for a vector, so that only one copy of each is moved.
    same = ["label", "size", "hash", "other_hash"]
    usable = (vectors.where("vec_id is not null and label is not null and size(embedding) > 0")
              .where(F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0))
              .select("vec_id", "label", "embedding", F.size("embedding").alias("size"), F.xxhash64("embedding").alias("hash"),
                      F.xxhash64(F.reverse("embedding"), F.lit(1)).alias("other_hash")))
    ids = saved(usable.select("vec_id", *same).distinct(), "vector-ids")
    copies = ids.groupBy(*same).agg(F.min("vec_id").alias("first_id"), F.count("vec_id").alias("copies"))
    different = saved(usable.groupBy(*same).agg(F.first("embedding").alias("embedding")).join(copies, same)
                      .withColumn("row_id", F.monotonically_increasing_id()), "different-vectors")

    groups = different.groupBy("label", "size").agg(F.ceil(F.count(F.lit(1)) / tile).alias("groups"))
    paired = (different.join(broadcast_if_small(groups), ["label", "size"])
              .withColumn("own", F.pmod(F.xxhash64("row_id"), F.col("groups")))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)))
              .select("label", "size", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"),
                      (F.col("own") <= F.col("other")).alias("first"), "row_id", "first_id", "copies", "embedding"))

    def compare(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("first", ascending=False, kind="stable")
        links, root = _link_groups(_units(frame["embedding"]), frame["copies"].to_numpy(), int(frame["first"].sum()),
                                   key[2] == key[3], least_cosine, blocks)
        ids, linked = frame["first_id"].to_numpy(), links > 0
        return pd.DataFrame({"row_id": frame["row_id"].to_numpy()[linked], "links": links[linked], "vec_id": ids[linked],
                             "root": ids[root[linked]]})

    links = saved(paired.groupBy("label", "size", "a", "b").applyInPandas(
        compare, "row_id long, links long, vec_id long, root long"), "vector-links")
    # Every usable vector with the different vector that stands for it.
    members = saved(ids.join(different.drop("embedding").join(
        links.groupBy("row_id").agg(F.sum("links").alias("links")), "row_id", "left"), same)
        .select("vec_id", "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")), "vector-members")
    counts = members.groupBy(F.col("vec_id").alias("linked_id")).agg(F.sum("links").alias("links"))
    components = connected_components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))
                                      .unionByName(members.select(F.col("vec_id").alias("a"), F.col("first_id").alias("b"))))
    return (vectors.select("vec_id").join(counts, F.col("vec_id") == F.col("linked_id"), "left")
            .join(components, F.col("vec_id") == F.col("node"), "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True))))


def near_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate vectors of the ``embeddings`` table."""
    return link_vectors(read_table(spark, base_dir, "embeddings"))
