"""Link texts whose shingle sets are alike, without comparing all of them.

1. MinHash bands deal similar texts into common buckets.
2. Each bucket names its least id as pivot.  Texts and their pivot meet on a shelf,
   a group of bounded size; the members of a large bucket are spread over many.
3. On a shelf, texts become points: their shingles fall into hash groups, and the
   number of shingles in each group is a coordinate.  The points form a small
   R-tree.  Two sets share at most the sum of the smaller coordinates, so pairs of
   boxes, then pairs of points, that cannot reach the similarity are skipped, and
   the others are verified on the sets themselves.
4. Afterwards most members of a bucket are in one component.  Each of the others
   may still be similar to a member other than the pivot.  In a second pass, the
   members of the component stay on one shelf each, and the few others visit all
   of its shelves.

Links leave a shelf as one edge per component, and components are found by Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulnspark.llm.hashing import band_keys, minhash
from vulnspark.llm.text import saved
from vulnspark.operators.components import connected_components
from vulnspark.session import broadcast_if_small

GROUPS = 64
LEAF_POINTS = 16
SHELF_TEXTS = 300


def shingle_signatures(texts: DataFrame, shingles: Callable[[str], np.ndarray], bands: int, rows: int) -> DataFrame:
    """Per row of ``texts`` (id, text): id, n_shingles, one key per band (none for an empty set) and the set's digest."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Parts keep the shingles of a batch of long texts within a few megabytes.
            for part in np.array_split(np.arange(len(batch)), 1 + int(batch["text"].str.len().sum()) // 1_000_000):
                own = batch.iloc[part]
                sets = [shingles(text) for text in own["text"]]
                sizes = np.array([len(s) for s in sets], np.int64)
                keys: list = [[]] * len(sets)
                if full := np.flatnonzero(sizes).tolist():
                    starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                    found = band_keys(minhash(np.concatenate([sets[i] for i in full]), starts, bands * rows), bands)
                    for i, row in zip(full, found):
                        keys[i] = row
                yield pd.DataFrame({"id": own["id"], "n_shingles": sizes, "keys": keys,
                                    "digest": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]})

    return texts.select("id", "text").mapInPandas(sign, "id long, n_shingles long, keys array<long>, digest binary")


def link_similar(sets: list[np.ndarray], percent: int, parts: np.ndarray) -> np.ndarray:
    """Give sorted ``sets`` with 100 * shared >= percent * united the same part; returns the least of joined ``parts``.

    Sets that are in one part already are not compared.
    """
    parts, sizes = parts.copy(), np.array([len(s) for s in sets])
    points = np.stack([np.bincount((s % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS) for s in sets]).astype(np.int32)
    order = np.lexsort([*points.T[:4], sizes])
    order = order[sizes[order] > 0]
    leaves = [order[i:i + LEAF_POINTS] for i in range(0, len(order), LEAF_POINTS)]
    corners = np.array([points[leaf].max(0) for leaf in leaves])
    least = np.array([sizes[leaf].min() for leaf in leaves])

    def reachable(most_shared: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        return (100 + percent) * most_shared >= percent * summed_sizes

    for n, leaf in enumerate(leaves):
        near = reachable(np.minimum(corners[n], corners[n:]).sum(1), least[n] + least[n:])
        others = np.concatenate([leaves[n + k] for k in np.flatnonzero(near)])
        apart = parts[leaf][:, None] != parts[others]
        if not apart.any():
            continue
        most_shared = np.minimum(points[leaf][:, None], points[others]).sum(2)
        apart &= reachable(most_shared, sizes[leaf][:, None] + sizes[others])
        for i in np.flatnonzero(apart.any(1)):
            a = leaf[i]
            rivals = others[apart[i] & (parts[others] != parts[a])]
            if len(rivals):
                theirs = np.concatenate([sets[b] for b in rivals])
                at = np.minimum(np.searchsorted(sets[a], theirs), sizes[a] - 1)
                shared = np.add.reduceat(sets[a][at] == theirs, np.cumsum(sizes[rivals]) - sizes[rivals], dtype=np.int64)
                joined = np.append(parts[rivals[reachable(shared, sizes[a] + sizes[rivals])]], parts[a])
                if len(joined) > 1:
                    parts[np.isin(parts, joined)] = joined.min()
    return parts


def _pivot_shelves(pairs: DataFrame) -> DataFrame:
    """id and shelf such that every ``y`` meets its pivot ``x``; a pivot with many partners stands on several."""
    per_x = pairs.groupBy("x").agg(F.ceil(F.count("y") / SHELF_TEXTS).alias("chunks"))
    shelves = 1 + pairs.count() // SHELF_TEXTS
    chunk = F.pmod(F.xxhash64("y"), F.col("chunks"))
    met = pairs.join(per_x, "x").select("x", "y", F.pmod(F.xxhash64("x", chunk), F.lit(shelves)).alias("shelf"))
    return met.select("shelf", F.col("y").alias("id")).unionByName(met.select("shelf", F.col("x").alias("id"))).distinct()


def _visiting_shelves(members: DataFrame) -> DataFrame:
    """id, part and shelf for the second pass over the ``members`` (key, id, part) of buckets with several parts.

    Buckets whose largest part is the same form a group.  The texts of that part, the
    hosts, are dealt to blocks, and so are all others, the guests.  A shelf has one
    block of each, and guests also meet guests.  While the guests fit in one block,
    each host stands on one shelf.
    """
    largest = (members.groupBy("key", "part").count().groupBy("key")
               .agg(F.max_by("part", F.struct("count", "part")).alias("host_part")))
    groups = saved(members.join(largest, "key").select("host_part", "id", "part").distinct()
                   .withColumn("hosts", F.col("part") == F.col("host_part")), "similar-groups")
    blocks = groups.groupBy("host_part").agg(F.ceil(F.count_if("hosts") / SHELF_TEXTS).alias("host_blocks"),
                                             F.ceil(F.count_if(~F.col("hosts")) / SHELF_TEXTS).alias("guest_blocks"))
    placed = groups.join(blocks, "host_part").withColumn(
        "block", F.pmod(F.xxhash64("id"), F.when(F.col("hosts"), F.col("host_blocks")).otherwise(F.col("guest_blocks"))))
    with_hosts = placed.select("id", "part", "host_part", "block", "hosts", "host_blocks", "guest_blocks", F.explode(F.sequence(
        F.lit(0), F.when(F.col("hosts"), F.col("guest_blocks")).otherwise(F.col("host_blocks")) - 1)).alias("other"))
    host, guest = (F.when(F.col("hosts") == own, F.col("block")).otherwise(F.col("other")) for own in (True, False))
    # Groups that need one shelf share it with others.
    small = (F.col("host_blocks") == 1) & (F.col("guest_blocks") == 1)
    shelves = with_hosts.select("id", "part", F.when(small, F.pmod(F.xxhash64("host_part"), F.lit(1 + groups.count() // SHELF_TEXTS)))
                                .otherwise(F.xxhash64("host_part", host, guest)).alias("shelf")).distinct()
    # With one block of guests, they have all met next to the first hosts.
    among_guests = (placed.where(~F.col("hosts") & (F.col("guest_blocks") > 1))
                    .select("id", "part", "host_part", "block", F.explode(F.sequence(F.lit(0), F.col("guest_blocks") - 1)).alias("other"))
                    .select("id", "part", F.xxhash64("host_part", F.lit(-1), F.least("block", "other"), F.greatest("block", "other"))
                            .alias("shelf")))
    return shelves.unionByName(among_guests)


def _compare(texts: DataFrame, routes: DataFrame, shingles: Callable[[list[str]], list[np.ndarray]], percent: int,
             repeated_ids: bool) -> DataFrame:
    """Edges (a, b) between the parts of similar texts on each shelf; ``routes`` has id, part and shelf."""
    routes = saved(routes.select(F.col("id").alias("route_id"), "part", "shelf"), "similar-routes")
    routed = (texts.join(broadcast_if_small(routes, 1_000_000), F.col("id") == F.col("route_id"))
              .select("id", "text", "part", "shelf"))
    if repeated_ids:
        routed = routed.groupBy("id", "part", "shelf").agg(F.min("text").alias("text"))

    def link(frame: pd.DataFrame) -> pd.DataFrame:
        before = frame["part"].to_numpy()
        after = link_similar(shingles(frame["text"].tolist()), percent, before)
        return pd.DataFrame({"a": before, "b": after})[before != after].drop_duplicates()

    return saved(routed.groupBy("shelf").applyInPandas(link, "a long, b long"), "similar-links")


def similar_components(texts: DataFrame, signatures: DataFrame, shingles: Callable[[list[str]], list[np.ndarray]],
                       percent: int = 80, repeated_ids: bool = False) -> DataFrame:
    """Components (node, component) of texts (id, text) linked by 100 * shared >= percent * united shingles.

    ``signatures`` has the id and band keys of each text (see ``shingle_signatures``), and ``shingles`` gives the sorted
    set of each of several texts.  Texts without links do not
    appear.  With ``repeated_ids``, rows of one id hold the same text.
    """
    in_bucket = Window.partitionBy("key")
    members = saved(signatures.where("id is not null").select("id", F.explode("keys").alias("key"))
                    .withColumn("pivot", F.min("id").over(in_bucket)).withColumn("last", F.max("id").over(in_bucket))
                    .where("pivot <> last").select("key", "pivot", "id"), "similar-members")
    first = saved(members.where("id <> pivot").select(F.col("pivot").alias("x"), F.col("id").alias("y")).distinct(),
                  "similar-pairs")
    links = _compare(texts, _pivot_shelves(first).withColumn("part", F.col("id")), shingles, percent, repeated_ids)
    components = saved(connected_components(links), "similar-components")

    labelled = saved(members.join(components, F.col("id") == F.col("node"), "left")
                     .select("key", "id", F.coalesce("component", "id").alias("part")).distinct(), "similar-parts")
    mixed = labelled.groupBy("key").agg(F.min("part").alias("p"), F.max("part").alias("q")).where("p <> q").select("key")
    more = _compare(texts, _visiting_shelves(labelled.join(mixed, "key")), shingles, percent, repeated_ids)
    if more.isEmpty():
        return components
    return connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))
