"""Mix sources to target weights by repeating or leaving out whole documents.

Each source has a target number of words.  A document is wanted
``target / source size`` times, which is rarely a whole number: the whole part
is taken for certain, the rest is the probability of one more copy.  Pivotal
rounding turns these probabilities into decisions.  It takes two documents,
moves probability from one to the other until one of them is at 0 or 1, settles
that one and goes on with the other.  Mass is counted in words, so the words
taken stay equal to the target all the way, but for one document per source.

The pairs form a tree: documents are dealt into small buckets, each bucket
leaves one undecided document, and the leftovers of many buckets meet in the
next level.  No group is ever larger than a bucket, whatever a source's share.
All random choices are hashes of the documents, so reruns agree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnspark.llm.text import WORD, bind, read_table, saved
from vulnspark.session import broadcast_if_small

MAX_COPIES = 3
BUCKET_DOCUMENTS = 64


def document_sizes(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, source, text_hash and size in words (0 for a null text)."""
    text = F.coalesce(docs["text"], F.lit(""))
    return docs.select(docs["doc_id"], docs["source"], F.xxhash64(text).alias("text_hash"),
                       F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"))


def source_targets(sizes: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Per source: mix_source, source_size and target, both in words.

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on,
    and share the words of all sources.  A target ends at ``max_copies`` times
    the source's size; what is above is shared out again by weight.  The result
    is the level at which ``least(limit, level * weight)`` adds up to all words:
    with sources sorted by limit per weight, those before some point are at
    their limit, and the rest share what these leave.  The windows below see
    one row per source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_limit = Window.orderBy("limit_per_weight", "place")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = Window.partitionBy(F.lit(1))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("place", F.row_number().over(by_name))
            .withColumn("weight", (F.col("place") - 1) % 3 + 1)
            .withColumn("limit", F.col("source_size") * float(max_copies))
            .withColumn("limit_per_weight", F.col("limit") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everywhere)
                                  - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                        / F.sum("weight").over(rest))
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("limit_per_weight"), F.col("level")))
                        .over(everywhere))
            .select(F.col("source").alias("mix_source"), "source_size",
                    F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target")))


def _uniform(*values: Column) -> Column:
    """A number in [0, 1) that depends on ``values`` alone."""
    return F.pmod(F.xxhash64(*values), F.lit(1 << 53)) / float(1 << 53)


def _settle_pair(a: Column, b: Column) -> Column:
    """Settle one of two undecided documents and keep the pair's words: (settled, extra, open).

    ``a.p * a.size + b.p * b.size`` stays the same.  Either ``a`` or ``b`` gets
    as much of it as it can hold, with the odds that keep both expectations.
    """
    def choose(mass: Column) -> Column:
        most, least = F.least(F.lit(1.0), mass / a["size"]), F.greatest(F.lit(0.0), (mass - b["size"]) / a["size"])
        favours_a = _uniform(a["doc_id"], b["doc_id"], a["text_hash"], b["text_hash"]) * (most - least) < a["p"] - least

        def outcome(settled: Column, extra: int, still_open: Column, p: Column) -> Column:
            return F.struct(settled.alias("settled"), F.lit(extra).alias("extra"),
                            still_open.withField("p", p).alias("open"))

        return (F.when(favours_a & (mass >= a["size"]), outcome(a, 1, b, (mass - a["size"]) / b["size"]))
                .when(favours_a, outcome(b, 0, a, mass / a["size"]))
                .when(mass >= b["size"], outcome(b, 1, a, (mass - b["size"]) / a["size"]))
                .otherwise(outcome(a, 0, b, mass / b["size"])))

    return bind(a["p"] * a["size"] + b["p"] * b["size"], choose)


def _round_buckets(units: DataFrame, buckets: Column) -> DataFrame:
    """One level of the tree: per source and bucket, the settled documents and the open one."""
    fields = ["size", "doc_id", "text_hash", "whole", "p"]
    grouped = (units.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_hash"), buckets))
               .groupBy("source", "source_size", "target", "bucket")
               .agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("units")))
    unit = grouped.schema["units"].dataType.elementType.simpleString()
    start = F.struct(F.array().cast(f"array<struct<unit:{unit},extra:int>>").alias("settled"),
                     F.get("units", F.lit(0)).alias("open"))

    def step(state: Column, b: Column) -> Column:
        return bind(_settle_pair(state["open"], b), lambda pair: F.struct(
            F.concat(state["settled"], F.array(F.struct(pair["settled"].alias("unit"), pair["extra"].alias("extra"))))
            .alias("settled"), pair["open"].alias("open")))

    rest = F.slice("units", F.lit(2), F.greatest(F.size("units") - 1, F.lit(0)))
    return grouped.select("source", "source_size", "target", F.aggregate(rest, start, step).alias("state"))


def mix_copies(sizes: DataFrame, max_copies: int = MAX_COPIES, bucket: int = BUCKET_DOCUMENTS) -> DataFrame:
    """How often the mix takes each row of ``sizes`` (see ``document_sizes``).

    Returns doc_id, text_hash, source, size, source_size, target and copies, one
    row per row of ``sizes``.  Documents without words are not taken.
    """
    sizes = saved(sizes, "mix-sizes")
    targets = broadcast_if_small(source_targets(sizes, max_copies), 100_000)
    wanted = F.col("target") / F.col("source_size")
    units = (sizes.join(targets, F.col("source").eqNullSafe(F.col("mix_source"))).drop("mix_source")
             .withColumn("whole", F.when(F.col("size") > 0, F.floor(wanted)).otherwise(0).cast("int"))
             .withColumn("p", F.when(F.col("size") > 0, wanted - F.floor(wanted)).otherwise(0.0)))
    columns = ["doc_id", "text_hash", "source", "size", "source_size", "target"]
    parts = [units.where("p = 0").select(*columns, F.col("whole").alias("copies"))]
    units = units.where("p > 0")
    per_source = units.groupBy("source").count()
    largest = per_source.agg(F.max("count")).first()[0] or 0
    while largest:
        buckets = -(-largest // bucket)
        level = saved(_round_buckets(units, F.lit(buckets)), "mix-level")
        settled = level.select("source", "source_size", "target", F.explode("state.settled").alias("s"))
        parts.append(settled.select("s.unit.doc_id", "s.unit.text_hash", "source", "s.unit.size", "source_size",
                                    "target", (F.col("s.unit.whole") + F.col("s.extra")).alias("copies")))
        units = level.select("source", "source_size", "target", "state.open.*")
        largest = buckets if buckets > 1 else 0
    last = (_uniform(F.lit("last"), F.col("doc_id"), F.col("text_hash")) < F.col("p")).cast("int")
    parts.append(units.select(*columns, (F.col("whole") + last).alias("copies")))
    return reduce(DataFrame.unionByName, parts)


def mix_documents(docs: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, with all their columns.

    Rows that share doc_id and text are interchangeable: their copies are added
    up and dealt out among them.
    """
    copies = (mix_copies(document_sizes(docs), max_copies)
              .groupBy(F.col("doc_id").alias("mix_id"), F.col("text_hash").alias("mix_hash"))
              .agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("rows"))
              .where("copies > 0"))
    # The document stays one value until the end, so its columns may have any names.
    whole = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), docs["doc_id"],
                        F.xxhash64(F.coalesce(docs["text"], F.lit(""))).alias("text_hash"))
    joined = whole.join(copies, F.col("doc_id").eqNullSafe(F.col("mix_id")) & (F.col("text_hash") == F.col("mix_hash")))
    place = F.row_number().over(Window.partitionBy("mix_id", "mix_hash").orderBy("text_hash"))
    share = F.floor((F.col("copies") + F.col("rows") - place) / F.col("rows"))
    counted = (joined.where("rows = 1").select("doc", "copies")
               .unionByName(joined.where("rows > 1").select("doc", share.alias("copies")).where("copies > 0")))
    return (counted.select("doc", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy"))
            .select("doc.*"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mix of the ``documents`` table: what it takes of each document, in words."""
    return (mix_copies(document_sizes(read_table(spark, base_dir, "documents")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"))
