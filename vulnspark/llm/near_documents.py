"""Near-duplicate documents: groups linked by the Jaccard similarity of word shingles."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnspark.llm.hashing import WordHashes, window_hashes
from vulnspark.llm.similar_sets import shingle_signatures, similar_components
from vulnspark.llm.text import read_table, saved
from vulnspark.operators.components import connected_components
from vulnspark.session import broadcast_if_small

SHINGLE_WORDS = 5
PERCENT = 80
# Two documents at the least similarity share at least two of these bands with a probability above 0.99999.
BANDS, BAND_ROWS = 40, 5
KNOWN_WORDS = 500_000


def word_shingles(length: int = SHINGLE_WORDS):
    """A function from a text to the sorted hashes of its distinct ``length``-word shingles.

    A to Z count as a to z.  A shorter text has its whole word sequence as its
    only shingle, and a text without words has none.
    """
    hashes = WordHashes()

    def shingles(text: str) -> np.ndarray:
        if len(hashes) > KNOWN_WORDS:
            hashes.clear()
        items = hashes.of(text.encode().lower().split())
        return np.unique(window_hashes(items, min(length, len(items)))) if len(items) else items

    return shingles


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id.

    ``component_id`` is the least doc_id reachable over links, itself included.
    Rows without text or doc_id link with nothing.  Rows of one doc_id count as
    one document: what one of them links to, all do.
    """
    texts = docs.select(docs["doc_id"].alias("id"), F.coalesce(docs["text"], F.lit("")).alias("text"))
    keyed = texts.withColumn("id", F.coalesce("id", F.lit(-(1 << 63))))
    signatures = saved(shingle_signatures(keyed, word_shingles(), BANDS, BAND_ROWS)
                       .withColumn("id", F.when(F.col("id") != -(1 << 63), F.col("id"))), "document-signatures")
    # Texts with equal shingles are compared once, so a large group of copies is one text.
    firsts = saved(signatures.where("id is not null and n_shingles > 0").groupBy("digest")
                   .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")), "distinct-texts")
    copied = firsts.where("n > 1").select("digest", "first")
    named = signatures.join(broadcast_if_small(copied), "digest", "left").withColumn("first", F.coalesce("first", "id"))
    named = saved(named.select("id", "n_shingles", "keys", "first"), "named-signatures")
    shingles = word_shingles()
    components = similar_components(texts.where("id is not null"), named.where("id = first"),
                                    lambda several: [shingles(text) for text in several], percent)
    # An id with several texts joins what each of them belongs to.
    several = (named.where("id is not null").groupBy("id").agg(F.min("first").alias("a"), F.max("first").alias("b"))
               .where("a <> b").select("id"))
    same_id = saved(named.join(several, "id").select(F.col("id").alias("a"), F.col("first").alias("b")), "repeated-ids")
    if not same_id.isEmpty():
        components = connected_components(
            components.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(same_id))
    return (named.join(components, F.col("first") == F.col("node"), "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "first").alias("component_id")))


def keep_one_of_each_group(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` without near copies of documents with a smaller doc_id."""
    copies = (near_duplicates(docs, percent).where("component_id <> doc_id")
              .select(F.col("doc_id").alias("copy_id")).distinct())
    return docs.join(copies, docs["doc_id"] == copies["copy_id"], "left_anti")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
