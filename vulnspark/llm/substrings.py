"""Remove passages that stood earlier in the corpus, word for word.

Every window of 20 words is hashed.  A window is removed when the same hash also
starts earlier, and overlapping removed windows merge into maximal spans.

A corpus has about as many windows as words, so one row per window would be many
times its size.  Instead, documents form batches of neighbouring doc_ids, and each
batch sends every hash range its sorted distinct hashes in a few bytes each.  For
a range, the hashes of all batches are counted together; the answer is one bit per
hash: whether an earlier batch has it.  A window that fills a large part of the
corpus is thus sent once per batch at most.  The batches then hash their texts
again and cut what these bits and their own repeats say.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnspark.llm.hashing import WordHashes, pack_sorted, unpack_sorted, window_hashes
from vulnspark.llm.text import read_table

WINDOW_WORDS = 20
BATCH_CHARS = 8_000_000
RANGE_CHARS = 2_500_000
NO_ID = -(1 << 63)


class _Batch:
    """The documents of a batch in order, with the hashes of their windows."""

    def __init__(self, frame: pd.DataFrame, window: int):
        frame = frame.sort_values(["doc_id", "text"], kind="stable")
        self.doc_ids = frame["doc_id"].to_numpy()
        self.words = [text.encode().split() for text in frame["text"]]
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        hashes = WordHashes()
        items = np.concatenate([np.zeros(0, np.uint64), *(hashes.of(w) for w in self.words)])
        document = np.repeat(np.arange(len(self.sizes)), self.sizes)
        whole = document[:len(document) - window + 1] == document[window - 1:] if len(items) >= window else []
        self.starts = np.flatnonzero(whole)
        self.hashes = window_hashes(items, window)[self.starts]


def _range_bounds(bits: int) -> np.ndarray:
    """Least hash of each of the ``2**bits`` hash ranges but the first."""
    return np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.zeros(0, np.uint64)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, batch_chars: int = BATCH_CHARS,
                             range_chars: int = RANGE_CHARS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, the removed spans and the text kept.

    ``removed_starts`` and ``removed_ends`` are word positions of maximal spans,
    ends excluded.  ``kept_text`` has the kept words joined by one space.
    Earlier means a smaller doc_id, or the same document at an earlier word; a
    missing doc_id comes first, and rows of one doc_id count in the order of
    their texts.  A null text has no words.
    """
    spark = docs.sparkSession
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    n_batches = 1 + chars // batch_chars
    bits = int(chars // range_chars).bit_length()
    edges = [i / n_batches for i in range(1, n_batches)]
    bounds = docs.agg(F.percentile_approx("doc_id", edges, 20 * n_batches)).first()[0] if edges else None
    bounds = np.array(bounds or [], np.int64)

    @F.pandas_udf("long")
    def batch_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(), "right"))

    doc_id = F.coalesce(docs["doc_id"], F.lit(NO_ID)).alias("doc_id")
    placed = docs.select(doc_id, F.coalesce(docs["text"], F.lit("")).alias("text"))
    # Both uses below read the same exchange.
    placed = (placed.withColumn("batch", batch_of("doc_id"))
              .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "batch"))

    def send(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        hashes = np.unique(_Batch(frame, window).hashes)
        parts = np.split(hashes, np.searchsorted(hashes, _range_bounds(bits)))
        rows = [(i, key[0], pack_sorted(part)) for i, part in enumerate(parts) if len(part)]
        return pd.DataFrame(rows, columns=["hash_range", "batch", "hashes"])

    def count(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("batch")
        parts = [unpack_sorted(x) for x in frame["hashes"]]
        hashes = np.concatenate(parts)
        order = np.argsort(hashes, kind="stable")
        ordered = hashes[order]
        earlier = np.zeros(len(hashes), bool)
        earlier[order[1:]] = ordered[1:] == ordered[:-1]
        flags = np.split(earlier, np.cumsum([len(p) for p in parts])[:-1])
        rows = [(batch, key[0], np.packbits(f).tobytes()) for batch, f in zip(frame["batch"], flags) if f.any()]
        return pd.DataFrame(rows, columns=["batch", "hash_range", "earlier"])

    def cut(frame: pd.DataFrame, flags: pd.DataFrame) -> pd.DataFrame:
        batch = _Batch(frame, window)
        hashes, first, place = np.unique(batch.hashes, return_index=True, return_inverse=True)
        earlier = np.zeros(len(hashes), bool)
        ends = np.concatenate([[0], np.searchsorted(hashes, _range_bounds(bits)), [len(hashes)]])
        for i, packed in zip(flags["hash_range"], flags["earlier"]):
            n = ends[i + 1] - ends[i]
            earlier[ends[i]:ends[i + 1]] = np.unpackbits(np.frombuffer(packed, np.uint8), count=n)
        repeated = earlier[place]
        repeated |= first[place] != np.arange(len(place))
        depth = np.zeros(batch.sizes.sum() + 1, np.int64)
        np.add.at(depth, batch.starts[repeated], 1)
        np.add.at(depth, batch.starts[repeated] + window, -1)
        keep = np.cumsum(depth)[:-1] == 0
        return pd.DataFrame(list(_documents(batch, keep)), columns=[
            "doc_id", "n_words", "removed_starts", "removed_ends", "kept_text"])

    sent = placed.groupBy("batch").applyInPandas(send, "hash_range long, batch long, hashes binary")
    flags = sent.groupBy("hash_range").applyInPandas(count, "batch long, hash_range long, earlier binary")
    schema = "doc_id long, n_words long, removed_starts array<long>, removed_ends array<long>, kept_text string"
    result = placed.groupBy("batch").cogroup(flags.groupBy("batch")).applyInPandas(cut, schema)
    return result.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))


def _documents(batch: _Batch, keep: np.ndarray) -> Iterator[tuple]:
    """Result rows of a batch; ``keep`` has one flag per word of the batch."""
    end = 0
    for doc_id, words, size in zip(batch.doc_ids, batch.words, batch.sizes):
        kept, end = keep[end:end + size], end + size
        steps = np.diff(np.concatenate([[1], kept.astype(np.int8), [1]]))
        starts, ends = np.flatnonzero(steps < 0), np.flatnonzero(steps > 0)
        text = b" ".join(compress(words, kept.tolist()) if len(starts) else words)
        yield doc_id, size, starts, ends, text.decode()


def unrepeated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of the ``documents`` table without repeated passages, as counts and a digest."""
    kept = remove_repeated_passages(read_table(spark, base_dir, "documents"))
    removed = F.aggregate(F.zip_with("removed_starts", "removed_ends", lambda a, b: b - a), F.lit(0).cast("long"),
                          lambda total, n: total + n)
    return kept.select("doc_id", "n_words", removed.alias("n_removed"),
                       F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))
