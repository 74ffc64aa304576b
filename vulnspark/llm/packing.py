"""Pack tokenized documents into training sequences of a fixed length.

Documents longer than the window are cut at full windows, and what is left over
at half a window, so that at least two pieces fit into a sequence.  Short pieces
of one length are tied into bundles of up to half a window, so that rounding a
length up to its class costs little.  Shallow combinations of classes fill a window
exactly; non-negative least squares finds how often to use each so that together
they consume the histogram of bundles.  The counts are rounded down, and the
bundles that remain are packed greedily, largest first.

Only the histogram (one count per length) reaches the driver.  Pieces are numbered
within their length by counts per bucket, so they find their sequence without any
task that sees a whole length, even if a third of all pieces have the same.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnspark.llm.bpe import load_bpe
from vulnspark.llm.text import read_table, saved

WINDOW = 2048
END_ID = 1
CLASSES = 128
PIECES_PER_BUCKET = 20_000
PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def cut_points(length: int, window: int = WINDOW) -> list[int]:
    """Where the pieces of a document of ``length`` ids begin, and its end."""
    rest = length % window
    points = list(range(0, length, window))
    if rest > window // 2:
        points.append(length - rest + window // 2)
    return [*points, length]


def token_pieces(docs: DataFrame, window: int = WINDOW, tokenizer: str | None = None) -> DataFrame:
    """The pieces of every row of ``docs``: doc_id, start, length, ids_crc32, doc_tokens.

    A null text counts as an empty one; each document ends with one end id.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = load_bpe(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(bpe.encode(text or ""), END_ID).astype("<u4")
                points = cut_points(len(ids), window)
                rows += [(doc_id, a, b - a, zlib.crc32(ids[a:b].tobytes()), len(ids))
                         for a, b in zip(points, points[1:])]
            frame = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
            yield frame.assign(doc_id=pd.array(frame["doc_id"], "Int64"))

    plain = docs.select(docs["doc_id"].cast("string").alias("doc_id"), docs["text"])
    return plain.mapInPandas(cut, PIECE_SCHEMA)


def shallow_combinations(total: int) -> list[Counter]:
    """Class combinations that sum to ``total``: up to three pieces, or two classes repeated."""
    found = {(total,)}
    for a in range(1, total):
        for b in range(a, total - a + 1):
            c = total - a - b
            found.add((a, b) if c == 0 else tuple(sorted((a, b, c))))
        for i in range(1, total // a + 1):
            rest = total - a * i
            found.update((*[a] * i, *[b] * (rest // b)) for b in range(1, rest + 1) if rest % b == 0)
            if not rest:
                found.add((a,) * i)
    return [Counter(x) for x in sorted({tuple(sorted(x)) for x in found})]


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``x >= 0`` with the least ``|a x - b|``, by the active-set method."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gain = np.where(active, -np.inf, a.T @ (b - a @ x))
        best = int(np.argmax(gain))
        if gain[best] <= 1e-9 * max(1.0, float(np.abs(b).max())):
            break
        active[best] = True
        while True:
            trial = np.zeros_like(x)
            trial[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            falling = active & (trial <= 1e-12)
            if not falling.any():
                x = trial
                break
            step = np.min(x[falling] / np.maximum(x[falling] - trial[falling], 1e-300))
            x = x + step * (trial - x)
            active &= x > 1e-12
            x[~active] = 0
    return x


def plan_sequences(counts: np.ndarray) -> list[tuple[Counter, int]]:
    """(classes of a sequence, how many such sequences) that together use every piece once.

    ``counts[c]`` is the number of pieces of class ``c``; a class is at most the
    size of the window, ``len(counts) - 1``.
    """
    total, left, plan = len(counts) - 1, counts.astype(np.int64).copy(), []
    if left.sum():
        combinations = shallow_combinations(total)
        a = np.zeros((total, len(combinations)))
        for j, classes in enumerate(combinations):
            for c, n in classes.items():
                a[c - 1, j] = n
        solved = nonnegative_least_squares(a, left[1:].astype(float))
        for j in np.argsort(-solved):
            classes = combinations[j]
            times = int(min(np.floor(solved[j]), *(left[c] // n for c, n in classes.items())))
            if times > 0:
                plan.append((classes, times))
                for c, n in classes.items():
                    left[c] -= n * times
    while left.sum():
        room, classes = total, Counter()
        for c in range(total, 0, -1):
            if n := int(min(left[c], room // c)):
                classes[c] = n
                room -= n * c
        times = int(min(left[c] // n for c, n in classes.items()))
        plan.append((classes, times))
        for c, n in classes.items():
            left[c] -= n * times
    return plan


def tie_bundles(histogram: dict[int, int], window: int, classes: int) -> tuple[list[tuple], np.ndarray]:
    """Bundles of equally long pieces, and how many bundles each class has.

    ``histogram`` has the number of pieces of each length.  An entry (length, low, high,
    each, class, first) says that the pieces ranked [low, high) of a length are tied in
    bundles of ``each``, which are the bundles from ``first`` on of their class.
    """
    unit, counts, bundles = window // classes, np.zeros(classes + 1, np.int64), []
    for length, n in sorted(histogram.items()):
        each = max(1, window // 2 // length)
        whole = n - n % each
        for low, high, size in ((0, whole, each), (whole, n, n % each)):
            if low < high:
                c = -(-length * size // unit)
                bundles.append((length, low, high, size, c, int(counts[c])))
                counts[c] += (high - low) // size
    return bundles, counts


def pack_pieces(pieces: DataFrame, window: int = WINDOW, classes: int = CLASSES) -> DataFrame:
    """Add sequence_id and offset to every row of ``pieces`` (see ``token_pieces``)."""
    spark, pieces = pieces.sparkSession, saved(pieces, "token-pieces")
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    bundles, counts = tie_bundles(histogram, window, classes)

    # Bundles [begin, end) of a class go to sequences from `sequence` on, `together` of them to one sequence.
    intervals, used, sequence = [], Counter(), 0
    for combination, times in plan_sequences(counts):
        for c, together in combination.items():
            intervals.append((int(c), used[c], used[c] + together * times, sequence, int(together)))
            used[c] += together * times
        sequence += times
    intervals = spark.createDataFrame(intervals, "class int, begin long, end long, sequence long, together long")
    bundles = spark.createDataFrame(bundles, "length long, low long, high long, each long, class int, first long")
    buckets = spark.createDataFrame([(length, 1 + n // PIECES_PER_BUCKET) for length, n in histogram.items()],
                                    "length long, buckets long")

    # These tables are bounded by the window and the number of combinations, not by the data.
    dealt = (pieces.join(F.broadcast(buckets), "length")
             .withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.col("buckets"))))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("length", "bucket").count()
               .select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")))
    in_bucket = Window.partitionBy("length", "bucket").orderBy("doc_id", "start", "ids_crc32")
    ranked = (dealt.withColumn("rank", F.row_number().over(in_bucket) - 1).join(offsets, ["length", "bucket"])
              .withColumn("rank", F.col("rank") + F.col("before")))
    placed = (ranked.join(F.broadcast(bundles), "length").where("rank >= low and rank < high")
              .withColumn("bundle", F.expr("first + (rank - low) div each"))
              .join(F.broadcast(intervals), "class").where("bundle >= begin and bundle < end")
              .withColumn("sequence_id", F.expr("sequence + (bundle - begin) div together")))
    in_sequence = (Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "rank")
                   .rowsBetween(Window.unboundedPreceding, -1))
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(in_sequence), F.lit(0)).alias("offset"))


def pack_documents(docs: DataFrame, window: int = WINDOW, tokenizer: str | None = None) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text), cut and pack them: one row per piece.

    Rows with a null or repeated doc_id are packed each for itself.
    """
    return pack_pieces(token_pieces(docs, window, tokenizer), window)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``documents`` table packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, base_dir, "documents"))
