"""Align the tokens of two tokenizers on the same text, and count which ones end together.

Where tokens of both tokenizers end at the same byte, the text is cut into groups,
and the two tokens that end there are linked.  How often a pair of ids is linked
over the whole corpus tells how firmly the two vocabularies correspond.

Counting goes outside memory, in sorted runs:

1. Documents are encoded in blocks.  A block's pairs are dealt by the second
   tokenizer's id over a fixed number of ranges (a radix partition), sorted and
   written as compressed runs, together with the documents they stand in.
2. The runs of a range are merged through a heap, first in portions, then all, and
   equal pairs are added up.  They arrive ordered by the second tokenizer's id, so
   the largest count of each id is known as soon as its last pair has passed.
3. The blocks are read once more and hand the counts back to their documents.

Two tokens that end together are equal or one is the end of the other.  The number
of distinct pairs is therefore bounded by the vocabularies, whatever the size of
the corpus, and the finished counts can be sent to all tasks.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnspark.llm.bpe import load_bpe
from vulnspark.llm.text import read_table, saved

RANGES = 16
# Characters of text whose pairs are sorted together.
BLOCK_CHARS = 8_000_000
# A pair is one number: the second tokenizer's id above the first's.
SHIFT = 32

BLOCKS = """docs array<struct<doc_id: long, n_a: long, n_b: long, n_groups: long, groups_sha256: string>>,
            pairs array<binary>, places array<binary>"""
ALIGNED = """doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long,
             groups_sha256 string"""


class Aligner:
    """Cuts a text into the groups in which the tokens of two vocabularies end together."""

    def __init__(self, byte_bpe: str, pieces: str):
        self._a, self._b = load_bpe(byte_bpe), sentencepiece.SentencePieceProcessor(model_file=pieces)
        self._bytes_b = [
            bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self._b.id_to_piece, range(self._b.get_piece_size())))]
        self._width_b = np.array([len(piece) for piece in self._bytes_b])
        # Each id as it is written inside a group and at its side's end, for both sides.
        self._first_b = 2 * len(self._a.width)
        self._written = [f"{i}{end}" for i in range(len(self._a.width)) for end in ",|"]
        self._written += [f"{i}{end}" for i in range(len(self._bytes_b)) for end in ",;"]

    def align(self, text: str) -> tuple[np.ndarray, str, int, int]:
        """The linked pairs of ``text`` in order, its groups as text, and the numbers of tokens on both sides.

        A text that is empty, or that a vocabulary does not give back unchanged, has none.
        """
        a, b = self._a.encode_plain(" " + text).astype(np.int64), self._b.encode(text)
        given = (" " + text).encode()
        if (not text or b"".join(map(self._bytes_b.__getitem__, b)) != given
                or b"".join(map(self._a.tokens.__getitem__, a.tolist())) != given):
            return np.zeros(0, np.int64), "", 0, 0
        b = np.array(b, np.int64)
        ends_a, ends_b = np.cumsum(self._a.width[a]), np.cumsum(self._width_b[b])
        ends = np.zeros((2, len(given) + 1), bool)
        ends[0, ends_a] = ends[1, ends_b] = True
        last_a, last_b = ends[1, ends_a], ends[0, ends_b]
        # A group has the tokens of the first side, then those of the second.
        passed_a, passed_b = (np.append(0, np.flatnonzero(last) + 1) for last in (last_a, last_b))
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + passed_b[np.cumsum(last_a) - last_a]] = 2 * a + last_a
        order[np.arange(len(b)) + passed_a[np.cumsum(last_b) - last_b + 1]] = self._first_b + 2 * b + last_b
        groups = "".join(map(self._written.__getitem__, order.tolist()))[:-1]
        return b[last_b] << SHIFT | a[last_a], groups, len(a), len(b)


@lru_cache(maxsize=1)
def load_aligner(byte_bpe: str | None, pieces: str | None) -> Aligner:
    """The aligner of two vocabulary files; by default those in the folder that ``TOKENIZER_DIR`` names."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    return Aligner(byte_bpe or os.path.join(folder, "byte_bpe_50k.json"),
                   pieces or os.path.join(folder, "piece_bpe_32k.model"))


def write_run(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers as one compressed run."""
    table = pa.record_batch([pa.array(c) for c in columns], names=[str(i) for i in range(len(columns))])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as stream:
        stream.write_batch(table)
    return zstandard.compress(sink.getvalue().to_pybytes(), 1)


def read_run(run: bytes) -> list[np.ndarray]:
    with pa.ipc.open_stream(zstandard.decompress(run)) as stream:
        return [c.to_numpy() for c in stream.read_all().columns]


def merged_counts(runs: list[bytes]) -> Iterator[tuple[int, int]]:
    """Each pair of the sorted ``runs`` once, in order, with its counts added up."""
    entries = heapq.merge(*(zip(*(c.tolist() for c in read_run(run))) for run in runs))
    for pair, same in groupby(entries, key=lambda entry: entry[0]):
        yield pair, sum(count for _, count in same)


def aligned_blocks(docs: DataFrame, byte_bpe: str | None, pieces: str | None) -> DataFrame:
    """Blocks of documents with their alignment and, per range of ids, the runs of their pairs.

    The runs in ``pairs`` have each distinct pair and its count.  Those in ``places``
    say where it stands: number of the pair in its run, place of the document in the
    block, and how often the pair is linked there.
    """

    def pack(rows: list[tuple], found: list[np.ndarray]) -> dict:
        pairs = np.concatenate(found) if found else np.zeros(0, np.int64)
        place = np.repeat(np.arange(len(found)), [len(f) for f in found])
        order = np.lexsort((place, pairs))
        pairs, place = pairs[order], place[order]
        new = np.flatnonzero((np.diff(pairs, prepend=-1) != 0) | (np.diff(place, prepend=-1) != 0))
        times, pairs, place = np.diff(np.append(new, len(pairs))), pairs[new], place[new]
        runs = []
        for part in range(RANGES):
            own = np.flatnonzero((pairs >> SHIFT) % RANGES == part)
            distinct, entry = np.unique(pairs[own], return_inverse=True)
            counts = np.zeros(len(distinct), np.int64)
            np.add.at(counts, entry, times[own])
            runs.append((write_run(distinct, counts), write_run(entry, place[own], times[own])))
        return {"docs": [dict(zip(("doc_id", "n_a", "n_b", "n_groups", "groups_sha256"), row)) for row in rows],
                "pairs": [r[0] for r in runs], "places": [r[1] for r in runs]}

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, rows, found, chars = load_aligner(byte_bpe, pieces), [], [], 0
        schema = pa.schema([
            ("docs", pa.list_(pa.struct([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
                                         ("n_groups", pa.int64()), ("groups_sha256", pa.string())]))),
            ("pairs", pa.list_(pa.binary())), ("places", pa.list_(pa.binary()))])
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = text.as_py() or ""
                pairs, groups, n_a, n_b = aligner.align(text)
                digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
                rows.append((doc_id, n_a, n_b, len(pairs), digest))
                found.append(pairs)
                chars += len(text)
                if chars > BLOCK_CHARS:
                    yield pa.RecordBatch.from_pylist([pack(rows, found)], schema)
                    rows, found, chars = [], [], 0
        if rows:
            yield pa.RecordBatch.from_pylist([pack(rows, found)], schema)

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"]).mapInArrow(align, BLOCKS)


def count_pairs(blocks: DataFrame) -> DataFrame:
    """Per linked pair of ids: pair, links over all ``blocks``, and whether its second id has no pair with more."""

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        counted = np.array(list(merged_counts(frame["run"].tolist())), np.int64).reshape(-1, 2)
        return pd.DataFrame({"part": frame["part"].iloc[:1], "run": [write_run(*counted.T)]})

    def finish(frame: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for _, of_one_id in groupby(merged_counts(frame["run"].tolist()), key=lambda entry: entry[0] >> SHIFT):
            entries = list(of_one_id)
            most = max(count for _, count in entries)
            rows += [(pair, count, count == most) for pair, count in entries]
        return pd.DataFrame(rows, columns=["pair", "links", "best"])

    runs = blocks.select(F.monotonically_increasing_id().alias("block"), F.posexplode("pairs").alias("part", "run"))
    # As many portions as runs in each, so that neither step merges more than the root of their number.
    portions = 1 + isqrt(blocks.count())
    portion = F.pmod(F.xxhash64("block"), F.lit(portions))
    merged = runs.groupBy("part", portion.alias("portion")).applyInPandas(merge, "part int, run binary")
    return merged.groupBy("part").applyInPandas(finish, "pair long, links long, best boolean")


def align_tokenizers(docs: DataFrame, byte_bpe: str | None = None, pieces: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies align in each of ``docs`` (doc_id, text).

    ``byte_bpe`` is a byte-level vocabulary of the ``tokenizers`` library, which gets a
    space before the text, and ``pieces`` a ``sentencepiece`` model, which adds one.
    Returns per row doc_id, the numbers of tokens n_a and n_b, n_groups, n_links,
    n_best (links whose pair is the most frequent of its second id, ties included),
    count_sum (the corpus-wide counts of all its links) and groups_sha256, the hash
    of its groups.  A text that is null, empty or not given back by both vocabularies
    has zeros and an empty hash.  Rows with a null or repeated doc_id count each.
    """
    blocks = saved(aligned_blocks(docs, byte_bpe, pieces), "token-blocks")
    counts = count_pairs(blocks).toPandas().sort_values("pair")
    shared = docs.sparkSession.sparkContext.broadcast(tuple(counts[c].to_numpy() for c in ("pair", "links", "best")))

    def hand_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, links, best = shared.value
        for batch in batches:
            for rows, pairs, places in zip(*(batch[c] for c in ("docs", "pairs", "places"))):
                rows = rows.values
                n_best, count_sum = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
                for run, where in zip(pairs, places):
                    entry, place, times = read_run(where.as_py())
                    at = np.searchsorted(known, read_run(run.as_py())[0])[entry]
                    np.add.at(n_best, place, times * best[at])
                    np.add.at(count_sum, place, times * links[at])
                columns = {n: rows.field(n) for n in ("doc_id", "n_a", "n_b", "n_groups", "groups_sha256")}
                columns |= {"n_links": columns["n_groups"], "n_best": pa.array(n_best), "count_sum": pa.array(count_sum)}
                yield pa.RecordBatch.from_arrays([columns[n] for n in names], names=names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return blocks.mapInArrow(hand_back, ALIGNED)


def aligned_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``documents`` table, aligned between the two default vocabularies."""
    return align_tokenizers(read_table(spark, base_dir, "documents"))
