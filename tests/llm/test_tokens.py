"""Token ids, section counts and packing against the tokenizers library and plain rules."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vulnspark.llm import bpe, packing, sections


def reference_ids(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def test_ids_equal_the_tokenizers_library(documents):
    encoder = bpe.load_bpe()
    odd = ["", " ", "  a", "a  b ", "a b", "\n\n x", "it's  'll", "a\x1cb \x1c c", "tab\t b", "é" * 50, " \U0001f600 ok"]
    for text in [*odd, *(t for _, t, *_ in documents if t)]:
        assert encoder.encode(text).tolist() == reference_ids(text), text[:50]


def test_section_counts_add_up_to_the_document(docs, documents, no_docs):
    rows = sections.section_tokens(docs).collect()
    for doc_id, text, *_ in documents:
        own = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["section"])
        assert sum(r["n_tokens"] for r in own) == own[0]["doc_tokens"] == len(reference_ids(text))
        lines = (text or "").splitlines(keepends=True) if "\r" not in (text or "") and "\x0b" not in (text or "") else None
        if lines:
            assert [(text or "")[r["start_char"]:r["end_char"]] for r in own] == lines
    assert sections.section_tokens(no_docs).count() == 0


def test_crossing_tokens_follow_the_rule():
    tokens, lines = np.array([3, 7, 9]), np.array([4, 9])
    assert [x.tolist() for x in sections.attribute_tokens(tokens, lines, "first")] == [[2, 1], [1, 0]]
    assert [x.tolist() for x in sections.attribute_tokens(tokens, lines, "last")] == [[1, 2], [0, 1]]
    assert [x.tolist() for x in sections.attribute_tokens(tokens, lines, "largest")] == [[1, 2], [0, 1]]


def test_pieces_hold_every_id_once_and_fill_sequences(docs, documents, no_docs):
    rows = packing.pack_documents(docs).collect()
    for doc_id, text, *_ in documents:
        ids = np.array([*reference_ids(text), packing.END_ID], "<u4")
        own, at = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["start"]), 0
        for r in own:
            assert r["start"] == at and r["doc_tokens"] == len(ids)
            assert r["ids_crc32"] == zlib.crc32(ids[at:at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= packing.WINDOW
    assert sorted(sequences) == list(range(len(sequences)))
    assert packing.pack_documents(no_docs).count() == 0


@pytest.mark.parametrize("length", [1, 6, 18, 92])
def test_short_documents_pack_with_little_padding(spark, length):
    n = 200_000 // length
    pieces = spark.range(n).selectExpr("id as doc_id", "0L as start", f"{length}L as length", "id as ids_crc32",
                                       f"{length}L as doc_tokens")
    ends = [r["end"] for r in packing.pack_pieces(pieces).groupBy("sequence_id").agg(F.max(F.expr("offset + length")).alias("end")).collect()]
    assert sum(ends) == n * length and max(ends) <= packing.WINDOW
    # The last sequence may stay partly empty.
    assert (len(ends) - 1) * packing.WINDOW <= 1.02 * n * length


def test_rows_with_null_and_repeated_ids_are_packed_each(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, "a b"), (1, "a b"), (1, None)], "doc_id long, text string")
    rows = packing.pack_documents(docs).collect()
    assert sorted((r["doc_id"] or 0, r["length"]) for r in rows) == [(0, 3), (0, 3), (1, 1), (1, 3), (1, 3)]
    assert sorted(r["offset"] for r in rows) == [0, 3, 6, 9, 12]


def test_plan_uses_every_piece_once_with_little_padding():
    rng = np.random.default_rng(1)
    counts = np.bincount(np.clip(rng.lognormal(3, 1, 100_000), 1, 64).astype(int), minlength=packing.CLASSES + 1)
    used, sequences = Counter(), 0
    for classes, times in packing.plan_sequences(counts):
        assert sum(c * n for c, n in classes.items()) <= packing.CLASSES
        sequences += times
        for c, n in classes.items():
            used[c] += n * times
    assert [used[c] for c in range(packing.CLASSES + 1)] == counts.tolist()
    filled = (counts * np.arange(packing.CLASSES + 1)).sum() / packing.CLASSES
    assert sequences <= 1.01 * filled + 1


def test_least_squares_are_nonnegative_and_best():
    a, b = np.array([[1.0, 1.0, 0.0], [0.0, 1.0, 1.0]]), np.array([3.0, -1.0])
    x = packing.nonnegative_least_squares(a, b)
    assert x.min() >= 0 and np.allclose(a @ x, [3.0, 0.0])
