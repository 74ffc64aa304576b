"""Aligned tokens against a plain count over whole texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from vulnspark.llm.bpe import load_bpe
from vulnspark.llm.tokenizer_pairs import align_tokenizers, merged_counts, write_run


def _plain(rows: list[tuple]) -> list[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    token_bytes = load_bpe().tokens

    def piece_bytes(i: int) -> bytes:
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    def ends(parts: list[bytes]) -> list[int]:
        total, out = 0, []
        for part in parts:
            total += len(part)
            out.append(total)
        return out

    found, counts = [], Counter()
    for doc_id, text, *_ in rows:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        parts_a, parts_b = [token_bytes[i] for i in a], [piece_bytes(i) for i in b]
        if not text or not b"".join(parts_a) == b"".join(parts_b) == (" " + text).encode():
            found.append((doc_id, 0, 0, [], []))
            continue
        ends_a, ends_b = ends(parts_a), ends(parts_b)
        shared = sorted(set(ends_a) & set(ends_b))
        links = [(a[ends_a.index(e)], b[ends_b.index(e)]) for e in shared]
        groups, last = [], 0
        for e in shared:
            groups.append("|".join(",".join(str(i) for i, end in zip(ids, own) if last < end <= e)
                                   for ids, own in ((a, ends_a), (b, ends_b))))
            last = e
        counts.update(links)
        found.append((doc_id, len(a), len(b), groups, links))
    most = defaultdict(int)
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return [(i, a, b, len(g), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
             hashlib.sha256(";".join(g).encode()).hexdigest() if g else "") for i, a, b, g, links in found]


def test_aligned_tokens_equal_a_plain_count(spark, documents):
    odd = ["two  spaces", " leading", "trailing ", "a\n b", "\t\tx", "<s> and </s> <unk> <|endoftext|>", "a ▁b", "▁",
           "no break   x", " wide", "nul\x00l", "\x1c x \x1f", "it's we'll 'S", "日本語の文 です", "é é", "\U0001f600 ok",
           "x" * 5000, "a  b   c    d", " ", "\n", "<0x41>", "\r\n\r\n", "﻿bom"]
    rows = documents + [(9000 + i, text, None, None, None, None, None) for i, text in enumerate(odd)]
    rows += [documents[0], (None, "no id", None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a string, source string, pairs long, size long, docs string")
    found = align_tokenizers(docs.repartition(4)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(_plain(rows), key=str)


def test_no_documents(no_docs):
    assert align_tokenizers(no_docs).collect() == []


def test_runs_merge_in_order():
    runs = [write_run([1, 5, 9], [1, 2, 3]), write_run([5, 7], [10, 1]), write_run([], [])]
    assert list(merged_counts(runs)) == [(1, 1), (5, 12), (7, 1), (9, 3)]
