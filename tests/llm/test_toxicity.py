"""Toxicity on held-out documents, and the readings of disguised words.

All insults, disguises and labels are made up for the test.
"""

from __future__ import annotations

import random
import zlib

import pytest

from vulnspark.llm.toxicity import Restorer, count_sequences, score_toxicity, sequence_costs

SCHEMA = "doc_id long, text string, score string, toxic int"
INSULTS = ["blockhead", "numbskull", "dimwit", "nitwit"]
LETTERS = str.maketrans("oieast", "013@5+")


def _disguised(word: str, rng: random.Random) -> str:
    return rng.choice([word, word.translate(LETTERS), ".".join(word), " ".join(word), word.replace("i", "iiii"),
                       word.capitalize() + "!!!"])


@pytest.fixture(scope="module")
def rated() -> list[tuple]:
    rng = random.Random(4)
    words = ["".join(rng.choices(["ra", "no", "bel", "ti", "sum", "ek", "or"], k=rng.randint(1, 4))) for _ in range(300)]
    rows = []
    for i in range(1200):
        text = rng.choices(words, k=rng.randint(5, 80))
        if toxic := i % 4 == 0:
            for _ in range(rng.randint(1, 3)):
                insult = rng.choice(INSULTS)
                # Documents that are learned from have plain insults, the others disguised ones too.
                text.insert(rng.randrange(len(text)), _disguised(insult, rng) if zlib.crc32(str(i).encode()) % 5 == 0 else insult)
        rows.append((i, " ".join(text), "x", int(toxic)))
    return rows


def test_held_out_documents_get_their_label(spark, rated):
    docs = spark.createDataFrame(rated, SCHEMA).repartition(4)
    found = {r.doc_id: r for r in score_toxicity(docs.drop("toxic"), docs).collect()}
    assert len(found) == len(rated)
    judged = [(found[i].predicted, toxic) for i, _, _, toxic in rated if found[i].held_out]
    assert {i for i in found if found[i].held_out} == {i for i in found if zlib.crc32(str(i).encode()) % 5 == 0}
    assert sum(p == t for p, t in judged) >= 0.95 * len(judged)
    assert all(r.predicted == (r.score >= 0.5) and 0 <= r.score <= 1 for r in found.values())


def test_held_out_labels_change_nothing(spark, rated):
    docs = spark.createDataFrame(rated, SCHEMA).coalesce(1)
    turned = spark.createDataFrame([(i, 1 - t if zlib.crc32(str(i).encode()) % 5 == 0 else t) for i, _, _, t in rated],
                                   "doc_id long, toxic int")
    assert sorted(score_toxicity(docs, docs).collect()) == sorted(score_toxicity(docs, turned).collect())


def test_disguises_are_read(spark, rated):
    docs = spark.createDataFrame(rated, SCHEMA)
    restorer = Restorer(sequence_costs(count_sequences(docs)))
    for disguise in ("d1mw1t", "dimwiiiit", "d.i.m.w.i.t", "d i m w i t", "dimwit###", '"dimwit!"', "d1mw!t"):
        assert "dimwit" in restorer.words(f"ra {disguise} no"), disguise
    assert restorer.words("Norabel, 1984 ti-no 192.168.1.1") >= {"norabel", "1984"}


def test_odd_rows(spark, docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (4, 0), (4, None), (None, 1), (7, 1), (7, 0), (10, 0), (13, 0)], "doc_id long, toxic int")
    found = score_toxicity(docs.union(docs.limit(3)), labels).collect()
    assert len(found) == docs.count() + 3 and all(0 <= r.score <= 1 for r in found)
    assert {r.score for r in score_toxicity(docs, labels.limit(0)).collect()} == {0.0}
    assert score_toxicity(no_docs, labels).count() == 0
