"""Small documents that the tests build, with the odd rows every operator must bear."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, label string"


def make_documents(seed: int = 7, n: int = 60) -> list[tuple]:
    """Random documents with copies, near copies, shared lines, nulls, empty and long texts.

    The last two columns clash with names that operators use themselves.
    """
    rng = random.Random(seed)
    vocabulary = ["ab", "été", "x1", "Mit", "license", "the", "of", "größe", " nb", "don't", "%$", "日本"]
    vocabulary += ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    gap = [" "] * 30 + ["\n"] * 3 + ["  ", "\t", " \n", "\r\n", "\x0b"]
    passage = " ".join(rng.choices(vocabulary, k=30))

    def text(words: int) -> str:
        return "".join(rng.choice(vocabulary) + rng.choice(gap) for _ in range(words))

    rows = []
    for i in range(n):
        body = text(rng.choice([1, 3, 12, 60, 150, 400]))
        if i % 5 == 0:
            body += " " + passage + " " + text(20)
        if i % 7 == 3 and rows:
            body = rng.choice(rows)[1] or ""
        if i % 7 == 5 and rows:
            words = (rng.choice(rows)[1] or "").split(" ")
            words[rng.randrange(len(words))] = "changed"
            body = " ".join(words)
        rows.append((i * 3 + 1, body, "en", f"src{min(i % 9, 4)}", len(body), 1, "x"))
    rows += [(2, None, None, None, None, None, None), (5, "", "en", "src0", 0, 0, ""), (8, " \n\t ", "en", None, 4, 1, "x"),
             (11, "Released under the MIT License.", "en", "src9", 31, 1, "x"),
             (14, "a " * 3000, "en", "src1", 6000, 1, "x"),
             (17, "<|endoftext|> is a token. " + text(1500), "en", "src2", 1, 1, "x")]
    return rows


@pytest.fixture(scope="session")
def documents() -> list[tuple]:
    return make_documents()


@pytest.fixture(scope="session")
def docs(spark, documents):
    return spark.createDataFrame(documents, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
