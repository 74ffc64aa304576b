"""Passages, near copies, fuzzy lines, vectors and hash trees against brute force."""

from __future__ import annotations

import hashlib
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vulnspark.llm import fixity, fuzzy_lines, hashing, near_documents, similar_sets, substrings, vectors


def components(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(label[a], label[b])
            changed |= (label[a], label[b]) != (least, least)
            label[a] = label[b] = least
    return label


@pytest.mark.parametrize("length", [1, 2, 5, 8, 20])
def test_window_hashes_are_polynomials_of_their_items(length):
    items = np.random.default_rng(length).integers(0, 1 << 63, 3 * length, np.uint64)
    assert len(hashing.window_hashes(items[:length - 1], length)) == 0
    for i, found in enumerate(hashing.window_hashes(items, length).tolist()):
        value = sum(int(x) * pow(int(hashing.INVERSE), j, 1 << 64) for j, x in enumerate(items[i:i + length])) % (1 << 64)
        assert found == (value ^ value >> 32) * 0xD6E8FEB86659FD93 % (1 << 64)


def char_shingles(text):
    """The 8-character pieces of a line in lower case, as sorted hashes."""
    chars = np.array([ord(c) for c in text.lower()], np.uint64)
    return np.unique(hashing.window_hashes(chars, min(8, len(chars))))


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_packed_hashes_round_trip():
    rng = np.random.default_rng(3)
    for n in (1, 2, 1000):
        hashes = np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64) * np.uint64(2))
        assert (hashing.unpack_sorted(hashing.pack_sorted(hashes)) == hashes).all()


@pytest.mark.parametrize("small", [{}, {"batch_chars": 3000, "range_chars": 2000}])
def test_repeated_passages_match_plain_python(docs, documents, small):
    seen, expected = set(), {}
    for doc_id, text, *_ in sorted(documents, key=lambda d: d[0]):
        w, gone = words(text), set()
        for i in range(len(w) - 19):
            window = tuple(w[i:i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        expected[doc_id] = (len(w), " ".join(x for i, x in enumerate(w) if i not in gone), len(gone))
    rows = substrings.remove_repeated_passages(docs, **small).collect()
    assert {r["doc_id"]: (r["n_words"], r["kept_text"], sum(b - a for a, b in zip(r["removed_starts"], r["removed_ends"])))
            for r in rows} == expected and len(rows) == len(documents)


def test_passages_bear_missing_ids_and_empty_tables(spark, no_docs):
    text = " ".join(f"w{i}" for i in range(25))
    docs = spark.createDataFrame([(None, text), (4, text), (4, text)], "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["kept_text"]) for r in substrings.remove_repeated_passages(docs).collect())
    assert got == [(0, text), (4, ""), (4, "")]
    assert substrings.remove_repeated_passages(no_docs).count() == 0
    assert hashlib.sha256(b"").hexdigest() == docs.select(F.sha2(F.lit(""), 256)).first()[0]


def test_near_documents_match_all_pairs(docs, documents, no_docs):
    sets = {}
    for doc_id, text, *_ in documents:
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = components(sets, links)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_documents.near_duplicates(docs).collect()}
    assert got == {d: (len(sets[d]), expected[d]) for d in sets} and len(set(expected.values())) < len(sets)
    assert near_documents.near_duplicates(no_docs).count() == 0
    kept = near_documents.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(expected.values())


def test_members_link_without_their_pivot(spark):
    """A chain of texts, each near the next only."""
    base = [f"w{i}" for i in range(200)]
    texts = [" ".join([f"new{k}" for k in range(9 * i)] + base[9 * i:]) for i in range(8)]
    docs = spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string")
    assert {r["component_id"] for r in near_documents.near_duplicates(docs).collect()} == {1}


def _variants(rng, items, n, most):
    """Copies of ``items`` in which random ones are replaced, so that many pairs are close to the limit."""
    for i in range(n):
        copy = list(items)
        for at in rng.integers(0, len(items), rng.integers(0, most)):
            copy[at] = f"{chr(97 + i % 26)}{i}"
        yield copy


def test_large_groups_lose_no_link(spark, monkeypatch):
    """Links of near copies, most of them not with their pivot, against all pairs; shelves are small for the test."""
    monkeypatch.setattr(similar_sets, "SHELF_TEXTS", 15)
    rng = np.random.default_rng(8)
    texts = [" ".join(v) for group in range(4) for v in _variants(rng, [f"g{group}w{k}" for k in range(150)], 70, 8)]
    texts += texts[:30]
    sets = [set(near_documents.word_shingles()(t).tolist()) for t in texts]
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = components(range(len(texts)), links)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: r["component_id"] for r in near_documents.near_duplicates(docs).collect()}
    assert got == expected and 4 < len(set(expected.values())) < 250

    lines = [" ".join(v) for v in _variants(rng, [f"word{k}" for k in range(12)], 150, 3)]
    sets = [set(char_shingles(t).tolist()) for t in lines]
    links = [(a, b) for a, b in combinations(range(len(lines)), 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    first = components(range(len(lines)), links)
    kept = fuzzy_lines.drop_repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    assert {r["doc_id"] for r in kept.where("n_dropped = 0").collect()} == set(first.values())


def test_rows_of_one_document_share_their_links(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    docs = spark.createDataFrame([(3, a), (5, a), (5, b), (9, b), (7, c), (None, c)], "doc_id long, text string")
    got = [(r["doc_id"], r["component_id"]) for r in near_documents.near_duplicates(docs).collect()]
    assert sorted(got, key=str) == sorted([(3, 3), (5, 3), (5, 3), (9, 3), (7, 7), (None, None)], key=str)


def test_similar_lines_keep_their_first(spark, no_docs):
    line = "the quick brown fox jumps over the lazy dog near the old river bank every single morning"
    rows = [(3, f"{line}!\nshort line\nown words of document number three here", "a", 5), (1, f"short line\n{line}", "b", 6),
            (2, f"{line.upper()}\nshort line", "c", 7), (9, None, "d", 8), (8, "", "e", 9),
            (4, "own words of document number four are quite different", "f", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, cut string, n_lines long")
    got = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"], r["cut"]) for r in
           fuzzy_lines.drop_repeated_lines(docs).collect()}
    assert got == {1: (rows[1][1], 2, 0, "b"), 2: ("short line", 2, 1, "c"), 9: (None, 0, 0, "d"), 8: ("", 1, 0, "e"),
                   3: ("short line\nown words of document number three here", 3, 1, "a"), 4: (rows[5][1], 1, 0, "f")}
    assert fuzzy_lines.drop_repeated_lines(no_docs).count() == 0


def test_repeated_lines_need_no_spaces_and_few_words(spark):
    japanese = "この文書の無断複写および転載は法律で固く禁じられています"
    rows = [(1, f"All rights reserved.\n{japanese}\nNext page\na b c d e"), (2, f"{japanese}\nNext page\na b c d e"),
            (3, f"All rights reserved.\n{' ' * 30}\nown"), (4, f"{' ' * 30}\nown")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in fuzzy_lines.drop_repeated_lines(docs).collect()}
    assert got == {1: rows[0][1], 2: "Next page", 3: f"{' ' * 30}\nown", 4: rows[3][1]}


def test_lines_at_the_least_similarity_share_two_bands():
    """Of pairs with 80% of their shingles in common, at most one in 500 may miss each other."""
    rng = np.random.default_rng(11)
    n, missed = 4000, 0
    for _ in range(n):
        shingles = rng.integers(0, 1 << 63, 90).astype(np.uint64) * np.uint64(2)
        signs = hashing.minhash(np.concatenate([shingles[:81], shingles[9:]]), np.array([0, 81]),
                                fuzzy_lines.BANDS * fuzzy_lines.BAND_ROWS)
        keys = hashing.band_keys(signs, fuzzy_lines.BANDS)
        missed += (keys[0] == keys[1]).sum() < 2
    assert missed <= n / 500


def test_joined_shingles_match_those_of_each_line():
    lines = ["The quick brown fox", "exactly8", "İstanbul'da 日本語 text", "the quick brown fox, the quick brown fox"]
    hashes, starts = fuzzy_lines.joined_shingles(lines)
    for line, own in zip(lines, np.split(hashes, starts[1:])):
        assert (np.unique(own) == char_shingles(line)).all()
    for line, own in zip(lines * 2, fuzzy_lines.line_sets(lines * 2)):
        assert (own == char_shingles(line)).all()


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((12, 16))
    points = [(i, (centres[i % 12] + rng.standard_normal(16) * rng.choice([0.02, 0.13, 0.3])).tolist(), i % 2)
              for i in range(240)]
    points += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, points[0][1], None),
               (904, [None, *points[0][1][1:]], 0), (905, points[0][1], 0), (906, [1.0, 0.0], 0), (907, [], 0)]
    frame = spark.createDataFrame(points, "vec_id long, embedding array<float>, label int")
    stored = {r["vec_id"]: np.array(r["embedding"], float) for r in frame.collect()
              if r["vec_id"] not in (900, 901, 902, 903, 904, 906, 907)}
    label = {p[0]: p[2] for p in points}
    links = [(a, b) for a, b in combinations(stored, 2) if label[a] == label[b] and stored[a] @ stored[b]
             >= 0.98 * np.linalg.norm(stored[a]) * np.linalg.norm(stored[b])]
    expected = components([p[0] for p in points], links)
    for tile in (1000, 7):
        got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in
               vectors.link_vectors(frame, tile=tile).collect()}
        assert got == {v: (sum(v in x for x in links), c, c == v) for v, c in expected.items()}
    assert links and vectors.link_vectors(frame.limit(0)).count() == 0


def test_vectors_are_sent_once_per_group(spark, monkeypatch):
    """The work handed to tasks holds each different vector once while a label fits a group."""
    rng = np.random.default_rng(6)
    points = [(i, rng.standard_normal(16).tolist(), i % 2) for i in range(400)] + [(500 + i, [1.0] * 16, 0) for i in range(50)]
    frame = spark.createDataFrame(points, "vec_id long, embedding array<float>, label int")
    sent, link = spark.sparkContext.accumulator(0), vectors._link_groups

    def counted(units, *rest):
        sent.add(len(units))
        return link(units, *rest)

    monkeypatch.setattr(vectors, "_link_groups", counted)
    assert vectors.link_vectors(frame).where("n_links = 49").count() == 50
    assert sent.value == 401


def test_equal_vectors_count_as_links(spark):
    east, near_east, north = [1.0, 0.0, 0.0], [1.0, 0.01, 0.0], [0.0, 1.0, 0.0]
    rows = [(i, east, 1) for i in range(10, 40)] + [(5, near_east, 1), (6, near_east, 1), (3, north, 1), (10, east, 1),
                                                    (39, north, 1), (50, east, 2)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {(r["vec_id"], r["n_links"], r["component_id"]) for r in vectors.link_vectors(frame).collect()}
    assert got == ({(i, 31, 3) for i in range(10, 39)} | {(5, 31, 3), (6, 31, 3), (3, 1, 3), (39, 32, 3), (50, 0, 50)})


def test_audit_finds_the_damaged_records(spark):
    pages = spark.createDataFrame([(i, f"http://h{i % 5}.example/{i}", "<p>x</p>" * (i % 40)) for i in range(300)]
                                  + [(None, None, None)], "page_id long, url string, html string")
    records = fixity.archive_records(pages, pages_per_file=60).cache()
    # Made-up damage: one record altered, one lost, one added.
    damaged = (records.where("page_id is null or page_id <> 77")
               .withColumn("record", F.when(F.col("page_id") == 42, F.lit("damaged")).otherwise(F.col("record")))
               .unionByName(records.where("page_id = 5").withColumn("file", F.lit(99).cast("long"))))
    found = fixity.audit_replica(records, damaged, range_bytes=512, fanout=4)
    where = {(r["file"], r["offset"]): r["page_id"] for r in records.collect()}
    got = {(r["status"], where.get((r["file"], r["offset"]))) for r in found.collect()}
    assert got == {("changed", 42), ("missing", 77), ("extra", None)}
    assert fixity.audit_replica(records, records).count() == 0
    assert fixity.audit_replica(records.limit(0), records.limit(0)).count() == 0
