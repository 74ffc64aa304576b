"""Quality rules, licence scans and source mixing against plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from vulnspark.llm import licenses, mixing, quality


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_text_statistics_match_plain_python(docs, documents):
    got = {r["doc_id"]: r for r in quality.quality_verdicts(docs).collect()}
    assert len(got) == len(documents)
    for doc_id, text, *_ in documents:
        w, row = words(text), got[doc_id]
        windows = Counter(zip(w, w[1:], w[2:]))
        covered = {i + k for i, x in enumerate(zip(w, w[1:], w[2:])) if windows[x] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"], row["n_dup_lines"], row["n_symbols"]) == (
            len(w), sum(map(len, w)), len(covered), len(lines) - len(set(lines)),
            len(re.findall(r"[#*$%&|<>]", text or ""))), doc_id
        assert row["base_failed"] == (len(w) < 50 or 100 * len(covered) > 50 * len(w))
        assert not (row["base_failed"] and row["kept"])


def test_documents_made_of_host_boilerplate_are_rejected(spark):
    footer = " ".join(f"menu{i}" for i in range(60))
    own = [" ".join(f"w{d}x{i}" for i in range(60)) for d in range(80)]
    rows = [(d, f"{own[d]}\n{footer}", "a.example") for d in range(60)]
    rows += [(100 + d, f"{footer.upper()}\nonly {d}", "a.example") for d in range(20)]
    rows += [(200 + d, own[0], "a.example") for d in range(40)]  # copies of one text are no boilerplate
    rows += [(300, footer, "b.example")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r["doc_id"] for r in quality.keep_good_documents(docs).collect()}
    assert kept == {*range(60), *range(200, 240), 300}


def test_kept_documents_lose_their_host_boilerplate(spark):
    own = [" ".join(f"w{d}x{i}" for i in range(60)) for d in range(40)]
    rows = [(d, f"Home | About\n{own[d]}\n\nAll  rights reserved.", "a.example") for d in range(40)]
    rows += [rows[0], (100, f"{own[0]}\nall rights reserved.", "b.example")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    expected = sorted([(d, f"{own[d]}\n") for d in [0, *range(40)]] + [(100, rows[-1][1])])
    assert sorted((r["doc_id"], r["text"]) for r in quality.keep_good_documents(docs).collect()) == expected
    verdicts = quality.quality_verdicts(docs).collect()
    assert sorted((r["doc_id"], r["kept_text"]) for r in verdicts) == expected
    assert {r["kept_share"] for r in verdicts} == {60 / 66, 1.0}


def test_quality_keeps_columns_and_bears_empty_tables(docs, no_docs):
    assert quality.keep_good_documents(docs).columns == docs.columns
    assert quality.quality_verdicts(no_docs).count() == 0


def test_license_labels_match_plain_python(docs, documents):
    got = {r["doc_id"]: r for r in licenses.scan_licenses(docs).collect()}
    assert len(got) == len(documents)
    for doc_id, text, *_ in documents:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(i, label) for label, phrase in licenses.BASE_PHRASES.items() for i in range(len(w))
                  if w[i:i + len(phrase.split())] == phrase.split()]
        row = got[doc_id]
        assert (row["n_words"], row["n_base"]) == (len(w), len(places))
        assert row["first_word"] == min((i for i, _ in places), default=None)
        assert row["last_word"] == max((i for i, _ in places), default=None)
        assert row["base_labels"] == ",".join(sorted({x for _, x in places}))
        assert {x for _, x in places} <= set(row["labels"].split(","))
        assert 0 <= row["score"] <= 1


def test_notices_are_found_by_alignment(spark, no_docs):
    texts = {"Licensed under CC BY-NC 4.0.": "cc-by-nc", "x Redistribution and use in source and binary forms, ok": "bsd",
             "binary source forms and use": "", "This is licensed under the GNU General Public License, v2": "gpl",
             "see the Apache License": "apache", "the terms of the Mozilla Public License": "mpl"}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["labels"] for r in licenses.scan_licenses(docs).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())
    assert licenses.scan_licenses(no_docs).count() == 0


def test_license_texts_are_found_without_their_titles(spark):
    texts = {
        """Permission is hereby granted, free of charge, to any person obtaining a copy
        # of this software and associated documentation files (the "Software"), to deal""": "mit",
        '''"License" shall mean the terms and conditions for use, reproduction,
        and distribution as defined by Sections 1 through 9 of this document.''': "apache",
        "You may obtain a copy of the License at\n * http://www.apache.org/licenses/LICENSE-2.0": "apache",
        "1. Redistributions of source code must retain the above copyright\n   notice, this list of conditions": "bsd",
        "a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
        "The licenses for most software are designed to take away your\nfreedom to share and change it.": "gpl",
        "If a copy of the MPL was not distributed with this\n// file, You can obtain one at": "mpl",
        "Permission was granted to a person who paid a charge for a copy of the software": "",
        "a Creative Commons Attribution-ShareAlike 4.0 International License": "",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["labels"] for r in licenses.scan_licenses(docs).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def test_notices_of_frequent_words_are_found_among_rare_ones(spark):
    others = ("subject mozilla terms mit released purpose software distribute modify copy permission public general gnu "
              "nc cc permitted modification redistribution version apache").replace(" ", " x ")
    texts = [f"in source and binary forms x {others}", *["source x binary x forms"] * 5]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["labels"] for r in licenses.scan_licenses(docs).collect()} == {
        0: "bsd", **dict.fromkeys(range(1, 6), "")}


def test_a_key_phrase_counts_only_as_a_whole(spark):
    # Texts made up for the test: common words of a key phrase replaced, and licences of one family.
    texts = {"source or binary forms": "", "cc or nc": "", "distribute that software as its purpose": "",
             "forms": "", "under the GNU Lesser General Public License": "gpl,lgpl",
             "the GNU Affero General Public License": "agpl,gpl",
             "This is free and unencumbered software released into the public domain.": "public-domain"}
    docs = spark.createDataFrame([*enumerate(texts), (0, "source or binary forms")], "doc_id long, text string")
    rows = licenses.scan_licenses(docs).collect()
    assert len(rows) == len(texts) + 1
    assert {r["doc_id"]: r["labels"] for r in rows} == dict(enumerate(texts.values()))


def test_callers_can_bring_their_own_notices(spark):
    docs = spark.createDataFrame([(1, "Beer-ware: buy me a beer in return"), (2, "MIT License"), (3, "a beer, in return")],
                                 "doc_id long, text string")
    own = [("beerware", "you can buy me a beer in return", "a beer in return")]
    rows = {r["doc_id"]: (r["labels"], r["score"]) for r in licenses.scan_licenses(docs, own).collect()}
    assert rows == {1: ("beerware", 1.0), 2: ("mit", 0.5), 3: ("beerware", pytest.approx(2 / 4))}
    with pytest.raises(ValueError):
        licenses.scan_licenses(docs, [("none", "buy me a beer", "a wine")])


def reshared_targets(sizes, limit=3):
    """Targets by sharing what is above the limits again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        rest = total - sum(limit * sizes[s] for s in full)
        share = {s: rest * weight[s] / sum(weight[x] for x in names if x not in full) for s in names if s not in full}
        above = {s for s in share if share[s] > limit * sizes[s]}
        if not above:
            return {s: limit * sizes[s] if s in full else share[s] for s in names}
        full |= above


def test_mix_meets_reshared_targets(docs, documents):
    sizes = defaultdict(int)
    for _, text, _, source, *_ in documents:
        sizes[source] += len(words(text))
    expected = reshared_targets(sizes)
    rows = mixing.mix_copies(mixing.document_sizes(docs), bucket=4).collect()
    assert len(rows) == len(documents)
    taken, largest = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r["target"] == pytest.approx(expected[r["source"]]) and r["source_size"] == sizes[r["source"]]
        assert 0 <= r["copies"] <= 3
        taken[r["source"]] += r["size"] * r["copies"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
    assert all(abs(taken[s] - expected[s]) <= largest[s] for s in sizes)
    again = mixing.mix_copies(mixing.document_sizes(docs.repartition(3)), bucket=4).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_mixed_documents_repeat_as_planned(docs, no_docs):
    twice = docs.unionByName(docs)
    planned = mixing.mix_copies(mixing.document_sizes(twice)).groupBy("doc_id").agg(F.sum("copies")).collect()
    mixed = mixing.mix_documents(twice)
    assert mixed.columns == docs.columns
    got = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert got == {doc_id: n for doc_id, n in planned if n}
    assert mixing.mix_documents(no_docs).count() == 0
