"""Find licence notices with a positional index of rare licence words.

Each licence has one or more notices as its templates.  The index holds, for
every licence word, the templates and positions at which it stands.  Of each
template's key phrase, the word that fewest files have is looked up in a file.
Where it stands, all licence words that fit the template at the same relative
position vote for the same alignment.  An alignment counts only where the whole key
phrase stands, common words included, so the lookup never misses one.

One scan over the texts keeps only the places of licence words; everything
after it works on those few.  All steps are Spark's own functions.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnspark.llm.text import bind, read_table, saved

# (label, notice, key phrase), as published with the licences: one-line notices, the headers
# meant for source files, and passages of the licences' own texts, which may stand without a title.
TEMPLATES = [
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "source and binary forms"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("gpl", "licensed under the gnu general public license", "general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose",
     "distribute this software for any purpose"),
    ("mit", "released under the mit license", "mit license"),
    ("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at "
               "http www apache org licenses license 2 0 unless required by applicable law or agreed to in writing "
               "software distributed under the license is distributed on an as is basis",
     "www apache org licenses license"),
    ("apache", "license shall mean the terms and conditions for use reproduction and distribution as defined by "
               "sections 1 through 9 of this document", "as defined by sections 1 through 9 of this document"),
    ("bsd", "redistributions of source code must retain the above copyright notice this list of conditions and the "
            "following disclaimer", "redistributions of source code must retain the above copyright notice"),
    ("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
     "creative commons attribution noncommercial 4 0 international"),
    ("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 3 0 unported license",
     "creative commons attribution noncommercial 3 0 unported"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by "
            "the free software foundation", "redistribute it and or modify it under the terms of the gnu"),
    ("gpl", "the licenses for most software are designed to take away your freedom to share and change it",
     "designed to take away your freedom to share and change"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction including without limitation "
            "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software",
     "hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl", "if a copy of the mpl was not distributed with this file you can obtain one at",
     "copy of the mpl was not distributed with this file"),
    ("mpl", "each individual or legal entity that creates contributes to the creation of or owns covered software",
     "contributes to the creation of or owns covered software"),
    ("lgpl", "under the terms of the gnu lesser general public license", "lesser general public license"),
    ("agpl", "under the terms of the gnu affero general public license", "affero general public license"),
    ("public-domain", "this is free and unencumbered software released into the public domain",
     "unencumbered software released into the public domain"),
]
# Phrases that always give their label, wherever they stand.
BASE_PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
# Words too common in any text to point to a licence; the index leaves them out.
COMMON_WORDS = {"a", "an", "and", "any", "are", "as", "at", "by", "can", "each", "for", "if", "in", "into", "is", "it", "most",
                "not", "of", "on", "one", "or", "that", "the", "this", "to", "under", "use", "was", "with", "without",
                "you", "your", "0", "1", "2", "3", "4", "9"}
# Anything but digits, letters and characters beyond ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


Template = tuple[str, str, str]


def _postings(templates: Sequence[Template]) -> dict[str, list[tuple[int, int]]]:
    """Each indexed word with the (template, position) pairs at which templates have it."""
    index: dict[str, list[tuple[int, int]]] = {}
    for template, (_, notice, _) in enumerate(templates):
        for position, word in enumerate(notice.split()):
            if word not in COMMON_WORDS:
                index.setdefault(word, []).append((template, position))
    return index


def _key_start(template: Template) -> int:
    """The position of a template's key phrase in its notice."""
    notice, phrase = (part.split() for part in template[1:])
    for i in range(len(notice) - len(phrase) + 1):
        if notice[i:i + len(phrase)] == phrase and not COMMON_WORDS.issuperset(phrase):
            return i
    raise ValueError(f"the notice of {template[0]!r} must hold its key phrase, and that a word which is not common")


def license_words(docs: DataFrame, templates: Sequence[Template] = TEMPLATES) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, base places, licence-word hits and key phrases.

    ``hits`` has the position and word of each indexed licence word, ``base_places``
    the label and start of each base phrase, and ``keys`` where a template would
    begin to have its key phrase where the text has it (template, shift).
    """
    key_starts = [_key_start(template) for template in templates]
    text = F.lower(F.coalesce(docs["text"], F.lit("")))
    indexed = sorted(set(_postings(templates)).union(*(phrase.split() for phrase in BASE_PHRASES.values())))

    def places(words: Column) -> Column:
        hits = F.filter(F.transform(words, lambda w, i: F.when(
            w.isin(indexed), F.struct(i.alias("position"), w.alias("word")))), lambda x: x.isNotNull())

        def starts(found: Column, phrase: list[str]) -> Column:
            """Where ``phrase`` begins, looked up by its first indexed word."""
            anchor = next(i for i, word in enumerate(phrase) if word in indexed)

            def fits(x: Column) -> Column:
                own = F.slice(words, F.greatest(x["position"] - (anchor - 1), F.lit(1)), len(phrase))
                return (x["word"] == phrase[anchor]) & (x["position"] >= anchor) & (F.array_join(own, " ") == " ".join(phrase))
            return F.transform(F.filter(found, fits), lambda x: x["position"] - anchor)

        def base(found: Column, label: str, phrase: str) -> Column:
            return F.transform(starts(found, phrase.split()), lambda x: F.struct(F.lit(label).alias("label"), x.alias("start")))

        def key(found: Column, number: int, phrase: str) -> Column:
            return F.transform(starts(found, phrase.split()), lambda x: F.struct(
                F.lit(number).alias("template"), (x - key_starts[number]).alias("shift")))

        none = F.array().cast("array<struct<template: int, shift: int>>")
        return bind(hits, lambda found: F.struct(
            F.size(words).cast("long").alias("n_words"), found.alias("hits"),
            F.concat(*(base(found, label, phrase) for label, phrase in BASE_PHRASES.items())).alias("base_places"),
            F.when(F.size(found) > 0, F.concat(none, *(key(found, n, phrase) for n, (_, _, phrase) in enumerate(templates))))
            .otherwise(none).alias("keys")))

    return docs.select(F.monotonically_increasing_id().alias("row_id"), docs["doc_id"],
                       bind(F.array_remove(F.split(text, SEPARATORS), ""), places).alias("found")
                       ).select("row_id", "doc_id", "found.*")


def aligned_licenses(files: DataFrame, templates: Sequence[Template] = TEMPLATES) -> DataFrame:
    """Per row_id with a verified alignment: its labels and the best share of a template matched.

    Document frequencies are a table of at most one row per indexed word.
    """
    index = _postings(templates)
    with_hits = files.where(F.size("hits") > 0)
    frequency = {r["word"]: r["count"] for r in
                 with_hits.select(F.explode(F.array_distinct("hits.word")).alias("word"))
                 .groupBy("word").count().collect()}
    rarest = [min((w for w in phrase.split() if w in index), key=lambda w: (frequency.get(w, 0), w))
              for _, _, phrase in templates]
    present = bind(F.array_distinct("hits.word"), lambda words: F.array_compact(F.array(*(
        F.when(F.array_contains(words, word), F.lit(template)) for template, word in enumerate(rarest)))))
    postings = F.from_json(F.lit(json.dumps({word: [{"template": template, "at": position} for template, position in entries]
                                             for word, entries in index.items()})),
                           "map<string, array<struct<template: int, at: int>>>")
    votes = (with_hits.select("row_id", "hits", "keys", present.alias("present")).where(F.size("present") > 0)
             .select("row_id", "keys", "present", F.explode("hits").alias("hit"))
             .select("row_id", "keys", "present", "hit", F.explode(postings[F.col("hit.word")]).alias("entry"))
             .where(F.array_contains("present", F.col("entry.template")))
             .select("row_id", "keys", "entry.template", "entry.at", (F.col("hit.position") - F.col("entry.at")).alias("shift"))
             .where(F.exists("keys", lambda k: (k["template"] == F.col("template")) & (k["shift"] == F.col("shift")))))
    matched = votes.groupBy("row_id", "template", "shift").agg(F.collect_set("at").alias("matched"))
    lengths = [sum(template == x for entries in index.values() for x, _ in entries) for template in range(len(templates))]

    def of_template(values: list[Column]) -> Column:
        return F.get(F.array(*values), F.col("template"))

    return (matched.groupBy("row_id")
            .agg(F.collect_set(of_template([F.lit(label) for label, _, _ in templates])).alias("found_labels"),
                 F.max(F.size("matched") / of_template([F.lit(n) for n in lengths])).alias("share")))


def scan_licenses(docs: DataFrame, templates: Sequence[Template] = TEMPLATES) -> DataFrame:
    """Licence labels of every row of ``docs`` (doc_id and text; null text: no words).

    ``templates`` are (label, notice, key phrase) in lower-case words, at least one;
    a label may have several.  Rows that repeat are each scanned.
    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the
    places of the base phrases; ``labels`` adds those found by alignment.
    ``score`` is the best share of a notice's words matched, at least 0.5 where
    a base phrase stands, and 0 without a licence.
    """
    files = saved(license_words(docs, templates), "license-words")
    starts = F.col("base_places.start")
    base = F.array_distinct(F.col("base_places.label"))
    found = F.coalesce(F.col("found_labels"), F.array().cast("array<string>"))
    return (files.join(aligned_licenses(files, templates), "row_id", "left")
            .select("doc_id", "n_words", F.size("base_places").cast("long").alias("n_base"),
                    F.array_min(starts).cast("long").alias("first_word"),
                    F.array_max(starts).cast("long").alias("last_word"),
                    F.array_join(F.array_sort(base), ",").alias("base_labels"),
                    F.array_join(F.array_sort(F.array_union(base, found)), ",").alias("labels"),
                    F.greatest(F.coalesce("share", F.lit(0.0)),
                               F.when(F.size("base_places") > 0, 0.5).otherwise(0.0)).alias("score")))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in the ``documents`` table."""
    return scan_licenses(read_table(spark, base_dir, "documents"))
