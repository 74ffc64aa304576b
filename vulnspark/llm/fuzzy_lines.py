"""Remove lines that repeat an earlier line of the corpus, even with small changes.

Lines are compared by the Jaccard similarity of their character shingles.  Similar
lines form components, and each component keeps the line that comes first.  Lines
of fewer than 20 characters stay unless they have five words: short ones repeat
in clean text too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnspark.llm.hashing import band_keys, minhash, window_hashes
from vulnspark.llm.similar_sets import similar_components
from vulnspark.llm.text import WHITE_SPACE, WORD, read_table, saved, without_lines

SHINGLE_CHARS = 8
PERCENT = 80
LEAST_CHARS, LEAST_WORDS = 20, 5
# Two lines share at least two of these bands with probability 0.9996 at the least similarity.
BANDS, BAND_ROWS = 20, 4
# Shingles hashed at once; their hashes then stay in the processor's cache.
BATCH_CHARS = 100_000


def joined_shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of all lines in one array, repeats included, and where those of each line begin.

    A line shorter than a shingle is filled up with line feeds, which no line has.
    """
    lowered = [text.lower().ljust(SHINGLE_CHARS, "\n") for text in texts]
    ends = np.cumsum([len(text) for text in lowered])
    hashes = window_hashes(np.frombuffer("".join(lowered).encode("utf-32-le"), "<u4").astype(np.uint64), SHINGLE_CHARS)
    inside = np.ones(len(hashes), bool)
    inside[(ends[:-1, None] - np.arange(1, SHINGLE_CHARS)).ravel()] = False
    return hashes[inside], np.append(0, ends[:-1] - (SHINGLE_CHARS - 1) * np.arange(1, len(ends)))


def line_sets(texts: list[str]) -> list[np.ndarray]:
    """The sorted hashes of the distinct shingles of each line."""
    sets: list[np.ndarray] = []
    parts = np.cumsum([len(text) for text in texts]) // BATCH_CHARS
    for own in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(parts)) + 1):
        hashes, starts = joined_shingles([texts[i] for i in own])
        for line in np.split(hashes, starts[1:]):
            line.sort()
        first = np.append(True, hashes[1:] != hashes[:-1])
        first[starts] = True
        sets += np.split(hashes[first], np.cumsum(np.add.reduceat(first, starts, dtype=np.int64))[:-1])
    return sets


def line_signatures(lines: DataFrame) -> DataFrame:
    """The id and band keys of ``lines`` (id, text); repeats that stand close together give one row."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch.drop_duplicates("id")
            parts = own["text"].str.len().cumsum() // BATCH_CHARS
            for _, part in own.groupby(parts):
                hashes, starts = joined_shingles(part["text"].tolist())
                keys = band_keys(minhash(hashes, starts, BANDS * BAND_ROWS), BANDS)
                yield pd.DataFrame({"id": part["id"].to_numpy(), "keys": list(keys)})

    return lines.select("id", "text").mapInPandas(sign, "id long, keys array<long>")


def document_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, least_words: int = LEAST_WORDS) -> DataFrame:
    """Lines long enough to compare: doc_id, text_hash, line_no, id (hash of the line) and text.

    They have ``least_chars`` characters between the outer white space, or ``least_words`` words.
    """
    several = rf"(?:{WORD}[\x20\x09-\x0D]+){{{least_words - 1}}}{WORD}"
    inner = F.regexp_replace("text", rf"^{WHITE_SPACE}|{WHITE_SPACE}$", "")
    text = F.coalesce(docs["text"], F.lit(""))
    return (docs.select(docs["doc_id"], F.xxhash64(text).alias("text_hash"),
                        F.posexplode(F.split(text, "\n")).alias("line_no", "text"))
            .where(F.col("text").rlike(several) | (F.char_length(inner) >= least_chars))
            .select("doc_id", "text_hash", "line_no", F.xxhash64("text").alias("id"), "text"))


def drop_repeated_lines(docs: DataFrame, percent: int = PERCENT, least_chars: int = LEAST_CHARS,
                        least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with the first line of each component of similar lines, and columns n_lines and n_dropped.

    First means the smallest doc_id, a missing one before all, then the smallest
    line number.  All other columns and all rows stay, also those with no line
    left.  A null text stays null.  Rows that repeat doc_id and text are one
    document and keep the same lines.
    """
    lines = document_lines(docs, least_chars, least_words)
    texts = lines.select("id", "text")
    components = similar_components(texts, line_signatures(texts), line_sets, percent, repeated_ids=True)

    place = ["doc_id", "text_hash", "line_no"]
    parts = saved(lines.select(*place, "id").join(components, F.col("id") == F.col("node"), "left")
                  .select(*place, F.coalesce("component", "id").alias("part")), "line-parts")
    firsts = (parts.groupBy("part").agg(F.min(F.struct("doc_id", "line_no", "text_hash")).alias("first"),
                                        F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    dropped = (parts.join(firsts, "part").where(F.struct("doc_id", "line_no", "text_hash") > F.col("first"))
               .groupBy(F.col("doc_id").alias("cut_id"), F.col("text_hash").alias("cut_hash"))
               .agg(F.collect_set("line_no").alias("cut")))
    joined = docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["cut_id"])
                       & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == dropped["cut_hash"]), "left")
    cut = dropped["cut"]
    all_lines = F.split(docs["text"], "\n")
    text = without_lines(docs["text"], cut)
    columns = [text.alias("text") if c == "text" else docs[c] for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(*columns, F.coalesce(F.size(all_lines), F.lit(0)).cast("long").alias("n_lines"),
                         F.when(cut.isNull(), 0).otherwise(F.size(cut)).cast("long").alias("n_dropped"))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``documents`` table without lines that repeat earlier ones."""
    return drop_repeated_lines(read_table(spark, base_dir, "documents")).select("doc_id", "n_lines", "n_dropped", "text")
