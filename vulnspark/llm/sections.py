"""Token counts per section of a document, from one encoding of the whole text.

Encoding each section alone would give other tokens than the model sees, because
merges depend on what stands around them.  So the whole document is encoded
once, each token's span comes from the lengths of the tokens before it, and an
interval join attributes tokens to sections.  A token that crosses a boundary
goes to one section by a stated rule, so the counts add up to the document's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from vulnspark.llm.bpe import load_bpe
from vulnspark.llm.text import read_table

RULES = ("first", "last", "largest")
SCHEMA = ("doc_id long, section long, start_char long, end_char long, n_tokens long, n_shared long, "
          "doc_tokens long")


def attribute_tokens(token_ends: np.ndarray, section_ends: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Tokens per section, and how many of them cross into another section.

    Both arguments are ascending end offsets over the same text.  ``rule``:
    a crossing token belongs to the ``first`` or ``last`` section it touches, or
    to the one with the ``largest`` part of it (the earlier one in a tie).
    """
    starts = np.concatenate([[0], token_ends[:-1]]) if len(token_ends) else token_ends
    first = np.searchsorted(section_ends, starts, "right")
    last = np.searchsorted(section_ends, token_ends - 1, "right")
    owner = (last if rule == "last" else first).copy()
    crossing = np.flatnonzero(first != last)
    if rule == "largest":
        for t in crossing:
            cuts = np.concatenate([[starts[t]], section_ends[first[t]:last[t]], [token_ends[t]]])
            owner[t] = first[t] + int(np.argmax(np.diff(cuts)))
    n = len(section_ends)
    return np.bincount(owner, minlength=n), np.bincount(owner[crossing], minlength=n)


def section_tokens(docs: DataFrame, rule: str = "largest", tokenizer: str | None = None) -> DataFrame:
    """Token counts of every line of every document.

    ``docs`` has doc_id and text.  A section is a line with its line feed.  A
    row has the section's number from 0, its character span, ``n_tokens``,
    ``n_shared`` (those of them that reach into a neighbour) and the document's
    total.  A null or empty text is one empty section.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = load_bpe(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                text = text or ""
                raw = np.frombuffer(text.encode(), np.uint8)
                ends = np.flatnonzero(raw == 10) + 1
                if not len(ends) or ends[-1] < len(raw):
                    ends = np.append(ends, len(raw))
                ids = bpe.encode(text)
                tokens, shared = attribute_tokens(np.cumsum(bpe.width[ids]), ends, rule)
                chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])[np.concatenate([[0], ends])]
                rows.append((doc_id, len(ids), chars, tokens, shared))
            if rows:
                sizes = [len(r[3]) for r in rows]
                yield pd.DataFrame({
                    "doc_id": pd.array(np.repeat(np.array([r[0] for r in rows], object), sizes), "Int64"),
                    "section": np.concatenate([np.arange(n) for n in sizes]),
                    "start_char": np.concatenate([r[2][:-1] for r in rows]),
                    "end_char": np.concatenate([r[2][1:] for r in rows]),
                    "n_tokens": np.concatenate([r[3] for r in rows]),
                    "n_shared": np.concatenate([r[4] for r in rows]),
                    "doc_tokens": np.repeat([r[1] for r in rows], sizes)})

    # Integers with nulls arrive in pandas as floats, which cannot hold every id; text can.
    plain = docs.select(docs["doc_id"].cast("string").alias("doc_id"), docs["text"])
    return plain.mapInPandas(count, SCHEMA)


def document_section_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts per line of the ``documents`` table."""
    return section_tokens(read_table(spark, base_dir, "documents"))
