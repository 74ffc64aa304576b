"""Fast token ids of a byte-level BPE vocabulary.

The vocabulary comes from a ``tokenizers`` JSON file and the ids equal that
library's.  Texts repeat most of their words, and this kind of tokenizer never
merges across a single space before a word, so each distinct piece between
spaces is encoded once and its ids are looked up afterwards.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How a byte-level BPE tokenizer cuts text before it merges bytes.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
CACHED_PIECES = 400_000


def _byte_of_character() -> dict[str, int]:
    """Vocabulary files spell a byte as a printable character; others follow from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _Pieces(dict):
    """Piece -> number, giving each new piece the next number and remembering it as new."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        self.new.append(piece)
        return number


class ByteBpe:
    """Encodes texts to numpy arrays of ids; ``width[id]`` is a token's number of bytes."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        byte_of = _byte_of_character()
        self.specials = [t["content"] for t in spec["added_tokens"]]
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in self.specials}
        self.width = np.zeros(1 + max(*ranks.values(), *(t["id"] for t in spec["added_tokens"])), np.int64)
        self.tokens = {i: token for token, i in ranks.items()}
        for token, i in ranks.items():
            self.width[i] = len(token)
        for t in spec["added_tokens"]:
            self.width[t["id"]] = len(t["content"].encode())
        self._path = path
        self._exact: Tokenizer | None = None
        self._bpe = tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._forget()

    def _forget(self) -> None:
        self._pieces = _Pieces()
        self._ids = np.zeros(1 << 16, np.int32)
        self._end = 0
        self._first = np.zeros(1 << 14, np.int64)
        self._count = np.zeros(1 << 14, np.int64)

    def _learn(self) -> None:
        """Encode new pieces; a piece with white space at an end has no ids of its own (count -1)."""
        for piece in self._pieces.new:
            number = self._pieces[piece]
            alone = piece and not piece[0].isspace() and not piece[-1].isspace()
            ids = self._bpe.encode_ordinary(" " + piece) if alone else []
            if number >= len(self._first):
                self._first, self._count = (np.concatenate([x, np.zeros_like(x)]) for x in (self._first, self._count))
            while self._end + len(ids) > len(self._ids):
                self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
            self._first[number] = self._end
            self._count[number] = len(ids) if alone else -1
            self._ids[self._end:self._end + len(ids)] = ids
            self._end += len(ids)
        self._pieces.new.clear()

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``, without added start or end tokens."""
        if any(special in text for special in self.specials):
            self._exact = self._exact or Tokenizer.from_file(self._path)
            return np.array(self._exact.encode(text, add_special_tokens=False).ids, np.int32)
        return self.encode_plain(text)

    def encode_plain(self, text: str) -> np.ndarray:
        """The ids of ``text``, in which the strings of special tokens are ordinary text."""
        start, *pieces = text.split(" ")
        if len(self._pieces) > CACHED_PIECES:
            self._forget()
        numbers = np.fromiter(map(self._pieces.__getitem__, pieces), np.int64, len(pieces))
        if self._pieces.new:
            self._learn()
        counts = self._count[numbers]
        if start[-1:].isspace() or (len(counts) and counts.min() < 0):
            return np.array(self._bpe.encode_ordinary(text), np.int32)
        head = np.array(self._bpe.encode_ordinary(start), np.int32)
        ends = np.cumsum(counts)
        places = np.repeat(self._first[numbers] - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)
        return np.concatenate([head, self._ids[places]])


@lru_cache(maxsize=1)
def _load(path: str) -> ByteBpe:
    return ByteBpe(path)


def load_bpe(path: str | None = None) -> ByteBpe:
    """The encoder of a vocabulary file, loaded once per Python process.

    Without a path it is ``byte_bpe_50k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names in that process.
    """
    return _load(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
