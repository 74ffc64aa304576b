"""Score texts for toxicity, also where insults are disguised.

Writers hide words from filters as in "1d10t", "i.d.i.o.t" or "idiooot".  Such text is
read as a message that went through a noisy channel.  Each sign of a disguised word
could stand for several letters, for a gap or for nothing, which gives a lattice of
possible readings.  The reading that is most probable under a character language
model is found by the Viterbi algorithm.  A classifier then looks at the restored
words, so one weight serves all disguises of a word.  It knows words by their
beginnings, so a weight also serves inflections and compounds.

The language model is counted over all texts.  The classifier learns from labelled
documents other than those held out.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnspark.llm.text import read_table, saved

# Letters that signs stand for in leetspeak.
LEET = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
        "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l", "*": "aeiou", "#": "h"}
# What a change costs, in the unit of the language model (minus the logarithm of its probability).
SWAPPED, UNCHANGED_SIGN, DROPPED, PARTED, REPEATED = 1.0, 3.0, 0.5, 1.5, 1.0

ORDER = 4
SYMBOLS = 28
GAP, OTHER = 0, 27
# Signs beyond the first plane of Unicode, such as pictures, count as gaps.
LAST_CODE = 0xFFFF
KNOWN_TOKENS = 300_000

FOLDS = 5
# About so many labelled documents are learned from, at most; so many stems get a weight.
TRAINING_DOCUMENTS = 1_000_000
WEIGHTED_STEMS = 1000
# A stem gets no weight unless so many documents have it.
LEAST_DOCUMENTS = 5
# The first letters of a word by which it is known; a shorter word is its own stem.
STEM_LENGTHS = range(4, 8)

EDGE_SIGNS = r"[^\w\s]"
# Signs around a word that mean nothing: three alike or more, and punctuation.
EDGES = re.compile(rf"""^(?:({EDGE_SIGNS})\1\1+|["'(\[{{«“¿¡])+|(?:({EDGE_SIGNS})\2\2+|[.,;:!?"')\]}}»”…])+$""")
SPELLED = re.compile(r"(?<!\S)[^\W_](?:[ .,_\-/*][\w@$!|+*]){2,}(?!\S)")
TRIPLE = re.compile(r"(.)\1\1")


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """Code point up to ``LAST_CODE`` -> symbol: a to z (accents ignored), other letters and digits, or a gap."""
    table = np.zeros(LAST_CODE + 1, np.uint8)
    for code in range(LAST_CODE):
        char = chr(code)
        if char.isalnum():
            base = unicodedata.normalize("NFKD", char)[0].lower() if code < 0x2000 else char
            table[code] = ord(base) - 96 if "a" <= base <= "z" else OTHER
    return table


def symbols_of(text: str) -> np.ndarray:
    """The symbols of a text between two gaps, each gap once."""
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), "<u4")
    found = _symbols()[np.minimum(codes, LAST_CODE)].astype(np.int64)
    return found[(found != GAP) | (np.append(1, found[:-1]) != GAP)]


def count_sequences(docs: DataFrame) -> np.ndarray:
    """How often each sequence of ``ORDER`` symbols stands in the texts of ``docs``; a table of fixed size."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SYMBOLS ** ORDER, np.int64)
        for batch in batches:
            for text in batch["text"]:
                found = symbols_of(text)
                if len(found) >= ORDER:
                    code = sum(found[i:len(found) - ORDER + 1 + i] * SYMBOLS ** (ORDER - 1 - i) for i in range(ORDER))
                    np.add.at(total, code, 1)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"code": seen, "n": total[seen]})

    parts = docs.where("text is not null").select("text").mapInPandas(count, "code long, n long")
    counts = parts.groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(SYMBOLS ** ORDER)
    table[counts["code"]] = counts["n"]
    return table.reshape((SYMBOLS,) * ORDER)


def sequence_costs(counts: np.ndarray) -> np.ndarray:
    """Minus the logarithm of each symbol's probability after the ones before it.

    Rare contexts lean on shorter ones: a shorter context counts as five sightings.
    """
    chance = np.full(SYMBOLS, 1 / SYMBOLS)
    for length in range(1, counts.ndim + 1):
        seen = counts.sum(axis=tuple(range(counts.ndim - length)))
        chance = (seen + 5 * chance) / (seen.sum(-1, keepdims=True) + 5)
    return -np.log(chance).astype(np.float32).ravel()


class Restorer(dict):
    """Token -> the words it most probably stands for."""

    def __init__(self, costs: np.ndarray):
        super().__init__()
        self._costs = memoryview(np.ascontiguousarray(costs, np.float32))

    def _readings(self, sign: str, times: int, spelled: bool) -> list[tuple[str, float]]:
        """What ``times`` of one sign in a row can stand for, with the cost of each reading."""
        if sign.isalpha():
            return [(sign * times, 0.0)] + [(sign * n, REPEATED) for n in (1, 2) if times > 2]
        letters = [(c * times, SWAPPED) for c in LEET.get(sign, "") if times < 3]
        if sign.isdigit():
            return letters + [(sign * times, UNCHANGED_SIGN)]
        return letters + [("", 0.0 if spelled else DROPPED), (" ", PARTED)]

    def decode(self, token: str, spelled: bool = False) -> str:
        """The most probable reading of a token; with ``spelled``, signs between letters mostly mean nothing."""
        codes, wrap = _symbols(), SYMBOLS ** (ORDER - 1)
        best = {GAP: (0.0, "")}
        for sign, run in groupby(token + "\n"):
            readings = [(" ", 0.0)] if sign == "\n" else self._readings(sign, len(list(run)), spelled)
            reached: dict[int, tuple[float, str]] = {}
            for context, (cost, text) in best.items():
                for reading, extra in readings:
                    after, total = context, cost + extra
                    for char in reading:
                        symbol = int(codes[min(ord(char), LAST_CODE)])
                        if symbol != GAP or after % SYMBOLS != GAP:
                            total += self._costs[after * SYMBOLS + symbol]
                            after = (after * SYMBOLS + symbol) % wrap
                    if after not in reached or total < reached[after][0]:
                        reached[after] = total, text + reading
            best = reached
        return min(best.values())[1].strip()

    def __missing__(self, token: str) -> str:
        bare = token if token.isalpha() else EDGES.sub("", token)
        plain = bare.isalpha() and not TRIPLE.search(bare)
        found = bare if plain or not any(c.isalpha() for c in bare) else self.decode(bare)
        if len(self) > KNOWN_TOKENS:
            self.clear()
        self[token] = found
        return found

    def words(self, text: str) -> set[str]:
        """The distinct restored words of a text, in lower case."""
        text = SPELLED.sub(lambda m: self.decode(m.group(), spelled=True), text.lower())
        return set(" ".join({self[token] for token in text.split()}).split())

    def stems(self, text: str) -> set[str]:
        """The distinct beginnings of the restored words of a text."""
        words = self.words(text)
        return {word[:length] for length in STEM_LENGTHS for word in words}


def held_out(doc_id: Column) -> Column:
    """Whether a document never serves for learning: one of ``FOLDS`` parts, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(False))


def labelled_documents(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """text and toxic (0 or 1) of about ``most`` labelled documents, none of them held out; all if there are fewer."""
    usable = (labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy(F.col("doc_id").alias("label_id")).agg(F.max("toxic").cast("int").alias("toxic")))
    share = min(1.0, most / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("label_id"), F.lit(1_000_000)) < share * 1_000_000)
    # ``most`` bounds the labels that are sent to all tasks.
    return (docs.select(docs["doc_id"].alias("id"), docs["text"]).where("text is not null")
            .join(F.broadcast(chosen), F.col("id") == F.col("label_id")).select("text", "toxic"))


def telling_stems(examples: DataFrame, costs: np.ndarray, number: int = WEIGHTED_STEMS) -> list[str]:
    """The stems whose presence says most about the label, by the likelihood ratio of their counts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restorer = Restorer(costs)
        for batch in batches:
            for _, part in batch.groupby(batch["text"].str.len().cumsum() // 2_000_000):
                seen = {toxic: Counter() for toxic in (0, 1)}
                for text, toxic in zip(part["text"], part["toxic"]):
                    seen[int(toxic > 0)].update(restorer.stems(text))
                stems = list(seen[0] | seen[1])
                yield pd.DataFrame({"stem": stems, "toxic": [seen[1][s] for s in stems], "clean": [seen[0][s] for s in stems]})

    totals = {r["toxic"]: r["count"] for r in examples.groupBy((F.col("toxic") > 0).alias("toxic")).count().collect()}
    n_toxic, n_clean = totals.get(True, 0), totals.get(False, 0)
    if not n_toxic or not n_clean:
        return []
    toxic, clean = F.col("toxic"), F.col("clean")
    documents = toxic + clean

    def excess(part: Column, expected: Column) -> Column:
        return F.when(part > 0, part * F.log(part / expected)).otherwise(0.0)

    rate = documents / F.lit(n_toxic + n_clean)
    ratio = sum((excess(part, n * share) for part, n, share in (
        (toxic, n_toxic, rate), (clean, n_clean, rate),
        (n_toxic - toxic, n_toxic, 1 - rate), (n_clean - clean, n_clean, 1 - rate))), F.lit(0.0))
    counts = (examples.mapInPandas(count, "stem string, toxic long, clean long")
              .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    return [r.stem for r in counts.where(documents >= LEAST_DOCUMENTS).orderBy(ratio.desc(), "stem").limit(number).collect()]


def stem_weights(examples: DataFrame, stems: list[str], costs: np.ndarray) -> tuple[dict[str, float], float]:
    """A logistic regression over the presence of ``stems``: their weights, and the score without any."""
    known = set(stems)

    def present(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restorer = Restorer(costs)
        for batch in batches:
            yield pd.DataFrame({"toxic": (batch["toxic"] > 0).astype(float),
                                "stems": [sorted(known & restorer.stems(text)) for text in batch["text"]]})

    rows = saved(examples.mapInPandas(present, "toxic double, stems array<string>"), "toxicity-examples")
    vectorizer = CountVectorizerModel.from_vocabulary(stems, "stems", "features")
    model = LogisticRegression(labelCol="toxic", regParam=1e-4, maxIter=50, standardization=False).fit(
        vectorizer.transform(rows))
    return dict(zip(stems, model.coefficients.toArray().tolist())), float(model.intercept)


def score_toxicity(docs: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """How toxic each of ``docs`` (doc_id, text) is, learned from ``labels`` (doc_id, toxic).

    Returns per row doc_id, held_out (whether its label is never learned from), score
    (0 to 1) and predicted (1 from a score of 0.5 on).  A null text counts as empty and
    gets the score of a text without telling stems.  Rows with a repeated doc_id are
    scored each; labels that repeat a doc_id count once, as toxic if one of them is.
    Without labels of both kinds, the score is the share of toxic ones (0 without any).
    """
    costs = sequence_costs(count_sequences(docs))
    examples = labelled_documents(docs, labels, training_documents)
    if stems := telling_stems(examples, costs):
        weights, start = stem_weights(examples, stems, costs)
    else:
        share = examples.agg(F.avg((F.col("toxic") > 0).cast("int"))).first()[0] or 0.0
        weights, start = {}, math.inf if share == 1 else -math.inf if share == 0 else math.log(share / (1 - share))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restorer, known = Restorer(costs), weights.keys()
        for batch in batches:
            # Sorted, so that sums do not depend on the order of a set.
            logits = [start + sum(weights[w] for w in sorted(known & restorer.stems(text))) for text in batch["text"]]
            scores = np.exp(-np.logaddexp(0, -np.array(logits, float)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "held_out": batch["held_out"], "score": scores,
                                "predicted": (scores >= 0.5).astype(np.int32)})

    return (docs.select(docs["doc_id"].cast("long").alias("doc_id"), held_out(docs["doc_id"]).alias("held_out"),
                        F.coalesce(docs["text"], F.lit("")).alias("text"))
            .mapInPandas(score, "doc_id long, held_out boolean, score double, predicted int"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of the ``documents`` table, learned from the ``labels`` table."""
    return score_toxicity(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
