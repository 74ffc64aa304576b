"""Quality rules: text statistics, and lines that a host repeats over its documents.

Navigation bars, cookie notices and footers are lines that a large share of a
host's documents carry.  Such a line says nothing about the document, so the
rules count, per host, the distinct documents that hold each normalised line,
take lines above the limit away, and reject documents of which too little is
left.  Exact copies of a document count once: a text that was crawled often is
no boilerplate.

Everything runs on Spark's own functions.  The line counts are aggregated in two
steps (first per line and text, then per line), so a line that a third of all
documents carry never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnspark.llm.text import WHITE_SPACE, WORD, bind, read_table, saved, without_lines, words_of
from vulnspark.session import broadcast_if_small

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A line is boilerplate when more than this share of a host's distinct
# documents carry it, and more than the least number.
LINE_SHARE = 0.1
LEAST_LINE_DOCUMENTS = 20
# A document is depleted when less than this share of its words is left.
LEAST_KEPT_SHARE = 0.2


def repeated_window_words(words: Column) -> Column:
    """How many words lie in a 3-word window that occurs twice or more in ``words``.

    Windows are hashed and sorted with their positions, so equal windows stand
    side by side.  Each repeated window covers three words from its position on,
    or fewer when the next repeated one starts earlier.
    """

    def covered(windows: Column) -> Column:
        pairs = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = bind(pairs, lambda s: F.transform(
            F.filter(F.transform(s, lambda x, j: F.struct(
                x["i"].alias("i"),
                (F.coalesce(F.get(s, j - 1)["h"] == x["h"], F.lit(False))
                 | F.coalesce(F.get(s, j + 1)["h"] == x["h"], F.lit(False))).alias("twice"))),
                lambda x: x["twice"]),
            lambda x: x["i"]))
        return bind(F.array_sort(repeated), lambda p: F.aggregate(
            F.transform(p, lambda x, j: F.least(F.lit(3), F.coalesce(F.get(p, j + 1) - x, F.lit(3)))),
            F.lit(0), lambda total, x: total + x))

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                         lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 4, 0).otherwise(bind(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, text, text_hash and the statistics the base rules read.

    A null text counts as an empty one.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return docs.select(
        docs["doc_id"], docs["text"], F.xxhash64(text).alias("text_hash"),
        bind(words_of(docs["text"]), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            repeated_window_words(words).alias("n_repeat_words"))).alias("of_words"),
        F.char_length(F.regexp_replace(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select("doc_id", "text", "text_hash", "of_words.n_words", "word_chars", "n_symbols", "n_dup_lines",
             "of_words.n_repeat_words")


def document_lines(docs: DataFrame, host: str = "source") -> DataFrame:
    """One row per line with a word: host, doc_id, text_hash, line_no, line (hash) and n_words.

    Lines are compared in lower case, with white space runs as one space.
    Documents without a host form one host of their own.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    plain = F.trim(F.regexp_replace(F.lower(F.col("line")), WHITE_SPACE, " "))
    return (docs.select(F.coalesce(docs[host], F.lit("")).alias("host"), docs["doc_id"],
                        F.xxhash64(text).alias("text_hash"), F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
            .where(F.col("line").rlike(WORD))
            .select("host", "doc_id", "text_hash", "line_no", F.xxhash64(plain).alias("line"),
                    F.regexp_count("line", F.lit(WORD)).alias("n_words")))


def boilerplate_lines(lines: DataFrame, share: float = LINE_SHARE,
                      least_documents: int = LEAST_LINE_DOCUMENTS) -> DataFrame:
    """The (host, line) pairs above the limit of their host."""
    per_text = lines.groupBy("host", "line", "text_hash").agg(F.lit(1).alias("one"))
    counts = per_text.groupBy("host", "line").agg(F.count("one").alias("n_documents"))
    hosts = (lines.select("host", "text_hash").distinct()
             .groupBy("host").agg(F.count("text_hash").alias("host_documents")))
    return (counts.where(F.col("n_documents") > least_documents)
            .join(broadcast_if_small(hosts, 100_000), "host")
            .where(F.col("n_documents") > share * F.col("host_documents"))
            .select("host", "line"))


def boilerplate_places(docs: DataFrame, host: str, share: float, least_documents: int) -> DataFrame:
    """Per text with boilerplate lines: cut_id (doc_id), cut_hash (text_hash) and cut (line_no and n_words of each)."""
    lines = saved(document_lines(docs, host), "document-lines")
    return (lines.join(boilerplate_lines(lines, share, least_documents), ["host", "line"])
            .groupBy(F.col("doc_id").alias("cut_id"), F.col("text_hash").alias("cut_hash"))
            .agg(F.collect_set(F.struct("line_no", "n_words")).alias("cut")))


def quality_verdicts(docs: DataFrame, host: str = "source", share: float = LINE_SHARE,
                     least_documents: int = LEAST_LINE_DOCUMENTS,
                     least_kept_share: float = LEAST_KEPT_SHARE) -> DataFrame:
    """Statistics and verdict for every row of ``docs`` (doc_id, text and a host column).

    ``base_failed``: fewer than 50 words, or more than half of the words in
    repeated 3-word windows.  ``kept``: not failed, and not depleted by taking
    the host's boilerplate lines away.  ``kept_text`` is the text without those
    lines, and ``kept_share`` the share of words in it.  Rows that repeat a doc_id
    and text get the same verdict; rows that share only the doc_id are judged each
    by its own text.
    """
    places = broadcast_if_small(saved(boilerplate_places(docs, host, share, least_documents), "boilerplate-places"), 100_000)
    cut_words = F.aggregate("cut", F.lit(0), lambda total, line: total + line["n_words"])
    base_failed = ((F.col("n_words") < MIN_WORDS)
                   | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return (text_statistics(docs)
            .join(places, F.col("doc_id").eqNullSafe(F.col("cut_id")) & (F.col("text_hash") == F.col("cut_hash")), "left")
            .withColumn("base_failed", base_failed)
            .withColumn("kept_share", F.when(F.col("cut").isNull(), 1.0)
                        .otherwise((F.col("n_words") - cut_words) / F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("kept_share") >= least_kept_share))
            .select("doc_id", "text_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "kept_share", without_lines(F.col("text"), F.col("cut.line_no")).alias("kept_text"),
                    F.col("cut.line_no").alias("cut_lines")))


def keep_good_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, with all their columns, without boilerplate lines in the text."""
    changed = (quality_verdicts(docs, host).where(~F.col("kept") | F.col("cut_lines").isNotNull())
               .select(F.col("doc_id").alias("judged_id"), F.col("text_hash").alias("judged_hash"),
                       F.col("kept").alias("judged_kept"), F.col("cut_lines").alias("judged_lines"))
               .dropDuplicates(["judged_id", "judged_hash"]))
    text = without_lines(docs["text"], changed["judged_lines"]).alias("text")
    return (docs.join(changed, docs["doc_id"].eqNullSafe(changed["judged_id"])
                      & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == changed["judged_hash"]), "left")
            .where(F.coalesce(changed["judged_kept"], F.lit(True)))
            .select(*(text if c == "text" else docs[c] for c in docs.columns)))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality statistics, verdicts and texts without boilerplate lines of the ``documents`` table."""
    return quality_verdicts(read_table(spark, base_dir, "documents")).drop("text_hash", "cut_lines")
