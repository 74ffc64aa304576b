"""What the text operators share: words, table readers and saved intermediates.

A word is a run of characters other than the ASCII white space characters
(space, tab, line feed, vertical tab, form feed, carriage return).  In Python,
``bytes.split()`` cuts at exactly these characters.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnspark.session import saved

__all__ = ["WHITE_SPACE", "WORD", "bind", "read_table", "saved", "without_lines", "words_of"]

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder, by any path that Spark can read."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it.

    The optimizer may otherwise copy an expression into a lambda function, which
    would then evaluate it again for every element.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def without_lines(text: Column, cut: Column) -> Column:
    """``text`` without the lines whose numbers, from 0 on, are in ``cut``; a null ``cut`` takes none away."""
    lines = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), cut)
    return F.when(cut.isNull(), text).otherwise(
        F.array_join(bind(lines, lambda x: F.transform(kept, lambda i: F.get(x, i))), "\n"))
