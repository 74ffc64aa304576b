"""Column expressions for cleaning text and reading dates.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One run of whitespace as a Unicode-aware regex: Java's Unicode ``\s`` plus the
# four information separators U+001C..U+001F, which Unicode does not call
# whitespace but which the catalog treats as such.
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"

# The list separator of the exported text table.
LIST_SEP = " | "


def collapse(col: Column) -> Column:
    """Collapse every whitespace run to one space and trim both ends."""
    return F.trim(F.regexp_replace(col, WHITESPACE_RUN, " "))


def clean(col: Column) -> Column:
    """``collapse``, with an empty result turned into NULL."""
    return F.nullif(collapse(col), F.lit(""))


def blank_to_null(col: Column) -> Column:
    """NULL for an empty string, the value otherwise."""
    return F.nullif(col, F.lit(""))


def null_to_blank(col: Column) -> Column:
    """The empty string for NULL, the value otherwise."""
    return F.coalesce(col, F.lit(""))


def strict_date(text: Column) -> Column:
    """Read ``YYYY-MM-DD`` text as a date; anything else gives NULL."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(text, "yyyy-MM-dd"))


def iso_date(col: Column) -> Column:
    """The calendar date of ISO text: cleaned, cut at the first ``T``, no zone shift."""
    return strict_date(F.substring_index(collapse(col), "T", 1))


def date_text(col: Column) -> Column:
    """A date as ``YYYY-MM-DD`` text, or the empty string for NULL."""
    return null_to_blank(F.date_format(col, "yyyy-MM-dd"))
