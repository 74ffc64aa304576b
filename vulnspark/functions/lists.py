"""Expressions for the ``" | "``-packed list cells of the exported table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vulnspark.functions.text import LIST_SEP

# Older exports cut long lists and end them with "…(+N)" for N values left out.
OVERFLOW_PREFIX = "…(+"


def unpack(cell: Column) -> Column:
    """Split a packed cell into its non-empty elements; blank gives ``[]``."""
    parts = F.split(F.coalesce(cell, F.lit("")), r" \| ")
    return F.filter(parts, lambda x: x != "")


def unpack_values(cell: Column) -> Column:
    """``unpack`` without the overflow marker of a capped list."""
    return F.filter(unpack(cell), lambda x: ~x.startswith(OVERFLOW_PREFIX))


def pack(values: Column) -> Column:
    """Join an array with the list separator; NULL or empty gives blank."""
    return F.coalesce(F.array_join(values, LIST_SEP), F.lit(""))


def capped_list(values: Column, most: int = 50) -> Column:
    """``pack`` with at most ``most`` values, followed by a marker with the number of those left out."""
    marker = F.concat(F.lit(OVERFLOW_PREFIX), (F.size(values) - most).cast("string"), F.lit(")"))
    return F.when(F.size(values) > most, pack(F.concat(F.slice(values, 1, most), F.array(marker)))).otherwise(pack(values))
