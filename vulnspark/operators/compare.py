"""Compare two versions of a table by key and name what differs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MISSING, EXTRA, DIFFERS = "missing", "extra", "differs"


def _digests(rows: DataFrame, keys: Sequence[str], columns: Sequence[str], name: str) -> DataFrame:
    return rows.select(*keys, F.struct(*[F.xxhash64(F.col(c), F.col(c).isNull()).alias(c) for c in columns]).alias(name))


def compare_tables(table: DataFrame, expected: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per key on which ``table`` disagrees with ``expected``: the keys, drift and differing.

    ``drift`` is missing (only ``expected`` has the key), extra (only ``table`` has it) or
    differs; only then ``differing`` lists the columns, in the given order.  Null equals
    null.  Keys are unique and not null on both sides.  Columns are compared by 64-bit
    hashes, so that long texts are not sent over the network.
    """
    both = (_digests(table, keys, columns, "own").join(_digests(expected, keys, columns, "other"), list(keys), "full_outer"))
    differing = F.filter(F.array(*[F.when(F.col(f"own.{c}") != F.col(f"other.{c}"), F.lit(c)) for c in columns]),
                         lambda c: c.isNotNull())
    drift = (F.when(F.col("own").isNull(), F.lit(MISSING)).when(F.col("other").isNull(), F.lit(EXTRA))
             .when(F.size(differing) > 0, F.lit(DIFFERS)))
    return (both.select(*keys, drift.alias("drift"), F.when(drift == DIFFERS, differing).alias("differing"))
            .where(F.col("drift").isNotNull()))
