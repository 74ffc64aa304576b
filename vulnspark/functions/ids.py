"""Expressions over record IDs: year, natural sort key and export band."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a well-formed record ID.
CVE_ID_PATTERN = r"^CVE-[0-9]{4}-[0-9]+$"

# Default inclusive upper bounds of the export bands.
DEFAULT_BAND_UPPERS = (2022, 2025)

# Sort number given to an ID whose year or sequence is not an integer.
NOT_A_NUMBER = 1_000_000_000


def _part(cve_id: Column, index: int) -> Column:
    """The ``index``-th (1-based) hyphen-separated part, or NULL when absent."""
    return F.get(F.split(cve_id, "-"), index - 1)


def digits_to_long(text: Column) -> Column:
    """``text`` read as a non-negative integer when it is only ASCII digits."""
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("bigint"))


def id_year(cve_id: Column) -> Column:
    """The second hyphen-separated part of the ID as an int, NULL when not one."""
    part = _part(cve_id, 2)
    return F.when(part.rlike(r"^[0-9]+$"), part.try_cast("int"))


def natural_key(cve_id: Column) -> Column:
    """Sort key (year, sequence, text) so that sequence 2 sorts before 10.

    The ID is split at its first two hyphens.  When it has fewer than three
    parts, or year or sequence is not an integer, both numbers become one
    billion, so such IDs sort after all well-formed ones.
    """
    parts = F.split(cve_id, "-", 3)
    year = digits_to_long(F.get(parts, 1))
    seq = digits_to_long(F.get(parts, 2))
    ok = year.isNotNull() & seq.isNotNull()
    return F.struct(
        F.when(ok, year).otherwise(F.lit(NOT_A_NUMBER)).alias("year"),
        F.when(ok, seq).otherwise(F.lit(NOT_A_NUMBER)).alias("seq"),
        cve_id.alias("text"),
    )


def band_bounds(uppers: Sequence[int] = DEFAULT_BAND_UPPERS) -> list[int]:
    """Band bounds as given: sorted, without repeats."""
    return sorted(set(int(u) for u in uppers))


def band_names(uppers: Sequence[int] = DEFAULT_BAND_UPPERS) -> list[str]:
    """Names of every band, oldest first."""
    bounds = band_bounds(uppers)
    names = [f"cve_{bounds[0]}_and_before"]
    for low, high in zip(bounds, bounds[1:]):
        names.append(f"cve_{low + 1}_to_{high}")
    names.append(f"cve_{bounds[-1] + 1}_to_now")
    return names


def band_of_year(year: Column, uppers: Sequence[int] = DEFAULT_BAND_UPPERS) -> Column:
    """The export band of an ID year; NULL year gives a NULL band."""
    bounds = band_bounds(uppers)
    names = band_names(bounds)
    expr = None
    for bound, name in zip(bounds, names):
        expr = (F.when(year <= bound, F.lit(name)) if expr is None
                else expr.when(year <= bound, F.lit(name)))
    return expr.when(year.isNotNull(), F.lit(names[-1]))


def band_of_id(cve_id: Column, uppers: Sequence[int] = DEFAULT_BAND_UPPERS) -> Column:
    """The export band named by the year inside the ID."""
    return band_of_year(id_year(cve_id), uppers)
