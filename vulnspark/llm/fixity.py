"""Fixity audits of WARC archives: find damaged records by comparing hash trees.

A tree has a hash for every record, for every range of offsets, for every group of
ranges, and so on up to one root per file.  Replicas with equal roots are equal.
Where roots differ, only the branches below differing nodes are compared, down to
the records at fault.  Trees are small next to the archive and can be kept with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnspark.llm.text import saved

RANGE_BYTES = 1 << 20
FANOUT = 16


def archive_records(pages: DataFrame, pages_per_file: int = 1000) -> DataFrame:
    """WARC response records of ``pages`` (page_id, url, html): file, offset, page_id, record.

    Pages are dealt into files by a hash and stand there in the order of page_id.
    Null fields count as empty ones.
    """
    html, url = F.coalesce(pages["html"], F.lit("")), F.coalesce(pages["url"], F.lit(""))
    end = "\r\n"
    record = F.concat(F.lit(f"WARC/1.0{end}WARC-Type: response{end}WARC-Target-URI: "), url,
                      F.lit(f"{end}Content-Type: text/html{end}Content-Length: "), F.octet_length(html).cast("string"),
                      F.lit(end * 2), html, F.lit(end * 2))
    files = 1 + pages.count() // pages_per_file
    before = (Window.partitionBy("file").orderBy("page_id", "record")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (pages.select(F.pmod(F.xxhash64(pages["page_id"], url), F.lit(files)).alias("file"), pages["page_id"],
                         record.alias("record"))
            .withColumn("offset", F.coalesce(F.sum(F.octet_length("record").cast("long")).over(before), F.lit(0)))
            .select("file", "offset", "page_id", "record"))


def _combined(digests: Column) -> Column:
    """Hash of ordered (place, digest) pairs."""
    parts = F.transform(F.array_sort(digests), lambda x: F.concat_ws(":", x["place"].cast("string"), x["digest"]))
    return F.sha2(F.array_join(parts, ","), 256)


def hash_tree(records: DataFrame, range_bytes: int = RANGE_BYTES, fanout: int = FANOUT,
              largest_offset: int | None = None) -> list[DataFrame]:
    """The levels of the hash trees of ``records`` (file, offset, record), leaves first.

    A level has file, place and digest.  Places are offsets at the leaves, then
    numbers of offset ranges, each level ``fanout`` times as wide as the one
    before, and 0 at the roots.  Replicas must be cut alike: pass both the same
    ``largest_offset`` if their ends differ.
    """
    leaves = saved(records.select("file", F.col("offset").alias("place"), F.sha2(F.col("record"), 256).alias("digest")),
                   "hash-leaves")
    if largest_offset is None:
        largest_offset = leaves.agg(F.max("place")).first()[0] or 0
    levels, width, last = [leaves], range_bytes, largest_offset // range_bytes
    while True:
        parent = F.expr(f"place div {width}")
        levels.append(saved(levels[-1].groupBy("file", parent.alias("parent"))
                            .agg(_combined(F.collect_list(F.struct("place", "digest"))).alias("digest"))
                            .withColumnRenamed("parent", "place"), "hash-level"))
        if last == 0:
            return levels
        width, last = fanout, last // fanout


def differing_records(tree: list[DataFrame], replica: list[DataFrame], range_bytes: int = RANGE_BYTES,
                      fanout: int = FANOUT) -> DataFrame:
    """The records in which two archives differ: file, offset, status, digest, replica_digest.

    ``status`` is ``changed``, ``missing`` (from the replica) or ``extra``.  Both
    trees come from ``hash_tree`` with the same widths and ``largest_offset``.
    """
    suspects = None
    for level in range(len(tree) - 1, -1, -1):
        sides = [tree[level], replica[level]]
        if suspects is not None:
            width = range_bytes if level == 0 else fanout
            above = suspects.select("file", F.col("place").alias("parent"))
            sides = [s.withColumn("parent", F.expr(f"place div {width}")).join(above, ["file", "parent"], "left_semi")
                     .drop("parent") for s in sides]
        ours, theirs = sides[0], sides[1].withColumnRenamed("digest", "replica_digest")
        suspects = (ours.join(theirs, ["file", "place"], "full_outer")
                    .where(~F.col("digest").eqNullSafe(F.col("replica_digest"))))
        if level:
            suspects = saved(suspects, "hash-suspects")
    status = (F.when(F.col("replica_digest").isNull(), "missing").when(F.col("digest").isNull(), "extra")
              .otherwise("changed"))
    return suspects.select("file", F.col("place").alias("offset"), status.alias("status"), "digest", "replica_digest")


def audit_replica(records: DataFrame, replica: DataFrame, range_bytes: int = RANGE_BYTES,
                  fanout: int = FANOUT) -> DataFrame:
    """Compare two copies of an archive (file, offset, record) by their hash trees."""
    largest = max((side.agg(F.max("offset")).first()[0] or 0) for side in (records, replica))
    trees = [hash_tree(side, range_bytes, fanout, largest) for side in (records, replica)]
    return differing_records(*trees, range_bytes, fanout)
