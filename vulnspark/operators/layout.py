"""Export layout: the all-text projection, CSV records, bands and shard statistics.

The typed catalog is stored by ``id_year``; bands apply only to the CSV
export.  A shard file's bytes are fully determined by its rows: rows are
written in natural ID order and each record is encoded here, column by column,
so the same rows always give the same bytes whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnspark.functions.ids import DEFAULT_BAND_UPPERS, band_of_id, id_year, natural_key
from vulnspark.functions.lists import pack
from vulnspark.functions.text import date_text, null_to_blank
from vulnspark.operators.ordering import with_position

# The 19 exported columns, in file order.
EXPORT_COLUMNS = [
    "cve_id", "assigner_short_name", "date_published", "date_updated", "title",
    "description_en", "cvss_version", "cvss_base_score", "cvss_vector", "cvss_source",
    "cwe_ids_all", "cisa_kev", "kev_date_added", "ssvc_exploitation", "ssvc_automatable",
    "ssvc_technical_impact", "vendors", "products", "cpes",
]

HEADER = ",".join(EXPORT_COLUMNS)

# Default size above which a shard file is reported: 90 MiB.
SHARD_BYTE_BUDGET = 90 * 1024 * 1024

MIB = 1024 * 1024


def assign_shards(ids: DataFrame, uppers: Sequence[int] = DEFAULT_BAND_UPPERS) -> DataFrame:
    """Each ID with its year and export band; the band comes from the ID alone."""
    return ids.select("cve_id", id_year(F.col("cve_id")).alias("id_year"),
                      band_of_id(F.col("cve_id"), uppers).alias("shard"))


def export_text(flat: DataFrame) -> DataFrame:
    """The 19 exported text columns of typed catalog rows (blanks, not NULLs).

    The score keeps its JSON spelling, and lists are joined with ``" | "``,
    whole.
    """
    def text(c: str) -> Column:
        return null_to_blank(F.col(c)).alias(c)

    return flat.select(
        "cve_id", text("assigner_short_name"),
        date_text(F.col("date_published")).alias("date_published"),
        date_text(F.col("date_updated")).alias("date_updated"),
        text("title"), text("description_en"), text("cvss_version"),
        null_to_blank(F.col("cvss_score_text")).alias("cvss_base_score"),
        text("cvss_vector"), text("cvss_source"),
        pack(F.col("cwe_ids_all")).alias("cwe_ids_all"),
        F.when(F.col("cisa_kev"), F.lit("1")).otherwise(F.lit("0")).alias("cisa_kev"),
        date_text(F.col("kev_date_added")).alias("kev_date_added"),
        text("ssvc_exploitation"), text("ssvc_automatable"), text("ssvc_technical_impact"),
        pack(F.col("vendors")).alias("vendors"), pack(F.col("products")).alias("products"),
        pack(F.col("cpes")).alias("cpes"))


def csv_field(col: Column) -> Column:
    """One CSV field: quoted only when it holds a comma, quote, CR or LF."""
    value = null_to_blank(col)
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.rlike('[,"\r\n]'), quoted).otherwise(value)


def csv_record(columns: Sequence[str] = EXPORT_COLUMNS) -> Column:
    """A whole CSV record (without its line end) from text columns."""
    return F.concat_ws(",", *[csv_field(F.col(c)) for c in columns])


def shard_records(rows: DataFrame) -> DataFrame:
    """Every record of every shard file: the header, then rows in natural ID order.

    ``record_no`` 0 is the header; data records follow from 1.  Numbering uses
    a global range sort on (shard, natural key), so no shard is gathered into
    a single task.
    """
    encoded = rows.select("shard", "cve_id", csv_record().alias("record"))
    order = [F.col("shard"), natural_key(F.col("cve_id")), F.col("record")]
    numbered = with_position(encoded, order, "_global")
    firsts = numbered.groupBy("shard").agg(F.min("_global").alias("_first"))
    data = (numbered.join(F.broadcast(firsts), "shard")
            .select("shard", (F.col("_global") - F.col("_first") + 1).alias("record_no"),
                    "cve_id", "record"))
    headers = firsts.select("shard", F.lit(0).cast("bigint").alias("record_no"),
                            F.lit(None).cast("string").alias("cve_id"), F.lit(HEADER).alias("record"))
    return headers.unionByName(data)


def ordered_records(rows: DataFrame) -> DataFrame:
    """The records of ``shard_records`` without their numbers: shard, place, record.

    Within a shard they stand in the order of ``place``, then ``record``.  Rows are dealt
    to ranges before they are encoded, because finding the ranges reads them once more.
    """
    headers = rows.select("shard").distinct().withColumn("_header", F.lit(True))
    both = rows.withColumn("_header", F.lit(False)).unionByName(headers, allowMissingColumns=True)
    place = F.struct((~F.col("_header")).alias("is_row"), natural_key(F.col("cve_id")).alias("key"))
    return both.repartitionByRange(F.col("shard"), place).select(
        "shard", place.alias("place"), F.when(F.col("_header"), F.lit(HEADER)).otherwise(csv_record()).alias("record"))


def shard_sizes(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows, bytes of their records and ID-year range per shard and ``keys``.

    Bytes are the UTF-8 length of every record plus its line feed, computed
    without sorting or writing anything.
    """
    per_row = rows.select("shard", *keys, (F.octet_length(csv_record()) + 1).alias("bytes"),
                          id_year(F.col("cve_id")).alias("year"))
    return per_row.groupBy("shard", *keys).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("bytes").alias("bytes"),
        F.min("year").alias("year_min"), F.max("year").alias("year_max"))


def merge_sizes(sizes: DataFrame) -> DataFrame:
    """Rows, file bytes and ID-year range per shard, plus a total row (NULL shard).

    ``sizes`` are those of any parts of the shards; a file also has its header line.
    """
    merged = [F.sum("rows").cast("bigint").alias("rows"), F.sum("bytes").cast("bigint").alias("bytes"),
              F.min("year_min").alias("year_min"), F.max("year_max").alias("year_max")]
    per_shard = (sizes.groupBy("shard").agg(*merged)
                 .withColumn("bytes", F.col("bytes") + len(HEADER.encode("utf-8")) + 1))
    total = per_shard.agg(*merged).select(F.lit(None).cast("string").alias("shard"), "*")
    return per_shard.unionByName(total)


def shard_stats(rows: DataFrame) -> DataFrame:
    """Rows, file bytes and ID-year range per shard, plus a total row (NULL shard)."""
    return merge_sizes(shard_sizes(rows))


def oversize_shards(stats: DataFrame, budget: int = SHARD_BYTE_BUDGET) -> DataFrame:
    """Shards whose file is strictly larger than ``budget`` bytes; nothing is split."""
    return (stats.where(F.col("shard").isNotNull() & (F.col("bytes") > budget))
            .select("shard", "bytes", F.round(F.col("bytes") / MIB, 2).alias("mib")))
