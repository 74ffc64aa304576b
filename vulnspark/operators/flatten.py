"""Flatten parsed records into catalog columns.

``prepare`` parses each document once and exposes its parts as columns
(``_meta``, ``_cna``, ``_adps``, ``_cisa``).  Each ``add_*`` step derives a few
catalog columns from those parts; expensive intermediates (the best CVSS
block of a container, the SSVC key-value pairs) get a projection of their
own, so they are computed once per record however often later expressions
read them.  ``flatten_documents`` chains every step into the catalog row.

The expressions are Spark SQL higher-order functions (``transform``,
``filter``, ``array_distinct`` …) written as SQL text: no Python UDF runs, and
building a plan costs one call into the JVM per expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType

from vulnspark.operators.parse import CONTAINER, parse_record_sql

REC = "rec"

# CVSS blocks of a metric object with their version and precedence rank:
# 4.0 > 3.1 > 3.0 > 2.0.
CVSS_BLOCKS = (
    ("cvssV4_0", "4.0"),
    ("cvssV3_1", "3.1"),
    ("cvssV3_0", "3.0"),
    ("cvssV2_0", "2.0"),
)

# Name of the CISA enrichment container and of the CVE programme container.
CISA_SHORT_NAME = "CISA-ADP"
PROGRAMME_SHORT_NAME = "CVE"

SOURCE_CNA = "cna"
SOURCE_CISA = "cisa-adp"

CWE_PATTERN = "^CWE-[0-9]+$"

# SSVC option keys (after trimming and lower-casing) and their columns.
SSVC_KEYS = (
    ("exploitation", "ssvc_exploitation"),
    ("automatable", "ssvc_automatable"),
    ("technical impact", "ssvc_technical_impact"),
)

# A whitespace run (Unicode whitespace plus U+001C..U+001F) as a SQL literal,
# and the same class anchored at either end of a text.
_WS_RUN = r"'(?U)[\\s\\x1c-\\x1f]+'"
_WS_EDGES = r"'^(?U)[\\s\\x1c-\\x1f]+|(?U)[\\s\\x1c-\\x1f]+$'"


def _element_of(field: str) -> DataType:
    """Element type of an array field of a container."""
    return CONTAINER[field].dataType.elementType


_METRIC = _element_of("metrics")
_OPTION = _METRIC["other"].dataType["content"].dataType["options"].dataType.elementType
_PROBLEM_TYPE = _element_of("problemTypes")
_CWE_DESC = _PROBLEM_TYPE["descriptions"].dataType.elementType
_AFFECTED = _element_of("affected")
_APPLICABILITY = _element_of("cpeApplicability")
_NODE = _APPLICABILITY["nodes"].dataType.elementType
_MATCH = _NODE["cpeMatch"].dataType.elementType
_DESCRIPTION = _element_of("descriptions")


def _or_empty(expr: str, element: DataType) -> str:
    """The array ``expr``, or an empty array of the same type when NULL."""
    return f"coalesce({expr}, cast(array() AS {ArrayType(element).simpleString()}))"


def _collapse(expr: str) -> str:
    return f"trim(regexp_replace({expr}, {_WS_RUN}, ' '))"


def _clean(expr: str) -> str:
    """Whitespace runs collapsed to one space, trimmed; empty becomes NULL."""
    return f"nullif({_collapse(expr)}, '')"


def _iso_date(expr: str) -> str:
    """The date of ISO text: cleaned, cut at the first ``T``, read as YYYY-MM-DD."""
    day = f"substring_index({_collapse(expr)}, 'T', 1)"
    return (f"CASE WHEN {day} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$' "
            f"THEN try_to_date({day}, 'yyyy-MM-dd') END")


def _with(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    return df.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def prepare(documents: DataFrame) -> DataFrame:
    """Parse ``body`` once and expose the record's parts as columns.

    Keeps every input column except ``body`` and adds ``_meta``, ``_cna``,
    ``_adps`` (never NULL) and ``_cisa`` (the first ADP named ``CISA-ADP``).
    """
    keep = [c for c in documents.columns if c != "body"]
    parsed = documents.withColumn(REC, F.expr(parse_record_sql("body")))
    parts = parsed.select(*keep, F.expr(f"{REC}.cveMetadata").alias("_meta"),
                          F.expr(f"{REC}.containers.cna").alias("_cna"),
                          F.expr(_or_empty(f"{REC}.containers.adp", CONTAINER)).alias("_adps"))
    return _with(parts, {"_cisa": f"get(filter(_adps, a -> a.providerMetadata.shortName = "
                                  f"'{CISA_SHORT_NAME}'), 0)"})


# --- identity -------------------------------------------------------------

def add_identity(df: DataFrame) -> DataFrame:
    return _with(df, {"assigner_short_name": _clean("_meta.assignerShortName"),
                      "title": _clean("_cna.title")})


# --- dates ----------------------------------------------------------------

def add_dates(df: DataFrame) -> DataFrame:
    """Publication date and the latest real provider date.

    Provider dates come from the CNA and every ADP except the CVE programme
    container, whose date marks a bulk migration rather than a change.  The
    record's own update date is used only when no provider date exists.
    """
    adp_dates = (f"transform(filter(_adps, a -> NOT (a.providerMetadata.shortName <=> "
                 f"'{PROGRAMME_SHORT_NAME}')), a -> {_iso_date('a.providerMetadata.dateUpdated')})")
    latest = f"greatest({_iso_date('_cna.providerMetadata.dateUpdated')}, array_max({adp_dates}))"
    staged = _with(df, {"date_published": _iso_date("_meta.datePublished"),
                        "_updated": f"coalesce({latest}, {_iso_date('_meta.dateUpdated')})"})
    return (_with(staged, {"date_updated": "CASE WHEN _updated = date_published THEN NULL "
                                           "ELSE _updated END"})
            .drop("_updated"))


# --- description ----------------------------------------------------------

# Appended to a description cut at ``max_chars``.
ELLIPSIS = "…"


def add_description(df: DataFrame, max_chars: int = 0) -> DataFrame:
    """The CNA's English descriptions, cleaned and joined with one space.

    With ``max_chars`` above 0, a longer text keeps its first ``max_chars``
    characters followed by ``…`` (not trimmed again); 0 means no limit.
    """
    english = f"filter({_or_empty('_cna.descriptions', _DESCRIPTION)}, d -> startswith(lower(d.lang), 'en'))"
    values = f"filter(transform({english}, d -> {_clean('d.value')}), v -> v IS NOT NULL)"
    joined = _with(df, {"description_en": f"nullif(array_join({values}, ' '), '')"})
    if max_chars <= 0:
        return joined
    return _with(joined, {"description_en": f"CASE WHEN char_length(description_en) > {int(max_chars)} "
                                            f"THEN substring(description_en, 1, {int(max_chars)}) || '{ELLIPSIS}' "
                                            f"ELSE description_en END"})


# --- severity -------------------------------------------------------------

def _best_block(container: str) -> str:
    """The container's best CVSS block: highest version, then first in order."""
    blocks = ", ".join(
        f"named_struct('rank', {-place}, 'neg_pos', -i, 'key_version', '{version}', 'block', m.{key})"
        for place, (key, version) in enumerate(CVSS_BLOCKS))
    candidates = f"flatten(transform({_or_empty(container + '.metrics', _METRIC)}, (m, i) -> array({blocks})))"
    return f"array_max(filter({candidates}, c -> c.block.baseScore IS NOT NULL))"


def add_cvss(df: DataFrame) -> DataFrame:
    """One score per record: any CNA score before CISA's; other ADPs never count."""
    staged = _with(df, {"_cna_best": _best_block("_cna"), "_cisa_best": _best_block("_cisa")})
    chosen = _with(staged, {
        "_best": "coalesce(_cna_best, _cisa_best)",
        "cvss_source": f"CASE WHEN _cna_best IS NOT NULL THEN '{SOURCE_CNA}' "
                       f"WHEN _cisa_best IS NOT NULL THEN '{SOURCE_CISA}' END",
    }).drop("_cna_best", "_cisa_best")
    version = f"coalesce({_clean('_best.block.version')}, _best.key_version)"
    return _with(chosen, {
        "cvss_version": version,
        "cvss_base_score": "try_cast(_best.block.baseScore AS double)",
        "cvss_score_text": "_best.block.baseScore",
        "cvss_vector": _clean("_best.block.vectorString"),
    }).drop("_best")


# --- weaknesses -----------------------------------------------------------

def _cwes_in(container: str) -> str:
    descriptions = _or_empty("pt.descriptions", _CWE_DESC)
    return (f"flatten(transform({_or_empty(container + '.problemTypes', _PROBLEM_TYPE)}, "
            f"pt -> transform({descriptions}, d -> {_clean('d.cweId')})))")


def add_cwes(df: DataFrame) -> DataFrame:
    """Distinct weakness IDs of the CNA, then of every ADP, in first-seen order."""
    every = f"flatten(concat(array({_cwes_in('_cna')}), transform(_adps, a -> {_cwes_in('a')})))"
    return _with(df, {"cwe_ids_all": f"array_distinct(filter({every}, x -> x RLIKE '{CWE_PATTERN}'))"})


# --- SSVC -----------------------------------------------------------------

def add_ssvc(df: DataFrame) -> DataFrame:
    """CISA's first SSVC metric pivoted into three columns; the last key wins."""
    first = f"get(filter({_or_empty('_cisa.metrics', _METRIC)}, m -> m.other.type = 'ssvc'), 0)"
    options = _or_empty(f"{first}.other.content.options", _OPTION)
    no_pairs = f"cast(array() AS array<struct<key:string,value:string>>)"
    pairs = f"flatten(transform({options}, o -> coalesce(map_entries(o), {no_pairs})))"
    normalized = (f"transform({pairs}, p -> named_struct('k', lower(regexp_replace(p.key, {_WS_EDGES}, '')), "
                  f"'v', {_clean('p.value')}))")
    staged = _with(df, {"_ssvc": normalized})
    return _with(staged, {
        name: f"try_element_at(filter(_ssvc, p -> p.k = '{key}'), -1).v" for key, name in SSVC_KEYS
    }).drop("_ssvc")


# --- affected products ----------------------------------------------------

def add_affected(df: DataFrame) -> DataFrame:
    """Distinct CNA vendors and products, without blanks and ``n/a``."""
    affected = _or_empty("_cna.affected", _AFFECTED)

    def distinct_names(field: str) -> str:
        names = f"transform({affected}, e -> {_clean('e.' + field)})"
        return f"array_distinct(filter({names}, v -> v IS NOT NULL AND lower(v) <> 'n/a'))"

    return _with(df, {"vendors": distinct_names("vendor"), "products": distinct_names("product")})


# --- CPEs -----------------------------------------------------------------

def _cpes_in(container: str) -> str:
    listed = (f"flatten(transform({_or_empty(container + '.affected', _AFFECTED)}, "
              f"e -> {_or_empty('e.cpes', StringType())}))")
    matches = f"transform({_or_empty('n.cpeMatch', _MATCH)}, mt -> mt.criteria)"
    nodes = f"flatten(transform({_or_empty('ap.nodes', _NODE)}, n -> {matches}))"
    criteria = f"flatten(transform({_or_empty(container + '.cpeApplicability', _APPLICABILITY)}, ap -> {nodes}))"
    return f"concat({listed}, {criteria})"


def add_cpes(df: DataFrame) -> DataFrame:
    """Distinct CPE strings of the CNA, then of each ADP, in first-seen order."""
    every = f"flatten(concat(array({_cpes_in('_cna')}), transform(_adps, a -> {_cpes_in('a')})))"
    cleaned = f"filter(transform({every}, x -> {_clean('x')}), v -> v IS NOT NULL)"
    return _with(df, {"cpes": f"array_distinct({cleaned})"})


# --- whole row ------------------------------------------------------------

STEPS: dict[str, tuple[Callable[[DataFrame], DataFrame], list[str]]] = {
    "identity": (add_identity, ["assigner_short_name", "title"]),
    "dates": (add_dates, ["date_published", "date_updated"]),
    "description": (add_description, ["description_en"]),
    "cvss": (add_cvss, ["cvss_version", "cvss_base_score", "cvss_score_text", "cvss_vector",
                        "cvss_source"]),
    "cwes": (add_cwes, ["cwe_ids_all"]),
    "ssvc": (add_ssvc, ["ssvc_exploitation", "ssvc_automatable", "ssvc_technical_impact"]),
    "affected": (add_affected, ["vendors", "products"]),
    "cpes": (add_cpes, ["cpes"]),
}

RECORD_COLUMNS = [
    "assigner_short_name", "date_published", "date_updated", "title", "description_en",
    "cvss_version", "cvss_base_score", "cvss_score_text", "cvss_vector", "cvss_source",
    "cwe_ids_all", "ssvc_exploitation", "ssvc_automatable", "ssvc_technical_impact",
    "vendors", "products", "cpes",
]

CATALOG_COLUMNS = [
    "cve_id", "assigner_short_name", "date_published", "date_updated", "title",
    "description_en", "cvss_version", "cvss_base_score", "cvss_score_text", "cvss_vector",
    "cvss_source", "cwe_ids_all", "cisa_kev", "kev_date_added", "ssvc_exploitation",
    "ssvc_automatable", "ssvc_technical_impact", "vendors", "products", "cpes",
]


def derive(documents: DataFrame, step: str) -> DataFrame:
    """``cve_id`` and the columns of one flatten step, for documents with a body."""
    add, columns = STEPS[step]
    return add(prepare(documents.select("cve_id", "body"))).select("cve_id", *columns)


def flatten_documents(documents: DataFrame, max_desc_chars: int = 0, keep: tuple[str, ...] = ("cve_id",)) -> DataFrame:
    """Parse each document once and derive every record column from it.

    Input needs ``body`` and the columns ``keep``; output has these and the record
    columns (without the KEV pair, which comes from the catalog join).
    ``max_desc_chars`` optionally caps the description (0: no cap).
    """
    df = prepare(documents.select(*keep, "body"))
    for name, (add, _) in STEPS.items():
        df = add_description(df, max_desc_chars) if name == "description" else add(df)
    return df.select(*keep, *RECORD_COLUMNS)
