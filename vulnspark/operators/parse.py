"""The record schema and a parser that tolerates junk anywhere in a record.

Records are parsed with a declared schema of exactly the fields the catalog
reads; nothing is inferred.  Most documents parse in one strict pass.  When a
document holds junk where an object belongs (a string or number inside an
array of objects, a list where a single object is expected), the strict pass
flags it as corrupt, and only then does a lenient pass parse it level by level:
each nested value is first read as raw JSON text, and an entry that is not an
object drops out without hiding its valid neighbours.

The parse is generated as one Spark SQL expression, so building it costs a
single call into the JVM however deep the schema is.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DataType, MapType, StringType,
                               StructField, StructType)

CORRUPT = "_corrupt_record"


def _struct(**fields: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


S = StringType()

CVSS_BLOCK = _struct(version=S, baseScore=S, vectorString=S)

METRIC = _struct(
    cvssV4_0=CVSS_BLOCK, cvssV3_1=CVSS_BLOCK, cvssV3_0=CVSS_BLOCK, cvssV2_0=CVSS_BLOCK,
    other=_struct(type=S, content=_struct(options=ArrayType(MapType(S, S)))),
)

CONTAINER = _struct(
    providerMetadata=_struct(shortName=S, dateUpdated=S),
    title=S,
    descriptions=ArrayType(_struct(lang=S, value=S)),
    metrics=ArrayType(METRIC),
    problemTypes=ArrayType(_struct(descriptions=ArrayType(_struct(cweId=S)))),
    affected=ArrayType(_struct(vendor=S, product=S, cpes=ArrayType(S))),
    cpeApplicability=ArrayType(_struct(nodes=ArrayType(_struct(
        cpeMatch=ArrayType(_struct(criteria=S)))))),
)

META = _struct(cveId=S, state=S, assignerShortName=S, datePublished=S, dateUpdated=S)

RECORD = _struct(cveMetadata=META,
                 containers=_struct(cna=CONTAINER, adp=ArrayType(CONTAINER)))

# The record schema plus the column that flags a document the strict pass rejects.
_RECORD_WITH_CORRUPT = StructType(RECORD.fields + [StructField(CORRUPT, S)])

# JSON object test on raw text: optional whitespace, then an opening brace.
_OBJECT_TEXT = r"'^\\s*\\{'"

_CORRUPT_OPTIONS = f"map('columnNameOfCorruptRecord', '{CORRUPT}', 'mode', 'PERMISSIVE')"


def _is_nested(dtype: DataType) -> bool:
    return isinstance(dtype, (StructType, ArrayType, MapType))


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lenient_sql(text: str, dtype: DataType, names) -> str:
    """SQL that parses the raw JSON ``text`` as ``dtype`` one level at a time."""
    if isinstance(dtype, StructType):
        shallow = StructType([StructField(f.name, S if _is_nested(f.dataType) else f.dataType)
                              for f in dtype.fields])
        var = next(names)
        fields = ", ".join(
            f"'{f.name}', " + (_lenient_sql(f"{var}.{_quote(f.name)}", f.dataType, names)
                               if _is_nested(f.dataType) else f"{var}.{_quote(f.name)}")
            for f in dtype.fields)
        parsed = f"from_json({text}, '{shallow.simpleString()}')"
        return (f"CASE WHEN {text} RLIKE {_OBJECT_TEXT} THEN "
                f"get(transform(array({parsed}), {var} -> named_struct({fields})), 0) END")
    if isinstance(dtype, ArrayType):
        element = dtype.elementType
        items = f"from_json({text}, 'array<string>')"
        if not _is_nested(element):
            return items
        var = next(names)
        if isinstance(element, MapType):
            inner = (f"CASE WHEN {var} RLIKE {_OBJECT_TEXT} THEN "
                     f"from_json({var}, '{element.simpleString()}') END")
        else:
            inner = _lenient_sql(var, element, names)
        keep = next(names)
        return f"filter(transform({items}, {var} -> {inner}), {keep} -> {keep} IS NOT NULL)"
    if isinstance(dtype, MapType):
        return (f"CASE WHEN {text} RLIKE {_OBJECT_TEXT} THEN "
                f"from_json({text}, '{dtype.simpleString()}') END")
    return text


def _lambda_names():
    return (f"v{i}" for i in itertools.count())


def parse_record_sql(body: str = "body") -> str:
    """SQL for the ``RECORD`` struct of the document in column ``body``.

    Clean documents take the single strict pass; documents the strict pass
    rejects take the lenient one.  Bodies that are not JSON objects give NULL.
    """
    strict = f"from_json({body}, '{_RECORD_WITH_CORRUPT.simpleString()}', {_CORRUPT_OPTIONS})"
    lenient = _lenient_sql(body, RECORD, _lambda_names())
    return (f"CASE WHEN {body} RLIKE {_OBJECT_TEXT} THEN get(transform(array({strict}), s -> "
            f"CASE WHEN s.{CORRUPT} IS NULL "
            f"THEN named_struct('cveMetadata', s.cveMetadata, 'containers', s.containers) "
            f"ELSE {lenient} END), 0) END")


def parse_record(body: str = "body") -> Column:
    """The parsed ``RECORD`` struct of the document in column ``body``."""
    return F.expr(parse_record_sql(body))


def parse_header_sql(body: str = "body") -> str:
    """SQL for ``struct<valid, cve_id, state>`` of a document, without its containers.

    ``valid`` is true when the body is a JSON object.  The ID and state are
    kept only when they are JSON text; numbers, objects and nulls give NULL
    (the header fields are read as variants to tell text from other values).
    """
    top = (f"from_json({body}, 'struct<cveMetadata:string,{CORRUPT}:string>', "
           f"{_CORRUPT_OPTIONS})")
    meta = "from_json(t.cveMetadata, 'struct<cveId:variant,state:variant>')"
    # The parser stops after the first object.  As the only element of an array it
    # must be followed by the array's end, which text after the object prevents.
    alone = (f"{body} RLIKE '\\\\}}\\\\s*$' AND "
             f"size(from_json(concat('[', {body}, ']'), 'array<string>')) = 1")
    valid = (f"coalesce({body} RLIKE {_OBJECT_TEXT} AND t IS NOT NULL AND t.{CORRUPT} IS NULL "
             f"AND {alone}, false)")

    def text_of(field: str) -> str:
        return (f"CASE WHEN schema_of_variant(m.{field}) = 'STRING' "
                f"THEN cast(m.{field} AS string) END")

    # ``ok`` holds the check, which parses the whole body, so that it runs once.
    return (f"get(transform(array({top}), t -> get(transform(array({valid}), ok -> get(transform(array("
            f"CASE WHEN ok THEN {meta} END), m -> named_struct("
            f"'valid', ok, 'cve_id', {text_of('cveId')}, 'state', {text_of('state')})), 0)), 0)), 0)")


def parse_header(body: str = "body") -> Column:
    """The parsed header struct of the document in column ``body``."""
    return F.expr(parse_header_sql(body))
