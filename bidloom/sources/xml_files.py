"""XML source: one ``<row>`` element per record, one child element per field.

Every row with a closing tag becomes a record, even if the rest of its file is malformed. Rows
nested in another row, a comment or CDATA do not. Surrounding whitespace is trimmed and an empty
child element is null. An unescaped ``&`` is treated as a literal; a row that is malformed in any
other way has null fields, and ``inspect_xml_documents`` reports its file.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from bidloom.operators.cleaning import clean
from bidloom.schema import SOURCE_FIELDS, SOURCE_SCHEMA, RAW_FIELDS
from bidloom.sources.extra_fields import unknown_fields
from bidloom.sources.whole_files import read_whole_files

_CORRUPT_RECORD_COLUMN = "_malformed"
_ROW_SCHEMA = StructType(
    [*SOURCE_SCHEMA, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
)

_COMMENT_OR_CDATA = r"<!--.*?(?:-->|\z)|<!\[CDATA\[.*?(?:\]\]>|\z)"
_START_TAG = r"""<row(?:\s(?:[^>/"']++|"[^"]*+"|'[^']*+')*+)?"""
_BARE_AMPERSAND = r"&(?!(?:amp|lt|gt|quot|apos|#\d++|#x\p{XDigit}++);)"
_DOCUMENT_END = r"(?:</rows\s*+>|<rows(?:\s[^<>]*)?/>)\s*+\z"

# Java regexes cannot recurse, so the pattern is unrolled for nested rows up to this depth. A row
# with deeper nesting is truncated and therefore counts as malformed.
_NESTED_ROWS = 16


def read_xml_documents(
    spark: SparkSession, folder: str, *, extras: bool = False
) -> DataFrame:
    """Read a folder of XML files as cleaned records. Parallelism is per file."""
    return parse_xml_documents(read_whole_files(spark, folder), "value", extras=extras)


def parse_xml_documents(
    documents: DataFrame, column: str, *, extras: bool = False
) -> DataFrame:
    """Parse cleaned records from a landing table that holds each file's text in ``column``.

    ``extras`` adds a map column of each row's unknown child elements and attributes (as ``@name``).
    """
    element = F.col("element")
    parsed_df = split_xml_documents(documents, column).select(
        "*", F.inline(F.array(_parse_row_element(element)))
    )
    fields = [
        F.when(
            F.col(_CORRUPT_RECORD_COLUMN).isNull() & (F.col(source_field) != ""),
            F.col(source_field),
        ).alias(raw_field)
        for source_field, raw_field in zip(SOURCE_FIELDS, RAW_FIELDS, strict=True)
    ]
    if extras:
        wrapped_xml = F.concat(
            F.lit("<rows>"), _escape_bare_ampersands(element), F.lit("</rows>")
        )
        field_map = F.from_xml(
            wrapped_xml, "row map<string, string>", {"attributePrefix": "@"}
        )["row"]
        fields.append(
            unknown_fields(F.map_filter(field_map, lambda _, value: value != ""))
        )
    return clean(parsed_df.select(*fields))


def split_xml_documents(documents: DataFrame, column: str) -> DataFrame:
    """Return each complete row's unparsed XML as ``element``, which is enough to count records."""
    return documents.select(F.explode(_extract_row_elements(column)).alias("element"))


def inspect_xml_documents(documents: DataFrame, column: str) -> DataFrame:
    """Add data quality columns to each document.

    ``records`` is the record count, ``unreadable`` is the malformed record count, and ``whole`` is
    true if the document ends by closing its root element.
    """
    elements = _extract_row_elements(column)
    malformed = F.filter(
        elements,
        lambda element: _parse_row_element(element)[_CORRUPT_RECORD_COLUMN].isNotNull(),
    )
    return documents.withColumns(
        {
            "records": F.size(elements),
            "unreadable": F.size(malformed),
            "whole": F.col(column).rlike(_DOCUMENT_END),
        }
    )


def _extract_row_elements(column: str) -> Column:
    other_tag = r"<(?!/row\s*>|/rows\s*+>\s*+\z)"
    content = rf"(?:[^<]++|{_COMMENT_OR_CDATA}|{other_tag})*+"
    for _ in range(_NESTED_ROWS):
        nested_row = rf"{_START_TAG}(?:/>|>{content}(?:</row\s*>)?)"
        content = (
            rf"(?:[^<]++|<(?!!|/?row)|{_COMMENT_OR_CDATA}|{nested_row}|{other_tag})*+"
        )
    # Only complete rows are captured. The other alternatives skip rows that are not records.
    complete_row = rf"{_START_TAG}(?:/>|>{content}</row\s*>)"
    truncated_row = rf"{_START_TAG}>{content}\z"
    pattern = rf"(?s){_COMMENT_OR_CDATA}|({complete_row})|{truncated_row}"
    return F.array_remove(F.regexp_extract_all(column, F.lit(pattern), 1), "")


def _escape_bare_ampersands(element: Column) -> Column:
    """Escape bare ampersands outside CDATA, i.e. where the next CDATA delimiter is not ``]]>``."""
    outside_cdata = (
        rf"(?s){_BARE_AMPERSAND}(?!(?:[^<\]]++|<(?!!\[CDATA\[)|\](?!\]>))*+\]\]>)"
    )
    escaped = F.regexp_replace(element, outside_cdata, "&amp;")
    return F.when(element.contains("&"), escaped).otherwise(element)


def _parse_row_element(element: Column) -> Column:
    return F.from_xml(
        _escape_bare_ampersands(element),
        _ROW_SCHEMA,
        {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )
