"""Strict parsing of one JSON object per string, on top of Spark's lenient ``from_json``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.schemas import Columns, to_ddl

CORRUPT_RECORD_COLUMN = "_unreadable"

_STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'


def is_blank(text: Column) -> Column:
    return ~text.rlike(r"(?U)\S")


def parse_fields(text: Column, fields: Columns) -> Column:
    """Parse the top-level ``fields`` into a struct whose ``CORRUPT_RECORD_COLUMN`` is set on syntax or type errors."""
    return F.from_json(
        text, to_ddl(fields | {CORRUPT_RECORD_COLUMN: "string"}), _STRICT_JSON_OPTIONS
    )


def fails_to_parse(text: Column, fields: Columns) -> Column:
    """Return true if the text doesn't start with a JSON object that matches the types in ``fields``."""
    return parse_fields(text, fields)[CORRUPT_RECORD_COLUMN].isNotNull()


def has_trailing_text(text: Column) -> Column:
    """Check for content after the leading JSON object, which ``from_json`` would silently drop.

    Only text that continues after a closing brace is parsed again. It is a single JSON value if and only if it
    parses as one array element, both on its own and followed by another element.
    """

    def wrapped_array_length(suffix: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), text, F.lit(suffix)))

    is_single_value = wrapped_array_length("]").eqNullSafe(1) & wrapped_array_length(
        ",0]"
    ).eqNullSafe(2)
    # Fast path: comparing byte lengths handles the common case several times faster than the regex.
    ends_at_first_brace = (
        F.octet_length(F.substring_index(text, "}", 1)) == F.octet_length(text) - 1
    )
    return ~ends_at_first_brace & text.rlike(r"(?s)\}[ \t\r\n]*+.") & ~is_single_value


def parse_tagged_members(text: Column) -> Column:
    """Return the top-level (key, value) pairs of a JSON object, or null if the text is not an object.

    Values are returned as strings. To distinguish "12" from 12, every JSON string, including keys, is tagged with a
    leading space; ``member_key`` and ``member_type`` interpret the pairs. For text without escapes it is enough
    to insert a space after every quote, since whitespace after a closing quote is ignored.
    """
    tagged = F.when(
        text.contains("\\"), F.regexp_replace(text, _STRING_TOKEN, '" $1"')
    ).otherwise(F.replace(text, F.lit('"'), F.lit('" ')))
    return F.map_entries(
        F.from_json(tagged, "map<string, string>", _STRICT_JSON_OPTIONS)
    )


def deduplicate_keys(members: Column) -> Column:
    """Keep the last occurrence of each key, consistent with the loaders."""
    keys = members["key"]
    deduplicated = F.filter(
        members,
        lambda member, index: F.array_position(F.reverse(keys), member["key"])
        == F.size(keys) - index,
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), members).otherwise(
        deduplicated
    )


def member_key(tagged_key: Column) -> Column:
    return F.substr(tagged_key, F.lit(2))


def member_type(tagged_value: Column) -> Column:
    """Infer the type as 'string', 'long', 'double', 'boolean', 'array' or 'object', or null for a JSON null."""
    first_char = F.left(tagged_value, F.lit(1))
    return (
        F.when(first_char == " ", "string")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .when(first_char.isin("t", "f"), "boolean")
        .when(tagged_value.rlike(r"^-?\d+$"), "long")
        .when(tagged_value.isNotNull(), "double")
    )
