"""Byte-level detection and repair of invalid UTF-8.

Spark's built-in repair replaces a whole malformed sequence with U+FFFD, which is indistinguishable from a real
U+FFFD. Here the bytes are decoded as Latin-1, one character per byte, so that a regex can match individual bytes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The well-formed UTF-8 byte sequences, from table 3-7 of the Unicode standard.
_VALID_SEQUENCE_PATTERNS = (
    r"[\x00-\x7F]++",
    r"[\xC2-\xDF][\x80-\xBF]",
    r"\xE0[\xA0-\xBF][\x80-\xBF]",
    r"[\xE1-\xEC][\x80-\xBF]{2}",
    r"\xED[\x80-\x9F][\x80-\xBF]",
    r"[\xEE-\xEF][\x80-\xBF]{2}",
    r"\xF0[\x90-\xBF][\x80-\xBF]{2}",
    r"[\xF1-\xF3][\x80-\xBF]{3}",
    r"\xF4[\x80-\x8F][\x80-\xBF]{2}",
)
_VALID_RUN_PATTERN = f"(?:{'|'.join(_VALID_SEQUENCE_PATTERNS)})*+"
_SINGLE_BYTE_CHARSET = "ISO-8859-1"


def is_valid(data: Column) -> Column:
    return F.is_valid_utf8(data.cast("string"))


def decode_with_replacement(data: Column) -> Column:
    """Decode as UTF-8, replacing each byte that is not part of a well-formed sequence with '?'."""
    repaired = F.regexp_replace(
        F.decode(data, _SINGLE_BYTE_CHARSET),
        rf"\G({_VALID_RUN_PATTERN})[\x80-\xFF]",
        "$1?",
    )
    return (
        F.when(is_valid(data), data)
        .otherwise(F.encode(repaired, _SINGLE_BYTE_CHARSET))
        .cast("string")
    )


def invalid_byte_count(data: Column) -> Column:
    return F.length(
        F.regexp_replace(F.decode(data, _SINGLE_BYTE_CHARSET), _VALID_RUN_PATTERN, "")
    ).cast("bigint")


def first_invalid_offset(data: Column) -> Column:
    """Return the zero-based offset of the first invalid byte, or the data length if all bytes are valid."""
    return F.length(
        F.regexp_extract(
            F.decode(data, _SINGLE_BYTE_CHARSET), f"^{_VALID_RUN_PATTERN}", 0
        )
    ).cast("bigint")
