"""Normalization of titles and names, and parsing of paths and user agents."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_case(text: Column) -> Column:
    """Lowercase using the Unicode root locale, regardless of the executors' locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY").cast("string")


def normalize_nfc(text: Column) -> Column:
    """Normalize to Unicode NFC using the ICU library that Spark ships for its collations."""
    nfc = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )
    return F.when(F.octet_length(text) > F.length(text), nfc).otherwise(text)


def normalize_text(text: Column) -> Column:
    """Normalize to NFC, lowercase, collapse whitespace and trim. Accents are preserved."""
    return F.trim(F.regexp_replace(lower_case(normalize_nfc(text)), r"[ \t\r\n]+", " "))


def parent_folder(path: Column) -> Column:
    """Return the path before its last slash, or an empty string if it has no slash."""
    return F.regexp_extract(path, "(?s)^(.*)/", 1)


def extract_device(user_agent: Column) -> Column:
    """Extract the device from a user agent like ``App/1.2 (Device; OS 3)``, defaulting to 'unknown'."""
    return F.coalesce(
        null_if_empty(F.regexp_extract(user_agent, r"^[^(]*\(([^;]*);", 1)),
        F.lit("unknown"),
    )


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)
