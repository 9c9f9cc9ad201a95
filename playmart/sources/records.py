"""Parse raw JSON into typed records, with a rejection reason for each invalid document."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions import json_text, utf8
from playmart.schemas import (
    ACTIVITY_COLUMNS,
    EVENT_COLUMNS,
    LOG_KEYS,
    SONG_COLUMNS,
    Columns,
)


def parse_documents(
    documents: DataFrame, text_column: str, fields: Columns, keep_blank: bool = False
) -> DataFrame:
    """Parse each JSON document, adding ``fields`` as lowercase columns along with ``reason`` and ``bad_field``.

    Top-level keys are matched case-sensitively. Missing keys become null, extra keys are ignored and numbers in
    string fields are read as strings. ``reason`` is null for a valid document, 'not_object' for anything other than
    a single complete JSON object, and 'bad_type' if a numeric field's value doesn't fit its type;
    ``bad_field`` then holds the first such key alphabetically. Blank documents are not errors: they are dropped,
    or produce a row of nulls if ``keep_blank`` is set.

    Valid documents are parsed once. Only invalid ones are reparsed, field by field, to determine the reason.
    """
    text = F.col(text_column)
    record = F.col("_record")
    parse_result = F.struct(
        json_text.parse_fields(text, fields).alias("_record"),
        json_text.has_trailing_text(text).alias("_trailing"),
    )
    is_corrupt = record[json_text.CORRUPT_RECORD_COLUMN].isNotNull()
    reason = F.when(F.col("_trailing"), "not_object").when(
        is_corrupt & ~json_text.is_blank(text),
        F.when(json_text.fails_to_parse(text, {}), "not_object").otherwise("bad_type"),
    )
    type_mismatches = [
        F.when(json_text.fails_to_parse(text, {key: dtype}), key)
        for key, dtype in sorted(fields.items())
        if dtype != "string"
    ]
    return (
        (documents if keep_blank else documents.filter(~json_text.is_blank(text)))
        # The generator blocks predicate pushdown, which would otherwise duplicate the parsing in every filter.
        .select("*", F.inline(F.array(parse_result)))
        .select(
            *documents.columns,
            *[record[key].alias(key.lower()) for key in fields],
            reason.alias("reason")
        )
        .withColumn(
            "bad_field",
            F.when(
                F.col("reason") == "bad_type", F.coalesce(*type_mismatches, F.lit(None))
            ),
        )
    )


def parse_log_lines(lines: DataFrame, keep_blank: bool = False) -> DataFrame:
    """Apply ``parse_documents`` to (file_path, line_no, line_text) rows."""
    return parse_documents(lines, "line_text", LOG_KEYS, keep_blank)


def parse_song_files(files: DataFrame) -> DataFrame:
    """Apply ``parse_documents`` to (file_path, file_bytes) rows. Invalid bytes are replaced with '?', not rejected."""
    decoded = files.withColumn(
        "_text", utf8.decode_with_replacement(F.col("file_bytes"))
    )
    return parse_documents(decoded, "_text", SONG_COLUMNS).drop("_text")


def is_rejected() -> Column:
    return F.col("reason").isNotNull()


def combine_event_sources(history: DataFrame, lines: DataFrame) -> DataFrame:
    """Parse newer raw log lines and union them with historical events by column name.

    ``log_date`` exists only in ``history``; ``file_path`` and ``appbuild`` (logged by newer apps) come only from
    ``lines``. Rejected lines are dropped, but a non-integer ``appBuild`` just becomes null.
    """
    text = F.col("line_text")
    may_have_build = text.contains("appBuild") | text.contains("\\u")
    build = F.when(
        may_have_build, json_text.parse_fields(text, {"appBuild": "bigint"})["appBuild"]
    )
    recent = (
        parse_log_lines(lines)
        .filter(~is_rejected())
        .select(*EVENT_COLUMNS, "file_path", build.alias("appbuild"))
    )
    return history.select(*ACTIVITY_COLUMNS).unionByName(
        recent, allowMissingColumns=True
    )
