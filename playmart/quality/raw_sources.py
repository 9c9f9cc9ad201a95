"""Raw file profiling: file inventory, JSON schema drift and encoding errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions import json_text, utf8
from playmart.functions.numbers import total
from playmart.functions.text import parent_folder
from playmart.operators.union import union_labelled
from playmart.schemas import LOG_KEYS, SONG_COLUMNS, Columns


def source_inventory(lines: DataFrame, song_files: DataFrame) -> DataFrame:
    """Count files and bytes per source and folder. Log file sizes assume one newline byte per line."""
    log_sizes = lines.groupBy("file_path").agg(
        F.sum(F.octet_length("line_text") + 1).alias("n_bytes")
    )
    song_sizes = song_files.select(
        "file_path", F.octet_length("file_bytes").cast("bigint").alias("n_bytes")
    )
    return folder_totals(
        union_labelled("source", {"logs": log_sizes, "songs": song_sizes})
    )


def folder_totals(files: DataFrame) -> DataFrame:
    """Aggregate (source, file_path, n_bytes) rows by source and immediate parent folder."""
    return files.groupBy(
        "source", parent_folder(F.col("file_path")).alias("folder")
    ).agg(
        F.count("*").alias("n_files"),
        F.count_if(F.col("n_bytes") == 0).alias("n_empty"),
        F.sum("n_bytes").alias("n_bytes"),
        F.max("n_bytes").alias("max_bytes"),
        F.min("file_path").alias("first_file"),
    )


def schema_drift(lines: DataFrame, song_files: DataFrame) -> DataFrame:
    """Run ``discover_fields`` on both sources against their declared schemas."""
    fields_by_source = {
        "logs": discover_fields(lines, F.col("line_text"), LOG_KEYS),
        "songs": discover_fields(
            song_files, utf8.decode_with_replacement(F.col("file_bytes")), SONG_COLUMNS
        ),
    }
    return union_labelled("source", fields_by_source)


def discover_fields(
    documents: DataFrame, text: Column, declared_schema: Columns
) -> DataFrame:
    """Infer the type and frequency of each top-level key in documents that are a single, complete JSON object.

    Unlike Spark's schema inference, this counts occurrences, which distinguishes a rare typo from a key added
    by a new app version. Mixed integer and fractional values widen to 'double', other mixed types to 'string'.
    """
    objects = documents.select(text.alias("text")).filter(
        ~json_text.has_trailing_text(F.col("text"))
    )
    members = objects.select(
        json_text.parse_tagged_members(F.col("text")).alias("members")
    )
    type_counts = (
        members.select(F.inline(json_text.deduplicate_keys(F.col("members"))))
        .groupBy("key", json_text.member_type(F.col("value")).alias("kind"))
        .count()
    )
    dtype = F.col("kind")
    inferred_type = (
        F.when(F.count(dtype) == 1, F.max(dtype))
        .when(F.every(dtype.isin("long", "double")), "double")
        .otherwise("string")
    )
    fields = type_counts.groupBy(json_text.member_key(F.col("key")).alias("field")).agg(
        inferred_type.alias("inferred_type"),
        F.sum("count").alias("n_present"),
        total(F.when(dtype.isNull(), F.col("count"))).alias("n_null"),
    )
    return fields.withColumn("is_declared", F.col("field").isin(list(declared_schema)))


def find_encoding_errors(song_files: DataFrame) -> DataFrame:
    """Return files with invalid UTF-8, with the invalid byte count, first error offset and the text a load decodes."""
    content = F.col("file_bytes")
    return song_files.filter(~utf8.is_valid(content)).select(
        "file_path",
        utf8.invalid_byte_count(content).alias("n_invalid_bytes"),
        utf8.first_invalid_offset(content).alias("first_offset"),
        utf8.decode_with_replacement(content).alias("repaired_text"),
    )
