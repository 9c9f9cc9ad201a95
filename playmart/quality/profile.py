"""Table profiling: shape, column statistics, row previews and duplicate counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.numbers import total
from playmart.operators.conform import to_whole_decimals
from playmart.schemas import EVENT_COLUMNS, SONG_COLUMNS

PREVIEW_ROWS = 5

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_FLOAT_TYPES = ("float", "double")


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column: table shape, null and exact distinct counts, and empty count and max length for strings.

    All columns are unpivoted into one narrow DataFrame and counted in a single pass. An aggregate with one distinct
    count per column would instead shuffle every value in a row as wide as the table.
    """
    structs = [
        F.struct(F.lit(index).alias("place"), *_typed_value_columns(*column))
        for index, column in enumerate(df.dtypes)
    ]
    value_counts = (
        df.select(F.inline(F.array(*structs)))
        .groupBy("place", "text", "whole", "real")
        .count()
    )
    is_null = F.col("text").isNull() & F.col("whole").isNull() & F.col("real").isNull()
    placeholder_rows = df.sparkSession.range(len(structs), numPartitions=1).toDF(
        "place"
    )
    column_name = F.lit(df.columns)[F.col("place")]
    is_string = F.lit([dtype == "string" for _, dtype in df.dtypes])[F.col("place")]
    return (
        value_counts.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("place")
        .agg(
            column_name.alias("column_name"),
            total("count").alias("n_rows"),
            F.lit(len(structs)).alias("n_columns"),
            total(F.when(is_null, F.col("count"))).alias("n_null"),
            F.count_if(~is_null).alias("n_distinct"),
            F.when(is_string, total(F.when(F.col("text") == "", F.col("count")))).alias(
                "n_empty"
            ),
            F.when(is_string, F.max(F.length("text"))).alias("max_chars"),
        )
        .drop("place")
    )


def preview(df: DataFrame, n_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return up to ``n_rows`` arbitrary rows as (row_no, row_json), so previews of different schemas can be unioned."""
    row_json = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    sample = df.limit(n_rows).agg(F.collect_list(row_json).alias("rows"))
    numbered = sample.select(F.posexplode("rows").alias("place", "row_json"))
    return numbered.select((F.col("place") + 1).alias("row_no"), "row_json")


def dedupe_resent_events(events: DataFrame) -> DataFrame:
    """Deduplicate log records, adding each record's first arrival date and occurrence count."""
    return events.groupBy(*EVENT_COLUMNS).agg(
        F.min("log_date").alias("first_log_date"), F.count("*").alias("n_copies")
    )


def round_song_numerics(songs: DataFrame) -> DataFrame:
    """Round song numerics as zero-scale NUMERIC columns would, and count the records per resulting distinct row."""
    return (
        to_whole_decimals(songs)
        .groupBy(*SONG_COLUMNS)
        .agg(F.count("*").alias("n_records"))
    )


def _typed_value_columns(name: str, dtype: str) -> list[Column]:
    """Cast a value losslessly into one of three typed columns, which avoids formatting numbers as strings."""
    target_type = (
        "bigint"
        if dtype in _INTEGER_TYPES
        else "double" if dtype in _FLOAT_TYPES else "string"
    )
    schema = {"text": "string", "whole": "bigint", "real": "double"}
    return [
        (F.col(name) if sql_type == target_type else F.lit(None))
        .cast(sql_type)
        .alias(field)
        for field, sql_type in schema.items()
    ]
