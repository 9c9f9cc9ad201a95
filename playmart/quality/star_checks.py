"""Dry-run checks of events and songs against the star schema's constraints. Nothing is written."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.events import is_play
from playmart.functions.numbers import total
from playmart.operators.constraints import find_duplicate_keys
from playmart.operators.keys import with_surrogate_key
from playmart.operators.union import union_labelled
from playmart.plans import star
from playmart.quality.profile import PREVIEW_ROWS, preview
from playmart.session import shuffle_partitions
from playmart.warehouse.layout import ARTISTS, SONGPLAYS, SONGS, TIME, USERS, TableSpec


def count_required_column_nulls(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Count nulls in the required column of each star table's candidate rows.

    Dimensions filter such rows out, while the fact table rejects them. Fact candidates are counted as
    plays times song records per title, which avoids a row-level join.
    """

    def build_result(
        spec: TableSpec, column: str, n_candidates: Column, n_null: Column
    ) -> Column:
        names = F.lit(spec.name).alias("table_name"), F.lit(column).alias("column_name")
        return F.struct(
            *names, n_candidates.alias("n_candidates"), n_null.alias("n_null")
        )

    per_title = (
        events.filter(is_play())
        .groupBy(F.col("song").alias("title"))
        .agg(
            F.count("*").alias("n_plays"),
            F.count_if(F.col("ts").isNull()).alias("n_untimed"),
            F.count_if(F.col("userid").isNull()).alias("n_anonymous"),
        )
        .join(star.record_counts(songs), "title", "left")
    )
    n_records = F.col("n_records")
    play_checks = F.array(
        build_result(
            SONGPLAYS,
            "start_time",
            total(F.col("n_plays") * n_records),
            total(F.col("n_untimed") * n_records),
        ),
        build_result(USERS, USERS.key, total("n_plays"), total("n_anonymous")),
        build_result(TIME, TIME.key, total("n_plays"), total("n_untimed")),
    )
    song_checks = F.array(
        *[
            build_result(
                spec, spec.key, F.count("*"), F.count_if(F.col(spec.key).isNull())
            )
            for spec in (SONGS, ARTISTS)
        ]
    )
    results = (
        per_title.agg(play_checks.alias("findings"))
        .union(songs.agg(song_checks))
        .select(F.inline("findings"))
    )
    null_action = F.when(F.col("table_name") == SONGPLAYS.name, "refused").otherwise(
        "filtered"
    )
    return results.withColumn(
        "verdict", F.when(F.col("n_null") == 0, "clean").otherwise(null_action)
    )


def primary_key_violations(dimensions: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Return each dimension's duplicate primary keys and the columns with conflicting values."""
    return union_labelled(
        "table_name",
        {
            spec.name: find_duplicate_keys(df, spec.key)
            for spec, df in dimensions.items()
        },
    )


def audit_joins(
    fact: DataFrame, dimensions: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Count the fact rows that a join to each dimension would drop, match once or duplicate.

    To avoid join fan-out, a single aggregation counts both sides per key, so a task holds each of its keys
    once and needs no sort.
    """
    stack_args = [
        arg
        for spec in dimensions
        for arg in (F.lit(spec.name), F.col(spec.key).cast("string"))
    ]
    fact_keys = fact.select(
        F.stack(F.lit(len(dimensions)), *stack_args).alias("dimension", "key")
    )
    dimension_keys = union_labelled(
        "dimension",
        {
            spec.name: df.select(F.col(spec.key).cast("string").alias("key"))
            for spec, df in dimensions.items()
        },
    )
    # Set the partition count: key-only rows compress so well that AQE would coalesce many millions into one task.
    repartitioned_keys = dimension_keys.repartition(
        shuffle_partitions(fact.sparkSession), "dimension", "key"
    )
    is_fact = F.col("side") == "fact"
    is_joinable = ~is_fact & F.col("key").isNotNull()
    key_counts = (
        union_labelled("side", {"fact": fact_keys, "dimension": repartitioned_keys})
        .groupBy("dimension", "key")
        .agg(
            F.count_if(is_fact).alias("n_fact"),
            F.count_if(is_joinable).alias("n_dimension"),
        )
    )
    dimension_names = F.explode(F.lit([spec.name for spec in dimensions])).alias(
        "dimension"
    )
    placeholder_rows = fact.sparkSession.range(1, numPartitions=1).select(
        dimension_names
    )
    n_fact = F.col("n_fact")
    n_dimension = F.col("n_dimension")
    return (
        key_counts.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("dimension")
        .agg(
            total(n_fact).alias("n_fact_rows"),
            total(F.when(F.col("key").isNull(), n_fact)).alias("n_null_key"),
            total(F.when(F.col("key").isNotNull() & (n_dimension == 0), n_fact)).alias(
                "n_orphan"
            ),
            total(F.when(n_dimension == 1, n_fact)).alias("n_single"),
            total(F.when(n_dimension > 1, n_fact)).alias("n_multiple"),
            total(n_fact * n_dimension).alias("n_joined_rows"),
        )
    )


def star_preview(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Preview a few rows of each table that a load would build, plus one catalog title.

    The previewed fact rows get the first surrogate keys, as if they were the first rows loaded.
    """
    fact = with_surrogate_key(
        star.songplays(events, songs).limit(PREVIEW_ROWS), SONGPLAYS.key
    )
    previews = {
        spec.name: preview(df)
        for spec, df in (
            {SONGPLAYS: fact} | star.build_dimensions(events, songs)
        ).items()
    }
    return union_labelled(
        "table_name", previews | {"song_catalog": preview(songs.select("title"), 1)}
    )
