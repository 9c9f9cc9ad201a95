"""Post-load validation. Failed checks are reported but do not raise."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.events import is_play
from playmart.functions.numbers import total
from playmart.operators.union import union_labelled
from playmart.plans import star
from playmart.quality.profile import preview
from playmart.warehouse import layout
from playmart.warehouse.catalog import Warehouse

LOAD_PREVIEWS = layout.TableSpec(
    layout.STAGING,
    "load_previews",
    {"table_name": "string", "row_no": "int", "row_json": "string"},
)


class LoadReport(NamedTuple):
    """``counts`` is (table_name, expected_rows, actual_rows, passed); ``previews`` samples each star table."""

    counts: DataFrame
    previews: DataFrame


def validate_load(
    warehouse: Warehouse, expected: DataFrame | Mapping[str, int]
) -> LoadReport:
    """Compare the stored row counts with ``expected``, without changing any table.

    ``expected`` is the result of ``expected_counts`` or a mapping of table name to row count. For a table
    without an expected count, ``passed`` is null.
    """
    tables = {spec.name: warehouse.read(spec) for spec in layout.LOAD_ORDER}
    actual = union_labelled(
        "table_name",
        {
            name: df.agg(F.count("*").alias("actual_rows"))
            for name, df in tables.items()
        },
    )
    if isinstance(expected, Mapping):
        if unknown := set(expected) - set(tables):
            raise ValueError(f"no such tables: {sorted(unknown)}")
        expected = warehouse.spark.createDataFrame(
            list(expected.items()), "table_name string, expected_rows bigint"
        )
    passed = F.col("expected_rows") == F.col("actual_rows")
    comparison = actual.join(expected, "table_name", "left")
    return LoadReport(
        comparison.select(
            "table_name", "expected_rows", "actual_rows", passed.alias("passed")
        ),
        union_labelled(
            "table_name",
            {spec.name: preview(tables[spec.name]) for spec in layout.STAR_TABLES},
        ),
    )


def expected_counts(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute the expected row counts, assuming one fact row per matched play and one dimension row per key.

    Join fan-out and duplicate keys therefore show up as failed checks.
    """
    plays = events.filter(is_play())
    per_title = plays.groupBy(F.col("song").alias("title")).agg(
        F.count("ts").alias("n_timed")
    )
    counts = {
        layout.STAGING_EVENTS: plays.agg(F.count("*")),
        layout.STAGING_SONGS: songs.agg(F.count("*")),
        layout.SONGPLAYS: per_title.join(star.record_counts(songs), "title").agg(
            total("n_timed")
        ),
        layout.USERS: plays.agg(F.count_distinct("userid")),
        layout.SONGS: songs.agg(F.count_distinct("song_id")),
        layout.ARTISTS: songs.agg(F.count_distinct("artist_id")),
        layout.TIME: plays.agg(F.count_distinct("ts")),
    }
    return union_labelled(
        "table_name",
        {spec.name: count.toDF("expected_rows") for spec, count in counts.items()},
    )
