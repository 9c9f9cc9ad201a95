"""Restate the fact table to reflect corrected song records, changing as few rows as possible."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.keys import with_surrogate_key
from playmart.operators.ranking import greatest_per_key
from playmart.operators.sieve import split_by_bloom_filter
from playmart.operators.skew import skew_join
from playmart.operators.union import union_all, union_labelled
from playmart.plans import star
from playmart.storage import scratch_folder
from playmart.warehouse.catalog import Warehouse
from playmart.warehouse.keyed import SurrogateKeyWriter
from playmart.warehouse.layout import SONGPLAY_COLUMNS, SONGPLAYS, STAGING, TableSpec

RESTATED_PLAYS = TableSpec(
    STAGING, "restated_plays", {"action": "string"} | SONGPLAYS.columns
)


def restate_songplays(
    warehouse: Warehouse, events: DataFrame, updates: DataFrame
) -> None:
    """Restate the fact table as if ``events`` had been loaded with each song's latest update as its only record.

    ``events`` must be the full log that the fact table was loaded from. Only the updated songs' rows are compared, on
    all columns except the surrogate key. Unchanged rows keep their keys, and inserted rows get previously unused keys.

    ``RESTATED_PLAYS`` records the 'deleted' and 'inserted' rows. The fact table is updated atomically, so an
    interrupted run is safe to retry. If there are no changes, its files are not rewritten.
    """
    fact_table = warehouse.table(SONGPLAYS)
    change_log = warehouse.table(RESTATED_PLAYS)
    first_key = SurrogateKeyWriter(fact_table).reserve_keys()
    order_cols = ["delivered_at", "file_path"]
    song_records = updates.filter(F.col("song_id").isNotNull()).select(
        "song_id", "title", "artist_id", *order_cols
    )
    values = F.struct(*SONGPLAY_COLUMNS).alias("values")
    with scratch_folder(warehouse.spark) as scratch:
        latest_songs = scratch.keep(
            greatest_per_key(song_records, "song_id", order_cols)
        )
        candidates, _ = split_by_bloom_filter(
            fact_table.read(), "song_id", latest_songs.select("song_id")
        )
        affected = skew_join(
            candidates, latest_songs.select("song_id"), "song_id", "left_semi"
        )
        existing = scratch.keep(affected.select("songplay_id", values))
        plays, _ = split_by_bloom_filter(events, "song", latest_songs.select("title"))
        expected = star.songplays(plays, latest_songs).select(
            values, F.lit(1).alias("lacking")
        )
        grouped = expected.union(existing.select("values", F.lit(-1))).groupBy("values")
        count_diffs = scratch.keep(
            grouped.agg(F.sum("lacking").alias("lacking")).filter(F.col("lacking") != 0)
        )
        changes = {
            "deleted": _rows_to_delete(existing, count_diffs),
            "inserted": _rows_to_insert(count_diffs, first_key),
        }
        change_log.replace(
            union_labelled("action", changes).select(
                "action", "songplay_id", "values.*"
            )
        )
    if not change_log.read().isEmpty():
        deleted, inserted = (
            change_log.read().filter(F.col("action") == action).drop("action")
            for action in changes
        )
        delete_candidates, unchanged = split_by_bloom_filter(
            fact_table.read(), "songplay_id", deleted.select("songplay_id")
        )
        fact_table.revise(
            union_all(
                [
                    unchanged,
                    delete_candidates.join(deleted, "songplay_id", "left_anti"),
                    inserted,
                ]
            )
        )


def _rows_to_delete(existing: DataFrame, count_diffs: DataFrame) -> DataFrame:
    """Return the surplus rows to delete, choosing the highest surrogate keys among duplicates."""
    row_number = F.row_number().over(
        Window.partitionBy("values").orderBy(F.desc("songplay_id"))
    )
    candidates = skew_join(existing, count_diffs.filter(F.col("lacking") < 0), "values")
    return candidates.withColumn("place", row_number).filter(
        F.col("place") <= -F.col("lacking")
    )


def _rows_to_insert(count_diffs: DataFrame, first_key: int) -> DataFrame:
    missing_rows = count_diffs.filter(F.col("lacking") > 0).select(
        "values", F.explode(F.sequence(F.lit(1), "lacking"))
    )
    return with_surrogate_key(missing_rows.select("values"), "songplay_id", first_key)
