"""Streaming aggregation of hourly plays and listening time, with redelivered records deduplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.calendar import DAY_MS, epoch_hour, hour_start
from playmart.functions.events import is_paid, is_timestamped_play, play_seconds
from playmart.functions.numbers import floor_div, isin_longs, total
from playmart.operators.skew import repartition_with_salt
from playmart.schemas import EVENT_COLUMNS
from playmart.storage import cached
from playmart.streaming import runner
from playmart.warehouse.catalog import Warehouse
from playmart.warehouse.layout import FACTS, STAGING, TableSpec

_MEASURES = {"n_plays": "bigint", "n_paid": "bigint", "play_seconds": "double"}

HOURLY_PLAYS = TableSpec(
    FACTS, "hourly_plays", {"hour_start": "timestamp_ntz"} | _MEASURES
)
SEEN_PLAYS = TableSpec(
    STAGING,
    "seen_plays",
    {"fingerprint": "binary"}
    | HOURLY_PLAYS.columns
    | dict.fromkeys(("batch_id", "epoch_hour", "epoch_day"), "bigint"),
    partition_by=("epoch_day",),
)


def count_hourly_plays(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains ``HOURLY_PLAYS``. Late plays update their event-time hour, however old it is.

    Plays are deduplicated by a fingerprint, stored with the ID of the first micro-batch that contained it.
    Duplicates share the same ts, so the lookup scans only the days and hours present in the micro-batch.
    """
    hourly_table = warehouse.table(HOURLY_PLAYS)
    seen_table = warehouse.table(SEEN_PLAYS)
    plays = events.filter(is_timestamped_play()).select(
        _fingerprint().alias("fingerprint"),
        hour_start(F.col("ts")).alias("hour_start"),
        F.lit(1).alias("n_plays"),
        is_paid().cast("int").alias("n_paid"),
        play_seconds().alias("play_seconds"),
        epoch_hour(F.col("ts")).alias("epoch_hour"),
        floor_div(F.col("ts"), DAY_MS).alias("epoch_day"),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if runner.is_batch_merged(hourly_table, batch_id):
            return
        with cached(batch):
            days, hours = batch.agg(
                F.collect_set("epoch_day"), F.collect_set("epoch_hour")
            ).first()
            time_filter = isin_longs("epoch_day", days) & isin_longs(
                "epoch_hour", hours
            )
            unseen = seen_table.missing(
                batch.distinct(), ["fingerprint"], among=time_filter
            )
            sorted_plays = repartition_with_salt(
                unseen, ["epoch_day"], like=batch
            ).sortWithinPartitions("epoch_day", "epoch_hour")
            seen_table.append(sorted_plays.withColumn("batch_id", F.lit(batch_id)))
        new_plays = (
            seen_table.read()
            .filter(time_filter & (F.col("batch_id") == batch_id))
            .select(*HOURLY_PLAYS.columns)
        )
        hours = hourly_table.read().unionByName(new_plays).groupBy("hour_start")
        hourly_table.revise(
            hours.agg(*[total(measure).alias(measure) for measure in _MEASURES]),
            stream_batch=batch_id,
        )

    return runner.start(plays, hourly_table, process_batch, every)


def _fingerprint() -> Column:
    """Return the SHA-256 hash of all event fields. Adding 0.0 normalizes -0.0 to 0.0 so equal values hash the same."""
    fields = [
        (F.col(name) + 0.0).alias(name) if dtype == "double" else name
        for name, dtype in EVENT_COLUMNS.items()
    ]
    return F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256))
