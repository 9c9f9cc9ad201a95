"""Idempotent incremental loads into append-only tables. Reprocessing a log delivery never adds rows."""

from collections.abc import Iterator
from datetime import date
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import DAY_MS, utc_date
from playmart.functions.events import is_timestamped_play
from playmart.functions.numbers import floor_div
from playmart.operators.constraints import LoadRejectedError
from playmart.operators.skew import repartition_with_salt, skew_join
from playmart.plans import star
from playmart.schemas import ACTIVITY_COLUMNS
from playmart.storage import scratch_folder
from playmart.warehouse.catalog import Warehouse
from playmart.warehouse.keyed import SurrogateKeyWriter
from playmart.warehouse.layout import FACTS, SONGPLAYS, TIME, TableSpec, dimension

TIME_BY_LOAD = dimension("time_by_load", TIME.columns | {"load_no": "int"})
PLAYS_BY_DATE = TableSpec(
    FACTS,
    "plays_by_date",
    ACTIVITY_COLUMNS | {"play_date": "date"},
    partition_by=("play_date",),
)

_MAX_TIME_RANGES = 16


def monthly_deliveries(events: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """Yield (first day of the month, events) for each delivery month, oldest first."""
    log_date = F.col("log_date")
    for (month,) in sorted(
        events.select(F.trunc(log_date, "month")).distinct().collect()
    ):
        yield month, events.filter(
            log_date.between(F.lit(month), F.last_day(F.lit(month)))
        )


def append_monthly_facts(
    warehouse: Warehouse, events: DataFrame, songs: DataFrame
) -> None:
    """Append the fact rows of each delivery month that isn't loaded yet, with contiguous surrogate keys.

    Each month is loaded once, so pass only complete months. If the plays of an already loaded month have changed,
    the load is rejected and nothing is written.
    """
    append_facts_by(warehouse, events, songs, "month")


def append_facts_by(
    warehouse: Warehouse, events: DataFrame, songs: DataFrame, period: str
) -> None:
    """Append facts like ``append_monthly_facts``, for any ``period`` that dates can be truncated to, such as 'week'.

    The plays of all new periods are joined in one pass, so the catalog is shuffled once rather than per period.
    """
    writer = SurrogateKeyWriter(warehouse.table(SONGPLAYS))
    log_date = F.col("log_date")
    # Sum the row hashes to get an order-independent checksum.
    digest = F.sum(
        F.when(
            is_timestamped_play(),
            F.xxhash64(*star.play_attributes()).cast("decimal(20)"),
        )
    )
    fingerprint_col = F.format_string(
        "%d plays with digest %s", F.count_if(is_timestamped_play()), digest
    )
    events = events.withColumn("batch", F.trunc(log_date, period).cast("string"))
    batches = sorted(
        events.groupBy("batch")
        .agg(fingerprint_col, F.min(log_date), F.max(log_date))
        .collect()
    )
    for batch, fingerprint, _, _ in batches:
        if (stored_fingerprint := writer.source_of(batch)) not in (None, fingerprint):
            raise LoadRejectedError(
                f"the {period} of {batch} was loaded from {stored_fingerprint}, but now has {fingerprint}"
            )
    new_batches = [row for row in batches if not writer.has_loaded(row.batch)]
    if not new_batches:
        return
    batch_ids, fingerprints, min_dates, max_dates = zip(*new_batches)
    new_events = events.filter(
        log_date.between(min(min_dates), max(max_dates))
        & F.col("batch").isin(*batch_ids)
    )
    with scratch_folder(warehouse.spark) as scratch:
        matched = scratch.pack(star.songplays(new_events, songs, "batch"), "batch")
        for batch, fingerprint in zip(batch_ids, fingerprints):
            writer.append_once(
                batch,
                matched.filter(F.col("batch") == batch).drop("batch"),
                fingerprint,
            )


def with_batch(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Add the ``batch`` that loaded each stored fact row, or null, using a binned range join on the surrogate key."""
    key_ranges = SurrogateKeyWriter(warehouse.table(SONGPLAYS)).loaded_batches()
    starts, stops = (
        [getattr(key_range, bound) for key_range in key_ranges.values()]
        for bound in ("start", "stop")
    )
    schema = pa.schema({"batch": pa.string(), "start": pa.int64(), "stop": pa.int64()})
    batches = facts.sparkSession.createDataFrame(
        pa.table([list(key_ranges), starts, stops], schema=schema)
    )
    bin_size = max(stops, default=0) // max(len(key_ranges), 1) + 1
    bins = F.explode(
        F.sequence(
            floor_div(F.col("start"), bin_size), floor_div(F.col("stop"), bin_size)
        )
    ).alias("block")
    batches_by_bin = (
        batches.select("*", bins)
        .groupBy("block")
        .agg(F.collect_list(F.struct(*schema.names)).alias("all"))
    )
    key = F.col("songplay_id")
    matching_batch = F.get(
        F.filter(
            "all",
            lambda key_range: (key_range["start"] <= key) & (key < key_range["stop"]),
        ),
        0,
    )
    joined = skew_join(
        facts.withColumn("block", floor_div(key, bin_size)),
        batches_by_bin,
        "block",
        "left",
    )
    return joined.withColumn("batch", matching_batch["batch"]).drop("block", "all")


def fact_batches(warehouse: Warehouse) -> DataFrame:
    """Return the row count, key range and start time range of each batch in the fact table."""
    return (
        with_batch(warehouse, warehouse.read(SONGPLAYS))
        .groupBy("batch")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("songplay_id").alias("min_id"),
            F.max("songplay_id").alias("max_id"),
            F.min("start_time").alias("min_start_time"),
            F.max("start_time").alias("max_start_time"),
        )
    )


def merge_instants(
    warehouse: Warehouse, events: DataFrame, load_no: int | None = None
) -> None:
    """Insert the play timestamps that are missing from the time dimension.

    If ``load_no`` is given, the target is ``TIME_BY_LOAD``, which also records the load that inserted each timestamp.
    """
    table = warehouse.table(TIME if load_no is None else TIME_BY_LOAD)
    time_rows = star.build_time_dimension(events).withColumn("load_no", F.lit(load_no))
    table.append_missing(
        time_rows,
        ["start_time"],
        among=_time_range_filter(events.filter(is_timestamped_play())),
    )


def add_plays_by_date(warehouse: Warehouse, events: DataFrame) -> None:
    """Append a delivery's plays to their ``play_date`` partitions, however late they arrive.

    A delivery must contain all rows for its ``log_date`` values. Existing files are never rewritten. Only the affected
    partitions are read, to exclude rows of this delivery that an earlier or interrupted run already wrote.
    """
    table = warehouse.table(PLAYS_BY_DATE)
    plays = events.filter(is_timestamped_play()).select(
        *ACTIVITY_COLUMNS, utc_date(F.col("ts")).alias("play_date")
    )
    play_day = F.unix_date("play_date")
    log_day = F.unix_date("log_date")
    play_days, log_days = plays.agg(
        F.collect_set(play_day), F.collect_set(log_day)
    ).first()
    log_dates = [F.date_from_unix_date(F.lit(day)) for day in log_days]
    existing = table.read().filter(
        (play_day.isin(play_days) | play_day.isNull())
        & F.col("log_date").isin(log_dates)
    )
    table.append(
        repartition_with_salt(
            plays if existing.isEmpty() else plays.exceptAll(existing),
            ["play_date"],
            like=plays,
        )
    )


def count_delivery_plays_by_date(
    warehouse: Warehouse, log_date: date | None
) -> DataFrame:
    """For each stored ``play_date``, count the pre-existing plays and those added by the ``log_date`` delivery."""
    counts = (
        warehouse.read(PLAYS_BY_DATE)
        .groupBy("play_date")
        .agg(
            F.count("*").alias("n_after"),
            F.count_if(F.col("log_date") == log_date).alias("n_added"),
        )
    )
    n_before = F.col("n_after") - F.col("n_added")
    return counts.select(
        "play_date",
        n_before.alias("n_before"),
        "n_added",
        "n_after",
        (F.col("n_added") > 0).alias("touched"),
    )


def _time_range_filter(plays: DataFrame) -> Column:
    """Build a ``start_time`` predicate that covers the plays with a few ranges, for data skipping on a sorted table.

    A single min/max range isn't enough: one timestamp from an unset clock would make it span decades.
    """
    daily_ranges = sorted(
        plays.groupBy(floor_div(F.col("ts"), DAY_MS))
        .agg(F.min("ts"), F.max("ts"))
        .collect()
    )
    if not daily_ranges:
        return F.lit(False)
    gaps = [
        (prev_range[2], next_range[1])
        for prev_range, next_range in zip(daily_ranges, daily_ranges[1:])
    ]
    largest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_TIME_RANGES - 1]
    )
    starts = [daily_ranges[0][1], *[gap_end for _, gap_end in largest_gaps]]
    ends = [*[gap_start for gap_start, _ in largest_gaps], daily_ranges[-1][2]]
    return reduce(
        or_,
        [F.col("start_time").between(start, end) for start, end in zip(starts, ends)],
    )
