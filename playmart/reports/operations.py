"""Operational reports on service load and errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import epoch_hour, utc_date
from playmart.functions.events import (
    is_play,
    is_timestamped_play,
    signed_in_user_id,
    play_seconds,
)
from playmart.functions.text import extract_device
from playmart.operators.ordered import RunningTotal, scan_in_slices


def peak_concurrent_plays(events: DataFrame) -> DataFrame:
    """Return the peak number of concurrent plays per day and the earliest timestamp at which it was reached.

    Each play emits +1 at its start and -1 at its end, with its duration rounded up to whole seconds. Concurrency
    is the running sum of these deltas, computed in parallel over hourly slices.
    """
    start = F.col("ts")
    end = F.try_add(start, F.try_multiply(F.ceil(play_seconds()), F.lit(1000)))
    plays = events.filter(is_timestamped_play() & play_seconds().isNotNull())
    deltas = (
        plays.select(
            F.stack(F.lit(2), start, F.lit(1), end, F.lit(-1)).alias(
                "instant", "change"
            )
        )
        .filter(F.col("instant").isNotNull())
        .groupBy("instant")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("n_started"),
        )
    )
    concurrency = scan_in_slices(
        deltas,
        [],
        ["instant"],
        epoch_hour(F.col("instant")),
        load=RunningTotal("change"),
    )
    peak = F.min(F.struct((-F.col("load")).alias("negated_load"), "instant"))
    return (
        concurrency.filter(F.col("n_started") > 0)
        .groupBy(utc_date(F.col("instant")).alias("play_date"))
        .agg(
            F.sum("n_started").alias("n_started"),
            (-peak["negated_load"]).alias("peak_plays"),
            peak["instant"].alias("peak_ts"),
        )
    )


def device_usage_and_errors(events: DataFrame) -> DataFrame:
    """Count requests, plays, errors and listeners affected by errors per log date and device."""
    is_error = F.col("status") >= 400
    return events.groupBy(
        "log_date", extract_device(F.col("useragent")).alias("device")
    ).agg(
        F.count("*").alias("n_events"),
        F.count_if(is_play()).alias("n_plays"),
        F.count_if(is_error).alias("n_errors"),
        (F.count_if(is_error) / F.count("*")).alias("error_rate"),
        F.count_distinct(F.when(is_error, signed_in_user_id())).alias("n_affected"),
    )
