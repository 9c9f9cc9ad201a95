"""Reports built on mergeable sketches, which shuffle a bounded summary per task and group instead of raw values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import utc_date
from playmart.functions.events import (
    is_signed_in,
    is_play,
    is_timestamped_play,
    signed_in_user_id,
    play_seconds,
)
from playmart.operators.median import exact_quantiles
from playmart.reports.facts import Facts
from playmart.warehouse.catalog import Warehouse
from playmart.warehouse.layout import FACTS, TableSpec

DAILY_LISTENER_SKETCHES = TableSpec(
    FACTS, "daily_listener_sketches", {"play_date": "date", "sketch": "binary"}
)

# 2 ** 14 HyperLogLog registers: at most 16 KB per sketch, and a standard error of 0.8%.
_LOG2_REGISTERS = 14
# A frequent-items sketch of this size has a per-title count error of at most 0.011% of all plays.
_TRACKED_TITLES = 20_000
# Pre-aggregate sketches into this many groups, so that no single task has to merge every task's sketch.
_MERGE_GROUPS = 256


def approx_artist_listeners(facts: Facts) -> DataFrame:
    """Return the exact fact row count and approximate distinct listener count for each artist."""
    plays = facts.weighted(["userid"], ["artist_id"]).filter(
        F.col("artist_id").isNotNull()
    )
    return plays.groupBy("artist_id").agg(
        F.sum("weight").alias("n_plays"),
        F.hll_sketch_estimate(_listener_sketch()).alias("approx_listeners"),
    )


def add_daily_sketches(warehouse: Warehouse, events: DataFrame) -> None:
    """Merge a batch's listeners into one stored sketch per day. Safe for late-arriving and duplicate events."""
    table = warehouse.table(DAILY_LISTENER_SKETCHES)
    batch_sketches = (
        events.filter(is_timestamped_play() & is_signed_in())
        .groupBy(utc_date(F.col("ts")).alias("play_date"))
        .agg(_listener_sketch().alias("sketch"))
    )
    sketches_by_day = table.read().unionByName(batch_sketches).groupBy("play_date")
    table.revise(sketches_by_day.agg(F.hll_union_agg("sketch").alias("sketch")))


def approx_active_users(warehouse: Warehouse) -> DataFrame:
    """Estimate daily, weekly, monthly and all-time distinct listeners using only the stored daily sketches."""
    day = F.col("play_date")
    period_starts = {
        "day": day,
        "week": F.trunc(day, "week"),
        "month": F.trunc(day, "month"),
        "all": F.lit(None),
    }
    periods = F.create_map(
        *[
            arg
            for grain, start in period_starts.items()
            for arg in (F.lit(grain), start)
        ]
    )
    return (
        warehouse.read(DAILY_LISTENER_SKETCHES)
        .select("*", F.explode(periods).alias("grain", "start"))
        .groupBy("grain", "start")
        .agg(
            F.coalesce("start", F.min(day)).alias("period_start"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_listeners"),
        )
        .drop("start")
    )


def approx_play_length_quantiles(
    events: DataFrame, percentiles: tuple[int, ...] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Compute play length quantiles per level. Each quantile is an observed value, with no interpolation.

    Distinct lengths are far fewer than plays, so value counts serve as the summary and no task merges a whole level.
    """
    plays = (
        events.filter(is_play())
        .select("level", play_seconds().alias("seconds"))
        .dropna()
    )
    return exact_quantiles(plays, ["level"], "seconds", percentiles).toDF(
        "level", "percent", "n_plays", "approx_length"
    )


def approx_heavy_titles(events: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find heavy hitters: every title with at least ``min_share`` of all plays, and none with less than half of that.

    The threshold is midway between the two bounds, which allows for the sketch's error down to a share of 0.0005.
    """
    threshold = 0.75 * min_share
    max_tracked = F.lit(_TRACKED_TITLES)
    partial_sketches = (
        events.filter(is_play() & F.col("song").isNotNull())
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.count("*").alias("n"),
            F.call_function("approx_top_k_accumulate", "song", max_tracked).alias(
                "sketch"
            ),
        )
    )
    # Group by a constant to exclude empty partitions from the merge, which fails on empty input.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("n").alias("n"),
        F.call_function("approx_top_k_combine", "sketch", max_tracked).alias("sketch"),
    )
    top_titles = F.call_function(
        "approx_top_k_estimate", "sketch", F.lit(int(2 / min_share))
    )
    return (
        merged.select("n", F.inline(top_titles))
        .filter(F.col("count") >= threshold * F.col("n"))
        .select(F.col("item").alias("song"), F.col("count").alias("approx_plays"))
    )


def _listener_sketch() -> Column:
    return F.hll_sketch_agg(signed_in_user_id(), _LOG2_REGISTERS)
