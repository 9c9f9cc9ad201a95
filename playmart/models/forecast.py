"""Forecast one week of hourly plays from weekly seasonality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.calendar import HOUR_MS, epoch_hour, utc_timestamp
from playmart.functions.events import is_timestamped_play
from playmart.functions.numbers import floor_div, total

HOURS_PER_WEEK = 168


def forecast_hourly_plays(
    events: DataFrame,
    start_ms: int,
    half_life_weeks: float = 8.0,
    level_half_life_weeks: float = 1.0,
) -> DataFrame:
    """Return (hour_start, actual_plays, predicted_plays) for the 168 hours from the hour-aligned ``start_ms``.

    The model is fit on all plays before ``start_ms`` and no others, with exponentially decaying weights. The
    forecast is the weekly level times each hour's share of the week. Both are averaged over plays rather than
    weeks, so neither is diluted by the empty years between timestamps from an unset clock and the real history.

    The level is the weekly play count averaged over recent plays, and decays if the latest weeks had no activity.
    Shares are shrunk toward a smooth seasonal profile (day-of-week share times hour-of-day share) by the fraction
    of their squared deviation from it that week-to-week noise explains.
    """
    if start_ms % HOUR_MS:
        raise ValueError("the forecast must start on a full hour")
    hourly_counts = (
        events.filter(is_timestamped_play())
        .groupBy((epoch_hour(F.col("ts")) - start_ms // HOUR_MS).alias("hour"))
        .count()
    )
    forecast_hours = events.sparkSession.range(HOURS_PER_WEEK, numPartitions=1).toDF(
        "hour"
    )

    n_plays = F.col("count")
    week_total = F.col("of_week")
    weeks_ago = -floor_div(F.col("hour"), HOURS_PER_WEEK)
    age_weeks = F.when(weeks_ago > 0, weeks_ago - 1)
    share_weight = 0.5 ** (age_weeks / half_life_weeks)
    level_weight = 0.5 ** (age_weeks / level_half_life_weeks)
    slot_stats = (
        hourly_counts.withColumn(
            "of_week", F.sum(n_plays).over(Window.partitionBy(weeks_ago))
        )
        .unionByName(forecast_hours, allowMissingColumns=True)
        .groupBy(F.pmod("hour", F.lit(HOURS_PER_WEEK)).alias("slot"))
        .agg(
            total(F.when(weeks_ago == 0, n_plays)).alias("actual_plays"),
            total(share_weight * n_plays).alias("weighted"),
            total(share_weight**2 * n_plays * n_plays).alias("squares"),
            total(share_weight**2 * n_plays * week_total).alias("products"),
            total(level_weight * n_plays).alias("recent"),
            total(level_weight * n_plays * week_total).alias("recent_weeks"),
            F.max(level_weight).alias("freshness"),
        )
    )

    def sum_over_week(value: Column | str) -> Column:
        return F.sum(value).over(Window.partitionBy())

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))

    share = F.col("share")
    level = safe_divide(sum_over_week("recent_weeks"), sum_over_week("recent")) * F.max(
        "freshness"
    ).over(Window.partitionBy())
    squared_residuals = (
        F.col("squares")
        - 2 * share * F.col("products")
        + share**2 * sum_over_week("products")
    )
    day_window = Window.partitionBy(floor_div(F.col("slot"), 24))
    hour_window = Window.partitionBy(F.col("slot") % 24)
    slot_stats = slot_stats.withColumn(
        "share", safe_divide(F.col("weighted"), sum_over_week("weighted"))
    ).withColumns(
        {
            "noise": safe_divide(
                F.greatest(squared_residuals, F.lit(0.0)),
                sum_over_week("weighted") ** 2,
            ),
            "rhythm": F.sum(share).over(day_window) * F.sum(share).over(hour_window),
        }
    )
    shrinkage = F.least(
        safe_divide(
            sum_over_week("noise"), sum_over_week((share - F.col("rhythm")) ** 2)
        ),
        F.lit(1.0),
    )
    return slot_stats.select(
        utc_timestamp(F.col("slot") * HOUR_MS + start_ms).alias("hour_start"),
        "actual_plays",
        F.coalesce(
            level * (shrinkage * F.col("rhythm") + (1 - shrinkage) * share), F.lit(0.0)
        ).alias("predicted_plays"),
    )
