"""Audience reports: active users, cohort retention and free-to-paid conversion."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.calendar import utc_date, week_start
from playmart.functions.events import (
    is_signed_in,
    is_paid,
    is_play,
    is_timestamped_play,
)
from playmart.functions.numbers import total
from playmart.operators.median import exact_median
from playmart.operators.skew import skew_join
from playmart.operators.union import union_labelled
from playmart.storage import materialize


def rolling_active_users(
    events: DataFrame, window_days: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """For each date with activity, count the exact distinct listeners in each trailing window, and new listeners.

    Each listener is attributed to their latest active day in the window. This only needs listener counts by
    active day and gap to the next active day, so only that small aggregate is exploded across the windows.
    """
    day, max_window = F.col("day"), max(window_days)
    user_window = Window.partitionBy("userid").orderBy(day)
    gap_counts = (
        _active_periods(events, utc_date(F.col("ts")).alias("day"))
        .select(
            day,
            F.least(
                F.datediff(F.lead(day).over(user_window), day), F.lit(max_window)
            ).alias("days_away"),
            F.lag(day).over(user_window).isNull().alias("is_new"),
        )
        .groupBy(day, "days_away", "is_new")
        .count()
    )
    day_offset = F.col("age")
    n_listeners = F.col("count")
    return (
        gap_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("days_away") - 1))
        )
        .groupBy(F.date_add(day, day_offset).alias("play_date"))
        .agg(
            F.min(day_offset).alias("idle_days"),
            *[
                total(F.when(day_offset < n_days, n_listeners)).alias(
                    f"active_{n_days}d"
                )
                for n_days in window_days
            ],
            total(F.when((day_offset == 0) & F.col("is_new"), n_listeners)).alias(
                "n_new"
            ),
        )
        .filter(F.col("idle_days") == 0)
        .drop("idle_days")
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention, with listeners assigned to cohorts by the week of their first play."""
    active_weeks = _active_periods(events, week_start(F.col("ts")).alias("week"))
    cohort_activity = (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("userid"))
        )
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(F.count("*").alias("n_active"))
    )
    cohorts = cohort_activity.withColumn(
        "cohort_size", F.max("n_active").over(Window.partitionBy("cohort_week"))
    )
    return cohorts.withColumn("retention", F.col("n_active") / F.col("cohort_size"))


def upgrade_funnel(events: DataFrame) -> DataFrame:
    """Compute the ``funnel`` from a free play through the two upgrade pages to a paid play."""
    page = F.col("page")
    steps = [
        is_play() & (F.col("level") == "free"),
        page == "Upgrade",
        page == "ConfirmUpgrade",
        is_play() & is_paid(),
    ]
    return funnel(events, steps)


def funnel(events: DataFrame, steps: list[Column]) -> DataFrame:
    """Count the listeners who reach each of ``steps`` in order, with the exact median time from the previous step.

    A listener reaches a step at their earliest matching event strictly after the previous step.
    """
    user_events = events.filter(is_signed_in() & F.col("ts").isNotNull())
    first_step, *later_steps = [
        user_events.filter(step).select("userid", "ts") for step in steps
    ]
    users_by_step = {
        1: first_step.groupBy("userid").agg(F.min("ts").alias("reached_at"))
    }
    for step_no, step_events in enumerate(later_steps, start=2):
        with_previous_step = skew_join(
            step_events,
            users_by_step[step_no - 1].select("userid", "reached_at"),
            "userid",
        )
        users_by_step[step_no] = materialize(
            with_previous_step.filter(F.col("ts") > F.col("reached_at"))
            .groupBy("userid")
            .agg(
                F.min("ts").alias("reached_at"),
                F.min(F.col("ts").cast("double") - F.col("reached_at")).alias("wait"),
            )
        )

    counts = union_labelled(
        "step_no",
        {
            step_no: df.agg(F.count("*").alias("n_listeners"))
            for step_no, df in users_by_step.items()
        },
    )
    medians = exact_median(
        union_labelled("step_no", users_by_step), ["step_no"], "wait"
    )
    conversion = F.try_divide(
        "n_listeners", F.lag("n_listeners").over(Window.orderBy("step_no"))
    )
    return counts.join(medians, "step_no", "left").select(
        "step_no",
        "n_listeners",
        conversion.alias("conversion"),
        F.col("median").alias("median_wait_ms"),
    )


def _active_periods(events: DataFrame, period: Column) -> DataFrame:
    """Return distinct (userid, period) pairs. Rows per listener are bounded by the number of periods, not plays."""
    return (
        events.filter(is_timestamped_play() & is_signed_in())
        .select("userid", period)
        .distinct()
        .dropna()
    )
