"""Churn prediction for active listeners."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.calendar import DAY_MS
from playmart.functions.events import is_signed_in, is_play
from playmart.functions.numbers import floor_div
from playmart.storage import materialize

PERIOD_DAYS = 28

# Pseudocount added to the denominator of like and dislike rates, so a new user's single click has little effect.
_PRIOR_PLAYS = 20


def predict_listener_churn(events: DataFrame, cutoff_ms: int) -> DataFrame:
    """Predict the probability of no plays in the 28 days from the cutoff, per listener active in the previous 28.

    Events are bucketed into 28-day periods aligned to the cutoff. A logistic regression is trained on every period
    whose following period had ended by the cutoff, then scores the last period before it. The returned ``churned``
    is the outcome observed up to the end of the log; it is for evaluation only and does not leak into training.
    """
    periods = materialize(_aggregate_listener_periods(events, cutoff_ms))
    n_plays = F.col("n_plays")
    active_days_mask = F.col("active_days")
    features = {
        "log_plays": F.log(n_plays),
        "log_active_days": F.log1p(F.bit_count(active_days_mask)),
        "log_days_in_last_week": F.log1p(
            F.bit_count(F.shiftright(active_days_mask, PERIOD_DAYS - 7))
        ),
        "idle_days": PERIOD_DAYS - F.col("last_play_ms") / DAY_MS,
        "like_rate": F.col("n_likes") / (n_plays + _PRIOR_PLAYS),
        "dislike_rate": F.col("n_dislikes") / (n_plays + _PRIOR_PLAYS),
    }
    dataset = periods.withColumns(features | {"label": F.col("churned").cast("double")})
    training_set = dataset.filter(F.col("period") < -1)
    scoring_set = dataset.filter(F.col("period") == -1)

    n_examples, n_churned = training_set.agg(
        F.count("*"), F.count_if("churned")
    ).first()
    if 0 < n_churned < n_examples:
        examples = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(training_set)
        model = LogisticRegression(regParam=0.02).fit(examples)
        log_odds = sum(
            F.col(name) * float(weight)
            for name, weight in zip(features, model.coefficients.toArray())
        )
        probability = 1 / (1 + F.exp(-log_odds - model.intercept))
    else:
        probability = F.lit((n_churned + 1) / (n_examples + 2))
    return scoring_set.select(
        "user_id",
        n_plays.alias("n_recent_plays"),
        "churned",
        probability.alias("churn_probability"),
    )


def _aggregate_listener_periods(events: DataFrame, cutoff_ms: int) -> DataFrame:
    """Return one row per listener and period with a play. ``active_days`` is a bitmask with one bit per day."""
    ms_since_cutoff = F.try_subtract("ts", F.lit(cutoff_ms))
    period_offset_ms = F.pmod(ms_since_cutoff, F.lit(PERIOD_DAYS * DAY_MS))

    def when_play(value: Column) -> Column:
        return F.when(is_play(), value)

    periods = (
        events.filter(is_signed_in() & ms_since_cutoff.isNotNull())
        .groupBy(
            F.col("userid").alias("user_id"),
            floor_div(ms_since_cutoff, PERIOD_DAYS * DAY_MS).alias("period"),
        )
        .agg(
            F.count_if(is_play()).alias("n_plays"),
            F.bit_or(
                when_play((2 ** floor_div(period_offset_ms, DAY_MS)).cast("int"))
            ).alias("active_days"),
            F.max(when_play(period_offset_ms)).alias("last_play_ms"),
            F.count_if(F.col("page") == "Like").alias("n_likes"),
            F.count_if(F.col("page") == "Dislike").alias("n_dislikes"),
        )
        .filter(F.col("n_plays") > 0)
    )
    next_active_period = F.lead("period").over(
        Window.partitionBy("user_id").orderBy("period")
    )
    return periods.withColumn(
        "churned", ~next_active_period.eqNullSafe(F.col("period") + 1)
    )
