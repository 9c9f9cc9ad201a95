"""Registry of queries and tables by name. A query takes a SparkSession and a data folder and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playmart.matching import queries as matching
from playmart.models import queries as models
from playmart.plans import (
    current,
    export,
    incremental,
    level_history,
    load,
    pending,
    restatement,
    staging,
)
from playmart.plans import queries as plans
from playmart.quality import landing
from playmart.quality import queries as quality
from playmart.reports import estimates
from playmart.reports import queries as reports
from playmart.streaming import hourly_plays, listening_sessions, loads
from playmart.streaming import queries as streaming
from playmart.warehouse.layout import LOAD_ORDER, TableSpec

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (plans, quality, matching, reports, streaming, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (
        *LOAD_ORDER,
        staging.REJECTED_LINES,
        staging.REJECTED_FILES,
        staging.LOG_FILE_REPORT,
        staging.REFUSED_LOG_FILES,
        load.REJECTED_SONGPLAYS,
        incremental.TIME_BY_LOAD,
        incremental.PLAYS_BY_DATE,
        current.CURRENT_USERS,
        current.CURRENT_SONGS,
        current.CURRENT_ARTISTS,
        level_history.LEVEL_HISTORY,
        level_history.LEVEL_OBSERVATIONS,
        pending.PENDING_PLAYS,
        pending.REMATCHED_PLAYS,
        restatement.RESTATED_PLAYS,
        landing.LANDING_FILES,
        export.WIDE_SONGPLAYS,
        estimates.DAILY_LISTENER_SKETCHES,
        loads.STREAMED_EVENTS,
        loads.UPDATED_SONGS,
        hourly_plays.HOURLY_PLAYS,
        hourly_plays.SEEN_PLAYS,
        listening_sessions.LISTENING_SESSIONS,
    )
}
