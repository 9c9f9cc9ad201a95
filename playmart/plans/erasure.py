"""Erase users' personal data from a warehouse."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.events import is_signed_in
from playmart.operators.skew import repartition_with_salt, skew_join
from playmart.operators.union import union_labelled
from playmart.session import run_concurrently
from playmart.storage import scratch_folder
from playmart.warehouse.catalog import Warehouse
from playmart.warehouse.keyed import SurrogateKeyWriter
from playmart.warehouse.layout import (
    LOAD_ORDER,
    SONGPLAYS,
    STAGING_EVENTS,
    TIME,
    TableSpec,
)
from playmart.warehouse.tables import Table

_USER = "_user"


def dormant_users(events: DataFrame, since_ms: int) -> DataFrame:
    """Return the ``user_id`` of each user with no events of any kind at or after ``since_ms``."""
    last_seen = (
        events.filter(is_signed_in())
        .groupBy(F.col("userid").alias("user_id"))
        .agg(F.max("ts").alias("ts"))
    )
    return last_seen.filter(F.col("ts").isNull() | (F.col("ts") < since_ms)).select(
        "user_id"
    )


def erase_users(
    warehouse: Warehouse, users: DataFrame, specs: Iterable[TableSpec]
) -> list[str]:
    """Delete the given users' rows from the existing tables in ``specs``, then delete orphaned time dimension rows.

    All other rows keep their values, keys and layout, and tables with no matching rows are not rewritten. Each table
    is updated atomically, so an interrupted erasure can be completed by rerunning it.

    Superseded table versions written by this run are removed. Stale directories from earlier runs are returned
    instead: they may still contain erased rows, so the erasure is complete only once their owner has removed them.
    """
    SurrogateKeyWriter(warehouse.table(SONGPLAYS)).reserve_keys()
    pii_tables = [
        warehouse.table(spec)
        for spec in specs
        if _user_id_column(spec) is not None and warehouse.holds(spec)
    ]
    with scratch_folder(warehouse.spark) as scratch:
        user_ids = scratch.keep(_distinct_user_ids(users))
        run_concurrently(
            warehouse.spark,
            *[
                partial(
                    _delete_matching_rows, table, _user_id_column(table.spec), user_ids
                )
                for table in pii_tables
            ]
        )
        staged_times, fact_times = (
            warehouse.read(spec).select("start_time")
            for spec in (STAGING_EVENTS, SONGPLAYS)
        )
        orphaned_times = warehouse.read(TIME).join(
            staged_times.union(fact_times).distinct(), "start_time", "left_anti"
        )
        _delete_matching_rows(
            warehouse.table(TIME),
            F.col("start_time"),
            scratch.keep(orphaned_times.select("start_time")),
        )
    return warehouse.stale_folders()


def count_user_data(warehouse: Warehouse, users: DataFrame) -> DataFrame:
    """Return (table_name, n_rows, n_users) for all seven tables, where ``n_users`` counts the ``users`` present."""
    counts = {}
    target_users = _distinct_user_ids(users).withColumn("listed", F.col(_USER))
    for spec in LOAD_ORDER:
        df = warehouse.read(spec)
        user_col = _user_id_column(spec)
        if user_col is None:
            df = df.select(F.lit(None).alias("listed"))
        else:
            df = skew_join(
                df.select(user_col.alias(_USER)), target_users, _USER, "left"
            )
        counts[spec.name] = df.agg(
            F.count("*").alias("n_rows"), F.count_distinct("listed").alias("n_users")
        )
    return union_labelled("table_name", counts)


def _distinct_user_ids(users: DataFrame) -> DataFrame:
    return users.select(F.col("user_id").cast("string").alias(_USER)).distinct()


def _user_id_column(spec: TableSpec) -> Column | None:
    """Return the table's user ID expression, if any. Rejected lines can't be parsed, so a regex extracts the ID."""
    if "line_text" in spec.columns:
        return F.nullif(
            F.regexp_extract("line_text", r'(?i)"userId"\s*:\s*"?([^",}\s]*)', 1),
            F.lit(""),
        )
    return next(
        (F.col(name) for name in ("user_id", "userid") if name in spec.columns), None
    )


def _delete_matching_rows(table: Table, value: Column, unwanted: DataFrame) -> None:
    """Delete the rows whose ``value`` appears in the single-column DataFrame ``unwanted``."""
    df = table.read().withColumn("_value", value)
    unwanted = unwanted.toDF("_value")
    if not skew_join(df, unwanted, "_value", "left_semi").isEmpty():
        remaining = skew_join(df, unwanted, "_value", "left_anti")
        partition_cols = table.spec.partition_by
        table.revise(
            repartition_with_salt(remaining, partition_cols, like=df)
            if partition_cols
            else remaining
        )
    table.remove_superseded()
