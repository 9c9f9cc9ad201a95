"""Track each user's free and paid periods as a Type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import WEEK_MS, epoch_hour
from playmart.functions.events import is_signed_in, is_timestamped_play
from playmart.functions.numbers import floor_div
from playmart.operators.ordered import Following, Previous, RunningTotal, scan_groups
from playmart.operators.skew import HotKeys, repartition_with_salt, skew_join
from playmart.storage import ManagedFolder, scratch_folder
from playmart.warehouse.catalog import Warehouse
from playmart.warehouse.layout import STAGING, TableSpec, dimension, sharded

_VERSION_COLUMNS = {
    "user_id": "string",
    "version_no": "int",
    "level": "string",
    "valid_from": "bigint",
    "valid_to": "bigint",
    "is_current": "boolean",
}
_OBSERVATION_COLUMNS = {"user_id": "string", "ts": "bigint", "level": "string"}

LEVEL_HISTORY = sharded(dimension("user_level_history", _VERSION_COLUMNS))
LEVEL_OBSERVATIONS = sharded(
    TableSpec(
        STAGING,
        "level_sightings",
        _OBSERVATION_COLUMNS | {"epoch_week": "bigint"},
        partition_by=("epoch_week",),
    )
)


def merge_level_history(warehouse: Warehouse, events: DataFrame) -> None:
    """Merge a delivery into the history. The result matches a full rebuild, regardless of delivery order.

    A late-arriving play can split an existing version, and only the plays within that version show where the old
    level resumes. Every level observation is therefore retained, and each user's history is replayed from their
    earliest timestamp in the delivery. Only the affected shards are accessed, and no earlier weeks are read.
    """
    history = warehouse.table(LEVEL_HISTORY)
    observations = warehouse.table(LEVEL_OBSERVATIONS)
    plays = events.filter(
        is_timestamped_play() & is_signed_in() & F.col("level").isNotNull()
    )
    user_levels = plays.select(
        F.col("userid").alias("user_id"), "ts", "level"
    ).distinct()
    shard = warehouse.shard_of("user_id")
    week = floor_div(F.col("ts"), WEEK_MS).alias("epoch_week")

    with scratch_folder(warehouse.spark) as scratch:
        incoming = scratch.keep(user_levels.select("*", week, shard))
        shards, weeks = incoming.agg(
            F.collect_set("shard"), F.collect_set("epoch_week")
        ).first()
        if not shards:
            return
        shard_filter = F.col("shard").isin(shards)
        new_rows = observations.missing(
            incoming,
            user_levels.columns,
            among=shard_filter & F.col("epoch_week").isin(weeks),
        )
        observations.append(
            repartition_with_salt(
                new_rows, LEVEL_OBSERVATIONS.partition_by, like=incoming
            )
        )

        unchanged = history.read().filter(shard_filter).drop("shard")
        timeline = (
            observations.read()
            .filter(shard_filter & (F.col("epoch_week") >= min(weeks)))
            .select(user_levels.columns)
        )
        if history.note.get("built"):
            affected_users = scratch.keep(
                incoming.groupBy("user_id").agg(F.min("ts").alias("replay_from"))
            )
            existing = skew_join(unchanged, affected_users, "user_id", "left")
            unchanged = existing.filter(F.col("replay_from").isNull()).drop(
                "replay_from"
            )
            prior_versions = existing.withColumnRenamed("valid_from", "ts").filter(
                F.col("ts") < F.col("replay_from")
            )
            replayed = skew_join(timeline, affected_users, "user_id").filter(
                F.col("ts") >= F.col("replay_from")
            )
            timeline = prior_versions.select(user_levels.columns).union(
                replayed.select(user_levels.columns)
            )
        versions = unchanged.unionByName(_versions(timeline, scratch))
        history.revise(versions.select("*", shard), partitions=shard_filter, built=True)


def _versions(observations: DataFrame, scratch: ManagedFolder) -> DataFrame:
    """Collapse each user's consecutive equal levels into one version. Timestamp ties resolve to the maximum level."""

    def deduplicate_by_timestamp(df: DataFrame) -> DataFrame:
        return df.groupBy("user_id", "ts").agg(F.max("level").alias("level"))

    scan_args = (
        HotKeys.of(observations, ["user_id"]),
        ["ts"],
        epoch_hour(F.col("ts")),
        deduplicate_by_timestamp,
    )
    lagged = scan_groups(observations, *scan_args, old_level=Previous("level"))
    changes = scratch.keep(
        lagged.filter(~F.col("level").eqNullSafe(F.col("old_level"))).drop("old_level")
    )
    versions = scan_groups(
        changes, *scan_args, version_no=RunningTotal(), valid_to=Following("ts")
    )
    return versions.withColumnRenamed("ts", "valid_from").withColumn(
        "is_current", F.col("valid_to").isNull()
    )
