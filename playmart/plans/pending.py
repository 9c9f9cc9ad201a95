"""Defer plays of unknown songs until their song records arrive, instead of dropping them."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.events import is_timestamped_play
from playmart.operators.skew import skew_join
from playmart.plans import star
from playmart.session import run_concurrently
from playmart.warehouse.catalog import Warehouse
from playmart.warehouse.keyed import SurrogateKeyWriter
from playmart.warehouse.layout import SONGPLAY_COLUMNS, SONGPLAYS, STAGING, TableSpec

_PLAY_COLUMNS = {
    name: dtype
    for name, dtype in SONGPLAY_COLUMNS.items()
    if name not in ("song_id", "artist_id")
}

PENDING_PLAYS = TableSpec(STAGING, "pending_plays", {"title": "string"} | _PLAY_COLUMNS)
REMATCHED_PLAYS = TableSpec(
    STAGING,
    "rematched_plays",
    SONGPLAY_COLUMNS | {"known_at": "timestamp_ntz", "title": "string"},
)


def load_or_defer_plays(
    warehouse: Warehouse, events: DataFrame, songs: DataFrame, delivery: str
) -> None:
    """Append a named delivery's matched plays to the fact table and defer its unmatched plays, exactly once."""
    pending = warehouse.table(PENDING_PLAYS)

    def defer_unmatched_plays() -> None:
        # The latest delivery's name is committed atomically with its rows, then journaled before the next delivery.
        journal = pending.journal("deliveries")
        last_delivery = pending.note.get("delivery")
        if last_delivery and last_delivery not in journal:
            journal.record(last_delivery)
        if delivery not in journal:
            plays = events.filter(
                is_timestamped_play() & F.col("song").isNotNull()
            ).select(star.play_attributes())
            unmatched = _exclude_known_titles(plays, star.matchable_songs(songs))
            pending.revise(pending.read().unionByName(unmatched), delivery=delivery)

    _apply_rematched_plays(warehouse)
    writer = SurrogateKeyWriter(warehouse.table(SONGPLAYS))
    run_concurrently(
        warehouse.spark,
        lambda: writer.append_once(delivery, star.songplays(events, songs)),
        defer_unmatched_plays,
    )


def rematch_pending(warehouse: Warehouse, updates: DataFrame) -> None:
    """Move the pending plays whose titles occur in ``updates`` to the fact table, once per distinct song.

    ``REMATCHED_PLAYS`` records the matched plays added by this run, with each song's earliest delivery time.
    """
    _apply_rematched_plays(warehouse)
    incoming_songs = (
        star.matchable_songs(updates)
        .groupBy("title", "song_id", "artist_id")
        .agg(F.min("delivered_at").alias("known_at"))
    )
    matched = skew_join(warehouse.read(PENDING_PLAYS), incoming_songs, "title")
    warehouse.table(REMATCHED_PLAYS).revise(matched, batch=f"rematch-{uuid4().hex}")
    _apply_rematched_plays(warehouse)


def _apply_rematched_plays(warehouse: Warehouse) -> None:
    """Apply the stored rematch to the fact and pending tables. Safe to rerun if interrupted between the two writes."""
    pending = warehouse.table(PENDING_PLAYS)
    rematched = warehouse.table(REMATCHED_PLAYS)
    batch = rematched.note.get("batch")
    if batch != pending.note.get("moved"):
        matched = rematched.read()
        SurrogateKeyWriter(warehouse.table(SONGPLAYS)).append_once(
            batch, matched.select(*SONGPLAY_COLUMNS)
        )
        pending.revise(_exclude_known_titles(pending.read(), matched), moved=batch)


def _exclude_known_titles(plays: DataFrame, known_songs: DataFrame) -> DataFrame:
    return skew_join(
        plays, known_songs.select("title").distinct(), "title", "left_anti"
    )
