"""Fact data access for reports, with a ``weight`` column holding the number of fact rows each row represents.

Reports request play columns, using the activity log's column names, and song columns. Totals are the same
whether they are computed from a loaded warehouse or directly from its source data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.events import is_timestamped_play
from playmart.operators.skew import skew_join
from playmart.plans.star import record_counts
from playmart.storage import materialize
from playmart.warehouse.catalog import Warehouse
from playmart.warehouse.layout import ARTISTS, SONGPLAYS, SONGS

_ATTRIBUTION_KEYS = ["artist_id", "song_id"]
_LOG_COLUMN_MAPPING = {
    "start_time": "ts",
    "user_id": "userid",
    "session_id": "sessionid",
    "user_agent": "useragent",
}
_CATALOG_COLUMN_MAPPING = {
    name: f"artist_{name}" for name in ("name", "location", "latitude", "longitude")
}


class StoredFacts:
    """Facts read from the warehouse star schema. Reflects erasures and restatements, and needs no title matching."""

    def __init__(self, warehouse: Warehouse):
        self._rows = warehouse.read(SONGPLAYS).withColumnsRenamed(_LOG_COLUMN_MAPPING)
        self.songs = warehouse.read(SONGS)
        self.artists = warehouse.read(ARTISTS).withColumnsRenamed(
            _CATALOG_COLUMN_MAPPING
        )

    def weighted(
        self, play_cols: Sequence[Column | str], song_cols: Sequence[str] = ()
    ) -> DataFrame:
        return self._rows.select(
            *play_cols, *song_cols, F.lit(1).cast("long").alias("weight")
        )

    def counted(
        self, play_cols: Sequence[Column | str], song_cols: Sequence[str]
    ) -> DataFrame:
        return self._rows.groupBy(*play_cols, *song_cols).agg(
            F.count("*").alias("weight")
        )

    def plays_behind(
        self, counts: DataFrame, play_cols: Sequence[Column | str], on: Sequence[str]
    ) -> DataFrame:
        """Return the plays underlying ``counts``. Facts have no title, so use each song's minimum dimension title."""
        titles = self.songs.groupBy("song_id").agg(F.min("title").alias("title"))
        counts_with_title = materialize(counts.join(titles, "song_id", "left"))
        return skew_join(
            self._rows.select("song_id", *play_cols),
            counts_with_title,
            [*on, "song_id"],
        )

    def last_plays(self) -> DataFrame:
        latest = self._rows.groupBy(_ATTRIBUTION_KEYS).agg(F.max("ts").alias("ts"))
        return (
            self.songs.select(_ATTRIBUTION_KEYS)
            .dropna()
            .distinct()
            .join(latest, _ATTRIBUTION_KEYS, "left")
        )


class MatchedFacts:
    """Facts derived from source data. Plays are weighted by their number of title matches instead of duplicated."""

    def __init__(self, events: DataFrame, songs: DataFrame):
        self._plays = events.filter(is_timestamped_play())
        self.songs = self.artists = songs

    def weighted(
        self, play_cols: Sequence[Column | str], song_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per play and distinct ``song_cols``. Use for high-cardinality play columns, such as user."""
        plays = self._plays.select(F.col("song").alias("title"), *play_cols)
        return skew_join(
            plays, record_counts(self.songs, *song_cols), "title"
        ).withColumnRenamed("n_records", "weight")

    def counted(
        self, play_cols: Sequence[Column | str], song_cols: Sequence[str]
    ) -> DataFrame:
        """Like ``weighted``, but aggregate before the join. Use for low-cardinality play columns, such as week."""
        plays = self._plays.groupBy(F.col("song").alias("title"), *play_cols).count()
        joined = skew_join(
            record_counts(self.songs, *song_cols), plays, "title", like=self.songs
        )
        return joined.withColumn("weight", F.col("count") * F.col("n_records")).drop(
            "count", "n_records"
        )

    def plays_behind(
        self, counts: DataFrame, play_cols: Sequence[Column | str], on: Sequence[str]
    ) -> DataFrame:
        """Return the plays, with ``title``, underlying rows ``counted`` by song and the play columns in ``on``."""
        plays = self._plays.select(F.col("song").alias("title"), *play_cols)
        return skew_join(plays, materialize(counts), [*on, "title"])

    def last_plays(self) -> DataFrame:
        """Return each (artist_id, song_id) in the catalog with its latest play ``ts``, or null if never played."""
        latest = self._plays.groupBy(F.col("song").alias("title")).agg(
            F.max("ts").alias("ts")
        )
        records = self.songs.select(*_ATTRIBUTION_KEYS, "title").dropna(
            subset=_ATTRIBUTION_KEYS
        )
        return (
            skew_join(records, latest, "title", "left")
            .groupBy(_ATTRIBUTION_KEYS)
            .agg(F.max("ts").alias("ts"))
        )


Facts = StoredFacts | MatchedFacts
