"""Table definitions for the star schema."""

from dataclasses import dataclass, replace

from playmart.schemas import CALENDAR_COLUMNS, EVENT_COLUMNS, SONG_COLUMNS, Columns

STAGING = "staging_tables"
FACTS = "fact_tables"
DIMENSIONS = "dimension_tables"
NAMESPACES = (STAGING, FACTS, DIMENSIONS)


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name, schema and storage layout.

    ``key`` is the column that identifies a row's entity. Duplicate keys are reported, but uniqueness is not
    enforced. A null in a ``required`` column, however, fails the write.
    """

    namespace: str
    name: str
    columns: Columns
    key: str | None = None
    required: tuple[str, ...] = ()
    cluster_by: str | None = None
    sort_by: str | None = None
    partition_by: tuple[str, ...] = ()

    @property
    def stored_columns(self) -> Columns:
        """The columns in catalog order, with partition columns last."""
        names = [
            *[name for name in self.columns if name not in self.partition_by],
            *self.partition_by,
        ]
        return {name: self.columns[name] for name in names}


def dimension(name: str, columns: Columns) -> TableSpec:
    """Build the spec for a dimension table, keyed and sorted by its first column."""
    key = next(iter(columns))
    return TableSpec(DIMENSIONS, name, columns, key=key, required=(key,), sort_by=key)


def sharded(spec: TableSpec) -> TableSpec:
    """Return ``spec`` with ``shard`` as its last partition column, so that merges can skip unaffected shards."""
    return replace(
        spec,
        columns=spec.columns | {"shard": "int"},
        partition_by=(*spec.partition_by, "shard"),
    )


# Fact table columns sourced from the play event and its matching song.
SONGPLAY_COLUMNS: Columns = {
    "start_time": "bigint",
    "user_id": "string",
    "level": "string",
    "song_id": "string",
    "artist_id": "string",
    "session_id": "bigint",
    "location": "string",
    "user_agent": "string",
}

STAGING_EVENTS = TableSpec(
    STAGING, "staging_events_table", EVENT_COLUMNS | CALENDAR_COLUMNS, key="ts"
)
STAGING_SONGS = TableSpec(STAGING, "staging_songs_table", SONG_COLUMNS, key="song_id")
SONGPLAYS = TableSpec(
    FACTS,
    "songplays",
    {"songplay_id": "bigint"} | SONGPLAY_COLUMNS,
    key="songplay_id",
    required=("songplay_id", "start_time"),
    cluster_by="user_id",
    sort_by="start_time",
)
USERS = dimension(
    "users",
    {
        "user_id": "string",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "level": "string",
    },
)
SONGS = dimension(
    "songs",
    {
        "song_id": "string",
        "title": "string",
        "artist_id": "string",
        "year": "int",
        "duration": "double",
    },
)
ARTISTS = dimension(
    "artists",
    {
        "artist_id": "string",
        "name": "string",
        "location": "string",
        "latitude": "double",
        "longitude": "double",
    },
)
TIME = dimension("time", CALENDAR_COLUMNS)

STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
LOAD_ORDER = (STAGING_EVENTS, STAGING_SONGS, *STAR_TABLES)
