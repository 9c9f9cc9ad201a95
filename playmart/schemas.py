"""Schema definitions, each an ordered mapping from column name to Spark SQL type."""

Columns = dict[str, str]

# Fields of a record in the app's JSON log, in their original casing.
LOG_KEYS: Columns = {
    "artist": "string",
    "auth": "string",
    "firstName": "string",
    "gender": "string",
    "itemInSession": "int",
    "lastName": "string",
    "length": "double",
    "level": "string",
    "location": "string",
    "method": "string",
    "page": "string",
    "registration": "double",
    "sessionId": "bigint",
    "song": "string",
    "status": "int",
    "ts": "bigint",
    "userAgent": "string",
    "userId": "string",
}

# Fields of a song metadata file, also used as the column names of a parsed song record.
SONG_COLUMNS: Columns = {
    "artist_id": "string",
    "artist_latitude": "double",
    "artist_location": "string",
    "artist_longitude": "double",
    "artist_name": "string",
    "duration": "double",
    "num_songs": "double",
    "song_id": "string",
    "title": "string",
    "year": "double",
}

EVENT_COLUMNS: Columns = {key.lower(): dtype for key, dtype in LOG_KEYS.items()}

CALENDAR_COLUMNS: Columns = {
    "start_time": "bigint",
    "hour": "int",
    "day": "int",
    "week": "int",
    "month": "int",
    "year": "int",
    "weekday": "int",
}

ACTIVITY_COLUMNS: Columns = EVENT_COLUMNS | {"log_date": "date"}
SONG_UPDATE_COLUMNS: Columns = {
    "file_path": "string",
    "delivered_at": "timestamp_ntz",
} | SONG_COLUMNS
LOG_LINE_COLUMNS: Columns = {
    "file_path": "string",
    "line_no": "bigint",
    "line_text": "string",
}
SONG_FILE_COLUMNS: Columns = {"file_path": "string", "file_bytes": "binary"}


def to_ddl(columns: Columns) -> str:
    """Render a schema as a DDL string for Spark readers and CREATE TABLE."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
