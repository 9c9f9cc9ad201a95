"""Load raw JSON into the two staging tables. Rejected records are stored with a reason, never silently dropped."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.events import is_play
from playmart.operators.conform import to_whole_decimals
from playmart.operators.constraints import raise_if_invalid_rows
from playmart.operators.skew import skew_join
from playmart.plans.star import staged_plays
from playmart.session import run_concurrently
from playmart.sources.records import is_rejected, parse_log_lines, parse_song_files
from playmart.storage import cached
from playmart.warehouse.catalog import Warehouse
from playmart.warehouse.layout import STAGING, STAGING_EVENTS, STAGING_SONGS, TableSpec
from playmart.warehouse.tables import Table

REJECTED_LINES = TableSpec(
    STAGING,
    "rejected_log_lines",
    {
        "file_path": "string",
        "line_no": "bigint",
        "reason": "string",
        "bad_field": "string",
        "line_text": "string",
    },
)
REJECTED_FILES = TableSpec(
    STAGING,
    "rejected_song_files",
    {
        "file_path": "string",
        "reason": "string",
        "bad_field": "string",
        "file_bytes": "binary",
    },
)
LOG_FILE_REPORT = TableSpec(
    STAGING,
    "log_file_report",
    {
        "file_path": "string",
        "status": "string",
        "n_lines": "bigint",
        "n_rejected": "bigint",
        "first_rejected_line": "bigint",
        "n_staged": "bigint",
    },
)
REFUSED_LOG_FILES = TableSpec(
    STAGING,
    "refused_log_files",
    {"file_path": "string", "first_rejected_line": "bigint"},
)


class ParseResult(NamedTuple):
    """Accepted and rejected records from parsing a source."""

    accepted: DataFrame
    rejected: DataFrame

    def refuse_rejects(self) -> None:
        raise_if_invalid_rows(
            self.rejected.drop("line_text", "file_bytes"), "some input can't be loaded"
        )


@contextmanager
def screen_log_lines(lines: DataFrame) -> Iterator[ParseResult]:
    """Parse raw log lines once and yield the plays and rejected lines. Only rejected lines retain their raw text."""
    records = parse_log_lines(lines).filter(is_rejected() | is_play())
    with cached(
        records.withColumn("line_text", F.when(is_rejected(), F.col("line_text")))
    ) as parsed:
        yield ParseResult(
            parsed.filter(~is_rejected()),
            parsed.filter(is_rejected()).select(*REJECTED_LINES.columns),
        )


@contextmanager
def screen_song_files(
    files: DataFrame, whole_numbers: bool = False
) -> Iterator[ParseResult]:
    """Parse raw song files into accepted and rejected records. ``whole_numbers`` applies ``to_whole_decimals``."""
    records = parse_song_files(files).withColumn(
        "file_bytes", F.when(is_rejected(), F.col("file_bytes"))
    )
    with cached(to_whole_decimals(records) if whole_numbers else records) as parsed:
        yield ParseResult(
            parsed.filter(~is_rejected()),
            parsed.filter(is_rejected()).select(*REJECTED_FILES.columns),
        )


def stage_events(warehouse: Warehouse, lines: DataFrame, strict: bool = False) -> None:
    """Overwrite event staging with the plays in raw log lines. With ``strict``, a bad line raises before any write.

    Rejected lines from these files replace those stored for earlier deliveries of the same paths.
    """
    with screen_log_lines(lines) as logs:
        if strict:
            logs.refuse_rejects()
        rejects = warehouse.table(REJECTED_LINES)
        input_paths = lines.select("file_path").distinct()
        if rejects.read().isEmpty():
            rejects.append(logs.rejected)
        else:
            rejects.revise(
                skew_join(
                    rejects.read(), input_paths, "file_path", "left_anti"
                ).unionByName(logs.rejected)
            )
        warehouse.table(STAGING_EVENTS).replace(staged_plays(logs.accepted))


def stage_songs(
    warehouse: Warehouse,
    files: DataFrame,
    strict: bool = False,
    whole_numbers: bool = False,
) -> None:
    """Append all accepted song records to song staging. With ``strict``, a bad file raises before any write."""
    with screen_song_files(files, whole_numbers) as songs:
        if strict:
            songs.refuse_rejects()
        write_rejected_files(warehouse, songs.rejected)
        warehouse.table(STAGING_SONGS).append(songs.accepted)


def write_rejected_lines(
    warehouse: Warehouse, rejected: DataFrame, keep_earlier: bool = True
) -> None:
    _write_rejects(warehouse.table(REJECTED_LINES), rejected, keep_earlier)


def write_rejected_files(
    warehouse: Warehouse, rejected: DataFrame, keep_earlier: bool = True
) -> None:
    _write_rejects(warehouse.table(REJECTED_FILES), rejected, keep_earlier)


def quarantine_log_lines(warehouse: Warehouse, lines: DataFrame) -> None:
    """Quarantine invalid log lines without running a load, skipping lines that are already stored."""
    write_rejected_lines(warehouse, parse_log_lines(lines).filter(is_rejected()))


def quarantine_song_files(warehouse: Warehouse, files: DataFrame) -> None:
    """Quarantine invalid song files with their original bytes, skipping files that are already stored."""
    write_rejected_files(warehouse, parse_song_files(files).filter(is_rejected()))


def stage_valid_log_files(warehouse: Warehouse, lines: DataFrame) -> None:
    """Overwrite event staging with the plays from fully valid files, and write a status report for every file.

    A corrupt file is often missing lines too. Rejecting the whole file allows redelivery without duplicates.
    """
    is_valid_play = ~is_rejected() & is_play()
    has_rejects = F.col("n_rejected") > 0
    with cached(
        parse_log_lines(lines, keep_blank=True).drop("line_text", "bad_field")
    ) as parsed:
        file_stats = parsed.groupBy("file_path").agg(
            F.count("*").alias("n_lines"),
            F.count("reason").alias("n_rejected"),
            F.min(F.when(is_rejected(), F.col("line_no"))).alias("first_rejected_line"),
            F.count_if(is_valid_play).alias("n_plays"),
        )
        status_columns = {
            "status": F.when(has_rejects, "refused").otherwise("loaded"),
            "n_staged": F.when(has_rejects, 0).otherwise(F.col("n_plays")),
        }
        warehouse.table(LOG_FILE_REPORT).replace(file_stats.withColumns(status_columns))
        rejected_files = warehouse.read(LOG_FILE_REPORT).filter(has_rejects)
        plays = skew_join(
            parsed.filter(is_valid_play),
            rejected_files.select("file_path"),
            "file_path",
            "left_anti",
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.table(REFUSED_LOG_FILES).replace(rejected_files),
            lambda: warehouse.table(STAGING_EVENTS).replace(staged_plays(plays)),
        )


def _write_rejects(table: Table, rejected: DataFrame, keep_earlier: bool) -> None:
    """Write rejected records. Appends deduplicate on all columns, since a path may be redelivered with new errors."""
    if keep_earlier:
        table.append_missing(rejected, list(table.spec.columns))
    else:
        table.replace(rejected)
