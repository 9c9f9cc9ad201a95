"""Tests for reading and parsing raw files. The malformed lines and files are synthetic."""

import gzip

import pytest
from pyspark.sql import functions as F

from playmart.quality.raw_sources import discover_fields
from playmart.sources.raw_files import read_log_lines, read_song_files
from playmart.sources.records import (
    combine_event_sources,
    parse_log_lines,
    parse_song_files,
)
from tests.builders import make_events_df, log_lines, make_play, song_files, write_files
from tests.compare import assert_rows

PARSE_CASES = [
    ("{}", None, None),
    (' {"ts": 1, "length": 2, "song": "a} b"}\t', None, None),
    ('{"TS": "noon", "trial": {"ts": "noon"}}', None, None),
    ('{"ts": null, "status": 2147483647, "sessionId": 2147483648}', None, None),
    ('{"_unreadable": "x"}', None, None),
    ('{"status": 2147483648}', "bad_type", "status"),
    ('{"ts": 9223372036854775808}', "bad_type", "ts"),
    ('{"ts": 1.5, "status": "200"}', "bad_type", "status"),
    ('{"length": "NaN"}', "bad_type", "length"),
    ('{"registration": ""}', "bad_type", "registration"),
    ('{"sessionId": [1], "itemInSession": true}', "bad_type", "itemInSession"),
    ('{"ts": "noon", "song": "cut', "not_object", None),
    ('{"ts": 1} more', "not_object", None),
    ('{"ts": 1}{"ts": 2}', "not_object", None),
    ('{"ts": 1}]', "not_object", None),
    ('{"ts": 1}, 0]', "not_object", None),
    ('{"ts": 1,}', "not_object", None),
    ('{"length": NaN}', "not_object", None),
    ("{'ts': 1}", "not_object", None),
    ('[{"ts": 1}]', "not_object", None),
    ("[]", "not_object", None),
    ('""', "not_object", None),
    ("null", "not_object", None),
    ("504", "not_object", None),
]


def file_name():
    return F.substring_index("file_path", "/", -1)


def test_parse_log_lines_sets_rejection_reasons_and_skips_blank_lines(spark):
    parsed = parse_log_lines(
        log_lines(spark, "", " \t", *[line for line, *_ in PARSE_CASES])
    )
    assert_rows(parsed.select("line_text", "reason", "bad_field"), PARSE_CASES)


def test_fields_match_by_exact_top_level_key(spark):
    lines = log_lines(
        spark,
        '{"userId": 39, "PAGE": "x", "trial": {"page": "y"}, "s\\u006fng": "\\ud83d\\ude00"}',
    )
    assert_rows(
        parse_log_lines(lines).select("userid", "page", "song", "ts"),
        [("39", None, "😀", None)],
    )


def test_valid_line_is_parsed_once_regardless_of_filters(spark):
    plays = parse_log_lines(log_lines(spark, "{}")).filter(
        "page = 'NextSong' AND reason IS NULL"
    )
    plan = plays._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(StructField(artist") == 1


def test_parse_song_files_handles_invalid_bytes_and_multiline_json(spark):
    files = song_files(
        spark,
        b'{"title": "a\xff\xfeb \xef\xbf\xbd", "year": 0}',
        b'{\n  "title": 1984,\n  "year": 1999.5\n}\n',
        b'{"title": "x", "year": "unknown"}',
        b"",
        b"\n",
    )
    expected = [
        ("a??b \ufffd", 0.0, None),
        ("1984", 1999.5, None),
        ("x", None, "bad_type"),
    ]
    assert_rows(parse_song_files(files).select("title", "year", "reason"), expected)


@pytest.mark.parametrize("split_bytes", ["512", "128m"])
def test_lines_are_numbered_in_nested_split_and_compressed_files(
    spark, tmp_path, split_bytes
):
    long_file_lines = [f"line {n}" * (n % 3) for n in range(1, 500)]
    folder = write_files(
        tmp_path,
        {
            "2025/02/long.json": "\n".join(long_file_lines) + "\n",
            "2025/03/01/short.json": "\ufeffa\r\n\r\nb",
            "packed.json.gz": gzip.compress(b"c\nd\n"),
            "blank.json": "\n",
            "empty.json": "",
        },
    )
    expected = [
        ("long.json", *numbered_line) for numbered_line in enumerate(long_file_lines, 1)
    ]
    expected += [
        ("short.json", 1, "a"),
        ("short.json", 2, ""),
        ("short.json", 3, "b"),
        ("blank.json", 1, ""),
    ]
    expected += [("packed.json.gz", 1, "c"), ("packed.json.gz", 2, "d")]
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        lines = read_log_lines(spark, folder)
        assert_rows(lines.select(file_name(), "line_no", "line_text"), expected)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_invalid_bytes_are_preserved_in_small_and_large_files(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {"small.json": b"a\xff\n", "large.json": b"a\xff\n" + b"x" * (9 << 20)},
    )
    first_lines = (
        read_log_lines(spark, folder)
        .filter("line_no = 1")
        .select(file_name(), F.hex("line_text"))
    )
    assert_rows(first_lines, [("small.json", "61FF"), ("large.json", "61FF")])


def test_glob_selects_files_by_prefix(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {"song-a/X/1.json": b"\xff", "song-b/2.json": b"{}", "other/3.json": b"{}"},
    )
    files = read_song_files(spark, f"{folder}/song-*")
    assert_rows(
        files.select(file_name(), F.hex("file_bytes")),
        [("1.json", "FF"), ("2.json", "7B7D")],
    )


def test_invalid_app_build_does_not_reject_line(spark):
    lines = log_lines(
        spark,
        '{"ts": 2, "appBuild": 7}',
        '{"ts": 3, "appBuild": "7"}',
        '{"ts": "x", "appBuild": 7}',
    )
    combined = combine_event_sources(make_events_df(spark, make_play(ts=1)), lines)
    expected = [(1, None, None), (2, "logs/a.json", 7), (3, "logs/a.json", None)]
    assert_rows(combined.select("ts", "file_path", "appbuild"), expected)


def test_field_types_are_inferred_from_json_literals(spark):
    lines = log_lines(
        spark,
        '{"whole": 1, "real": 1.0, "power": 1e2, "mixed": 1, "quoted": "1", "none": null, "twice": "a", "twice": []}',
        '{"whole": 123456789012345678901234567890, "real": 2, "mixed": true, "": {"whole": "x"}, "a\\"b": false}',
        '{"whole": null} trailing',
        '{"whole": "cut',
    )
    expected = [
        ("whole", "long", 2, 0, True),
        ("real", "double", 2, 0, False),
        ("power", "double", 1, 0, False),
        ("mixed", "string", 2, 0, False),
        ("quoted", "string", 1, 0, False),
        ("none", "string", 1, 1, False),
        ("twice", "array", 1, 0, False),
        ("", "object", 1, 0, False),
        ('a"b', "boolean", 1, 0, False),
    ]
    assert_rows(discover_fields(lines, F.col("line_text"), {"whole": "int"}), expected)
