import random
import re
import unicodedata
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from playmart.functions import calendar, text, utf8
from playmart.functions.numbers import floor_div
from tests.builders import make_df
from tests.compare import assert_rows


def test_calendar_fields_are_utc_with_iso_weeks_and_calendar_years(spark):
    rng = random.Random(0)
    boundaries = [
        -1,
        0,
        1_541_375_999_999,
        1_541_376_000_000,
        1_546_214_400_000,
        1_609_459_200_000,
        1_709_251_199_999,
    ]
    timestamps = boundaries + [rng.randrange(-(10**12), 4 * 10**12) for _ in range(300)]
    ms = F.col("ms")
    actual = make_df(spark, [(ts,) for ts in timestamps], ms="bigint").select(
        *calendar.calendar_fields(ms).values(),
        calendar.utc_timestamp(ms),
        calendar.hour_start(ms),
        calendar.week_start(ms),
    )

    def expected_row(ts):
        dt = datetime(1970, 1, 1) + timedelta(milliseconds=ts)
        fields = dt.hour, dt.day, dt.isocalendar().week, dt.month, dt.year, dt.weekday()
        return (
            ts,
            *fields,
            dt,
            dt.replace(minute=0, second=0, microsecond=0),
            dt.date() - timedelta(dt.weekday()),
        )

    assert_rows(actual, map(expected_row, timestamps))


def test_calendar_fields_are_null_for_null_and_out_of_range_timestamps(spark):
    df = make_df(spark, [(None,), (2**63 - 1,), (-(2**63),)], ms="bigint")
    fields = df.withColumns(
        calendar.calendar_fields(F.col("ms")) | {"at": calendar.hour_start(F.col("ms"))}
    )
    assert_rows(fields.drop("ms", "start_time"), [(None,) * 7] * 3)


def test_floor_div_is_exact(spark):
    values = [-(2**63), -1001, -1000, -1, 0, 999, 1000, 2**63 - 1]
    quotients = make_df(spark, [(v,) for v in values], v="bigint").select(
        "v", floor_div(F.col("v"), 1000)
    )
    assert_rows(quotients, [(v, v // 1000) for v in values])


def test_utf8_repair_matches_python_decoder(spark):
    # Synthetic corrupted text, built from bytes at the boundaries of the valid UTF-8 ranges.
    rng = random.Random(0)
    boundary_bytes = b"a?\n$\\\x00\x7f\x80\x85\x8f\x90\x9f\xa0\xbd\xbf\xc0\xc1\xc2\xdf\xe0\xe1\xed\xef\xf0\xf1\xf4\xf5\xff"
    samples = [
        b"",
        b"a\xff\xfeb",
        "\ufffd".encode() + b"\xff",
        "é😀".encode() * 50_000 + b"\xf0\x9f",
    ]
    samples += [
        bytes(rng.choices(boundary_bytes, k=rng.randrange(12))) for _ in range(3000)
    ]
    data = F.col("data")
    actual = make_df(spark, enumerate(samples), n="int", data="binary").select(
        "n",
        utf8.decode_with_replacement(data),
        utf8.invalid_byte_count(data),
        utf8.first_invalid_offset(data),
    )

    def expected_row(n, sample):
        valid_chunks = re.split(
            "[\udc80-\udcff]", sample.decode(errors="surrogateescape")
        )
        return (
            n,
            "?".join(valid_chunks),
            len(valid_chunks) - 1,
            len(valid_chunks[0].encode()),
        )

    assert_rows(
        actual, [expected_row(*indexed_sample) for indexed_sample in enumerate(samples)]
    )


def test_normalize_text_applies_nfc_lowercases_and_collapses_whitespace(spark):
    titles = ["  A\t\r\nB ", "Cafe\u0301", "CAFÉ", "ΟΔΟΣ", "İI"]
    titles += ["\u212b", "\u1112\u1161\u11ab", "a\u00a0b", "ﬁ", " ", ""]
    normalized = make_df(spark, [(t,) for t in [*titles, None]], t="string").select(
        "t", text.normalize_text(F.col("t"))
    )
    expected = [
        (
            t,
            re.sub("[ \t\r\n]+", " ", unicodedata.normalize("NFC", t).lower()).strip(
                " "
            ),
        )
        for t in titles
    ]
    assert_rows(normalized, [*expected, (None, None)])
    assert normalized.dtypes[1][1] == "string"


def test_extract_device_returns_text_between_first_parenthesis_and_next_semicolon(
    spark,
):
    cases = [
        ("A (Phone; X)", "Phone"),
        ("a; (b(c; d;", "b(c"),
        ("( ;", " "),
        ("(;", "unknown"),
        (None, "unknown"),
    ]
    assert_rows(
        make_df(spark, cases, agent="string").select(
            "agent", text.extract_device(F.col("agent"))
        ),
        cases,
    )
