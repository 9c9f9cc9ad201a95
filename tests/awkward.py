"""Generate small source tables from a few edge-case values, so nulls, ties, duplicates and boundary values are common.

All names, titles and corrupted files are synthetic test data.
"""

import json
import math
import random
from datetime import date, datetime

from playmart.schemas import LOG_KEYS

NEW_YEAR_MS = 1_735_689_600_000
DAY_MS = 86_400_000

TITLES = ["Hit"] * 8 + [
    "Café Noir",
    "Two  Words",
    "ab",
    "",
    " ",
    "\uff5e",
    "😀",
    "😀 Tune",
    'Say "Hi" \\o/',
    None,
]
PLAYED_TITLES = TITLES + [
    "hit",
    "Hit ",
    "Hti",
    "Cafe\u0301 noir",
    "two\twords",
    "😁 Tune",
    "a",
    "New",
    "Unknown",
]
ARTISTS = [
    "Ann",
    "Ann",
    "ann ",
    "Bo",
    "ÉCHO",
    "écho",
    "\uff5e",
    "😀",
    "Cy",
    "Di",
    "Ed",
    "",
    None,
]
DURATIONS = [
    200.0,
    200.5,
    199.5,
    30.0,
    0.001,
    90_000.0,
    0.0,
    -1.0,
    math.nan,
    math.inf,
    None,
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    log_dates = [
        date(2024, 11, 30),
        date(2024, 12, 31),
        date(2025, 1, 1),
        date(2025, 1, 31),
    ]
    events = [_random_event(rng) for _ in range(700)]
    catalog = [_random_song(rng, TITLES) for _ in range(90)] + [
        _random_song(rng, ["Unknown"]) | {"song_id": None}
    ]
    return {
        "activity_log": [
            event | {"log_date": rng.choice(log_dates)}
            for event in events + rng.choices(events, k=150)
        ],
        "song_catalog": catalog + rng.choices(catalog, k=15),
        "song_updates": [
            _random_song(rng, [*TITLES, "New", "New", "Unknown"], n_songs=50)
            | {
                "file_path": f"u/{n}.json",
                "delivered_at": datetime(2024, 12, rng.randint(1, 3)),
            }
            for n in range(60)
        ],
        "log_lines": [
            {
                "file_path": rng.choice(["a.json", f"logs/{n % 3}/{n % 40}.json"]),
                "line_no": n,
                "line_text": _random_log_line(rng),
            }
            for n in range(1, 200)
        ],
        "song_files": [
            {
                "file_path": f"songs/{n % 4}/{n}.json",
                "file_bytes": _random_song_file(rng),
            }
            for n in range(80)
        ],
    }


def _random_event(rng: random.Random) -> dict:
    day_offset = rng.choice([-40, -29, -28, -8, -7, -2, -1, 0, 0, 0, 5, 6, 20, 27])
    offset_ms = rng.choice(
        [
            -1,
            0,
            0,
            1,
            29_999,
            30_000,
            200_000,
            1_800_000,
            1_800_001,
            3_600_001,
            43_200_000,
        ]
    )
    return {
        "artist": rng.choice(ARTISTS),
        "firstname": rng.choice(["Al", "Al", "", None]),
        "gender": rng.choice(["F", "M", None]),
        "iteminsession": rng.choice([0, 1, None]),
        "lastname": rng.choice(["\uff5e", "😀", None]),
        "length": rng.choice(DURATIONS),
        "level": rng.choice(["free", "free", "paid", "paid", "Paid", None]),
        "location": rng.choice(["North", "north", "", None]),
        "page": rng.choice(
            ["NextSong"] * 10 + ["nextsong", "Home", "Upgrade", "ConfirmUpgrade", None]
        ),
        "sessionid": rng.choice([1, 1, 2, 3, 2**40, None]),
        "song": rng.choice(PLAYED_TITLES),
        "status": rng.choice([200, 399, 400, 503, None]),
        "ts": rng.choice(
            [NEW_YEAR_MS + day_offset * DAY_MS + offset_ms] * 30
            + [-1, 0, -DAY_MS, None]
        ),
        "useragent": rng.choice(
            [
                "A/1 (Phone; X)",
                '"A (a(b; c; d)"',
                "a;b (c)",
                "(;",
                "x ( TV\n; y)",
                "",
                None,
            ]
        ),
        "userid": rng.choice(["7"] * 6 + [str(n) for n in range(8, 18)] + ["", None]),
    }


def _random_song(
    rng: random.Random, titles: list[str | None], n_songs: int = 40
) -> dict:
    return {
        "artist_id": rng.choice([f"A{rng.randrange(30)}"] * 6 + ["A0", "", None]),
        "artist_latitude": rng.choice([-0.1, -0.5, 90.0, 12.5, 999.0, math.nan, None]),
        "artist_location": rng.choice(["Hill", "hill", "", None]),
        "artist_longitude": rng.choice([-180.0, 4.999, 5.0, 181.0, None]),
        "artist_name": rng.choice(ARTISTS + [f"Solo {rng.randrange(99)}"] * 9),
        "duration": rng.choice(DURATIONS),
        "num_songs": rng.choice([1.0, 1e18, None]),
        "song_id": rng.choice([f"S{rng.randrange(n_songs)}"] * 9 + ["", None]),
        "title": rng.choice(titles),
        "year": rng.choice(
            [0.0, 0.5, 1999.0, 1999.9, 2000.0, -3.5, 10_000.0, 1e12, math.nan, None]
        ),
    }


def _to_json(record: dict, rng: random.Random, **dumps_kwargs: object) -> str:
    finite_fields = {
        key: value
        for key, value in record.items()
        if not isinstance(value, float) or math.isfinite(value)
    }
    return json.dumps(finite_fields, ensure_ascii=rng.random() < 0.5, **dumps_kwargs)


def _random_log_line(rng: random.Random) -> str:
    event = _random_event(rng)
    valid_overrides = [
        {},
        {"userId": 39},
        {"appBuild": 412},
        {"appBuild": "412"},
        {"PAGE": "x"},
        {"trial": {"page": "Home"}},
    ]
    invalid_overrides = [
        {"ts": "noon", "status": 2**31},
        {"itemInSession": 1.5},
        {"length": "1"},
        {"sessionId": [1]},
    ]
    record = {
        key: event[key.lower()] for key in LOG_KEYS if key.lower() in event
    } | rng.choice(valid_overrides * 5 + invalid_overrides)
    text = _to_json(record, rng)
    return rng.choice(
        [text] * 40
        + [f" {text}\t", "", " \t", text[:-3], text + text, f"[{text}]", "504", "null"]
    )


def _random_song_file(rng: random.Random) -> bytes:
    overrides = [{}] * 8 + [
        {"title": 1984},
        {"Title": "x"},
        {"tags": ["a}"]},
        {"year": "unknown"},
        {"duration": 3},
    ]
    content = _to_json(
        _random_song(rng, TITLES) | rng.choice(overrides),
        rng,
        indent=rng.choice([None, 2]),
    ).encode()
    invalid_utf8 = [b"\xff\xfe", b"\xef\xbf\xbd\xe2\x82", b"\xed\xa0\x80"]
    corrupted = [content.replace(b'"A', b'"' + bad_bytes) for bad_bytes in invalid_utf8]
    return rng.choice([content] * 12 + corrupted + [b"", b"\n", content[:-2], b"\xff"])
