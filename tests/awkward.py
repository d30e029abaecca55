"""Generators for small test tables that cover edge cases.

All rows are synthetic, including the deliberately corrupted payloads.
"""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from playtally.config import (
    DAY_MS,
    EARLIEST_TS_MS,
    HOUR_MS,
    LATEST_TS_MS,
    MINUTE_MS,
    epoch_ms,
)
from tests.rows import to_payload, table

SLIDE_MS = 5 * MINUTE_MS

# The last two sort differently by code point and by UTF-16 code unit.
EDGE_CASE_IDS = ["", " s1", "S1", "null", "a'b\"c\\", "～", "\U0001f3b5"]
SONG_IDS = [*(f"s{i}" for i in range(170)), *EDGE_CASE_IDS]
USER_IDS = [*(f"u{i}" for i in range(24)), "", "U1"]
EDGE_CASE_LABELS = [
    None,
    "",
    " ",
    "Café",
    "CAFÉ ",
    "café\t\nolé",
    "{not json}",
    '100% \\ "x"',
]


def _generate_labels(rng: Random, song_id: str | None) -> dict:
    defaults = {
        "song_name": f"Title {song_id}",
        "artist": f"Band {len(song_id or '')}{song_id}"[:9],
    }
    return {
        key: rng.choice(EDGE_CASE_LABELS) if rng.random() < 0.15 else defaults[key]
        for key in defaults
    }


def _generate_play(rng: Random, arrived_ms: int) -> dict:
    song_id = "s7" if rng.random() < 0.33 else rng.choice([*SONG_IDS, None])
    boundary_ms = arrived_ms // SLIDE_MS * SLIDE_MS
    outlier_times = [
        None,
        0,
        -1,
        -HOUR_MS,
        EARLIEST_TS_MS + 9 * DAY_MS,
        arrived_ms // 1000,
    ]
    boundary_times = [
        boundary_ms,
        boundary_ms - 1,
        boundary_ms + 10_000,
        boundary_ms + 9_999,
        boundary_ms - 30 * MINUTE_MS,
    ]
    ts_ms = rng.choices(
        [
            arrived_ms - rng.randrange(2_000),
            arrived_ms - rng.randrange(2 * HOUR_MS),
            arrived_ms + rng.randrange(20 * MINUTE_MS),
            rng.choice(boundary_times),
            rng.choice(outlier_times),
        ],
        weights=[70, 12, 0.5, 15, 2],
    )[0]
    return {
        "song_id": song_id,
        "user_id": "u3" if rng.random() < 0.33 else rng.choice([*USER_IDS, None]),
        "ts_ms": ts_ms,
        "arrived_at": arrived_ms * 1000 + rng.choice([0, 0, 999]),
        **_generate_labels(rng, song_id),
    }


def _generate_play_bursts(
    rng: Random, centre_times: list[str], burst_size: int
) -> list[dict]:
    """Generate plays that arrive around each centre time, many in the same millisecond."""
    arrival_times = (
        epoch_ms(centre) + rng.randrange(-300, 300) * 10_000
        for centre in centre_times
        for _ in range(burst_size)
    )
    return [_generate_play(rng, arrived_ms) for arrived_ms in sorted(arrival_times)]


def _plays(rng: Random) -> list[dict]:
    rows = _generate_play_bursts(rng, ["2025-03-07T00:00Z", "2025-03-09T23:05Z"], 600)
    # Add a day whose only play is not countable.
    rows.insert(
        600, {**_generate_play(rng, epoch_ms("2025-03-08T12:00Z")), "song_id": None}
    )
    for i, row in enumerate(rows):
        row["seq"] = i - 50 if i < 900 else 2**62 + 3 * i
    return rows


def _messages(rng: Random) -> list[dict]:
    corruptions = [
        lambda text: None,
        lambda text: " \n",
        lambda text: text[:-7],
        lambda text: f"[{text}]",
        lambda text: f"\n {text} trailing }}",
        lambda text: text.replace('"', "'"),
        lambda text: text.replace("user_id", "User_ID"),
        lambda text: text[:-1] + ",}",
        lambda text: text[:-1] + ', "song_id": 12.5, "artist": {"a": 1, "a": [null]}}',
        lambda text: text[:-1] + ', "timestamp": "true", "user_id": false}',
        lambda text: text[:-1] + ', "timestamp": "-1.9"}',
        lambda text: text[:-1] + ', "timestamp": 1741564949180000}',
        lambda text: text[:-1] + ', "timestamp": 123456789012345678901234567890}',
    ]
    rows, offsets = [], {0: 5, 1: 2**40, 7: -3}
    for row in _generate_play_bursts(
        rng, ["2025-03-10T00:30Z", "2025-03-10T18:00Z"], 500
    ):
        partition = rng.choice([0, 0, 1] if len(rows) < 200 else [0, 1, 7])
        offsets[partition] += rng.choice([1] * 8 + [2, 100_000])
        payload = (
            rng.choice(corruptions)(to_payload(row))
            if rng.random() < 0.1
            else to_payload(row)
        )
        position = {"partition_id": partition, "msg_offset": offsets[partition]}
        rows.append({**position, "arrived_at": row["arrived_at"], "payload": payload})
    return rows


def _generate_relay_counts(rng: Random) -> list[dict]:
    rows = [
        {
            **row,
            "report_id": i - 5,
            "relay_id": rng.choice(["r1", "r2"]),
            "slot_start_ms": row["ts_ms"] if i else LATEST_TS_MS,
            "play_count": rng.choice([None, 0, -4, 1, 1, 2, 2, 2**33]),
        }
        for i, row in enumerate(_generate_play_bursts(rng, ["2025-03-07T00:00Z"], 700))
    ]
    return rows + rng.choices(rows, k=100)


def _generate_station_charts(rng: Random) -> list[dict]:
    def generate_entry() -> dict | None:
        song_id = rng.choice([*SONG_IDS, None])
        fields = {
            "song_id": song_id,
            "play_count": rng.choice([None, 2, 3, 3, 9, 1234]),
        }
        return (
            None
            if rng.random() < 0.03
            else {**fields, **_generate_labels(rng, song_id)}
        )

    rows = []
    for chart_id in range(40):
        start_ms = rng.choice([-HOUR_MS, epoch_ms("2025-03-09T06:00Z"), 1741111500120])
        num_entries = rng.choice([None, 0, 5, 99, 100, 100, 130])
        rows.append(
            {
                "chart_id": chart_id,
                "station_id": rng.choice(["north", "south", "North", ""]),
                "window_start_ms": start_ms,
                "window_end_ms": start_ms + HOUR_MS,
                "top_songs": (
                    None
                    if num_entries is None
                    else [generate_entry() for _ in range(num_entries)]
                ),
            }
        )
    return rows + rng.choices(rows, k=10)


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    rng = Random(seed)
    markets = [None, "", "unknown", "north", "a/b=c", "01"]
    tables = {
        "plays": _plays(rng),
        "play_messages": _messages(rng),
        "relay_counts": _generate_relay_counts(rng),
        "station_charts": _generate_station_charts(rng),
        "songs": [
            {"song_id": song, **_generate_labels(rng, song)}
            for song in [*SONG_IDS[5:], "unplayed"]
        ],
        "listeners": [
            {
                "user_id": user,
                "market": market,
                "bot_label": rng.choice([None, False, True]),
            }
            for user, market in zip([*USER_IDS[2:], "silent"], markets * 5)
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(table(name, rows), output_dir / f"{name}.parquet")
