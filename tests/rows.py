"""Helpers for building small test inputs. All songs, listeners and payloads are synthetic."""

import json
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from playtally.config import epoch_ms

T0 = epoch_ms("2024-01-15T10:00Z")

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us", "UTC")
_LABELS = {"song_name": _TEXT, "artist": _TEXT}
_CHART_ENTRY_FIELDS = {"song_id": _TEXT, **_LABELS, "play_count": _LONG}
ARROW_SCHEMAS = {
    "plays": {
        "seq": _LONG,
        "song_id": _TEXT,
        "user_id": _TEXT,
        "ts_ms": _LONG,
        **_LABELS,
        "arrived_at": _TIME,
    },
    "play_messages": {
        "partition_id": _LONG,
        "msg_offset": _LONG,
        "arrived_at": _TIME,
        "payload": _TEXT,
    },
    "relay_counts": {
        "report_id": _LONG,
        "relay_id": _TEXT,
        "slot_start_ms": _LONG,
        **_CHART_ENTRY_FIELDS,
    },
    "station_charts": {
        "chart_id": _LONG,
        "station_id": _TEXT,
        "window_start_ms": _LONG,
        "window_end_ms": _LONG,
        "top_songs": pa.list_(pa.struct(_CHART_ENTRY_FIELDS)),
    },
    "songs": {"song_id": _TEXT, **_LABELS},
    "listeners": {"user_id": _TEXT, "market": _TEXT, "bot_label": pa.bool_()},
}


def play(seq: int, song_id: str | None, seconds: float, **overrides) -> dict:
    """Build a play with event time ``seconds`` and arrival time ``seq`` seconds after ``T0``."""
    return {
        "seq": seq,
        "song_id": song_id,
        "user_id": "u1",
        "ts_ms": T0 + round(seconds * 1000),
        "song_name": f"Song {song_id}",
        "artist": f"Artist {song_id}",
        "arrived_at": (T0 + seq * 1000) * 1000,
        **overrides,
    }


def to_payload(row: dict) -> str:
    fields = {name: row[name] for name in ("song_id", "user_id", "song_name", "artist")}
    return json.dumps({**fields, "timestamp": row["ts_ms"]})


def make_message(offset: int, payload: str | None, **overrides) -> dict:
    arrived_at = (T0 + offset * 1000) * 1000
    row = {
        "partition_id": 0,
        "msg_offset": offset,
        "arrived_at": arrived_at,
        "payload": payload,
    }
    return {**row, **overrides}


def to_messages(plays: Iterable[dict]) -> list[dict]:
    return [
        make_message(row["seq"], to_payload(row), arrived_at=row["arrived_at"])
        for row in plays
    ]


def table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), pa.schema(ARROW_SCHEMAS[table_name]))


def create_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(table(table_name, rows))


def deliver(source_dir: Path, arrow_table: pa.Table) -> None:
    """Write a new Parquet file to a streaming source directory."""
    source_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table, source_dir / f"delivery-{len(list(source_dir.iterdir()))}.parquet"
    )


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples with nulls first."""
    rows = (tuple(row) for row in (df.select(*columns) if columns else df).collect())
    return sort_nulls_first(rows)


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


# Covers window boundaries, an out-of-order play, empty windows and a tie.
SEVEN_PLAYS = [
    play(1, "A", 0, song_name="Alpha"),
    play(2, "A", 60, song_name="Alpha"),
    play(3, "A", 55, song_name="Alpha (Live)"),
    play(4, "B", 120, song_name="Beta"),
    play(5, "B", 300, song_name="Beta"),
    play(6, "C", 7200, song_name="Gamma"),
    play(7, "D", 7210, song_name="Delta"),
]
