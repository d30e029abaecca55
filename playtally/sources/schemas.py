"""Explicit schemas for the input tables. Schema inference is never used."""

CHART_ENTRY_FIELDS = (
    "song_id: STRING, song_name: STRING, artist: STRING, play_count: BIGINT"
)
CHART_SCHEMA = f"window_start_ms BIGINT, window_end_ms BIGINT, top_songs ARRAY<STRUCT<{CHART_ENTRY_FIELDS}>>"

PLAYS = (
    "seq BIGINT, song_id STRING, user_id STRING, ts_ms BIGINT, song_name STRING, artist STRING,"
    " arrived_at TIMESTAMP"
)
MESSAGES_SCHEMA = (
    "partition_id BIGINT, msg_offset BIGINT, arrived_at TIMESTAMP, payload STRING"
)
RELAY_COUNTS_SCHEMA = (
    "report_id BIGINT, relay_id STRING, slot_start_ms BIGINT, song_id STRING, song_name STRING,"
    " artist STRING, play_count BIGINT"
)
STATION_CHARTS_SCHEMA = f"chart_id BIGINT, station_id STRING, {CHART_SCHEMA}"
SONGS_SCHEMA = "song_id STRING, song_name STRING, artist STRING"
LISTENERS_SCHEMA = "user_id STRING, market STRING, bot_label BOOLEAN"

TABLE_SCHEMAS = {
    "plays": PLAYS,
    "play_messages": MESSAGES_SCHEMA,
    "relay_counts": RELAY_COUNTS_SCHEMA,
    "station_charts": STATION_CHARTS_SCHEMA,
    "songs": SONGS_SCHEMA,
    "listeners": LISTENERS_SCHEMA,
}
