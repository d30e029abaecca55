"""Queries that parse and validate JSON messages and serialize plays back to JSON."""

from pyspark.sql import DataFrame, SparkSession

from playtally.functions.payload import decode_play, encode_play
from playtally.jobs.ingest import IngestedMessages
from playtally.operators.ingest import (
    find_type_coercions,
    resolve_event_times,
    parse_and_validate_messages,
)
from playtally.plans.sql_parts import PARSING_CTES
from playtally.sources.scratch import new_scratch_path
from playtally.sources.tables import read_messages, read_table
from playtally.sources.topic import JsonLinesTopic


def parse_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw messages into a typed plays table, quarantining invalid messages."""
    ingested = IngestedMessages(spark, new_scratch_path(spark, "ingested"))
    ingested.load(read_messages(spark, data_dir))
    return ingested.plays()


PARSE_PLAYS_SQL = f"WITH {PARSING_CTES} SELECT * EXCLUDE (seq) FROM parsed"


def validate_plays(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Quarantine invalid messages with a rejection reason, or fail on them if ``strict`` is set."""
    ingested = IngestedMessages(spark, new_scratch_path(spark, "quarantine"))
    ingested.validate(read_messages(spark, data_dir), strict)
    return ingested.quarantine().drop("arrived_at")


VALIDATE_PLAYS_SQL = f"""
    WITH {PARSING_CTES}
    SELECT partition_id, msg_offset, reason,
           if(reason = 'missing_field', array_to_string(absent, ','), NULL) AS missing_fields,
           payload
    FROM inspected WHERE reason IS NOT NULL"""


def recover_quarantined_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest messages, then recover plays by repairing quarantined messages that have a song ID."""
    ingested = IngestedMessages(spark, new_scratch_path(spark, "ingested"))
    ingested.load(read_messages(spark, data_dir))
    ingested.recover(read_table(spark, data_dir, "songs"))
    return ingested.recovered().drop("arrived_at")


RECOVER_QUARANTINED_PLAYS_SQL = f"""
    WITH {PARSING_CTES},
    rejects AS (
        SELECT *, ts_ms BETWEEN -62135596800000 AND 253402300799999 AS timely FROM inspected
        WHERE reason IN ('missing_field', 'bad_time') AND NOT list_contains(absent, 'song_id'))
    SELECT partition_id, msg_offset, song_id, user_id,
           if(timely, ts_ms, epoch_us(arrived_at) // 1000) AS ts_ms,
           coalesce(rejects.song_name, songs.song_name) AS song_name,
           coalesce(rejects.artist, songs.artist) AS artist,
           array_to_string(list_filter(['user_id', 'timestamp', 'song_name', 'artist'],
               lambda key: if(key = 'timestamp', timely IS NOT true, list_contains(absent, key))),
               ',') AS repaired
    FROM rejects LEFT JOIN songs USING (song_id)"""


def coerce_play_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field whose type is coerced during ingestion, so its producer can be traced."""
    return find_type_coercions(
        parse_and_validate_messages(read_messages(spark, data_dir))
    )


COERCE_PLAY_FIELDS_SQL = f"""
    WITH {PARSING_CTES}
    SELECT partition_id, msg_offset, field, json_type, coerced
    FROM fields SEMI JOIN parsed USING (partition_id, msg_offset)
    WHERE json_type != if(field = 'timestamp', 'integer', 'string')"""


def event_time_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each message's event time from its payload, falling back to its arrival time."""
    return resolve_event_times(
        parse_and_validate_messages(read_messages(spark, data_dir))
    )


EVENT_TIME_FALLBACK_SQL = f"""
    WITH {PARSING_CTES}
    SELECT partition_id, msg_offset, coalesce(ts_ms, epoch_us(arrived_at) // 1000) AS event_ms,
           ts_ms IS NULL AS used_fallback
    FROM inspected"""


def publish_plays_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish plays as five-field JSON messages, then read them back and decode them."""
    topic = JsonLinesTopic(new_scratch_path(spark, "published"))
    topic.publish(
        read_table(spark, data_dir, "plays").selectExpr(f"{encode_play()} AS payload")
    )
    decoded = topic.payloads(spark).selectExpr(
        "payload", f"{decode_play('payload')} AS play"
    )
    return decoded.selectExpr("payload", "play.*").withColumnRenamed(
        "timestamp", "ts_ms"
    )


PUBLISH_PLAYS_JSON_SQL = """
    SELECT json_object('song_id', song_id, 'user_id', user_id, 'timestamp', ts_ms,
                       'song_name', song_name, 'artist', artist)::TEXT AS payload,
           song_id, user_id, ts_ms, song_name, artist
    FROM plays"""
