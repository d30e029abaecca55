"""Parse raw messages into typed plays. These operators support batch and streaming DataFrames."""

from pyspark.sql import DataFrame

from playtally.config import EARLIEST_TS_MS, LATEST_TS_MS
from playtally.functions import payload
from playtally.functions.time import ARRIVAL_MS
from playtally.operators.joins import lookup_join

MESSAGE_KEY = ("partition_id", "msg_offset")
PLAY_COLUMNS = (
    *MESSAGE_KEY,
    "arrived_at",
    "song_id",
    "user_id",
    "ts_ms",
    "song_name",
    "artist",
)
REJECT_COLUMNS = (*MESSAGE_KEY, "arrived_at", "reason", "missing_fields", "payload")
REJECT_SCHEMA = """partition_id BIGINT, msg_offset BIGINT, arrived_at TIMESTAMP,
    reason STRING, missing_fields STRING, payload STRING"""
REPAIRABLE_CONDITION = "reason IN ('missing_field', 'bad_time') AND song_id IS NOT NULL"
ARRIVAL_ORDER_TYPE = (
    "STRUCT<arrived_at: TIMESTAMP, partition_id: BIGINT, msg_offset: BIGINT>"
)


def parse_and_validate_messages(
    messages: DataFrame, strict: bool = False, max_ahead_ms: int | None = None
) -> DataFrame:
    """Add the parsed fields to each message, plus a rejection ``reason`` if it is invalid.

    The first matching reason is used: ``empty``, ``malformed`` (does not start with a strict JSON
    object), ``missing_field`` (listed in ``missing_fields``) or ``bad_time`` (outside the years
    1 to 9999, or more than ``max_ahead_ms`` after the arrival time, if set). With ``strict``, an
    invalid message fails the job instead.
    """
    is_object = payload.is_object("raw")
    needs_tags = f"{is_object} AND {payload.is_ambiguous('raw')}"
    has_timestamp = (
        f"{is_object} AND coalesce(raw.timestamp, tags.timestamp) IS NOT NULL"
    )
    millis_expr = payload.as_millis("raw.timestamp", "tags.timestamp")
    missing_field_exprs = (
        f"if(coalesce(raw.{f}, tags.{f}) IS NULL, '{f}', NULL)" for f in payload.FIELDS
    )
    parsed = (
        messages.selectExpr("*", f"{payload.parse_raw_fields('payload')} AS raw")
        .selectExpr(
            "*",
            f"if({needs_tags}, {payload.parse_tagged_fields('payload')}, NULL) AS tags",
        )
        .selectExpr(
            "*",
            *(
                f"{payload.as_text(f'raw.{f}', f'tags.{f}')} AS {f}"
                for f in payload.TEXT_FIELDS
            ),
            f"if({has_timestamp}, {millis_expr}, NULL) AS ts_ms",
            f"if({is_object}, concat_ws(',', {', '.join(missing_field_exprs)}), '') AS absent",
        )
    )
    max_ts_ms = (
        LATEST_TS_MS if max_ahead_ms is None else f"{ARRIVAL_MS} + {max_ahead_ms}"
    )
    reason_expr = rf"""CASE
        WHEN NOT {is_object} THEN if(payload RLIKE r'\S', 'malformed', 'empty')
        WHEN absent != '' THEN 'missing_field'
        WHEN ts_ms IS NULL OR ts_ms < {EARLIEST_TS_MS} OR ts_ms > {max_ts_ms} THEN 'bad_time'
        END"""
    output_fields = (
        f"{', '.join(payload.TEXT_FIELDS)}, ts_ms,"
        f" if(absent = '', NULL, absent) AS missing_fields, {reason_expr} AS reason"
    )
    # The generator blocks predicate pushdown; each pushed-down filter would re-parse the JSON.
    validated = parsed.selectExpr(
        *messages.columns, f"inline(array(struct({output_fields})))"
    )
    if not strict:
        return validated
    error_expr = (
        "format_string('rejected message %d/%d: %s', partition_id, msg_offset, reason)"
    )
    assert_valid_expr = f"if(reason IS NULL, reason, raise_error({error_expr}))"
    return validated.selectExpr(
        "* EXCEPT (reason)", f"explode(array({assert_valid_expr})) AS reason"
    )


def drop_valid_payloads(parsed_messages: DataFrame) -> DataFrame:
    """Null out the payload of valid messages to save storage; rejected messages keep theirs."""
    return parsed_messages.selectExpr(
        "* EXCEPT (payload)", "if(reason IS NULL, NULL, payload) payload"
    )


def accepted(parsed_messages: DataFrame) -> DataFrame:
    """Return the valid messages as plays. All output columns are non-null."""
    return parsed_messages.filter("reason IS NULL").selectExpr(*PLAY_COLUMNS)


def rejected(parsed_messages: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with their original payload."""
    return parsed_messages.filter("reason IS NOT NULL").selectExpr(*REJECT_COLUMNS)


def repaired(parsed_messages: DataFrame, songs: DataFrame) -> DataFrame:
    """Recover plays from rejected messages that have a ``song_id``.

    Missing labels are filled from ``songs``, and missing or invalid timestamps fall back to the
    arrival time. The ``repaired`` column lists the fields that were missing or invalid.
    """
    catalog_labels = songs.selectExpr(
        "song_id", "song_name AS listed_name", "artist AS listed_artist"
    )
    enriched = lookup_join(
        parsed_messages.filter(REPAIRABLE_CONDITION),
        catalog_labels,
        "song_id",
        ", ".join(MESSAGE_KEY),
        "left",
    )
    has_valid_timestamp = (
        f"ts_ms BETWEEN {EARLIEST_TS_MS} AND {LATEST_TS_MS} AND reason != 'bad_time'"
    )
    repaired_field_exprs = (
        f"if({has_valid_timestamp if field == 'timestamp' else f'{field} IS NOT NULL'}, NULL, '{field}')"
        for field in payload.FIELDS
    )
    return enriched.selectExpr(
        *MESSAGE_KEY,
        "arrived_at",
        "song_id",
        "user_id",
        f"if({has_valid_timestamp}, ts_ms, {ARRIVAL_MS}) AS ts_ms",
        "coalesce(song_name, listed_name) AS song_name",
        "coalesce(artist, listed_artist) AS artist",
        f"concat_ws(',', {', '.join(repaired_field_exprs)}) AS repaired",
    )


def with_arrival_seq(plays: DataFrame) -> DataFrame:
    """Add ``seq``, a deterministic arrival-order sort key, to plays read from the topic."""
    return plays.selectExpr("*", "struct(arrived_at, partition_id, msg_offset) AS seq")


def resolve_event_times(parsed_messages: DataFrame) -> DataFrame:
    """Return each message's event time from its payload, falling back to its arrival time."""
    return parsed_messages.selectExpr(
        *MESSAGE_KEY,
        f"coalesce(ts_ms, {ARRIVAL_MS}) AS event_ms",
        "ts_ms IS NULL AS used_fallback",
    )


def find_type_coercions(parsed_messages: DataFrame) -> DataFrame:
    """Return one row for each field of an accepted message that had the wrong JSON type."""
    checks = [(field, "string", field) for field in payload.TEXT_FIELDS]
    checks.append(("timestamp", "integer", "string(ts_ms)"))
    stack_args = ", ".join(
        f"'{f}', '{expected}', tags.{f}, {value}" for f, expected, value in checks
    )
    stack_expr = (
        f"stack({len(checks)}, {stack_args}) AS (field, expected, tag, coerced)"
    )
    return (
        parsed_messages.filter("reason IS NULL")
        .selectExpr("*", f"{payload.parse_tagged_fields('payload')} AS tags")
        .selectExpr(*MESSAGE_KEY, stack_expr)
        .selectExpr("*", f"{payload.json_type('tag')} AS json_type")
        .filter("json_type != expected")
        .selectExpr(*MESSAGE_KEY, "field", "json_type", "coerced")
    )
