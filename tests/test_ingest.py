"""Tests for parsing and validation. Payloads are synthetic, and many are deliberately corrupt."""

import json
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from playtally.config import EARLIEST_TS_MS, LATEST_TS_MS
from playtally.functions.payload import FIELDS, TEXT_FIELDS, encode_play
from playtally.operators.ingest import (
    accepted,
    find_type_coercions,
    parse_and_validate_messages,
)
from tests.rows import T0, create_df, make_message, play, to_sorted_tuples


def payload(**overrides: str | None) -> str:
    """Build a payload from valid defaults and raw JSON overrides; ``None`` omits a field."""
    fields = {**dict.fromkeys(FIELDS, '"x"'), "timestamp": str(T0), **overrides}
    return (
        "{" + ", ".join(f'"{key}": {raw}' for key, raw in fields.items() if raw) + "}"
    )


CASES = [
    (
        payload(extra='{"song_id": "nested", "corrupt": 1}'),
        {"song_id": "x", "reason": None},
    ),
    (payload(corrupt='"yes"'), {"reason": None}),
    (payload(song_id="7"), {"song_id": "7"}),
    (payload(song_name="12.5"), {"song_name": "12.5"}),
    (payload(song_name="false"), {"song_name": "false"}),
    (payload(artist="null"), {"artist": "null", "reason": None}),
    (payload(artist='"null~"', user_id="null"), {"artist": "null~"}),
    (payload(artist='{"a": {"b": 1, "b": 2}}'), {"artist": "", "reason": None}),
    (payload(artist='"[1]"'), {"artist": "[1]"}),
    (payload(artist=r'"{\"a\": null}"'), {"artist": '{"a": null}'}),
    (
        payload(artist='"' + r"\\\"" * 50_000 + '"', user_id="null"),
        {"artist": '\\"' * 50_000},
    ),
    (payload()[:-1] + ', "song_id": null}', {"song_id": "null"}),
    (payload(song_id=None)[:-1] + r', "song_id": []}', {"song_id": "", "reason": None}),
    (f" \n{payload(user_id='null')} \"unclosed", {"user_id": "null", "reason": None}),
    (payload(timestamp=f'"{T0}"'), {"ts_ms": T0}),
    (payload(timestamp=f"{T0}.9"), {"ts_ms": T0}),
    (payload(timestamp='"-1.9e0"'), {"ts_ms": -1}),
    (payload(timestamp="1741564799999.9999"), {"ts_ms": 1741564799999}),
    (payload(timestamp='"1741564799999.9999"'), {"ts_ms": 1741564799999}),
    (
        payload(timestamp="253402300799999.99"),
        {"ts_ms": 253402300799999, "reason": None},
    ),
    (payload(timestamp="1741564949180123456.5"), {"ts_ms": 1741564949180123456}),
    (payload(timestamp=f"-1.{'9' * 60}"), {"ts_ms": -1}),
    (payload(timestamp="0.0017415647999999999E+15"), {"ts_ms": 1741564799999}),
    (payload(timestamp="17e11"), {"ts_ms": 1700000000000}),
    (payload(timestamp='" +.5e1 "'), {"ts_ms": 5}),
    (payload(timestamp="-1e-999"), {"ts_ms": 0}),
    (payload(timestamp='"0e99999999999999999999"'), {"ts_ms": 0}),
    (payload(timestamp='"12~"'), {"ts_ms": 0}),
    (payload(timestamp="true"), {"ts_ms": 1}),
    (payload(timestamp='"true"'), {"ts_ms": 0}),
    (payload(timestamp='"Infinity"'), {"ts_ms": 0, "reason": None}),
    (payload(timestamp="null"), {"ts_ms": 0, "reason": None}),
    (payload(timestamp=f"[{T0}]"), {"ts_ms": 0}),
    (payload(timestamp=str(LATEST_TS_MS)), {"reason": None}),
    (payload(timestamp=str(EARLIEST_TS_MS)), {"reason": None}),
    (
        payload(timestamp=str(LATEST_TS_MS + 1)),
        {"reason": "bad_time", "ts_ms": LATEST_TS_MS + 1},
    ),
    (payload(timestamp=str(EARLIEST_TS_MS - 1)), {"reason": "bad_time"}),
    (payload(timestamp=str(2**63 - 1)), {"reason": "bad_time", "ts_ms": 2**63 - 1}),
    (payload(timestamp=str(2**63)), {"reason": "bad_time", "ts_ms": None}),
    (payload(timestamp="1e999"), {"reason": "bad_time", "ts_ms": None}),
    (
        payload(user_id=None),
        {"reason": "missing_field", "missing_fields": "user_id", "ts_ms": T0},
    ),
    (payload(timestamp=None), {"reason": "missing_field", "ts_ms": None}),
    ("{}", {"missing_fields": "song_id,user_id,timestamp,song_name,artist"}),
    (payload()[:-1], {"reason": "malformed", "missing_fields": None, "ts_ms": None}),
    (payload()[:-1] + ",}", {"reason": "malformed", "ts_ms": None}),
    (payload().replace('"', "'"), {"reason": "malformed"}),
    (payload(extra="NaN"), {"reason": "malformed"}),
    (payload(extra="01"), {"reason": "malformed"}),
    (payload(artist='"a\tb"'), {"reason": "malformed"}),
    (f"[{payload()}]", {"reason": "malformed"}),
    ("null", {"reason": "malformed"}),
    (" \t\n", {"reason": "empty"}),
    ("", {"reason": "empty"}),
    (None, {"reason": "empty", "ts_ms": None}),
]


def inspect_payloads(spark, payloads, **options):
    rows = [make_message(offset, text) for offset, text in enumerate(payloads)]
    return parse_and_validate_messages(
        create_df(spark, "play_messages", rows), **options
    )


@pytest.fixture(scope="module")
def inspected(spark):
    return {
        row.msg_offset: row
        for row in inspect_payloads(spark, [text for text, _ in CASES]).collect()
    }


@pytest.mark.parametrize("number", range(len(CASES)))
def test_parses_edge_case_payload(inspected, number):
    text, expected = CASES[number]
    assert inspected[number].payload == text
    assert {column: inspected[number][column] for column in expected} == expected


def expected_outcome(text: str) -> tuple:
    """Return the expected result for a payload, using Python's JSON parser as the reference."""
    if not text.strip():
        return ("empty",)
    try:
        document, _ = json.JSONDecoder().raw_decode(text.lstrip())
    except ValueError:
        return ("malformed",)
    if not document.keys() >= set(FIELDS):
        return ("missing_field",)
    raw_ts = document["timestamp"]
    is_numeric = isinstance(raw_ts, int | float) or re.fullmatch(
        r"\s*-?\d+\s*", str(raw_ts)
    )
    if (
        not EARLIEST_TS_MS
        <= (ts_ms := int(raw_ts) if is_numeric else 0)
        <= LATEST_TS_MS
    ):
        return ("bad_time",)
    values = (document[field] for field in TEXT_FIELDS)
    scalars = ("" if isinstance(v, dict | list) else v for v in values)
    return (None, ts_ms, *(v if isinstance(v, str) else json.dumps(v) for v in scalars))


TRICKY_TEXT = st.lists(st.sampled_from([*'"\\{}[],:~ \n7é🎵', "null", "true"])).map(
    "".join
)
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.sampled_from([0.5, -12.25])
    | TRICKY_TEXT,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.sampled_from(FIELDS), children),
    max_leaves=3,
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.fixed_dictionaries(dict.fromkeys(FIELDS, JSON_VALUES)),
        min_size=20,
        max_size=20,
    )
)
def test_parsing_matches_python_json_parser(spark, documents):
    complete_payloads = [
        json.dumps(document, ensure_ascii=False) for document in documents
    ]
    payloads = [
        *complete_payloads,
        *(text + text[: len(text) // 2] for text in complete_payloads),
        *(text[:end] for text in complete_payloads for end in range(0, len(text), 17)),
        *(
            json.dumps(dict(list(document.items())[1:]), indent=1)
            for document in documents
        ),
    ]
    for row in inspect_payloads(spark, payloads).collect():
        actual = (row.reason, row.ts_ms, *(row[field] for field in TEXT_FIELDS))
        assert (actual[:1] if row.reason else actual) == expected_outcome(row.payload)


def test_type_coercions_report_source_json_type(spark):
    payloads = [
        payload(
            song_id="7", user_id="7.0", song_name="1e2", artist='"{}"', timestamp='"12"'
        ),
        payload(song_id="[]", user_id="{}", song_name="null", timestamp="true"),
        payload(song_id="7", user_id=None),
    ]
    assert to_sorted_tuples(
        find_type_coercions(inspect_payloads(spark, payloads)).drop("partition_id")
    ) == [
        (0, "song_id", "integer", "7"),
        (0, "song_name", "fraction", "100.0"),
        (0, "timestamp", "string", "12"),
        (0, "user_id", "fraction", "7.0"),
        (1, "song_id", "array", ""),
        (1, "song_name", "null", "null"),
        (1, "timestamp", "boolean", "1"),
        (1, "user_id", "object", ""),
    ]


def test_strict_mode_raises_only_for_rejected_messages(spark):
    assert (
        accepted(inspect_payloads(spark, [payload(artist="null")], strict=True)).count()
        == 1
    )
    with pytest.raises(Exception, match="rejected message 0/1: missing_field"):
        accepted(inspect_payloads(spark, [payload(), "{}"], strict=True)).count()


def test_play_serialization_round_trips(spark):
    song_names = ['"\\\n\r\t\x00', " 🎵é", "[x]", "{", "", "y" * 100_000]
    plays_df = create_df(
        spark, "plays", [play(1, "A", 0, song_name=name) for name in song_names]
    )
    encoded_df = plays_df.selectExpr(f"{encode_play()} AS payload")
    columns = (*TEXT_FIELDS, "ts_ms")
    assert to_sorted_tuples(
        parse_and_validate_messages(encoded_df), *columns
    ) == to_sorted_tuples(plays_df, *columns)
