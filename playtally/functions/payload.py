"""Parse and serialize the JSON payload of a play message.

Producers may send the wrong JSON types, so every field is first parsed as a string. This loses
three distinctions: null vs. missing, ``true`` vs. ``"true"``, and an object or array vs. a string
that looks like one. It also rounds fractions. :func:`parse_tagged_fields` recovers this information
with a second parse, which callers run only on the few payloads that need it.
"""

# The keys of a play message, in serialization order.
FIELDS = ("song_id", "user_id", "timestamp", "song_name", "artist")
TEXT_FIELDS = tuple(field for field in FIELDS if field != "timestamp")

_STRICT_JSON = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'corrupt')"
)
_STRING_NULL_OR_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|(null|-?\d[-+.eE\d]*+)'
# Capture groups: sign, integer digits, fractional digits and exponent.
_NUMERIC = r"^\s*+([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))?\s*+\z"


def parse_raw_fields(payload: str) -> str:
    """Parse the five fields into a struct of strings, with ``corrupt`` set for malformed JSON."""
    schema = ", ".join(f"{field} STRING" for field in (*FIELDS, "corrupt"))
    return f"from_json({payload}, '{schema}', {_STRICT_JSON})"


def is_object(raw: str) -> str:
    """Check whether :func:`parse_raw_fields` found a strict JSON object at the payload's start."""
    return f"({raw} IS NOT NULL AND {raw}.corrupt IS NULL)"


def is_ambiguous(raw: str) -> str:
    """Check whether any field's value cannot be determined from its raw string alone."""
    conditions = [
        f"coalesce(left({raw}.{field}, 1) IN ('{{', '['), true)"
        for field in TEXT_FIELDS
    ]
    conditions.append(f"try_cast({raw}.timestamp AS BIGINT) IS NULL")
    return f"({' OR '.join(conditions)})"


def parse_tagged_fields(payload: str) -> str:
    """Parse a well-formed payload's fields as strings whose first character gives the JSON type.

    Before parsing, every string (including keys) is prefixed with ``~``, and every null or number
    is quoted and suffixed with ``~``. A field of the result is therefore null only if its key is
    missing.
    """
    tagged_json = (
        f"""regexp_replace({payload}, r'{_STRING_NULL_OR_NUMBER}', '"$2~$1"')"""
    )
    tagged_schema = ", ".join(f"`~{field}` STRING" for field in FIELDS)
    output_fields = ", ".join(f"{field}: STRING" for field in FIELDS)
    return (
        f"CAST(from_json({tagged_json}, '{tagged_schema}') AS STRUCT<{output_fields}>)"
    )


def json_type(tagged: str) -> str:
    """Return the JSON type name of a field from :func:`parse_tagged_fields`."""
    return f"""CASE left({tagged}, 1)
        WHEN '~' THEN 'string' WHEN 'n' THEN 'null'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean'
        WHEN '{{' THEN 'object' WHEN '[' THEN 'array'
        ELSE if({tagged} RLIKE '^-?[0-9]+~$', 'integer', 'fraction') END"""


def as_text(raw: str, tagged: str) -> str:
    """Coerce a field to a string. JSON null becomes ``'null'``; objects and arrays become empty."""
    return (
        f"CASE WHEN left({tagged}, 1) IN ('{{', '[') THEN ''"
        f" WHEN {tagged} = 'null~' THEN 'null' ELSE {raw} END"
    )


def as_millis(raw: str, tagged: str) -> str:
    """Coerce a timestamp field to epoch milliseconds.

    Numbers and numeric strings are truncated, true becomes 1 and anything else becomes 0.
    The result is null for a number that overflows 64 bits.
    """
    text = f"if(left({tagged}, 1) = '~', {raw}, trim(TRAILING '~' FROM {tagged}))"
    return f"""coalesce(try_cast({raw} AS BIGINT), CASE
        WHEN {text} RLIKE r'{_NUMERIC}' THEN {_truncate_to_integer(text)}
        WHEN {tagged} = 'true' THEN 1
        ELSE 0 END)"""


def _truncate_to_integer(number: str) -> str:
    """Extract the integer part of a numeric string, using string operations to avoid rounding."""
    sign, integer_part, fraction, exponent = (
        f"regexp_extract({number}, r'{_NUMERIC}', {group})" for group in (1, 2, 3, 4)
    )
    digits = f"trim(LEADING '0' FROM {integer_part} || {fraction})"
    width = f"length({digits}) - length({fraction}) + coalesce(try_cast({exponent} AS DOUBLE), 0)"
    # Cap the width at 20 digits, which already overflows 64 bits unless all are zero.
    integer_digits = f"rpad({digits}, int(greatest(least({width}, 20), 0)), '0')"
    return f"try_cast({sign} || '0' || {integer_digits} AS BIGINT)"


def encode_play() -> str:
    """Serialize a play row as single-line JSON, including null fields."""
    fields = "struct(song_id, user_id, ts_ms AS timestamp, song_name, artist)"
    return f"to_json({fields}, map('ignoreNullFields', 'false'))"


def decode_play(payload: str) -> str:
    """Deserialize an :func:`encode_play` payload into a typed struct, preserving nulls."""
    field_defs = (
        f"{field} {'STRING' if field in TEXT_FIELDS else 'BIGINT'}" for field in FIELDS
    )
    return f"from_json({payload}, '{', '.join(field_defs)}', map('mode', 'FAILFAST'))"
