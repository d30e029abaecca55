"""DuckDB SQL fragments shared by the ``*_SQL`` queries, assuming the default chart settings."""


def floor_to_step(ms_expr: str, step_ms: int) -> str:
    return f"({ms_expr} - (({ms_expr}) % {step_ms} + {step_ms}) % {step_ms})"


def explode_windows(source: str, time_column: str = "ts_ms", slides: int = 12) -> str:
    """Build a subquery that repeats each ``source`` row for every sliding window containing it."""
    return f"""(
        SELECT r.*, {floor_to_step(time_column, 300_000)} - back * 300000 AS window_start_ms,
               window_start_ms + {slides * 300_000} AS window_end_ms
        FROM {source} r, range({slides}) slides(back))"""


def song_counts(windowed_plays: str) -> str:
    """Build a subquery counting plays per song and window, with metadata from the highest ``seq``."""
    return f"""(
        SELECT window_start_ms, window_end_ms, song_id, arg_max_null(song_name, seq) AS song_name,
               arg_max_null(artist, seq) AS artist, count(*) AS play_count
        FROM {windowed_plays} GROUP BY ALL)"""


def top_k_per_group(
    source: str,
    by: str = "window_start_ms",
    order: str = "play_count DESC, song_id",
    k: int = 100,
) -> str:
    """Build a subquery that selects the top ``k`` rows per group and adds a ``rank`` column."""
    return f"""(
        FROM (SELECT *, row_number() OVER (PARTITION BY {by} ORDER BY {order}) AS rank FROM {source})
        WHERE rank <= {k})"""


def boards(counts: str) -> str:
    """Build a subquery for the leaderboard after each window, ranked by each song's running peak."""
    running_peaks = f"""(
        WITH records AS (
            SELECT * FROM {counts} QUALIFY play_count > coalesce(max(play_count) OVER (
                PARTITION BY song_id ORDER BY window_start_ms
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)),
        reigns AS (
            SELECT song_id, song_name, artist, play_count, window_start_ms AS peak_start_ms,
                   lead(window_start_ms, 1, 9e18::BIGINT) OVER (
                       PARTITION BY song_id ORDER BY window_start_ms) AS until_ms
            FROM records)
        SELECT * EXCLUDE (until_ms)
        FROM (SELECT DISTINCT window_start_ms, window_end_ms FROM {counts})
        JOIN reigns ON window_start_ms >= peak_start_ms AND window_start_ms < until_ms)"""
    return top_k_per_group(running_peaks)


def _format_timestamp(ms_expr: str) -> str:
    return (
        f"replace(strftime(epoch_ms({ms_expr}), '%Y-%m-%dT%H:%M:%S.%gZ'), '.000Z', 'Z')"
    )


# Aggregate expression that renders a chart's ranked rows as text. Group by the window bounds.
REPORT = f"""
    'TopK Result [' || {_format_timestamp("window_start_ms")} || ' - ' || {_format_timestamp("window_end_ms")}
    || ']:' || chr(10) || coalesce(string_agg(
        '  ' || rank || '. ' || coalesce(song_name, 'null') || ' by ' || coalesce(artist, 'null')
        || ' - ' || coalesce(play_count::TEXT, 'null') || ' plays' || chr(10), '' ORDER BY rank),
    '')"""

ARRIVAL_DATE = "make_timestamp(epoch_us(arrived_at))::DATE"
CHART_COLUMNS = (
    "window_start_ms, window_end_ms, rank, song_id, song_name, artist, play_count"
)

COUNTABLE_PLAYS = (
    "(SELECT * FROM plays WHERE song_id IS NOT NULL AND ts_ms IS NOT NULL)"
)
COUNTS = song_counts(explode_windows(COUNTABLE_PLAYS))
CHARTS = top_k_per_group(COUNTS)

# Countable plays with ``seen_ms``, the maximum event time among earlier arrivals.
SEQUENCED_PLAYS = f"""(
    SELECT *, max(ts_ms) OVER (
        ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_ms
    FROM {COUNTABLE_PLAYS})"""

# Message parsing CTEs: ``fields`` has one row per recognized top-level key of each message,
# ``inspected`` has one row per message, and ``parsed`` has one row per valid message.
PARSING_CTES = r"""
    prefixes AS (
        SELECT *, string_split(payload, '}') AS pieces, list_filter(
            [array_to_string(pieces[:i], '}') || '}' FOR i IN range(1, len(pieces))],
            lambda text: json_valid(text))[1] AS prefix
        FROM play_messages),
    objects AS (
        SELECT * EXCLUDE (pieces, prefix), if(
            regexp_matches(prefix, '^[ \t\r\n]*\{') AND NOT regexp_matches(
                regexp_replace(prefix, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf'),
            prefix, NULL) AS document
        FROM prefixes),
    members AS (
        SELECT partition_id, msg_offset, member.key AS field, member.value ->> '$' AS text,
               CASE member.type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'fraction'
                   WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
                   ELSE lower(member.type) END AS json_type, quoted.value ->> '$' AS spelling
        FROM objects, json_each(document) AS member, json_each(regexp_replace(
            document, '"((?:[^"\\]|\\.)*)"|(-?\d[-+.eE\d]*)', '"\1\2"', 'g')) AS quoted
        WHERE quoted.id = member.id
        QUALIFY row_number() OVER (
            PARTITION BY partition_id, msg_offset, member.key ORDER BY member.id DESC) = 1),
    fields AS (
        SELECT *, CASE
            WHEN field != 'timestamp' THEN CASE WHEN json_type = 'null' THEN 'null'
                WHEN json_type IN ('array', 'object') THEN '' ELSE text END
            WHEN json_type = 'boolean' THEN if(text = 'true', '1', '0')
            WHEN regexp_full_match(text, '\s*[+-]?\d+\s*') THEN try_cast(text AS BIGINT)::TEXT
            WHEN regexp_full_match(text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                THEN try_cast(trunc(try_cast(spelling AS DECIMAL(38, 18))) AS BIGINT)::TEXT
            ELSE '0' END AS coerced
        FROM members WHERE field IN ('song_id', 'user_id', 'timestamp', 'song_name', 'artist')),
    decoded AS (
        SELECT partition_id, msg_offset, list(field) AS present,
               max(coerced) FILTER (field = 'song_id') AS song_id,
               max(coerced) FILTER (field = 'user_id') AS user_id,
               (max(coerced) FILTER (field = 'timestamp'))::BIGINT AS ts_ms,
               max(coerced) FILTER (field = 'song_name') AS song_name,
               max(coerced) FILTER (field = 'artist') AS artist
        FROM fields GROUP BY ALL),
    inspected AS (
        SELECT *, list_filter(['song_id', 'user_id', 'timestamp', 'song_name', 'artist'],
                       lambda name: NOT coalesce(list_contains(present, name), false)) AS absent,
               CASE WHEN payload IS NULL OR regexp_full_match(payload, '\s*') THEN 'empty'
                   WHEN document IS NULL THEN 'malformed'
                   WHEN len(absent) > 0 THEN 'missing_field'
                   WHEN NOT coalesce(ts_ms BETWEEN -62135596800000 AND 253402300799999, false)
                       THEN 'bad_time' END AS reason
        FROM objects LEFT JOIN decoded USING (partition_id, msg_offset)),
    parsed AS (
        SELECT partition_id, msg_offset, arrived_at, song_id, user_id, ts_ms, song_name, artist,
               row_number() OVER (ORDER BY arrived_at, partition_id, msg_offset) AS seq
        FROM inspected WHERE reason IS NULL)"""
