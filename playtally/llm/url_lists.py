"""Evaluate each captured URL against the blocklists and allowlists as of its fetch time.

A list entry has a ``list_name``, a ``pattern``, an ``action`` (``block``, ``allow`` or
``remove``), a ``dated_at`` and an optional ``expires_at``. A pattern is a domain with an optional
path, and also matches all subdomains and subpaths.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    concat_ws,
    expr,
    lower,
    regexp_extract,
    size,
    split,
    struct,
)

from playtally.llm.frames import with_fields
from playtally.operators.grouping import aggregate
from playtally.operators.joins import lookup_join
from playtally.operators.ordering import RangeChunker, with_preceding_aggregate
from playtally.sources.scratch import materialize

# An optional scheme and user, the host (group 1), an optional port, and the path (group 2).
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]]*\]|[^/?#:\s]*)(?::[0-9]*)?(/[^?#\s]*)?"
)
_RULE_KEY_COLUMNS = ["pattern", "list_name"]


def _host_labels(url_col: str) -> Column:
    return array_remove(
        split(lower(regexp_extract(url_col, _URL_PATTERN, 1)), r"\."), ""
    )


def _path_segments(url_col: str) -> Column:
    return array_remove(split(regexp_extract(url_col, _URL_PATTERN, 2), "/"), "")


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Return ``list_name, pattern, action, valid_from, valid_to`` for each block or allow entry.

    An entry is valid from its date until it expires or is superseded by a later entry for the same
    list and pattern. ``valid_to`` is exclusive, and null for open intervals. Ties on date prefer
    ``block``, then ``allow``, then ``remove``, and after that the later expiry. Entries without a
    date, a host or a known action are ignored. A null list name is treated as an empty string.
    """
    expiry_expr = "expires_at" if "expires_at" in entries.columns else "NULL"
    host = array_join(_host_labels("pattern"), ".")
    events = entries.filter(host != "").select(
        concat_ws("/", host, _path_segments("pattern")).alias("pattern"),
        expr("coalesce(string(list_name), '') AS list_name"),
        expr("unix_micros(timestamp(dated_at)) AS at"),
        expr(f"unix_micros(timestamp({expiry_expr})) AS expiry"),
        expr("array_position(array('remove', 'allow', 'block'), action) AS strength"),
        "action",
    )
    top_priority_expr = (
        "max(struct(strength, expiry IS NULL AS lasting, expiry, action)) AS entry"
    )
    events = aggregate(
        events.filter("at IS NOT NULL AND strength > 0"),
        [*_RULE_KEY_COLUMNS, "at"],
        top_priority_expr,
    )
    events = materialize(
        events.select(*_RULE_KEY_COLUMNS, "at", "entry.expiry", "entry.action"),
        "entries",
    )
    intervals = RangeChunker(events, [*_RULE_KEY_COLUMNS, "at"]).with_next(
        _RULE_KEY_COLUMNS
    )
    return intervals.selectExpr(
        "list_name",
        "pattern",
        "action",
        "timestamp_micros(at) AS valid_from",
        "timestamp_micros(least(expiry, next.at)) AS valid_to",
    ).filter("action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)")


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag and the applied list entry to rows with ``url`` and ``fetched_at``.

    The entry is returned as ``list_name, pattern, action, valid_from, valid_to``, all null if none
    was active. The most specific active pattern takes precedence: most host labels, then most path
    segments. Ties prefer ``block``, then the first list name in sort order. Host matching is
    case-insensitive; schemes, users, ports, queries and fragments are ignored.

    All rows are preserved, including duplicates. A row without a host or a timestamp matches
    nothing and is not blocked. Existing columns with the same names are overwritten.
    """
    intervals = materialize(validity_intervals(entries), "intervals")
    join_key = expr(
        "struct(string(url) AS url, unix_micros(timestamp(fetched_at)) AS at)"
    )
    keyed_rows = captures.select(struct("*").alias("row"), join_key.alias("capture"))
    active_matches = _as_of_join(
        _match_candidate_rules(
            keyed_rows.select("capture.*").dropna().distinct(), intervals
        ),
        intervals,
    )
    precedence = "struct(-depth, -path_depth, action != 'block', list_name)"
    entry_expr = "struct(list_name, pattern, action, valid_from, valid_to)"
    decisions = aggregate(
        active_matches,
        ["struct(url, at) AS capture"],
        f"min_by({entry_expr}, {precedence}) AS entry",
    )
    # Duplicate captures have no column to salt on; rely on AQE to split a skewed left side.
    joined = keyed_rows.join(materialize(decisions, "decisions"), "capture", "left")
    result_fields = struct(expr("entry.action <=> 'block' AS blocked"), "entry.*")
    return with_fields(joined, result_fields, unpack="row")


def _match_candidate_rules(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return one row per capture and rule matching its URL, regardless of validity interval.

    URLs are expanded only to the maximum pattern depth, which bounds the cost of very long URLs.
    """
    rules = materialize(intervals.select(*_RULE_KEY_COLUMNS).distinct(), "rules")
    max_labels, max_segments = rules.select(
        F.max(size(_host_labels("pattern"))), F.max(size(_path_segments("pattern")))
    ).first()
    parsed = captures.withColumns(
        {"labels": _host_labels("url"), "segments": _path_segments("url")}
    )
    candidate_patterns = (
        parsed.filter("size(labels) > 0")
        .selectExpr(
            "*",
            f"explode(sequence(1, least(size(labels), {max_labels or 1}))) AS depth",
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, least(size(segments), {max_segments or 0}))) path_depth",
        )
        .selectExpr(
            "* EXCEPT (labels, segments)",
            """concat_ws('/', array_join(slice(labels, -depth, depth), '.'),
                slice(segments, 1, path_depth)) AS pattern""",
        )
    )
    return lookup_join(candidate_patterns, rules, "pattern", "url, at")


def _as_of_join(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """Inner join each candidate to the interval of its rule that contains its timestamp.

    Both inputs are unioned into one timeline per rule, where each candidate takes the latest
    preceding interval. The timeline is range-partitioned into chunks, so a skewed domain is spread
    across all tasks, and a rule's captures are never cross joined with its full history.
    """
    interval_starts = intervals.selectExpr(
        *_RULE_KEY_COLUMNS,
        "unix_micros(valid_from) AS at",
        "'' AS url",
        "struct(valid_from, valid_to, action) AS validity",
    )
    timeline = materialize(
        candidates.unionByName(interval_starts, allowMissingColumns=True), "timeline"
    )
    sort_columns = [*_RULE_KEY_COLUMNS, "at", "url"]
    chunked = RangeChunker(timeline.select(*sort_columns), sort_columns).assign(
        timeline
    )
    with_latest = with_preceding_aggregate(
        chunked, "latest", "max", "validity", "at, url", _RULE_KEY_COLUMNS
    )
    return (
        with_latest.filter("validity IS NULL AND latest IS NOT NULL")
        .select(*candidates.columns, "latest.*")
        .filter("valid_to IS NULL OR at < unix_micros(valid_to)")
    )
