"""Tests for URL filtering. All URL lists and captures in this file are synthetic."""

import random

from playtally.llm.url_lists import filter_urls, validity_intervals
from tests.llm.corpus import with_conflicting_columns


def entries(spark, rows):
    schema = "list_name STRING, pattern STRING, action STRING, a INT, b INT"
    df = spark.createDataFrame(rows, schema)
    timestamp_exprs = (
        "timestamp_seconds(a) AS dated_at",
        "timestamp_seconds(b) AS expires_at",
    )
    return df.coalesce(2).selectExpr("*", *timestamp_exprs)


def create_captures_df(spark, rows):
    indexed_rows = [(index, *row) for index, row in enumerate(rows)]
    df = spark.createDataFrame(indexed_rows, "number INT, url STRING, at INT").coalesce(
        2
    )
    return df.selectExpr("*", "timestamp_seconds(at) AS fetched_at")


def test_converts_entries_to_validity_intervals(spark):
    entry_rows = [
        ("x", "A.test", "block", 10, None),
        ("x", "a.test.", "allow", 10, None),
        ("x", "a.test/", "remove", 20, None),
        ("x", "a.test", "allow", 30, 35),
        ("x", "a.test", "block", 40, None),
        ("x", "a.test", "block", 40, None),
        (None, "https://a.test/p/", "block", 15, None),
        ("x", "b.test", "block", 10, 10),
        ("x", "b.test", "shrug", 20, None),
        ("x", "b.test", None, 30, None),
        ("x", "b.test", "block", None, None),
        ("x", None, "block", 10, None),
    ]
    intervals_df = validity_intervals(entries(spark, entry_rows)).selectExpr(
        "list_name", "pattern", "bigint(valid_from)", "bigint(valid_to)", "action"
    )
    assert sorted(map(tuple, intervals_df.collect())) == [
        ("", "a.test/p", 15, None, "block"),
        ("x", "a.test", 10, 20, "block"),
        ("x", "a.test", 30, 35, "allow"),
        ("x", "a.test", 40, None, "block"),
    ]


def test_handles_url_variants_interval_boundaries_and_nulls(spark):
    entry_rows = [
        ("x", "bad.test", "block", 10, 20),
        ("x", "bad.test/ok", "allow", 0, None),
    ]
    cases = [
        ("http://bad.test", 9, False),
        ("http://bad.test", 10, True),
        ("http://bad.test", 10, True),
        ("http://bad.test", 20, False),
        ("HTTPS://me@WWW.Bad.Test.:8080/okay?next=/ok#/ok", 15, True),
        ("https://bad.test//ok/page", 15, False),
        ("https://notbad.test/bad.test", 15, False),
        ("https://bad.test@good.test/", 15, False),
        (f"http://{'a.' * 20_000}bad.test{'/b' * 20_000}", 15, True),
        ("http://bad.test", None, False),
        (None, 15, False),
        ("", 15, False),
    ]
    captures_df = with_conflicting_columns(
        create_captures_df(spark, [case[:2] for case in cases]),
        "blocked",
        "entry",
        "row",
    )
    rows = sorted(filter_urls(captures_df, entries(spark, entry_rows)).collect())
    assert [row.blocked for row in rows] == [case[2] for case in cases]
    assert {(row.entry, row.row, row["a.b"]) for row in rows} == {("clash",) * 3}
    assert (rows[5].pattern, rows[5].action) == ("bad.test/ok", "allow")


def test_skewed_host_with_long_history_matches_brute_force(spark):
    rng = random.Random(1)
    patterns_by_specificity = [
        "m.hot.test/a",
        "m.hot.test",
        "hot.test/a",
        "hot.test",
        "cold.test",
    ]
    actions = ["block", "allow", "remove"]
    entry_rows = [
        (
            rng.choice("xy"),
            rng.choice(patterns_by_specificity),
            rng.choice(actions),
            dated_at,
            expires_at,
        )
        for dated_at in range(0, 900, 3)
        for expires_at in [rng.choice([None, dated_at + 9])]
    ]
    hosts = ["m.hot.test"] * 4 + ["hot.test", "cold.test"]
    captures = [
        (rng.choice(hosts), rng.choice("ab"), rng.randrange(900)) for _ in range(1500)
    ]

    def find_expected_match(host, path, fetched_at):
        latest_entries = {
            entry[:2]: entry for entry in entry_rows if entry[3] <= fetched_at
        }
        active_matches = [
            (
                patterns_by_specificity.index(pattern),
                action != "block",
                list_name,
                pattern,
                action,
            )
            for list_name, pattern, action, _, expires_at in latest_entries.values()
            if action != "remove" and (expires_at is None or fetched_at < expires_at)
            if host.endswith(pattern) or f"{host}/{path}".endswith(pattern)
        ]
        return min(active_matches)[2:] if active_matches else (None, None, None)

    captures_df = create_captures_df(
        spark,
        [(f"http://{host}/{path}", fetched_at) for host, path, fetched_at in captures],
    )
    rows = sorted(filter_urls(captures_df, entries(spark, entry_rows)).collect())
    assert [(row.list_name, row.pattern, row.action) for row in rows] == [
        find_expected_match(*capture) for capture in captures
    ]


def test_handles_empty_inputs(spark):
    captures_df = create_captures_df(spark, [("http://a.test", 1)])
    assert [
        row.blocked for row in filter_urls(captures_df, entries(spark, [])).collect()
    ] == [False]
    entries_df = entries(spark, [("x", "a.test", "block", 0, None)])
    assert filter_urls(captures_df.limit(0), entries_df).collect() == []
