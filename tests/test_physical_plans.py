"""Tests for the physical plan properties that the queries rely on to scale."""

import re

import pytest

from playtally.plans import named_queries

QUERIES = named_queries()
LAZY_QUERIES = [
    "topk_per_window",
    "sliding_play_counts",
    "rolling_day_chart",
    "calendar_charts",
    "trending_songs",
    "chart_runs",
    "window_summary",
    "peak_leaderboard",
    "combined_source_chart",
    "merge_station_charts",
    "coerce_play_fields",
    "song_label_history",
    "next_song_transitions",
]


@pytest.fixture
def plan(spark, tiny_dir, capsys):
    def explain(query_name):
        QUERIES[query_name](spark, tiny_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_has_no_python_udfs_or_cartesian_joins(plan, name):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop", " ".join(parse_operators(plan(name)))
    )


def test_top_k_limit_is_applied_before_last_shuffle(plan):
    operators = parse_operators(plan("topk_per_window"))
    last_shuffle_index = len(operators) - 1 - operators[::-1].index("Exchange")
    assert operators[last_shuffle_index - 1] == "WindowGroupLimit"


def test_windows_are_exploded_after_last_shuffle(plan):
    operators = parse_operators(plan("sliding_play_counts"))
    assert operators.count("Exchange") == 2
    assert "Exchange" not in operators[operators.index("Generate") :]


def test_leaderboard_avoids_global_sort(plan):
    assert "TakeOrderedAndProject" in parse_operators(plan("peak_leaderboard"))


def test_unused_columns_are_pruned_and_filters_are_pushed_down(plan):
    plan_text = plan("rolling_day_chart")
    plays_schema = "song_id:string,ts_ms:bigint"
    thresholds_schema = "block:bigint,bar:bigint,bar_item:string"
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan_text)) == {
        plays_schema,
        thresholds_schema,
    }
    (pushed_filters,) = re.findall(
        rf"PushedFilters: (.*)\nReadSchema: struct<{plays_schema}>", plan_text
    )
    assert "IsNotNull(song_id)" in pushed_filters


def test_chart_plan_has_no_single_partition_stage(plan):
    assert "SinglePartition" not in plan("topk_per_window")


def test_filters_do_not_reparse_json_payload(plan):
    assert plan("coerce_play_fields").count("from_json(StructField(song_id") == 1
