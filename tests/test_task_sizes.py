"""Large stages must scale their task count with input size without changing results."""

import re

import pytest

from playtally.config import HOURLY
from playtally.operators.charts import build_song_charts
from playtally.operators.joins import estimate_input_bytes
from playtally.plans import named_queries
from playtally.session import TASK_INPUT_BYTES, overridden
from playtally.sources.scratch import materialize
from playtally.sources.tables import read_table
from tests.rows import to_sorted_tuples
from tests.workload import rows_moved


@pytest.fixture
def check_tasks(spark, tiny_dir, tmp_path):
    def assert_tasks_scale(query_name, part_read=1):
        query = named_queries()[query_name]
        min_tasks = 3 * spark.sparkContext.defaultParallelism + 20
        bytes_per_task = int(
            part_read
            * estimate_input_bytes(read_table(spark, tiny_dir, "plays"))
            / min_tasks
        )
        with overridden(spark, {TASK_INPUT_BYTES: str(bytes_per_task)}):
            with rows_moved(spark, tmp_path / "log") as metrics:
                rows = to_sorted_tuples(query(spark, tiny_dir))
        assert metrics["widest"] >= min_tasks
        assert rows and rows == to_sorted_tuples(query(spark, tiny_dir))

    return assert_tasks_scale


def test_trending_songs_tasks_scale_with_input_size(check_tasks):
    check_tasks("trending_songs")


def test_sessionization_tasks_scale_with_micro_batch_size(check_tasks):
    # Spark estimates a micro-batch's size from only the columns that the job reads.
    check_tasks("stream_listening_sessions", part_read=0.45)


def test_rolling_day_chart_tasks_scale_with_input_size(check_tasks):
    check_tasks("rolling_day_chart")


def test_shared_listener_count_tasks_scale_with_input_size(check_tasks):
    check_tasks("fans_also_played")


def test_play_count_aggregation_tasks_scale_with_input_size(spark, capsys):
    plays = spark.range(0, 2000, 1, 4).selectExpr(
        *(
            "id AS seq",
            "string(nullif(id % 9, 0)) AS song_id",
            "id % 31 * 100000 AS ts_ms",
        ),
        *("string(id) AS song_name", "string(nullif(id % 4, 0)) AS artist"),
    )
    plays = materialize(plays.union(plays), "plays")
    min_tasks = spark.sparkContext.defaultParallelism + 2
    with overridden(
        spark, {TASK_INPUT_BYTES: str(estimate_input_bytes(plays) // (4 * min_tasks))}
    ):
        charts = build_song_charts(plays)
    charts.explain()
    exchange_pattern = r"Exchange hashpartitioning\(song_id.*, (\d+)\), (\w+)"
    partition_counts, shuffle_origins = zip(
        *re.findall(exchange_pattern, capsys.readouterr().out)
    )
    assert (
        set(shuffle_origins) == {"REPARTITION_BY_NUM"}
        and min(map(int, partition_counts)) >= min_tasks
    )
    assert to_sorted_tuples(charts) == to_sorted_tuples(build_song_charts(plays))
