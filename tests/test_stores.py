from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from playtally.sources import stores
from playtally.sources.scratch import materialize, new_scratch_path, temporary_scratch
from playtally.sources.stores import BatchLog, VersionedTable
from tests.rows import to_sorted_tuples

SCHEMA = "id BIGINT, value STRING, day DATE"


def rows(spark, ids, value):
    """Create one row per id, with `day` set to `int(id / 10)` days after the Unix epoch."""
    ids_df = spark.range(1).selectExpr(
        f"explode(array({', '.join(f'{i}L' for i in ids)})) AS id"
    )
    day_expr = "date_from_unix_date(int(id / 10)) AS day"
    return ids_df.selectExpr("id", f"'{value}' AS value", day_expr)


def create_failing_df(spark):
    return rows(spark, [1, 2], "x").filter("if(id = 2, raise_error('lost'), true)")


def test_batch_log_is_idempotent_and_readable_as_plain_parquet(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), SCHEMA, ["day"])
    assert log.read().collect() == []
    with pytest.raises(Exception, match="lost"):
        log.append(0, create_failing_df(spark))
    log.append(0, rows(spark, [1], "first"), mark=5)
    log.append(0, rows(spark, [2], "replayed"))
    log.append(1, rows(spark, [3], "none").filter("id < 0"))
    log.append(2, rows(spark, [14], "second"))

    assert to_sorted_tuples(log.read()) == [
        (1, "first", date(1970, 1, 1)),
        (14, "second", date(1970, 1, 2)),
    ]
    assert to_sorted_tuples(log.read(2), "id") == [(14,)]
    assert log.note(0) == {"mark": 5}
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path)), "batch", "id") == [
        (0, 1),
        (2, 14),
    ]


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["day"])
    table.upsert(rows(spark, [1, 11, 12], "old"), ["id"])
    table.upsert(rows(spark, [12, 21], "new"), ["id"])

    assert dict(to_sorted_tuples(table.read(), "id", "value")) == {
        1: "old",
        11: "old",
        12: "new",
        21: "new",
    }
    written_partitions = sorted(
        path.name for path in (tmp_path / "version=1").glob("day=*")
    )
    assert written_partitions == ["day=1970-01-02", "day=1970-01-03"]


def test_extend_compacts_table_at_extension_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "_MAX_EXTENSIONS", 3)
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    row_counts = []
    for _ in range(5):
        table.extend(rows(spark, [1, 1], "same"), lambda df: df.distinct())
        row_counts.append(table.read().count())
    assert row_counts == [1, 2, 3, 1, 2]


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    assert table.read().collect() == []
    table.replace(rows(spark, [7], "kept"))
    with pytest.raises(Exception, match="lost"):
        table.replace(create_failing_df(spark))
    assert to_sorted_tuples(
        VersionedTable(spark, str(tmp_path), SCHEMA).read(), "id"
    ) == [(7,)]


def test_cleanup_removes_only_superseded_versions_written_by_same_instance(
    spark, tmp_path
):
    VersionedTable(spark, str(tmp_path), SCHEMA).replace(
        rows(spark, [0], "earlier run")
    )
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    for version in range(1, 5):
        table.replace(rows(spark, [version], "this run"))
    assert table.numbers() == [0, 3, 4]


def test_scratch_uses_checkpoint_dir_and_temporary_scratch_is_removed(spark):
    def get_storage_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    persistent_dir = get_storage_dir(materialize(spark.range(1), "lasting"))
    with temporary_scratch(spark):
        temp_dir = get_storage_dir(materialize(spark.range(1), "brief"))
        assert temp_dir.exists()
    assert not temp_dir.exists()
    assert persistent_dir.exists() and persistent_dir.parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "any")
