"""Tests for atomic table writes and staging under the Spark checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from plantlake import Lake
from plantlake.folders import FileSystems
from plantlake.lake import ConcurrentWriteError
from plantlake.sinks.runs import JobRun
from plantlake.sinks.stores import upsert
from plantlake.staging import (
    create_literal_df,
    create_staging_dir,
    scratch_scope,
    stage,
    run_concurrently,
)
from plantlake.tables import JOB_RUNS, TableSpec

PAIRS = TableSpec(
    "pairs", "name string, value int", ("name",), True, partition_by=("name",)
)
LOG = TableSpec("log", "name string, value int", ("name",))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path)


@pytest.fixture
def pairs(spark):
    """Return a factory that builds a DataFrame of changes from a dict. None marks a delete."""

    def make_changes(values):
        df = create_literal_df(spark, list(values.items()), "name string, value int")
        return df.withColumn("action", expr("if(value IS NULL, 'delete', 'update')"))

    return make_changes


def content(df):
    return dict(df.select("name", "value").collect())


def test_merges_apply_in_order_and_survive_compaction(lake, pairs):
    assert content(lake.read(PAIRS)) == {}
    lake.table(PAIRS).merge(pairs({"a": 1, "": 2, "007": 3}))
    lake.table(PAIRS).merge(pairs({"a": None, "": 4}))
    assert content(lake.read(PAIRS)) == {"": 4, "007": 3}
    assert lake.table(PAIRS).compact() == 2
    lake.table(PAIRS).merge(pairs({"a": 5}))
    assert content(lake.read(PAIRS)) == {"a": 5, "": 4, "007": 3}


def test_failed_write_leaves_table_unchanged(spark, lake, pairs):
    lake.table(PAIRS).merge(pairs({"a": 1}))
    failing_df = spark.range(8, numPartitions=8).selectExpr(
        "string(id) AS name", "if(id = 7, raise_error('lost'), id) AS value"
    )
    for write in (lake.table(PAIRS).merge, lake.table(PAIRS).replace):
        with pytest.raises(PySparkException):
            write(failing_df)
        assert content(lake.read(PAIRS)) == {"a": 1}


def test_reads_use_snapshot_isolation(lake, pairs):
    lake.table(PAIRS).merge(pairs({"a": 1}))
    snapshot_df = lake.read(PAIRS)
    lake.table(PAIRS).replace(pairs({}))
    assert (content(snapshot_df), content(lake.read(PAIRS))) == ({"a": 1}, {})


def test_second_concurrent_merge_is_rejected(lake, pairs):
    first_writer = lake.table(PAIRS)
    second_writer = lake.table(PAIRS)
    first_writer.merge(pairs({"a": 1}))
    with pytest.raises(ConcurrentWriteError):
        second_writer.merge(pairs({"a": 2}))
    assert content(lake.read(PAIRS)) == {"a": 1}


def test_upsert_retries_after_write_conflict(lake, pairs):
    stale_table = lake.table(PAIRS)
    lake.table(PAIRS).merge(pairs({"a": 1, "b": 1}))
    counts = upsert(stale_table, pairs({"a": 2, "c": 2}).drop("action"))
    assert counts == {"inserted": 1, "updated": 1, "deleted": 0}
    assert content(lake.read(PAIRS)) == {"a": 2, "b": 1, "c": 2}


def test_write_conflict_is_detected_without_file_context_support(spark, lake, pairs):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    conf_key = "fs.AbstractFileSystem.file.impl"
    first_writer = lake.table(PAIRS)
    second_writer = lake.table(PAIRS)
    original_impl = hadoop_conf.get(conf_key)
    hadoop_conf.set(conf_key, "")
    try:
        first_writer.merge(pairs({"a": 1}))
        with pytest.raises(ConcurrentWriteError):
            second_writer.merge(pairs({"a": 2}))
    finally:
        hadoop_conf.set(conf_key, original_impl)
    assert content(lake.read(PAIRS)) == {"a": 1}


def test_compaction_preserves_load_number_and_later_appends(lake, pairs):
    lake.table(PAIRS).merge(pairs({"a": 1}))
    for name in "ab":
        lake.table(LOG).append(pairs({name: 1}))
    for spec in (PAIRS, LOG):
        lake.table(spec).compact()
    lake.table(LOG).append(pairs({"c": 1}))
    assert (lake.table(PAIRS).load_no, lake.table(PAIRS).version) == (1, 2)
    assert sorted(row.name for row in lake.read(LOG).collect()) == ["a", "b", "c"]


@pytest.mark.parametrize("removals_at_once", [1, 100])
def test_merge_rewrites_only_affected_files(
    spark, tmp_path, pairs, monkeypatch, removals_at_once
):
    monkeypatch.setattr("plantlake.lake._REMOVALS_AT_ONCE", removals_at_once)
    lake_dir = tmp_path / "a lake"
    for names in ("ab", "cd", "ef"):
        df = pairs(dict.fromkeys(names, 1)).coalesce(1)
        df.write.parquet(str(lake_dir / "pairs.parquet"), mode="append")
    original_files = set(Lake(spark, lake_dir).read(PAIRS).inputFiles())
    Lake(spark, lake_dir).table(PAIRS).merge(pairs({"a": None, "f": 2, "g": 3}))
    assert (
        len(original_files & set(Lake(spark, lake_dir).read(PAIRS).inputFiles())) == 1
    )

    (tmp_path / "mounted elsewhere").symlink_to(lake_dir)
    actual = content(Lake(spark, tmp_path / "mounted elsewhere").read(PAIRS))
    assert actual == {"b": 1, "c": 1, "d": 1, "e": 1, "f": 2, "g": 3}


def test_run_logging_makes_constant_number_of_file_system_calls(lake):
    def count_file_system_calls():
        with patch.object(
            FileSystems, "_locate", autospec=True, side_effect=FileSystems._locate
        ) as locate_spy:
            with JobRun(lake, "job"):
                pass
        return locate_spy.call_count

    assert len({count_file_system_calls() for _ in range(6)}) == 1
    assert lake.read(JOB_RUNS).count() == 6


def test_task_retry_does_not_duplicate_staged_rows_or_metrics(spark):
    def fail_first_attempt(batches):
        for index, batch in enumerate(batches):
            if index == 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("lost")
            yield batch

    df = spark.range(60_000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    staged_df, metrics = stage(df)
    assert (
        metrics["rows"] == staged_df.count() == staged_df.distinct().count() == 60_000
    )


def test_concurrent_appends_are_all_committed(spark, lake, pairs):
    writers = {str(i): lake.table(LOG) for i in range(8)}
    run_concurrently(
        spark, *(lambda n=name: writers[n].append(pairs({n: 1})) for name in writers)
    )
    assert content(lake.read(LOG)) == dict.fromkeys(writers, 1)


def test_empty_merge_does_not_create_version(lake, pairs):
    lake.table(PAIRS).merge(pairs({}))
    assert lake.table(PAIRS).version == 0


def test_sandbox_reads_lake_without_modifying_it(lake, pairs):
    lake.table(PAIRS).merge(pairs({"a": 1, "b": 1}))
    sandbox = lake.sandbox()
    sandbox.table(PAIRS).merge(pairs({"a": 2}))
    assert content(sandbox.read(PAIRS)) == {"a": 2, "b": 1}
    assert content(lake.read(PAIRS)) == {"a": 1, "b": 1}


def test_missing_lake_dir_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Lake(spark, tmp_path / "missing")


def test_staged_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        (staged,) = run_concurrently(
            spark, lambda: stage(spark.range(3), total=F.sum("id"))
        )
        assert staged.measures == {"rows": 3, "total": 3}
        file = Path(staged.rows.inputFiles()[0].removeprefix("file:"))
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


def test_staging_on_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_staging_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_discard_rejects_non_temporary_dirs(spark, tmp_path):
    with pytest.raises(KeyError):
        FileSystems(spark).discard(str(tmp_path))
    assert tmp_path.exists()
