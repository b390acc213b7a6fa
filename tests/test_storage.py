"""Tests for table storage, scratch folders and object store settings."""

from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace
from unittest import mock

import pytest
from pyarrow.fs import S3FileSystem

from spendlake.schemas import MissingColumnsError
from spendlake.session import default_settings, object_store_settings
from spendlake.sources import scratch
from spendlake.sources.filesystem import Folder, TaskFolder
from spendlake.sources.merging import UpsertTable, compact_tables, insert_absent
from spendlake.sources.table_set import LOAD_NO, TableSet
from spendlake.sources.tables import read_parquet, create_small_table
from tests.support import column

KEY_VALUE_SCHEMA = {"key": "string", "value": "int"}


@pytest.fixture
def open_tables(spark, tmp_path):
    return lambda: TableSet(
        spark,
        f"{tmp_path}/a set",
        {"a": KEY_VALUE_SCHEMA | LOAD_NO, "b": KEY_VALUE_SCHEMA},
    )


@pytest.fixture
def pairs(spark):
    return lambda **values: create_small_table(
        spark, list(values.items()), KEY_VALUE_SCHEMA
    )


def test_readers_see_only_committed_loads(open_tables, pairs):
    uncommitted_load = open_tables().begin()
    uncommitted_load.append("a", pairs(lost=0))
    before = open_tables().snapshot()

    load = open_tables().begin()
    assert load.append("a", pairs(x=1, y=2)) == 2
    assert load.append("b", pairs()) == 0
    load.notes["position"] = 7
    load.commit()

    after = open_tables().snapshot()
    assert before.read("a").collect() == []
    assert before.read("b").dtypes == list(KEY_VALUE_SCHEMA.items())
    assert sorted(after.read("a").collect()) == [("x", 1, 1), ("y", 2, 1)]
    assert after.notes == {"position": 7}
    with pytest.raises(FileExistsError):
        uncommitted_load.commit()


def test_reads_start_after_given_load_or_at_last_overwrite(open_tables, pairs):
    for load_no in range(1, 4):
        load = open_tables().begin()
        load.append("a", pairs(x=load_no))
        load.replace("b", pairs(x=load_no))
        load.commit()
    for expected in range(4, 20):
        assert open_tables().begin().commit().load_no == expected

    snapshot = open_tables().snapshot()
    assert column(snapshot.read("a", after_load=1), "value") == [2, 3]
    assert column(snapshot.read("b"), "value") == [3]
    assert [snapshot.row_count("a", after_load) for after_load in range(4)] == [
        3,
        2,
        1,
        0,
    ]


@pytest.mark.parametrize("large_table_rows", [1, 1_000])
def test_insert_absent_skips_existing_keys(open_tables, pairs, large_table_rows):
    for batch_df in (pairs(x=1, y=1), pairs(y=2, z=2)):
        load = open_tables().begin()
        insert_absent(load, "b", batch_df, ["key"], large_table_rows)
        load.commit()
    assert dict(open_tables().read("b").collect()) == {"x": 1, "y": 1, "z": 2}


def test_upsert_table_updates_deletes_and_compacts(open_tables, pairs):
    table = UpsertTable("a", ["key"], is_live="value IS NOT NULL", max_folders=2)
    expected = {}
    for changes in (
        {"x": 1, "y": 1},
        {"x": None, "z": 2},
        {"y": 3},
        {"x": 4, "z": None},
    ):
        load = open_tables().begin()
        table.upsert(load, pairs(**changes))
        snapshot = load.commit()
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert dict(table.read(snapshot).drop("load_no").collect()) == expected
        assert len(snapshot.folders("a")) <= 2
    table.fold(open_tables())
    assert open_tables().snapshot().row_count("a") == len(expected)


def test_compaction_merges_small_folders_and_skips_large_folder(open_tables, pairs):
    tables = open_tables()
    tables.seed("a", pairs(**{f"old{index}": 0 for index in range(50)}))
    [large_part] = tables.snapshot().parts("a")
    for expected_sizes in [[1], [1, 1], [3], [1, 3], [1, 1, 3], [6], [1, 6]]:
        load = tables.begin()
        load.append("a", pairs(new=load.load_no))
        load.commit()
        compact_tables(tables, {"a": (), "b": ()}, max_folders=3)

        *small_parts, oldest_part = open_tables().snapshot().parts("a")
        assert ([part.rows for part in small_parts], oldest_part) == (
            expected_sizes,
            large_part,
        )
        assert tables.snapshot().row_count("a") == 50 + sum(expected_sizes)
    assert tables.read("a").filter("value = load_no").count() == 7


def test_compaction_skips_unconsumed_loads(open_tables, pairs):
    tables = open_tables()
    for load_no in range(1, 5):
        load = tables.begin()
        load.append("b", pairs(x=load_no))
        load.commit()
    compact_tables(tables, {"b": ()}, max_folders=2, up_to_load=3)

    patcher = mock.patch.object(
        Folder, "read_text", autospec=True, side_effect=Folder.read_text
    )
    with patcher as read_text_spy:
        snapshot = open_tables().snapshot()
        assert [part.rows for part in snapshot.parts("b")] == [1, 3]
    assert read_text_spy.call_count == 1
    assert column(snapshot.read("b", after_load=3), "value") == [4]


def test_small_batch_reads_one_page_per_key_regardless_of_table_size(spark, tmp_path):
    def count_rows_read():
        context = spark.sparkContext._jsc.sc()
        tracker = spark.sparkContext.statusTracker()
        context.listenerBus().waitUntilEmpty()
        job_ids = tracker.getJobIdsForGroup(job_group)
        stage_ids = [
            stage_id
            for job_id in job_ids
            for stage_id in tracker.getJobInfo(job_id).stageIds
        ]
        return sum(
            context.statusStore().lastStageAttempt(stage_id).inputRecords()
            for stage_id in stage_ids
        )

    def create_keys_df(*range_args):
        return spark.range(*range_args).selectExpr(
            "md5(string(id)) AS key", "0 AS value"
        )

    for num_rows in (100_000, 1_000_000):
        tables, job_group = (
            TableSet(spark, f"{tmp_path}/{num_rows}", {"b": KEY_VALUE_SCHEMA}),
            f"probe-{num_rows}",
        )
        tables.seed("b", create_keys_df(num_rows))
        load = tables.begin()
        load.compact("b", load.before.parts("b"), ["key"])
        load.commit()

        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        assert (
            insert_absent(
                tables.begin(), "b", create_keys_df(-1, 2), ["key"], large_table_rows=1
            )
            == 1
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        # A Parquet page holds at most 20,000 rows, and the batch itself is read a few times.
        assert 0 < count_rows_read() <= 3 * (20_000 + 10)


def test_read_parquet_reports_missing_columns(spark, tmp_path, pairs):
    pairs(x=1).write.parquet(f"{tmp_path}/input")
    with pytest.raises(MissingColumnsError, match="amount, email"):
        read_parquet(
            spark,
            f"{tmp_path}/input",
            {**KEY_VALUE_SCHEMA, "amount": "string", "email": "string"},
        )


def test_scratch_scope_cleans_up_only_its_own_folders(spark, pairs):
    outer_df = scratch.materialize(pairs(x=1), "kept")
    with scratch.scratch_scope(spark):
        folder = Folder(spark, scratch.create_scratch_folder(spark, "passing"))
        folder.create()
        with ThreadPoolExecutor() as pool:
            other_thread_df = pool.submit(
                scratch.materialize, outer_df, "elsewhere"
            ).result()
    assert not folder.exists()
    assert outer_df.count() == other_thread_df.count() == 1


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(settings):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        scratch.get_shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:/work/"})
        )
        == "hdfs:/work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_cluster_session({}))


def test_custom_endpoint_uses_path_style_access():
    # These are dummy credentials.
    assert object_store_settings(
        "http://store.example:9000", "name", "not-a-secret"
    ) == {
        "spark.hadoop.fs.s3a.endpoint": "http://store.example:9000",
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.access.key": "name",
        "spark.hadoop.fs.s3a.secret.key": "not-a-secret",
    }
    assert object_store_settings() == {}


def test_task_folder_uses_hadoop_s3a_settings():
    # These are dummy credentials.
    s3_options = {"access_key": "name", "secret_key": "not-a-secret", "region": "north"}
    settings = object_store_settings("http://store.example:9000", **s3_options)

    folder = TaskFolder.at(
        "s3a://bucket/lake", lambda name: settings.get(f"spark.hadoop.{name}")
    )

    assert folder.path == "bucket/lake"
    assert folder.filesystem == S3FileSystem(
        endpoint_override="http://store.example:9000", **s3_options
    )


def test_default_settings_respect_session_config_and_reset_on_exit(spark):
    def get_current_values():
        return [spark.conf.get(name, None) for name in settings]

    settings = {
        "spark.sql.shuffle.partitions": "99",
        "spark.sql.files.maxRecordsPerFile": "99",
    }
    with default_settings(spark, settings):
        assert get_current_values() == ["4", "99"]
    assert get_current_values() == ["4", None]
