"""End-to-end pipeline tests covering reruns, failure recovery, streaming and the CLI."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spendlake import cli
from spendlake.classify.encoding import EncoderUnavailableError
from spendlake.layers.bronze import BronzeTotals
from spendlake.layers.lake import Lake
from spendlake.layers.publisher import ChangedFileError
from spendlake.plans.catalog import JOBS
from spendlake.schemas import FACT, GOLD_TABLES
from spendlake.sources.csv_files import parse_uploads
from tests.support import (
    VALID_RECORD,
    column,
    failing_write,
    list_parquet_files,
    create_messages_df,
    create_uploads_df,
)


def _make_csv(*row_overrides):
    records = (
        ",".join({**VALID_RECORD, **overrides}.values()) for overrides in row_overrides
    )
    return "\n".join([",".join(VALID_RECORD), *records])


def _create_messages_from_ids(spark, ids):
    values = [
        json.dumps({**VALID_RECORD, "transaction_id": f"T{record_id}"})
        for record_id in ids
    ]
    return create_messages_df(spark, values, first_offset=ids[0])


def test_pipeline_stops_on_failure_and_resumes_on_rerun(spark, tmp_path):
    csv_texts = [
        _make_csv({"amount": "1"}, {"amount": "2"}),
        _make_csv({"amount": "3"}, {"transaction_id": ""}),
    ]
    lake = Lake(spark, tmp_path.as_uri())

    with failing_write("transactions") as exc_info:
        lake.run(parse_uploads(create_uploads_df(spark, csv_texts[:1])))
    assert "silver stage failed" in exc_info.value.__notes__[0]
    assert not (tmp_path / "warehouse").exists()

    records_df = parse_uploads(create_uploads_df(spark, csv_texts))
    stage_results = Lake(spark, tmp_path.as_uri()).run(records_df)
    files_before_rerun = list_parquet_files(tmp_path)
    lake.run(records_df, stages=["publish", "bronze", "silver", "gold", "export"])

    row_counts = {
        row.table_name: row.row_count for row in stage_results["report"].sizes
    }
    assert (
        stage_results["publish"],
        row_counts["bronze"],
        row_counts["silver"],
        row_counts[FACT],
    ) == (2, 4, 4, 2)
    assert column(
        stage_results["export"][FACT], "transaction_amount", "transaction_id"
    ) == [10, 1]
    assert list_parquet_files(tmp_path) == files_before_rerun


@pytest.mark.parametrize("was_sent", [False, True])
def test_interrupted_publish_delivers_records_exactly_once(
    spark, tmp_path, monkeypatch, was_sent
):
    lake = Lake(spark, str(tmp_path))
    records_df = parse_uploads(
        create_uploads_df(spark, [_make_csv({}, {}), _make_csv({})])
    )
    original_publish = lake.topic.publish

    def failing_publish(messages, batch):
        if was_sent:
            original_publish(messages, batch)
        raise ConnectionError

    monkeypatch.setattr(lake.topic, "publish", failing_publish)
    with pytest.raises(ConnectionError):
        lake.publisher.publish(records_df)
    restarted_publisher = Lake(spark, str(tmp_path)).publisher
    with pytest.raises(ValueError, match="given again"):
        restarted_publisher.publish(records_df.filter("file_id = 1"))
    restarted_publisher.publish(records_df)

    assert column(lake.topic.read(), "msg_offset") == [0, 1, 2]


def test_publisher_sends_appended_records_and_rejects_modified_files(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))

    def publish(*amounts):
        csv_text = _make_csv(*({"amount": amount} for amount in amounts))
        return lake.publisher.publish(
            parse_uploads(create_uploads_df(spark, [csv_text]))
        )

    assert [publish("1"), publish("1", "2", "3"), publish("1", "2", "3")] == [1, 2, 0]
    for modified_amounts in (["1", "9", "3", "4"], ["1", "2"]):
        with pytest.raises(ChangedFileError, match="1 has changed"):
            publish(*modified_amounts)
    values = column(lake.topic.read(), "msg_value", "msg_offset")
    assert [json.loads(value)["amount"] for value in values] == ["1", "2", "3"]


@pytest.mark.parametrize("name", ["compact_small_files", "train_text_classifier"])
def test_job_rerun_writes_new_output_version(spark, data_dir, tmp_path, name):
    row_counts = [
        JOBS[name](spark, str(data_dir / "sf0.001"), str(tmp_path)).count()
        for _ in range(2)
    ]
    assert row_counts[0] == row_counts[1]
    assert sorted(path.name for path in tmp_path.glob("*/v*")) == ["v1", "v2"]


def test_bronze_ingestion_writes_final_partial_file(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), records_per_file=100)
    lake.topic.publish(_create_messages_from_ids(spark, range(205)).coalesce(1), "good")
    # This payload is intentionally malformed.
    lake.topic.publish(create_messages_df(spark, [b"\xff{"], first_offset=205), "bad")

    assert lake.land() == BronzeTotals(records=205, files=3, dead_letters=1)

    row_counts = [
        pq.read_metadata(path).num_rows
        for path in list_parquet_files(tmp_path / "bronze/records")
    ]
    assert sorted(row_counts) == [5, 100, 100]
    assert column(lake.bronze.tables.read("dead_letters"), "msg_value") == [b"\xff{"]


def test_streaming_query_loads_warehouse_while_active(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    query = lake.follow(max_wait_seconds=0.1)
    try:
        lake.topic.publish(_create_messages_from_ids(spark, range(3)), "live")
        query.processAllAvailable()
        assert query.isActive
        assert column(lake.warehouse.star()[FACT], "transaction_id") == [
            "T0",
            "T1",
            "T2",
        ]
    finally:
        query.stop()


def test_rejects_unknown_stages(spark, tmp_path):
    with pytest.raises(ValueError, match="platinum"):
        Lake(spark, str(tmp_path)).run(stages=["platinum"])


@pytest.fixture
def command(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command on the test SparkSession and returns stdout."""
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)

    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_cli_loads_queries_and_maintains_lake(command, tmp_path):
    csv_path = tmp_path / "export.csv"
    lake_dir = tmp_path / "lake"
    csv_path.write_text(_make_csv({}, {"transaction_id": "T2", "amount": "2.5"}))

    assert "transaction_fact: 2 rows" in command(
        "run", "--lake", lake_dir, "--csv", csv_path
    )
    assert "12.50" in command(
        "sql", "--lake", lake_dir, f"SELECT sum(transaction_amount) FROM {FACT}"
    )
    assert "restaurants" in command("report", "spend_by_category", "--lake", lake_dir)

    assert command("unused", "--lake", lake_dir) == ""
    superseded_paths = set(
        map(
            str, [*lake_dir.glob("warehouse/*/load-*"), *lake_dir.glob("gold/export-*")]
        )
    )
    command("refresh", "--lake", lake_dir)
    assert set(command("unused", "--lake", lake_dir).splitlines()) == superseded_paths

    taxonomy = pa.table(
        {"category": ["drinks"], "category_pos": [0], "keywords": [["coffee"]]}
    )
    pq.write_table(taxonomy, tmp_path / "taxonomy.parquet")
    command("relabel", "--lake", lake_dir, "--taxonomy", tmp_path / "taxonomy.parquet")
    assert "drinks" in command("report", "spend_by_category", "--lake", lake_dir)
    assert "restaurants" not in command(
        "report", "spend_by_category", "--gold", lake_dir / "gold"
    )


def test_cli_strict_model_raises_when_model_fails_to_load(command, tmp_path):
    with pytest.raises(EncoderUnavailableError):
        command(
            "run",
            "--lake",
            tmp_path,
            "--model-dir",
            tmp_path / "absent",
            "--strict-model",
        )


def test_cli_imports_externally_written_files(spark, command, tmp_path):
    (tmp_path / "raw").mkdir()
    pq.write_table(pa.Table.from_pylist([VALID_RECORD]), tmp_path / "raw/old.parquet")
    (tmp_path / "raw/bad.parquet").write_bytes(b"made-up damage")

    assert "unreadable" in command(
        "adopt", "--lake", tmp_path, "--bronze", tmp_path / "raw"
    )
    command("run", "--lake", tmp_path, "--stages", "gold")

    star = Lake(spark, str(tmp_path)).warehouse.star()
    for name in GOLD_TABLES:
        star[name].filter(f"'{name}' != 'dim_user'").write.parquet(
            f"{tmp_path}/old/{name}.parquet"
        )
    command(
        "report",
        "orphan_keys",
        "--gold",
        tmp_path / "old",
        "--result",
        tmp_path / "orphans",
    )
    assert spark.read.parquet(f"{tmp_path}/orphans").collect() == [
        ("fact_user", "U1", 1)
    ]


def test_cli_lists_and_runs_jobs(command, data_dir, tmp_path):
    assert len(command("jobs").splitlines()) == len(JOBS)
    command(
        "job",
        "file_counts",
        "--tables",
        data_dir / "sf0.001",
        "--result",
        tmp_path / "counts",
    )
    assert pq.read_table(tmp_path / "counts").num_rows == 3
