"""Tests for reading CSV files and publishing them to a topic, checked against Python's CSV reader."""

import csv
import io
import json
import random
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from stockpot.jobs.transfer import publish_csv_files, publish_csv_table
from stockpot.plans.ingest import publish_csv_to_topic
from stockpot.runtime.execution import create_local_df
from stockpot.sources import recipe_csv
from stockpot.sources.tables import SCHEMAS
from stockpot.sources.topic import FolderTopic, KafkaTopic
from tests.comparing import collect_rows
from tests.settings import setting


def _python_messages(files: dict[str, str]) -> dict[tuple[str, int], list]:
    messages = {}
    for name, content in files.items():
        for record_no, record in enumerate(
            csv.DictReader(io.StringIO(content, newline="")), 1
        ):
            messages[name, record_no] = [
                item for item in record.items() if item[0] is not None
            ]
    return messages


def _spark_messages(rows: list[dict]) -> dict[tuple[str, int], list]:
    messages = {
        (r["file_name"], r["record_no"]): list(json.loads(r["payload"]).items())
        for r in rows
    }
    assert len(messages) == len(rows)
    return messages


@pytest.fixture(scope="module")
def random_files() -> dict[str, str]:
    rng = random.Random(3)
    cells = ["", " ", "é🌶", '9" dish', "a\\", '""', '""""', '"a,b"']
    cells += ['"x\n\ny"', '"\r\n"",\n"', '"\n"']
    files = {}
    for i in range(12):
        line_ending = rng.choice(["\n", "\r\n"])
        header = rng.choices(["title", '"NER"', "site", '"two\nlines"', "site"], k=4)
        records = [rng.choices(cells, k=rng.randrange(6)) for _ in range(i * 6)]
        content = line_ending.join(",".join(record) for record in [header, *records])
        files[f"part {i % 2}/file+{i}%.csv"] = content + rng.choice(["", line_ending])
    return files


def test_whole_files_are_scanned_once(spark, random_files):
    files_df = create_local_df(spark, random_files.items(), SCHEMAS["csv_files"])
    messages_df = recipe_csv.encode_json_messages(
        recipe_csv.split_raw_records(files_df)
    )
    assert _spark_messages(collect_rows(messages_df)) == _python_messages(random_files)
    assert messages_df._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1


@pytest.mark.parametrize("max_whole_file_bytes", [0, 10_000])
def test_strips_byte_order_mark_from_header(spark, tmp_path, max_whole_file_bytes):
    path = tmp_path / "marked [1].csv"
    path.write_text('"title",NER\nsoup,\ufeffleeks\n', encoding="utf-8-sig")
    records_df = recipe_csv.read_raw_records(spark, str(path), max_whole_file_bytes)
    (row,) = recipe_csv.extract_recipe_fields(records_df).collect()
    assert (row.file_name, row.title, row.ner) == (path.name, "soup", "\ufeffleeks")


@pytest.mark.parametrize("max_whole_file_bytes", [0, 300, 10_000])
def test_whole_file_and_block_reads_match_python_csv(
    spark, tmp_path, random_files, max_whole_file_bytes
):
    for name, content in random_files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content.encode())
    with setting(spark, "spark.sql.files.maxPartitionBytes", 97):
        records_df = recipe_csv.read_raw_records(
            spark, str(tmp_path), max_whole_file_bytes
        )
        messages = collect_rows(recipe_csv.encode_json_messages(records_df))
    assert _spark_messages(messages) == _python_messages(random_files)


def test_distinguishes_empty_and_missing_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_text("NER,title,site\nsalt,\n")
    (row,) = recipe_csv.read_recipes(spark, str(tmp_path)).collect()
    assert row.file_name == "a.csv"
    assert (row.ner, row.title, row.site, row.link) == ("salt", "", None, None)


def test_publishes_one_message_per_sample_record(spark, sample_dir):
    files = dict(
        zip(*pq.read_table(f"{sample_dir}/csv_files.parquet").to_pydict().values())
    )
    rows = collect_rows(publish_csv_to_topic(spark, sample_dir))
    assert _spark_messages(rows) == _python_messages(files)
    for row in rows:
        record = json.loads(row["payload"])
        assert row["topic"] == "recipe_topic"
        assert (row["title"], row["ner"]) == (record.get("title"), record.get("NER"))


def test_successive_publishes_continue_offsets_in_file_order(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"), partitions=3)
    files = [(f"{n}.csv", "title\n" + "x\n" * 20) for n in range(6)]
    publish_csv_table(create_local_df(spark, [], SCHEMAS["csv_files"]), topic)
    publish_csv_table(create_local_df(spark, files, SCHEMAS["csv_files"]), topic)
    (tmp_path / "later.csv").write_text("title\na\nb\n")
    publish_csv_files(spark, str(tmp_path / "later.csv"), topic)
    messages = collect_rows(topic.stored_messages(spark).orderBy("msg_offset"))
    assert [row["msg_offset"] for row in messages] == list(range(122))
    assert [row["file_name"] for row in messages[-2:]] == ["later.csv"] * 2
    for name, _ in files:
        file_messages = [row for row in messages if row["file_name"] == name]
        assert [row["record_no"] for row in file_messages] == list(range(1, 21))
        assert len({row["partition_no"] for row in file_messages}) == 1


def test_converts_rows_to_and_from_kafka_schema(spark):
    topic = KafkaTopic("unused.example:9092")
    schema = "file_name string, record_no bigint, payload binary"
    outgoing_df = topic.to_kafka_rows(
        create_local_df(spark, [("a", 2, b"2"), ("a", 1, b"1")], schema)
    )
    assert collect_rows(outgoing_df) == [
        {"value": b"1", "partition": 0},
        {"value": b"2", "partition": 0},
    ]

    sent_at = datetime(2024, 3, 10, 2, 30, 0, 5)
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    row = (None, b"{}", "recipe_topic", 1, 7, sent_at.replace(tzinfo=timezone.utc))
    incoming_df = topic.from_kafka_rows(create_local_df(spark, [row], schema))
    assert (
        incoming_df.dtypes
        == create_local_df(spark, [], SCHEMAS["topic_messages"]).dtypes
    )
    assert collect_rows(incoming_df)[0]["sent_at"] == sent_at
