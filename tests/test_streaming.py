"""Tests that streaming results do not depend on micro-batch boundaries, restarts or failures."""

import json
import time
from collections import defaultdict
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from stockpot.jobs.transfer import publish_csv_table
from stockpot.operators.batching import BatchLimits
from stockpot.plans import inputs, streams
from stockpot.runtime.execution import create_local_df
from stockpot.sources.tables import SCHEMAS
from stockpot.sources.topic import MESSAGE_SCHEMA, FolderTopic
from stockpot.streaming.centres import CentreUpdater
from stockpot.streaming.consumer import BatchFileConsumer
from stockpot.streaming.loader import TrainingTableLoader
from stockpot.streaming.monitors import ThroughputMonitor
from stockpot.streaming.scoring import RequestScorer, TopicLabeller
from stockpot.streaming.tables import AppendTable, MergeTable, make_combiner
from stockpot.streaming.watching import FolderWatcher
from tests.comparing import assert_same_rows, expected_rows, collect_rows
from tests.message_logs import assign_batches_sequentially, make_random_messages

NOON = datetime(2024, 3, 1, 12)


@pytest.fixture
def topic(tmp_path) -> FolderTopic:
    return FolderTopic(str(tmp_path / "topic"))


def write_topic_messages(spark, topic, messages):
    """Append ``(partition_no, msg_offset, sent_at, payload)`` rows to a topic directory."""
    rows = [(topic.name, *message[:3], None, message[3]) for message in messages]
    create_local_df(spark, rows, MESSAGE_SCHEMA).write.mode("append").parquet(
        topic.folder
    )


def run_with_failure_after_write(job, stream_df, table_name):
    """Run a job, injecting a failure right after it writes a micro-batch to the named table."""
    original_append = AppendTable.append

    def append_and_fail(table, df, batch_id):
        original_append(table, df, batch_id)
        if table.folder.endswith(table_name):
            raise RuntimeError("a crash that is made up for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AppendTable, "append", append_and_fail)
        job.catch_up(stream_df)


def test_consumer_handles_restarts_duplicates_and_failures(spark, topic, tmp_path):
    limits = BatchLimits(7, 30)
    messages = sorted(set(make_random_messages(4, 600)), key=lambda m: m[1])
    valid_messages = [message for message in messages if message[1] % 11]
    records = {
        message[:2]: {"title": "café", "extra": [message[1]]}
        for message in valid_messages
    }
    # The payload at every eleventh offset is deliberately truncated.
    log = [
        (*m, json.dumps(records[m[:2]]).encode() if m in valid_messages else b"{")
        for m in messages
    ]

    def make_consumer():
        return BatchFileConsumer(
            spark, str(tmp_path / "job"), str(tmp_path / "files"), limits
        )

    micro_batches = [log[:150], log[140:153], log[100:400], log[:20], log[400:]]
    for micro_batch, failing_table in zip(
        micro_batches, [None, "landed", "progress", None, "written"]
    ):
        write_topic_messages(spark, topic, micro_batch)
        if failing_table:
            run_with_failure_after_write(
                make_consumer(), topic.subscribe(spark), failing_table
            )
        make_consumer().catch_up(topic.subscribe(spark))
    make_consumer().catch_up(topic.subscribe(spark))

    landed = make_consumer().landed.read().collect()
    expected = assign_batches_sequentially(valid_messages, limits)
    assert len(landed) == len(log)
    assert {
        r[:2]: (r.batch_index, r.close_reason) for r in landed if r.status == "good"
    } == expected
    assert {(r.payload, r.batch_index) for r in landed if r.status == "bad"} == {
        (b"{", None)
    }

    batches, closed_batches = defaultdict(list), {}
    for (partition, offset), (batch_index, close_reason) in expected.items():
        batches[partition, batch_index].append(records[partition, offset])
        if close_reason:
            closed_batches[partition, batch_index] = batches[partition, batch_index]
    paths = {
        r[:2]: tmp_path / "files" / r.file_name
        for r in make_consumer().written.read().collect()
    }
    assert set((tmp_path / "files").glob("*/*")) == set(paths.values())
    assert {
        key: json.loads(path.read_bytes()) for key, path in paths.items()
    } == closed_batches
    assert all("café" in path.read_text(encoding="utf-8") for path in paths.values())

    exported = make_consumer().export_open_batches(str(tmp_path / "open")).collect()
    open_batches = {
        r[:2]: json.loads((tmp_path / "open" / r.file_name).read_bytes())
        for r in exported
    }
    assert open_batches and open_batches == {
        key: batches[key] for key in batches.keys() - closed_batches.keys()
    }


def test_late_duplicates_and_retries_are_not_double_counted(
    spark, awkward_dir, topic, tmp_path
):
    messages_df = inputs.read_recipe_messages(spark, awkward_dir)
    job = ThroughputMonitor(spark, str(tmp_path / "job"))
    for i, predicate in enumerate(["msg_offset > 100", "msg_offset % 3 = 0", "true"]):
        messages_df.filter(predicate).write.mode("append").parquet(topic.folder)
        if i == 1:
            run_with_failure_after_write(job, topic.subscribe(spark), "figures")
        job.catch_up(topic.subscribe(spark))
    expected = expected_rows("stream_topic_throughput", awkward_dir)
    assert_same_rows(collect_rows(job.figures.read()), expected)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_merge_table_is_correct_and_idempotent_for_each_micro_batch(spark, tmp_path):
    schema = "key int, total bigint"
    table = MergeTable(
        spark, str(tmp_path), schema, make_combiner(["key"], total="sum")
    )
    expected = defaultdict(int)
    assert table.read().collect() == []
    for batch_id in range(9):
        rows = [(batch_id % 4, 2**batch_id), (batch_id, 1000), (batch_id, 1000)]
        for key, amount in rows:
            expected[key] += amount
        for _ in range(2):
            table.merge(create_local_df(spark, rows, schema), batch_id)
        assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())


def test_malformed_messages_are_quarantined_once(spark, sample_dir, topic, tmp_path):
    models = inputs.saved_models(spark, sample_dir)
    job = TopicLabeller(spark, str(tmp_path / "job"), models)
    # The first payload is deliberately malformed.
    write_topic_messages(
        spark, topic, [(0, 1, NOON, b"\xff"), (0, 2, NOON, b'{"NER": "salt"}')] * 2
    )
    job.catch_up(topic.subscribe(spark))
    assert [
        (r["msg_offset"], r["payload"]) for r in collect_rows(job.rejected.read())
    ] == [(1, b"\xff")]
    assert job.labels.read().count() == len(models)


def test_loader_ingests_new_files_from_watched_directory(spark, tmp_path):
    input_dir = tmp_path / "batches"
    job = TrainingTableLoader(spark, str(tmp_path / "job"))
    input_dir.mkdir()
    # The truncated and empty files are synthetic test data.
    files_per_run = [
        {"b.json": '[{"NER": "salt"}]', "c.json": "[{"},
        {"a.json": '{"NER": "rye"}', "_b[1].json": '{"NER": "figs"}'},
        {"empty.json": ""},
        {},
    ]
    for files in files_per_run:
        for name, content in files.items():
            (input_dir / name).write_text(content)
        job.catch_up(
            FolderWatcher(spark, str(input_dir), str(tmp_path / "ledger")).stream()
        )
    loaded = job.records.read().select("file_name", "tokens").collect()
    assert sorted(map(tuple, loaded)) == [
        ("_b[1].json", ["figs"]),
        ("a.json", ["rye"]),
        ("b.json", ["salt"]),
    ]
    assert sorted(map(tuple, job.broken.read().collect())) == [
        ("c.json", 2),
        ("empty.json", 0),
    ]


def test_job_with_trigger_interval_keeps_running(spark, tmp_path):
    input_dir = tmp_path / "batches"
    job = TrainingTableLoader(spark, str(tmp_path / "job"))
    input_dir.mkdir()
    watcher = FolderWatcher(spark, str(input_dir), str(tmp_path / "ledger"))
    query = job.start(watcher.stream(), "100 milliseconds")
    poller = watcher.keep_polling("100 milliseconds")
    try:
        for count in (1, 2):
            (tmp_path / "unfinished").write_text('[{"NER": "salt"}]')
            (tmp_path / "unfinished").rename(input_dir / f"{count}.json")
            deadline = time.monotonic() + 60
            while job.records.read().count() < count and time.monotonic() < deadline:
                query.processAllAvailable()
            assert job.records.read().count() == count
    finally:
        poller.stop()
        query.stop()


def test_centre_updates_to_decay_weighted_mean(spark, sample_dir, topic, tmp_path):
    model = inputs.saved_models(spark, sample_dir)[-1]
    salt_vector = model.featurizer.embeddings[
        model.featurizer.words.to_pylist().index("salt")
    ]
    expected = model.centres.matrix.copy()
    weight = 10.0
    nearest_index = np.linalg.norm(expected - salt_vector, axis=1).argmin()
    for offsets in (range(3), range(6)):
        write_topic_messages(
            spark, topic, [(0, offset, NOON, b'{"NER": "salt"}') for offset in offsets]
        )
        job = CentreUpdater(spark, str(tmp_path / "job"), [model], 10.0, decay=0.5)
        job.catch_up(topic.subscribe(spark))
        weight = weight * 0.5 + 3
        expected[nearest_index] += (salt_vector - expected[nearest_index]) * 3 / weight
    assert job.current_models()[0].centres.matrix == pytest.approx(expected)


def test_centre_updates_include_all_usable_messages(spark, awkward_dir):
    centres_df = streams.stream_update_centres(spark, awkward_dir)
    counts = dict(centres_df.groupBy("model_name").sum("recipe_count").collect())
    labels = expected_rows("stream_label_topic", awkward_dir)
    assert len(counts) == 4
    assert counts == {
        name: sum(row["model_name"] == name for row in labels) for name in counts
    }


def test_scoring_switches_model_releases_without_dropping_requests(spark, sample_dir):
    responses = collect_rows(streams.stream_retrain_and_switch(spark, sample_dir))
    baseline = {
        row["request_id"]: row for row in expected_rows("predict_requests", sample_dir)
    }
    assert sorted(row["request_id"] for row in responses) == sorted(baseline)
    assert {row["model_release"] for row in responses if row["status"] == "ok"} == {
        None,
        0,
        1,
    }
    files = expected_rows("batch_file_manifest", sample_dir)
    close_times = sorted(file["closed_at"] for file in files if file["closed_at"])
    release_times = [close_times[(len(close_times) - 1) // 2], close_times[-1]]
    for row in responses:
        if row["model_used"] == "recipe_cluster_model_v1_kmeans_tfidf_k10":
            prior_releases = [
                i for i, ts in enumerate(release_times) if ts < row["received_at"]
            ]
            assert row["model_release"] == max(prior_releases, default=None)
        assert row["status"] == baseline[row["request_id"]]["status"]
        if row["model_release"] is None:
            assert (
                row["predicted_cluster"]
                == baseline[row["request_id"]]["predicted_cluster"]
            )
        else:
            assert row["predicted_cluster"] in range(10)


def test_deduplicates_requests_across_restarts(spark, sample_dir, tmp_path):
    models = inputs.saved_models(spark, sample_dir)
    requests_dir = str(tmp_path / "requests")
    for request_ids in ([1, 2], [3], [1, 4, 3]):
        rows = [
            (request_id, NOON, "v1_kmeans_tfidf_k10", '{"ingredients": "salt"}')
            for request_id in request_ids
        ]
        create_local_df(spark, rows, SCHEMAS["api_requests"]).write.mode(
            "append"
        ).parquet(requests_dir)
        job = RequestScorer(spark, str(tmp_path / "job"), models)
        job.catch_up(
            spark.readStream.schema(SCHEMAS["api_requests"]).parquet(requests_dir)
        )
    assert sorted(row.request_id for row in job.answers.read().collect()) == [
        1,
        2,
        3,
        4,
    ]


def test_processes_backlog_in_bounded_micro_batches_without_leaking_checkpoints(
    spark, tmp_path
):
    def list_rdd_checkpoints() -> set[Path]:
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rdd-*"))

    checkpoints_before = list_rdd_checkpoints()
    topic = FolderTopic(str(tmp_path / "topic"), bytes_per_delivery=1)
    titles = [str(i) for i in range(3100)]
    files_df = create_local_df(
        spark, [("all.csv", "\n".join(["title", *titles]))], SCHEMAS["csv_files"]
    )
    publish_csv_table(files_df, topic)
    job = BatchFileConsumer(spark, str(tmp_path / "job"), str(tmp_path / "files"))
    job.catch_up(topic.subscribe(spark))
    assert [job.landed.read([batch_id]).count() for batch_id in range(3)] == [
        1034,
        1034,
        1032,
    ]
    written = job.written.read().orderBy("batch_index").collect()
    batches = [
        json.loads((tmp_path / "files" / row.file_name).read_bytes()) for row in written
    ]
    assert [record["title"] for batch in batches for record in batch] == titles
    assert list_rdd_checkpoints() == checkpoints_before
