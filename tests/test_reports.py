"""One small test per report, with hand-computed expected results. Malformed rows are synthetic."""

import json
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest

from stockpot.models.centres import Centres
from stockpot.models.cleaner import Cleaner
from stockpot.models.featurizers import WordVectors
from stockpot.models.model import NAME_PREFIX, ClusterModel
from stockpot.operators import audits, profiles, requests
from stockpot.operators.batching import BatchLimits, assign_batches
from stockpot.runtime.execution import create_local_df
from stockpot.sources.tables import SCHEMAS
from stockpot.sources.topic import RECIPE_TOPIC, FolderTopic
from stockpot.streaming.scoring import LinkClusterUpserter

MONDAY = datetime(2024, 3, 4)
SWEET, SALTY = 0, 1
# Predicts SWEET for text with "sugar" or no in-vocabulary terms, and SALTY for text with "salt".
MODEL = ClusterModel(
    NAME_PREFIX + "taste",
    WordVectors(pa.array(["sugar", "salt"]), np.array([[1.0], [-1.0]])),
    Centres.flat([[1.0], [-1.0]]),
    cleaner=Cleaner(frozenset({"all"})),
)


@pytest.fixture(scope="module")
def recipes(spark):
    rows = [
        ("a", "sugar, eggs"),
        ("a", "sugar"),
        ("a", "salt, eggs"),
        (None, "all"),
        ("a", "1 g"),
    ]
    return MODEL.cleaner.usable(create_local_df(spark, rows, "site string, ner string"))


def make_message_log_df(spark, messages):
    """Build a message log from ``(partition_no, msg_offset, seconds since MONDAY, payload)``."""
    rows = [
        (
            RECIPE_TOPIC,
            partition,
            offset,
            MONDAY + timedelta(seconds=seconds),
            None,
            payload,
        )
        for partition, offset, seconds, payload in messages
    ]
    return create_local_df(spark, rows, SCHEMAS["topic_messages"])


def make_batch_files_df(spark, **batches):
    rows = [(f"{name}.json", json.dumps(records)) for name, records in batches.items()]
    return create_local_df(spark, rows, SCHEMAS["batch_files"])


def encode_record(**fields) -> bytes:
    return json.dumps(fields).encode()


def collect_report_rows(report_df) -> set[tuple]:
    rows = report_df.drop("model_name", "sent_at").collect()
    distinct_rows = {
        tuple(round(v, 4) if isinstance(v, float) else v for v in row) for row in rows
    }
    assert len(distinct_rows) == len(rows)
    return distinct_rows


def test_top_terms(recipes):
    assert collect_report_rows(profiles.get_top_terms(recipes, [MODEL])) == {
        (SWEET, 1, "sugar", 2, 0.6667, 1.3333),
        (SWEET, 2, "eggs", 1, 0.3333, 0.6667),
        (SALTY, 1, "eggs", 1, 1.0, 2.0),
        (SALTY, 2, "salt", 1, 1.0, 4.0),
    }


def test_site_cluster_distribution(recipes):
    assert collect_report_rows(
        profiles.compute_site_cluster_distribution(recipes, [MODEL])
    ) == {
        ("a", SWEET, 2, 0.6667, 0.8889),
        ("a", SALTY, 1, 0.3333, 1.3333),
        (None, SWEET, 1, 1.0, 1.3333),
    }


def test_weekly_drift(spark, recipes):
    request_specs = [(1, -1, "salt"), (2, 0, "salt"), (2, 0, "salt"), (3, 167, "sugar")]
    rows = [
        (
            request_id,
            MONDAY + timedelta(hours=hours),
            "taste",
            json.dumps({"ingredients": text}),
        )
        for request_id, hours, text in request_specs
    ]
    requests_df = create_local_df(
        spark, [*rows, (4, MONDAY, "taste", "{}")], SCHEMAS["api_requests"]
    )
    assert collect_report_rows(
        requests.compute_weekly_drift(requests_df, recipes, [MODEL])
    ) == {
        (date(2024, 2, 26), 1, 0.75),
        (date(2024, 3, 4), 2, 0.25),
    }


def test_reconciliation(spark):
    published_links = ["fine", "lost", "short", "short", "twice", "", None]
    messages = [
        (0, offset, 0, encode_record(link=link))
        for offset, link in enumerate(published_links)
    ]
    landed_records = [
        {"link": link} for link in ["fine", "short", "twice", "twice", "Fine"]
    ]
    files_df = make_batch_files_df(
        spark, sound=landed_records, broken=[{"link": "lost"}, 1]
    )
    assert collect_report_rows(
        audits.reconcile(make_message_log_df(spark, messages + messages[:1]), files_df)
    ) == {
        ("lost", 1, 0, "lost"),
        ("short", 2, 1, "short"),
        ("twice", 1, 2, "repeated"),
        ("Fine", 0, 1, "unpublished"),
    }


def test_upsert_keeps_latest_message_per_link(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    job = LinkClusterUpserter(spark, str(tmp_path / "job"), [MODEL])
    micro_batches = [
        [
            (0, 1, 50, "revised", "salt"),
            (0, 2, 50, "late", "salt"),
            (0, 3, 50, "tied", "salt"),
        ],
        [
            (0, 4, 60, "revised", "sugar"),
            (0, 5, 40, "late", "sugar"),
            (1, 0, 50, "tied", "sugar"),
        ],
        [
            (0, 6, 70, "revised", "1 g"),
            (0, 7, 70, "", "salt"),
            (0, 1, 50, "revised", "salt"),
        ],
    ]
    for micro_batch in micro_batches:
        messages = [
            (*metadata, encode_record(link=link, NER=ner))
            for *metadata, link, ner in micro_batch
        ]
        make_message_log_df(spark, messages).write.mode("append").parquet(topic.folder)
        job.catch_up(topic.subscribe(spark))
    assert collect_report_rows(job.current.read()) == {
        ("revised", 0, 4, SWEET),
        ("late", 0, 2, SALTY),
        ("tied", 1, 0, SWEET),
    }


def test_batch_latency(spark):
    # The first batch fills after 6 seconds, the second closes after 90, and one message is pending.
    messages = [
        (0, offset, seconds, b"{}")
        for offset, seconds in enumerate([0, 2, 6, 10, 100, 101])
    ]
    limits = BatchLimits(3, 30)
    latency_df = audits.measure_batch_latency(
        assign_batches(make_message_log_df(spark, messages), limits), limits
    )
    assert collect_report_rows(latency_df) == {
        (0, 2, 1, 1, (6 + 4 + 0 + 90 + 0) / 5, 90.0)
    }


def test_malformed_messages(spark):
    payloads = [None, b"", b"\xff{", b' {"a":', b"[{}]", b"{}"]
    messages = [(0, offset, 0, payload) for offset, payload in enumerate(payloads)]
    assert collect_report_rows(
        audits.find_malformed_messages(make_message_log_df(spark, messages * 2))
    ) == {
        (0, 0, "empty", 0),
        (0, 1, "empty", 0),
        (0, 2, "not_utf8", 2),
        (0, 3, "damaged_object", 6),
        (0, 4, "not_an_object", 4),
    }
