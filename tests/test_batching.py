"""Tests for count- and time-based batching against a sequential per-partition reference."""

from datetime import timedelta

import pytest

from stockpot.operators.audits import audit_offsets
from stockpot.operators.batching import BatchLimits, assign_batches
from stockpot.runtime.execution import create_local_df
from stockpot.sources.tables import read_table
from tests.comparing import assert_same_rows, expected_rows, collect_rows
from tests.message_logs import START, assign_batches_sequentially, make_random_messages
from tests.settings import setting

SCHEMA = "partition_no bigint, msg_offset bigint, sent_at timestamp_ntz"


def collect_assignments(df) -> dict:
    rows = df.collect()
    assignments = {
        (r.partition_no, r.msg_offset): (r.batch_index, r.close_reason) for r in rows
    }
    assert len(assignments) == len(rows)
    return assignments


def test_batches_close_on_count_or_timeout(spark):
    seconds = [0, 2, 3, 10, 33, 200, 201, 229]
    messages = [
        (0, n, START + timedelta(seconds=second)) for n, second in enumerate(seconds)
    ]
    actual = collect_assignments(
        assign_batches(create_local_df(spark, messages, SCHEMA), BatchLimits(3, 30))
    )
    assert [actual[0, n] for n in range(8)] == [
        (1, None),
        (1, None),
        (1, "count"),
        (2, None),
        (2, "time"),
        (3, "time"),
        (4, None),
        (4, None),
    ]


@pytest.mark.parametrize(
    ("size", "chunk_bits"), [(100, 16), (100, 4), (100, 10), (7, 6), (1, 3), (5, 0)]
)
def test_batches_match_sequential_reference_for_any_chunk_size(spark, size, chunk_bits):
    messages = make_random_messages(size + chunk_bits, 3000)
    limits = BatchLimits(size, 30)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 50):
        batched_df = assign_batches(
            create_local_df(spark, messages, SCHEMA), limits, chunk_bits=chunk_bits
        )
        assert collect_assignments(batched_df) == assign_batches_sequentially(
            messages, limits
        )


def test_audit_detects_late_messages_across_chunks(spark, awkward_dir):
    audit_df = audit_offsets(
        read_table(spark, awkward_dir, "topic_messages"), chunk_bits=2
    )
    assert_same_rows(
        collect_rows(audit_df), expected_rows("topic_offset_audit", awkward_dir)
    )


@pytest.mark.parametrize(("size", "seconds"), [(0, 30), (100, 0)])
def test_limits_must_be_positive(size, seconds):
    with pytest.raises(ValueError, match="positive"):
        BatchLimits(size, seconds)
