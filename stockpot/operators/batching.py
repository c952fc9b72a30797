"""Split topic partitions into batches bounded by message count or time.

Each message is added to the open batch. The batch closes once it has ``size`` messages, or once the
partition's clock (the running maximum of ``sent_at``) is ``seconds`` past the previous close. Each
boundary therefore depends on the previous one, which a window function cannot express.

To avoid reading a whole partition in one task, partitions are split into chunks of consecutive
offsets. A chunk's first close must fall within its first ``size`` messages, and it determines all
later closes. This allows a three-step algorithm:

1. Summarize each chunk by computing its end state for every possible first close.
2. Scan these small summaries in order to find each chunk's actual initial state.
3. Assign each chunk's messages to batches, starting from that state.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    expr,
    sort_array,
    struct,
    when,
)

from stockpot.functions.columns import from_micros, to_micros
from stockpot.runtime.execution import create_local_df
from stockpot.runtime.ordering import (
    CHUNK_BITS,
    compute_clock_before_chunks,
    with_chunk,
)
from stockpot.runtime.storage import materialize

# Columns assigned to each message. Those of a partition's last message are enough to resume from.
ASSIGNMENT_FIELDS = (
    "batch_index bigint, batch_position int, close_reason string, "
    "opened_at timestamp_ntz, clock timestamp_ntz"
)

_CHUNK_KEY = ["partition_no", "chunk"]
# Intermediate timestamps are microseconds since the Unix epoch.
_OPEN_BATCH = "batch_index bigint, filled bigint, opened_at bigint"
_SUMMARY_SCHEMA = (
    "partition_no bigint, chunk bigint, early_clock array<bigint>, closes array<bigint>, "
    "left_open array<bigint>, last_closed_at array<bigint>"
)
_ENTRY_SCHEMA = f"partition_no bigint, chunk bigint, clock_before bigint, {_OPEN_BATCH}"
_ASSIGNED_SCHEMA = f"partition_no bigint, msg_offset bigint, {_OPEN_BATCH}, clock bigint, is_close boolean"


@dataclass(frozen=True)
class BatchLimits:
    """Limits that close a batch: ``size`` messages, or an age of ``seconds`` on message arrival."""

    size: int = 100
    seconds: float = 30

    def __post_init__(self):
        if self.size < 1 or self.micros < 1:
            raise ValueError("A batch needs a positive size and a positive time limit")

    @property
    def micros(self) -> int:
        """The time limit in microseconds."""
        return round(self.seconds * 1_000_000)


class _OpenBatch(NamedTuple):
    """State of the batch that will receive the next message."""

    batch_index: int
    filled: int
    opened_at: int

    def first_close(self, clock: np.ndarray, limits: BatchLimits) -> int:
        """Return the index of the message that closes this batch, possibly beyond ``clock``."""
        timeout_index = int(np.searchsorted(clock, self.opened_at + limits.micros))
        return min(limits.size - self.filled - 1, timeout_index)

    def after(self, summary: dict, limits: BatchLimits) -> "_OpenBatch":
        """Return the open batch state after processing the summarized chunk."""
        close_index = self.first_close(summary["early_clock"], limits)
        if close_index >= len(summary["early_clock"]):
            return self._replace(filled=self.filled + len(summary["early_clock"]))
        return _OpenBatch(
            self.batch_index + int(summary["closes"][close_index]),
            int(summary["left_open"][close_index]),
            int(summary["last_closed_at"][close_index]),
        )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row as a dictionary, with lists as NumPy arrays."""
    for batch in batches:
        for cells in zip(*batch.columns):
            yield {
                name: (
                    cell.values.to_numpy()
                    if isinstance(cell, pa.ListScalar)
                    else cell.as_py()
                )
                for name, cell in zip(batch.column_names, cells)
            }


def _compute_clock_and_next_close(
    chunk: dict, limits: BatchLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Return each message's clock, and the next close index if that message closes a batch."""
    clock = np.maximum.accumulate(chunk["times"])
    if chunk["clock_before"] is not None:
        clock = np.maximum(clock, chunk["clock_before"])
    close_by_count = np.arange(len(clock)) + limits.size
    return clock, np.minimum(
        close_by_count, np.searchsorted(clock, clock + limits.micros)
    )


def _summarize_chunks(
    limits: BatchLimits, chunks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Step 1: find each chunk's last close for every possible first close, by pointer jumping."""
    for chunk in _iter_rows(chunks):
        clock, next_close = _compute_clock_and_next_close(chunk, limits)
        in_chunk = next_close < len(clock)
        last_close = np.where(in_chunk, next_close, np.arange(len(clock)))
        later_closes = in_chunk.astype(int)
        for _ in range(len(clock).bit_length()):
            last_close, later_closes = (
                last_close[last_close],
                later_closes + later_closes[last_close],
            )
        last_close = last_close[: limits.size]
        yield pa.record_batch(
            {
                **{name: [chunk[name]] for name in _CHUNK_KEY},
                "early_clock": [clock[: limits.size]],
                "closes": [later_closes[: limits.size] + 1],
                "left_open": [len(clock) - 1 - last_close],
                "last_closed_at": [clock[last_close]],
            }
        )


def _propagate_batch_state(
    limits: BatchLimits, summaries: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Step 2: propagate batch state across chunks. Input must be sorted by partition and chunk."""
    partition_no, state = None, None
    for batch in summaries:
        initial_states = []
        for summary in _iter_rows([batch]):
            clock = int(summary["early_clock"][0])
            if summary["partition_no"] != partition_no:
                partition_no = summary["partition_no"]
                restored_state = summary["carried"]
                state = (
                    _OpenBatch(**restored_state)
                    if restored_state
                    else _OpenBatch(1, 0, clock)
                )
            key = {name: summary[name] for name in _CHUNK_KEY}
            initial_states.append({**key, "clock_before": clock, **state._asdict()})
            state = state.after(summary, limits)
        yield pa.RecordBatch.from_pylist(initial_states)


def _assign_within_chunks(
    limits: BatchLimits, chunks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Step 3: mark batch boundaries and assign each message a batch index and position."""
    for chunk in _iter_rows(chunks):
        clock, next_close = _compute_clock_and_next_close(chunk, limits)
        state = _OpenBatch(*[chunk[name] for name in _OpenBatch._fields])
        is_close = np.zeros(len(clock), dtype=bool)
        close_index = state.first_close(clock, limits)
        while close_index < len(clock):
            is_close[close_index] = True
            close_index = next_close[close_index]
        earlier_closes = np.cumsum(is_close) - is_close
        previous_close = np.append(-1 - state.filled, np.flatnonzero(is_close))[
            earlier_closes
        ]
        yield pa.record_batch(
            {
                "partition_no": np.full(len(clock), chunk["partition_no"]),
                "msg_offset": chunk["offsets"],
                "batch_index": state.batch_index + earlier_closes,
                "filled": np.arange(len(clock)) - previous_close,
                "opened_at": np.append(state.opened_at, clock[is_close])[
                    earlier_closes
                ],
                "clock": clock,
                "is_close": is_close,
            }
        )


def _pack_chunks(messages: DataFrame, chunk_bits: int) -> DataFrame:
    """Aggregate each chunk into one row of sorted, deduplicated ``offsets`` and their ``times``."""
    message = struct("msg_offset", to_micros(col("sent_at")).alias("time"))
    return (
        with_chunk(messages, chunk_bits)
        .groupBy(*_CHUNK_KEY)
        .agg(sort_array(collect_set(message)).alias("messages"))
        .selectExpr(
            *_CHUNK_KEY, "messages.msg_offset AS offsets", "messages.time AS times"
        )
    )


def _restore_batch_state(last_assigned: DataFrame) -> DataFrame:
    """Derive each partition's open batch and clock from its last assigned message."""
    is_closed = col("close_reason").isNotNull()
    clock = to_micros(col("clock"))
    open_batch = struct(
        (col("batch_index") + is_closed.cast("int")).alias("batch_index"),
        when(is_closed, 0).otherwise(col("batch_position")).alias("filled"),
        when(is_closed, clock)
        .otherwise(to_micros(col("opened_at")))
        .alias("opened_at"),
    )
    return last_assigned.select(
        "partition_no", open_batch.alias("carried"), clock.alias("carried_clock")
    )


def assign_batches(
    messages: DataFrame,
    limits: BatchLimits = BatchLimits(),
    last_assigned: DataFrame | None = None,
    chunk_bits: int = CHUNK_BITS,
) -> DataFrame:
    """Compute ``ASSIGNMENT_FIELDS`` for each distinct ``(partition_no, msg_offset, sent_at)``.

    To resume from an earlier call, pass the last row per partition of its result as
    ``last_assigned``.
    """
    if last_assigned is None:
        schema = f"partition_no bigint, {ASSIGNMENT_FIELDS}"
        last_assigned = create_local_df(messages.sparkSession, [], schema)
    restored_state = _restore_batch_state(last_assigned)
    chunks = materialize(_pack_chunks(messages, chunk_bits))
    prior_clocks = (
        compute_clock_before_chunks(chunks, ["partition_no"], array_max("times"))
        .join(restored_state, "partition_no", "left")
        .selectExpr(
            *_CHUNK_KEY, "greatest(clock_before, carried_clock) AS clock_before"
        )
    )
    initial_states = (
        chunks.join(prior_clocks, _CHUNK_KEY)
        .mapInArrow(partial(_summarize_chunks, limits), _SUMMARY_SCHEMA)
        .join(restored_state, "partition_no", "left")
        .repartition("partition_no")
        .sortWithinPartitions(*_CHUNK_KEY)
        .mapInArrow(partial(_propagate_batch_state, limits), _ENTRY_SCHEMA)
    )
    chunks_with_state = chunks.join(initial_states, _CHUNK_KEY)
    assigned = chunks_with_state.mapInArrow(
        partial(_assign_within_chunks, limits), _ASSIGNED_SCHEMA
    )
    reason_expr = f"if(is_close, if(filled >= {limits.size}, 'count', 'time'), null)"
    return assigned.select(
        "partition_no",
        "msg_offset",
        "batch_index",
        expr("int(filled) AS batch_position"),
        expr(f"{reason_expr} AS close_reason"),
        from_micros(col("opened_at")).alias("opened_at"),
        from_micros(col("clock")).alias("clock"),
    )
