"""Random message log generator and a sequential reference implementation of batching."""

import random
from datetime import datetime, timedelta

from stockpot.operators.batching import BatchLimits

START = datetime(2024, 3, 10, 1, 50)


def assign_batches_sequentially(messages: list[tuple], limits: BatchLimits) -> dict:
    """Map each message's (partition, offset) to its (batch index, close reason)."""
    assignments, states = {}, {}
    for partition, offset, sent_at in sorted(set(messages)):
        batch_index, batch_size, opened_at, max_sent_at = states.get(
            partition, (1, 0, sent_at, sent_at)
        )
        batch_size = batch_size + 1
        max_sent_at = max(max_sent_at, sent_at)
        timed_out = max_sent_at - opened_at >= timedelta(seconds=limits.seconds)
        close_reason = (
            "count" if batch_size == limits.size else "time" if timed_out else None
        )
        assignments[partition, offset] = (batch_index, close_reason)
        if close_reason:
            batch_index = batch_index + 1
            batch_size = 0
            opened_at = max_sent_at
        states[partition] = (batch_index, batch_size, opened_at, max_sent_at)
    return assignments


def make_random_messages(seed: int, count: int) -> list[tuple]:
    """Generate messages with bursts, pauses, late arrivals, offset gaps, duplicates and partition skew."""
    rng, messages = random.Random(seed), []
    offset, now, interval_seconds = -40, START, 0
    for _ in range(count):
        if rng.random() < 0.02:
            interval_seconds = rng.choice([0, 0.000001, 0.5, 5, 30])
        offset += rng.choice([1] * 20 + [2, 70])
        now += timedelta(seconds=interval_seconds * rng.randrange(3))
        delay = timedelta(seconds=rng.choice([0] * 300 + [7200] * 5 + [-200]))
        messages.append((rng.choice([0, 0, 0, 0, 1, 2]), offset, now - delay))
    return rng.sample(messages + messages[::9], len(messages + messages[::9]))
