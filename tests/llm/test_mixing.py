"""Tests for source mixing, checked against a reference weighted fair queue."""

import random
from collections import Counter
from itertools import accumulate

import pytest

from stockpot.llm.columns import random_fraction
from stockpot.llm.mixing import cycling_weights, named_weights, plan_mix
from stockpot.llm.queries import plan_default_mix
from stockpot.runtime.execution import create_local_df
from tests.llm.corpora import SCHEMA
from tests.settings import setting

# Sorted by code point, nulls last.
SOURCES = ["", "Z", "a", "hot", "\uff21", "\U0001f336", None]
WEIGHTS = dict(zip(SOURCES, [3, 1, 2] * 3))


def make_sized_corpus(spark, rows):
    return create_local_df(
        spark,
        [(doc_id, "w " * size, None, source) for doc_id, size, source in rows],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(1)
    sources = rng.choices(SOURCES, [1, 3, 1, 9, 1, 2, 2], k=900)
    return make_sized_corpus(
        spark, [(i, rng.randrange(30), source) for i, source in enumerate(sources)]
    )


@pytest.fixture(scope="module")
def mix(texts):
    return plan_default_mix(texts)


def compute_redistributed_targets(sizes: dict) -> dict:
    capped = {}
    while True:
        weights = {source: WEIGHTS[source] for source in sizes if source not in capped}
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        newly_capped = {
            source: 2 * sizes[source]
            for source in weights
            if scale * weights[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in weights.items()
            }
        capped |= newly_capped


def test_sampled_sizes_approximate_redistributed_targets(mix):
    rows = mix.usage().collect()
    sizes = Counter()
    sampled_sizes = Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = compute_redistributed_targets(sizes)
    assert len(rows) == 900 and 0 < sum(
        targets[s] == 2 * sizes[s] for s in sizes
    ) < len(sizes)
    for row in rows:
        assert row.source_size == sizes[row.source] and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        assert row.target == pytest.approx(targets[row.source])
    assert sampled_sizes == pytest.approx(targets, abs=30)


def test_schedule_matches_reference_fair_queue(mix):
    shuffled = (
        mix.documents.filter("size > 0").orderBy(random_fraction(0, "key")).collect()
    )
    entries = []
    for source_index, source in enumerate(SOURCES):
        queue = [row for row in shuffled if row.source == source] * 2
        for row, cumulative_size in zip(queue, accumulate(row.size for row in queue)):
            entries.append(
                (cumulative_size / row.target, source_index, row.doc_id, row.size)
            )
    entries.sort()
    budget = 1.5 * sum(row.size for row in shuffled)
    end_positions = accumulate(entry[3] for entry in entries)
    expected = [
        (entry[2], end) for entry, end in zip(entries, end_positions) if end <= budget
    ]
    actual = mix.schedule.orderBy("position").select("doc_id", "position").collect()
    assert list(map(tuple, actual)) == expected


def test_mix_depends_on_seed_but_not_partitioning(spark, texts, mix):
    def count_copies(plan):
        return Counter(row.doc_id for row in plan.apply(texts).collect())

    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        assert count_copies(plan_default_mix(texts.repartition(7))) == count_copies(mix)
    assert count_copies(mix) == Counter(row.doc_id for row in mix.schedule.collect())
    assert count_copies(
        plan_mix(texts, cycling_weights((3, 1, 2)), 1.5, 2, seed=1)
    ) != count_copies(mix)


def test_handles_unweighted_sources_empty_texts_and_duplicate_rows(spark):
    rows = [
        (1, 5, "a"),
        (1, 5, "a"),
        (None, 3, None),
        (2, 0, "a"),
        (3, 0, "void"),
        (4, 9, "out"),
    ]
    corpus_df = make_sized_corpus(spark, rows)
    plan = plan_mix(
        corpus_df, named_weights({"a": 1, None: 1, "void": 5}), 10, max_epochs=3
    )
    assert Counter(row.doc_id for row in plan.apply(corpus_df).collect()) == {
        1: 6,
        None: 3,
    }
    targets = dict(plan.sources.select("source", "target").collect())
    assert targets == {"a": 30, None: 9, "void": 0, "out": 0}
