"""Test benchmark overlap against reference SQL and hand-computed results, using synthetic items."""

import random

import pyarrow.parquet as pq
import pytest

from stockpot.llm import queries
from stockpot.llm.decontamination import Contamination
from stockpot.runtime.execution import create_local_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, run_reference_sql

ITEM_SCHEMA = "item_id bigint, text string"
PASSAGE = " ".join(f"w{i}" for i in range(15))


@pytest.fixture(scope="module")
def benchmark(spark, sample_dir):
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, 995),
        (None, "same line"),
        (7, "ONE"),
        (7, "ONE"),
        (8, "of the"),
    ]
    sample = queries.read_corpus_table(spark, sample_dir, "benchmark")
    return sample.union(create_local_df(spark, edge_cases, ITEM_SCHEMA))


def assert_query_matches_sql(spark, folder, **dfs):
    tables = {name: df.toArrow() for name, df in dfs.items()}
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    expected = run_reference_sql("benchmark_overlap", **tables)
    assert {row["contaminated"] for row in expected} == {False, True}
    assert_same_rows(
        collect_rows(queries.benchmark_overlap(spark, str(folder))), expected
    )


def test_sample_matches_reference_sql(spark, documents, benchmark, tmp_path):
    assert_query_matches_sql(spark, tmp_path, documents=documents, benchmark=benchmark)


def test_nested_and_overlapping_ngrams_of_all_lengths(spark, tmp_path):
    rng = random.Random(1)

    def generate_text(length: int) -> str:
        return " ".join(rng.choices("ab", k=length))

    items = create_local_df(
        spark, [(i, generate_text(5 + i)) for i in range(40)], ITEM_SCHEMA
    )
    corpus = make_corpus(spark, map(generate_text, range(150)))
    assert_query_matches_sql(spark, tmp_path, documents=corpus, benchmark=items)


def test_report_is_unchanged_when_benchmark_exceeds_broadcast_limit(
    documents, benchmark
):
    within_limit, over_limit = (
        collect_rows(
            Contamination(documents, benchmark, max_broadcast_hashes=limit).report()
        )
        for limit in (10**6, 250)
    )
    assert_same_rows(over_limit, within_limit)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    twelve_words = " ".join(PASSAGE.split()[:12])
    corpus = make_corpus(
        spark, [PASSAGE + " x" * 285, PASSAGE + " x" * 286, twelve_words, None]
    )
    contamination = Contamination(
        corpus, create_local_df(spark, [(10, PASSAGE), (9, PASSAGE)], ITEM_SCHEMA)
    )
    report = contamination.report().orderBy("doc_id").collect()
    assert [(row.n_hit, row.item_ids) for row in report] == [(15, ["10", "9"])] * 2 + [
        (0, [])
    ] * 2
    assert sorted(contamination.without_documents().collect()) == corpus.collect()[1:]


def test_removes_matched_spans_and_preserves_other_text(spark):
    upper_passage = PASSAGE.upper().replace(" ", ",\n")
    texts = [
        f"(Keep É) {upper_passage}! Keep; Red-fox red fox?",
        "..red fox",
        "A red  hen ",
        None,
    ]
    items = create_local_df(spark, [(1, PASSAGE), (2, "red fox")], ITEM_SCHEMA)
    cleaned = (
        Contamination(make_corpus(spark, texts), items)
        .without_spans()
        .orderBy("doc_id")
    )
    assert [row.text for row in cleaned.collect()] == [
        "(Keep É) Keep; ",
        "..",
        "A red  hen ",
        None,
    ]


def test_empty_benchmark_has_no_matches(spark):
    corpus = make_corpus(spark, ["one two", ""])
    report = (
        Contamination(corpus, create_local_df(spark, [], ITEM_SCHEMA))
        .report()
        .orderBy("doc_id")
    )
    assert [row[1:] for row in report.collect()] == [
        (2, 0, [], [], False),
        (0, 0, [], [], False),
    ]
