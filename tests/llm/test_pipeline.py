"""End-to-end pipeline tests, plus query and stage tests on edge-case and empty tables."""

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from stockpot.llm import queries
from stockpot.runtime.execution import create_local_df
from tests.llm.corpora import EDGE_CASE_TEXTS, SCHEMA, prose

QUERIES = [
    queries.language_model_scores,
    queries.language_predictions,
    queries.quality_verdicts,
    queries.url_verdicts,
    queries.token_counts,
    queries.source_mix,
    queries.near_duplicates,
    queries.quality_scores,
    queries.benchmark_overlap,
    queries.shard_assignments,
]
NULLABLE_COLUMNS = set(
    "doc_id page_id component_id grown_shard rule mined_rule confidence".split()
)
CONFLICTING_COLUMNS = (
    "key _key KEY_ Score lot size copy prediction predicted lang_pred held_out words n_words "
    "n_tokens fingerprint repeat_no range_no total_before row_no Shard slot position spans quality "
    "positive count target host label verdict a.b `c"
).split()
QUESTION = prose(1000, 20)


def write_tables(spark, data_dir, rows, extra_columns=()) -> str:
    urls = [
        (doc_id, text and f"http://{lang}.example.com/en/{text[:9]}")
        for doc_id, text, lang, _ in rows
    ]
    labels = [(row[0], [1, 0, None][i % 3]) for i, row in enumerate(rows)]
    benchmark_items = [(1, QUESTION), (1, QUESTION), (None, None)] if rows else []
    tables = {
        "documents": create_local_df(spark, rows, SCHEMA),
        "pages": create_local_df(spark, urls, "page_id bigint, url string"),
        "labels": create_local_df(spark, labels, "doc_id bigint, quality int"),
        "benchmark": create_local_df(
            spark, benchmark_items, "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        extras = [lit("extra").alias(c) for c in extra_columns if c not in df.columns]
        pq.write_table(df.select("*", *extras).toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    """Tables with nulls in every column, empty and long texts, duplicate rows and IDs, and column name conflicts."""
    langs, sources = ["en", "fr", None], ["a", None]
    rows = [
        (i, prose(i, 60, langs[i % 3] or "en"), langs[i % 3], "b") for i in range(60)
    ]
    rows += [(-i, text, None, sources[i % 2]) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, prose(70), "en", "a"),
        (None, None, None, None),
        (71, QUESTION, "en", "a"),
    ]
    rows += [(72, prose(72, 150_000), "en", "a"), *rows[::4]]
    return write_tables(
        spark, tmp_path_factory.mktemp("corpus"), rows, CONFLICTING_COLUMNS
    ), len(rows)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("no-corpus"), [])


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_one_result_per_input_row(spark, awkward, empty, query):
    data_dir, row_count = awkward
    result_df = query(spark, data_dir)
    empty_df = query(spark, empty)
    rows = result_df.collect()
    assert len(rows) == row_count
    for column in set(result_df.columns) - NULLABLE_COLUMNS:
        assert all(row[column] not in (None, "extra") for row in rows)
        assert all(
            math.isfinite(row[column]) for row in rows if isinstance(row[column], float)
        )
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_schema_and_row_values(spark, awkward, stage):
    corpus_df = queries.read_corpus_table(spark, awkward[0])
    result_df = stage(spark, corpus_df, awkward[0])
    before = Counter(corpus_df.collect())
    after = Counter(result_df.collect())
    assert result_df.dtypes == corpus_df.dtypes
    assert after.keys() <= before.keys() and after != before
    assert any(row.doc_id is None for row in after) and any(
        row.lang is None for row in after
    )


def test_shard_stage_assigns_every_row(spark, awkward):
    data_dir, row_count = awkward
    corpus_df = queries.read_corpus_table(spark, data_dir)
    sharded_rows = corpus_pipeline.shard(spark, corpus_df, data_dir).collect()
    assert sorted(row.slot * 16 + row.shard for row in sharded_rows) == list(
        range(row_count)
    )
    assert {(row.position, row.lot, row["a.b"]) for row in sharded_rows} == {
        ("extra",) * 3
    }


def test_pipeline_handles_empty_corpus(spark, empty):
    assert corpus_pipeline.run(spark, empty).collect() == []


def test_pipeline_drops_bad_documents_and_keeps_clean_ones(spark, tmp_path):
    langs = ["en", "de", "fr", "es"]
    clean_rows = [
        (i, prose(i, 80, langs[i % 4]), langs[i % 4], "ab"[i % 2]) for i in range(120)
    ]
    bad_rows = [
        (200, "12345 !!!", "en", "a"),
        (201, clean_rows[0][1], "en", "b"),
        (202, clean_rows[4][1].upper().replace(" ", "\n"), "en", "b"),
        (203, f"{prose(203)} {QUESTION}", "en", "a"),
    ]
    rows = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, clean_rows + bad_rows)
    ).collect()
    # Source a's weight takes it to the two-epoch cap, leaving one epoch for source b.
    assert Counter(row[:4] for row in rows) == {
        row: 2 - row[0] % 2 for row in clean_rows
    }
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)
