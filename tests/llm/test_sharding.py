"""Tests for the Feistel permutation, shard assignment and shard write/read round trips."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from stockpot.llm import queries
from stockpot.llm.sharding import assign_shards, permute, write_shards
from tests.llm.corpora import get_physical_plan


def collect_permutation(spark, count: int, seed: int = 0) -> np.ndarray:
    return (
        spark.range(count)
        .select(permute(col("id"), count, seed))
        .toArrow()[0]
        .to_numpy()
    )


@pytest.mark.parametrize("count", [0, 1, 2, 3, 5, 16, 17, 101, 10_001])
def test_permutation_contains_each_index_once(spark, count):
    assert sorted(collect_permutation(spark, count)) == list(range(count))


def test_permutation_is_uncorrelated_and_depends_on_seed(spark):
    first = collect_permutation(spark, 10_001)
    second = collect_permutation(spark, 10_001, seed=1)
    for other in (np.arange(10_001), np.roll(first, 1), second):
        assert abs(np.corrcoef(first, other)[0, 1]) < 0.04


def test_permutation_does_not_overflow_at_a_trillion_rows(spark):
    count = 10**12 + 1
    permuted_ids = (
        spark.range(count - 2000, count).select(permute(col("id"), count)).toArrow()[0]
    )
    assert len(set(permuted_ids.to_pylist())) == 2000 and all(
        0 <= i < count for i in permuted_ids.to_pylist()
    )


def test_shards_are_balanced_contiguous_and_independent_of_partitioning(documents):
    duplicates_df = documents.filter("doc_id < 20")
    corpus_df = documents.union(duplicates_df).union(
        duplicates_df.withColumn("lang", lit("other"))
    )
    sharded_rows, repartitioned_rows = (
        assign_shards(corpus_df.repartition(n), 7).collect() for n in (1, 5)
    )
    assert sorted(row.slot * 7 + row.shard for row in sharded_rows) == list(
        range(corpus_df.count())
    )
    assert Counter(sharded_rows) == Counter(repartitioned_rows)
    assert Counter(row[:4] for row in sharded_rows) == Counter(
        map(tuple, corpus_df.collect())
    )


def test_written_shards_contain_every_text_in_slot_order(documents, tmp_path):
    sharded_df = assign_shards(documents, 3)
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=25)
    files = sorted((tmp_path / "shards").glob("*/*/*.parquet"))
    stored_texts = [
        text
        for file in files
        for text in pq.ParquetFile(file).read()["text"].to_pylist()
    ]
    assert len(files) == 9
    assert stored_texts == [
        row.text for row in sharded_df.orderBy("shard", "slot").collect()
    ]


def test_shard_assignments_report_metadata_for_each_document(spark, sample_dir):
    texts = dict(
        queries.read_corpus_table(spark, sample_dir).select("doc_id", "text").collect()
    )
    result_df = queries.shard_assignments(spark, sample_dir)
    assert "Python" not in get_physical_plan(result_df)
    for row in result_df.collect():
        encoded = (texts.pop(row.doc_id) or "").encode()
        assert (row.size, row.text_crc32) == (len(encoded) + 1, zlib.crc32(encoded))
        assert (row.law, row.grown_shard) == ("rows", None) and 0 <= row.shard < 16
    assert not texts
