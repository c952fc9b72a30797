"""Five-stage pipeline that turns a raw corpus into shuffled training shards.

Each stage reads the previous stage's output. The first four select rows without modifying them and
preserve all input columns, regardless of name; the last adds the shard assignment. Every stage
accepts an empty table. Rows are never dropped for having a null language, source or id.
"""

from pyspark.sql import DataFrame, SparkSession

from stockpot.llm.decontamination import Contamination
from stockpot.llm.language_id import filter_identified
from stockpot.llm.queries import (
    SHARDS,
    read_corpus_table,
    fit_default_identifier,
    plan_default_mix,
)
from stockpot.llm.sharding import assign_shards
from stockpot.llm.simhash import drop_near_duplicates
from stockpot.runtime.storage import new_scratch_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null or has no letters, or whose language is uncertain."""
    return filter_identified(docs, fit_default_identifier(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark."""
    return Contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    ).without_documents()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample using the default source mix. Each document appears zero, one or two times."""
    return plan_default_mix(docs).apply(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, its own ``row_no``, ``shard`` and ``slot``."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each stage's output to shared storage as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs
