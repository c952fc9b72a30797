"""Small test corpora. All texts, including the low-quality and edge-case ones, are synthetic."""

import random
import re
import string

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stockpot.llm import expected
from stockpot.runtime.execution import create_local_df

SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "en": "th er an ing ed wh sh ly".split(),
    "de": "sch ein ung keit ü pf tz ber".split(),
    "fr": "eau é oi aux è ment ç ier".split(),
    "es": "ción ñ ado ll ue os ez rr".split(),
    "ja": "の は を た に が る で".split(),
}
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed: int, length: int = 80, lang: str = "en") -> str:
    """Generate a text of ``length`` random words from a language's syllables."""
    rng = random.Random(seed)
    syllable_counts = rng.choices((1, 2, 3, 4), k=length)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=count)) for count in syllable_counts
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "One",
    "Two WORDS",
    "123 456 !?",
    "ÉCLAIR Éclair éclair İ K",
    "no\xa0break\u2028line\x1cunit\x85next\u3000wide",
    "🌶 🌶 🌶 🌶\x00nul e\u0301",
    "same line\nsame line\r\nsame line\n\n \n \n",
    "it's <|endoftext|> we'll   go \n\n 'S<|endoftext|>",
    "x" * 30_000,
]


def words_of(text: str | None, lowercase: bool = True) -> list[str]:
    """Split text on ASCII whitespace, lowercasing ASCII letters by default."""
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.translate(_LOWER) if lowercase else text
    )


def make_corpus(
    spark: SparkSession, texts, lang: str = "en", source: str = "web"
) -> DataFrame:
    """Create a documents DataFrame with one language and source, and sequential IDs from 0."""
    return create_local_df(
        spark, [(i, text, lang, source) for i, text in enumerate(texts)], SCHEMA
    )


def run_reference_sql(name: str, **tables: pa.Table) -> list[dict]:
    """Run the named reference SQL in DuckDB against the given tables."""
    with duckdb.connect() as conn:
        for table_name, table in tables.items():
            conn.register(table_name, table)
        return conn.sql(expected.read_sql(name)).to_arrow_table().to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
