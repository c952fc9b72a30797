"""Tokenize ingredient text and remove stop words.

*Tokens* are a text's distinct cleaned words, and a row with at least one token is *usable*. *Terms*
are the tokens left after stop word removal; a usable row may have none.
"""

import json
import re
from dataclasses import asdict, dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull
from pyspark.sql.types import ArrayType

from stockpot.functions import text
from stockpot.functions.columns import with_pushdown_barrier
from stockpot.runtime.execution import collect_at_most

MAX_STOP_WORDS = 50_000


@dataclass(frozen=True)
class Cleaner:
    """A model's cleaning rules and stop words, saved with the model and reused for scoring."""

    stop_words: frozenset[str] = frozenset()
    rules: text.CleaningRules = text.DEFAULT_RULES

    @classmethod
    def english(cls) -> "Cleaner":
        """Create a cleaner with Spark's default English stop words."""
        return cls(frozenset(StopWordsRemover.loadDefaultStopWords("english")))

    @classmethod
    def from_table(cls, stop_words_df: DataFrame) -> "Cleaner":
        """Create a cleaner with the stop words in a DataFrame's ``word`` column."""
        rows = collect_at_most(
            stop_words_df.select("word"), MAX_STOP_WORDS, "stop words"
        )
        return cls(frozenset(row.word for row in rows if row.word))

    @classmethod
    def from_json(cls, payload: str) -> "Cleaner":
        """Deserialize the output of ``to_json``. Missing rules use their defaults."""
        fields = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in json.loads(payload).items()
        }
        return cls(
            frozenset(fields.pop("stop_words", ())), text.CleaningRules(**fields)
        )

    def to_json(self) -> str:
        """Serialize the stop words and all rules as one JSON object."""
        return json.dumps({"stop_words": sorted(self.stop_words), **asdict(self.rules)})

    def tokens(self, df: DataFrame, column: str) -> Column:
        """Return the sorted tokens of a column of text or phrase arrays."""
        is_array = isinstance(df.schema[column].dataType, ArrayType)
        return (text.list_tokens if is_array else text.text_tokens)(
            col(column), self.rules
        )

    def terms(self) -> Column:
        """Return the ``tokens`` column with stop words removed, ignoring their case."""
        # Only stop words that are valid tokens can match, and those need no SQL escaping.
        lowercased = {word.lower() for word in self.stop_words}
        literals = sorted(
            f"'{word}'" for word in lowercased if re.fullmatch("[a-z0-9-]+", word)
        )
        if not literals:
            return col("tokens")
        return expr(f"filter(tokens, token -> token NOT IN ({', '.join(literals)}))")

    def clean(self, df: DataFrame, column: str = "ner") -> DataFrame:
        """Add sorted ``tokens`` and ``terms`` arrays from a column of text or phrase arrays."""
        tokens = with_pushdown_barrier(self.tokens(df, column))
        return df.withColumn("tokens", tokens).withColumn("terms", self.terms())

    def usable(self, df: DataFrame, column: str = "ner") -> DataFrame:
        """Clean the rows and keep those with at least one token."""
        return self.clean(df.filter(isnotnull(column)), column).filter(
            "size(tokens) > 0"
        )
