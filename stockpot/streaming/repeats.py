"""Stream deduplication that handles out-of-order and arbitrarily late duplicates."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf, struct

from stockpot.sources.topic import MESSAGE_KEY, decode


def deduplicate_stream(stream_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep the first row for each key. There is no watermark, so state is never evicted.

    Unlike static DataFrames, streams are shuffled before any duplicates are dropped. Deduplicating
    within each Arrow batch first prevents a hot key from overloading a single task.
    """

    @pandas_udf("boolean")
    def is_first_in_batch(keys: pd.DataFrame) -> pd.Series:
        return ~keys.duplicated()

    locally_deduped_df = stream_df.where(
        is_first_in_batch.asNondeterministic()(struct(*key_cols))
    )
    return locally_deduped_df.dropDuplicates(list(key_cols))


def extract_message_texts(messages_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the key, ``ner`` and ``extra_cols`` of deduplicated messages with non-null ``ner``."""
    recipes_df = decode(messages_df, ["ner"]).where("ner IS NOT NULL")
    return deduplicate_stream(
        recipes_df.select(*MESSAGE_KEY, "ner", *extra_cols), MESSAGE_KEY
    )
