"""Incrementally load new batch files into the training table."""

from pyspark.sql import DataFrame, SparkSession

from stockpot.models.cleaner import Cleaner
from stockpot.sources.batch_files import find_broken_files, explode_records, parse_files
from stockpot.streaming.job import StreamJob
from stockpot.streaming.tables import AppendTable

_FIELDS = ("title", "ner")


class TrainingTableLoader(StreamJob):
    """Appends each new file's usable records to ``records`` and lists corrupt files in ``broken``.

    Expects a stream with one ``(file_name, content)`` row per file, as from a ``FolderWatcher``.
    """

    def __init__(self, spark: SparkSession, folder: str, cleaner: Cleaner = Cleaner()):
        super().__init__(spark, folder)
        self.cleaner = cleaner
        schema = "file_name string, record_no int, title string, ner string, tokens array<string>"
        self.records = AppendTable(spark, f"{folder}/records", schema)
        self.broken = AppendTable(
            spark, f"{folder}/broken", "file_name string, file_bytes bigint"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Parse each input file."""
        return parse_files(stream_df, _FIELDS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the usable records and the names of any corrupt files."""
        self.records.append(
            self.cleaner.usable(explode_records(batch_df, _FIELDS)), batch_id
        )
        self.broken.append(find_broken_files(batch_df), batch_id)
