"""A streaming source for a growing folder of batch files that scales to any number of files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from stockpot.functions.file_names import is_batch_file
from stockpot.runtime import storage
from stockpot.sources.files import LISTING_SCHEMA, FileSet, repartition_listing
from stockpot.streaming.tables import AppendTable, list_deliveries

# Each ledger part file lists at most a few thousand input files, or about 128 MB of input.
PARTS_PER_DELIVERY = 256


class FolderWatcher:
    """Lists a folder on the executors, records new batch files in a ledger, and streams the ledger.

    Spark's file source would list and track every batch file on the driver, and would skip empty
    files. Here it tracks only the ledger's part files. Only one process may poll at a time.
    """

    def __init__(self, spark: SparkSession, folder: str, ledger_folder: str):
        self.spark = spark
        self.files = FileSet(spark, folder)
        self.ledger = AppendTable(spark, ledger_folder, LISTING_SCHEMA)
        storage.make_folder(spark, ledger_folder)

    def poll(self) -> None:
        """Record files added since the last poll in the ledger."""
        batch_id = len(list_deliveries(self.spark, self.ledger.folder))
        with storage.temporary_checkpoints(self.spark):
            listing = self.files.listing().filter(is_batch_file(col("file_name")))
            new_files = storage.materialize(
                listing.join(self.ledger.read(), "file_name", "left_anti")
            )
            if not new_files.isEmpty():
                self.ledger.append(repartition_listing(new_files), batch_id)

    def keep_polling(self, interval: str) -> StreamingQuery:
        """Poll at an interval such as '30 seconds' until the returned query is stopped."""
        ticks = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        writer = ticks.writeStream.foreachBatch(lambda *_: self.poll())
        checkpoint_path = storage.new_scratch_path(self.spark, "polls")
        return writer.trigger(processingTime=interval).start(
            checkpointLocation=checkpoint_path
        )

    def stream(self, parts_per_batch: int = PARTS_PER_DELIVERY) -> DataFrame:
        """Poll once, then stream every file listed in the ledger as ``(file_name, content)``."""
        self.poll()
        reader = self.spark.readStream.schema(LISTING_SCHEMA).options(
            recursiveFileLookup=True, maxFilesPerTrigger=parts_per_batch
        )
        return self.files.contents(reader.parquet(self.ledger.folder))
