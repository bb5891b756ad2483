"""Report ingest over grid files arriving in a landing folder.

Every landed file holds the cells of whole reports; each micro-batch is
parsed and merged exactly as the batch ingest does, with the same ledger.
Stream progress lives in the checkpoint and the ledger skips files already
processed, so a stop and restart never applies a file twice. Files count in
the order in which they were landed, also within a micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.operators.tables import read_stored
from classpulse.plans.reports import LEDGER_SCHEMA, ingest_reports
from classpulse.sources.schemas import struct_type

GRID_SCHEMA = "file_id string, row_idx int, " + ", ".join(f"c{i} string" for i in range(41))


def run_report_stream(spark: SparkSession, landing: str, store_path: str, ledger_path: str,
                      checkpoint: str, files_per_batch: int = 8) -> DataFrame:
    """Ingest every grid file available under ``landing`` (trigger
    available-now) and return the stored exit events."""
    stream = (spark.readStream.schema(GRID_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(landing)
              .select("*", F.col("_metadata.file_modification_time").alias("arrived_at")))
    q = (stream.writeStream
         .foreachBatch(lambda df, _id: ingest_reports(spark, df, store_path, ledger_path))
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return read_stored(spark, store_path, struct_type("exit_events"))


def failed_files(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Files the ledger marks as failed, for reporting."""
    return read_stored(spark, ledger_path, LEDGER_SCHEMA).filter(F.col("status") == "error")
