"""Current deal state maintained from a stream of daily deal snapshot files.

Each micro-batch is reduced to one row per deal (greatest date) and added to the
state table as a slice of its own, so the cost of a batch follows the batch and
not the history. The state is the newest row of each deal over all slices: late
rows of older days lose against newer ones, and a batch repeated after a restart
adds rows that change nothing. ``compact`` merges the slices from time to time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classpulse.operators.snapshots import newest_rows
from classpulse.operators.tables import read_stored, replace_slice
from classpulse.sources.schemas import struct_type

#: Slices that may gather before a run of the stream merges them.
MAX_PARTS = 32


def _parts(spark: SparkSession, state_path: str) -> DataFrame:
    return read_stored(spark, state_path, struct_type("leads").add("part", T.StringType()))


def _add(rows: DataFrame, state_path: str, cleared: list[dict] = ()) -> None:
    columns = struct_type("leads").names
    newest = newest_rows(rows.select(*columns), "deal_id", "date")
    replace_slice(newest.withColumn("part", F.lit(uuid.uuid4().hex)), state_path, ["part"], cleared)


def merge_batch(batch: DataFrame, state_path: str) -> None:
    """Add the newest row per deal of one micro-batch to the state table."""
    _add(batch, state_path)


def current_state(spark: SparkSession, state_path: str) -> DataFrame:
    """The newest row of every deal seen so far."""
    return newest_rows(_parts(spark, state_path).drop("part"), "deal_id", "date")


def compact(spark: SparkSession, state_path: str, max_parts: int = MAX_PARTS) -> None:
    """Merge the slices of the state table into one if there are more than ``max_parts``."""
    parts = _parts(spark, state_path)
    if parts.select("part").distinct().count() > max_parts:
        _add(parts, state_path, cleared=[{}])


def run_deal_state_stream(spark: SparkSession, source: str, state_path: str, checkpoint: str,
                          files_per_batch: int = 1, max_parts: int = MAX_PARTS) -> DataFrame:
    """Process every snapshot file available under ``source`` (trigger
    available-now), restartable from ``checkpoint``; returns the current state."""
    stream = (spark.readStream.schema(struct_type("leads"))
              .option("maxFilesPerTrigger", files_per_batch).parquet(source))
    q = (stream.writeStream
         .foreachBatch(lambda df, _id: merge_batch(df, state_path))
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    compact(spark, state_path, max_parts)
    return current_state(spark, state_path)
