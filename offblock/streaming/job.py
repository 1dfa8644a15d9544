"""Checkpointing, triggers and restart-safe outputs shared by all streaming jobs."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from offblock.sources.folders import entries, exists
from offblock.sources.tables import read_parquet_or_empty
from offblock.sources.topics import DeliveryId
from offblock.streaming.history import BATCHES_PER_PERIOD, BatchHistory

log = logging.getLogger(__name__)

BATCH_INTERVAL = "2 seconds"

# Per-batch metrics, such as {"received": 120, "rejected": 3}. Always includes `received`.
BatchCounts = Mapping[str, int]

# Maps an output name to the function that reduces it to a single snapshot during compaction.
Reducers = Mapping[str, Callable[[DataFrame], DataFrame]]


def log_batch(batch_id: int, counts: BatchCounts) -> None:
    """Log a batch's counts. This is the default `on_batch` callback."""
    log.info(
        "batch %d: %s", batch_id, ", ".join(f"{name} {n}" for name, n in counts.items())
    )


@dataclass(frozen=True)
class StreamJob:
    """Storage location and run settings for a streaming job.

    `folder` holds the checkpoint and outputs, so restarting with the same folder resumes the job.
    A micro-batch is triggered every `interval` indefinitely; with `drain`, the job instead stops
    after processing the data available at startup. `on_batch` receives the ID and counts of each
    non-empty batch, after its outputs are written and before it is committed. Outputs are compacted
    every `compact_every` batches; set it to 0 to compact only through explicit `compact` calls.
    """

    folder: str
    drain: bool = False
    interval: str = BATCH_INTERVAL
    on_batch: Callable[[int, BatchCounts], None] = log_batch
    compact_every: int = BATCHES_PER_PERIOD

    def each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], BatchCounts],
        output_mode: str = "append",
        folds: Reducers | None = None,
    ) -> StreamingQuery:
        """Start calling `handler` on each micro-batch. The last batch is replayed after a crash."""
        self._check_position(stream.sparkSession)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            counts = handler(batch_df, batch_id)
            if counts["received"]:
                self.on_batch(batch_id, counts)
            if self.compact_every and (batch_id + 1) % self.compact_every == 0:
                self.compact(batch_df.sparkSession, folds)

        return (
            self._writer(stream)
            .outputMode(output_mode)
            .foreachBatch(process_batch)
            .start()
        )

    def append(
        self, stream: DataFrame, output: str, split_by: str | None = None
    ) -> StreamingQuery:
        """Start appending the stream to a Parquet table with exactly-once semantics."""
        return self._writer(stream).start(
            self.path(output), "parquet", partitionBy=split_by
        )

    def store(
        self, rows: DataFrame, output: str, batch_id: int, **metric_exprs: Column
    ) -> BatchCounts:
        """Write a batch idempotently and return its row count and the requested metrics."""
        return BatchHistory(rows.sparkSession, self.path(output)).store(
            rows, batch_id, **metric_exprs
        )

    def compact(self, spark: SparkSession, folds: Reducers | None = None) -> list[str]:
        """Compact each output's batches into a few files without changing query results.

        Returns the superseded directories created by other processes. They are no longer read and
        are safe to delete, but the library only deletes directories that this process created.
        """
        unowned_folders = []
        for output in self._outputs(spark):
            unowned_folders += BatchHistory(spark, self.path(output)).compact(
                (folds or {}).get(output)
            )
        log.info(
            "compacted %s; %d superseded folders are left",
            self.folder,
            len(unowned_folders),
        )
        return unowned_folders

    def read(self, spark: SparkSession, output: str, schema: StructType) -> DataFrame:
        """Read the rows written so far by `append`."""
        return read_parquet_or_empty(spark, self.path(output), schema)

    def read_batches(
        self,
        spark: SparkSession,
        output: str,
        schema: StructType,
        batch_id: int | None = None,
    ) -> DataFrame:
        """Read the rows written by `store` with their `batch_id`, optionally for a single batch."""
        return BatchHistory(spark, self.path(output)).read(schema, batch_id)

    def last_batch(self, spark: SparkSession, output: str) -> int | None:
        """Return the ID of the latest batch written by `store`, if any."""
        return BatchHistory(spark, self.path(output)).last_batch()

    def path(self, output: str) -> str:
        """Return the directory path for an output."""
        return f"{self.folder}/{output}"

    def _outputs(self, spark: SparkSession) -> list[str]:
        """List the outputs written by `store`."""
        names = entries(spark, self.folder, "*")
        return [name for name in names if exists(spark, f"{self.path(name)}/batches")]

    def _check_position(self, spark: SparkSession) -> None:
        """Raise if the job has outputs but no checkpoint.

        Batch IDs would restart at 0, and new batches would be discarded as duplicates.
        """
        checkpoint = self.path("checkpoint")
        if not exists(spark, checkpoint) and self._outputs(spark):
            raise FileNotFoundError(
                f"{checkpoint} is gone; restore it or use a new job folder"
            )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        trigger = (
            {"availableNow": True} if self.drain else {"processingTime": self.interval}
        )
        writer = stream.writeStream.option(
            "checkpointLocation", self.path("checkpoint")
        )
        return writer.trigger(**trigger)


def get_delivery_id(batch_df: DataFrame, batch_id: int) -> DeliveryId:
    """Return an idempotency key for the current batch that is stable across restarts."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    if query_id is None:
        raise RuntimeError(
            "a delivery can only be named on the thread that handles its batch"
        )
    return DeliveryId(query_id, batch_id)
