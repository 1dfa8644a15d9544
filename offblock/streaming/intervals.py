"""Count messages per 2-second event-time window, regardless of when they arrive.

A streaming window aggregation would need either a watermark, which drops late messages, or
unbounded state. These reports are stateless: each micro-batch writes partial counts keyed by
`batch_start`, and the partial counts for each window are summed at read time.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType, TimestampType

from offblock.functions.columns import alias_columns, sum_columns
from offblock.schemas import LONG, SCORED_SCHEMA, build_schema, select_fields
from offblock.streaming.job import BATCH_INTERVAL, BatchCounts, StreamJob


def batch_start(window_duration: str = BATCH_INTERVAL) -> Column:
    """Return the start of the tumbling window that contains `sent_at`."""
    return window("sent_at", window_duration)["start"].alias("batch_start")


@dataclass(frozen=True)
class IntervalReport:
    """Message counts grouped by `sent_at` window and `keys`, which are `SCORED_SCHEMA` columns.

    `counts` maps each output to the column whose non-null values it counts, or `*` for all rows.
    """

    keys: tuple[str, ...]
    counts: Mapping[str, str]
    width: str = BATCH_INTERVAL

    @property
    def fields(self) -> StructType:
        """The message fields required by the report."""
        required_columns = {*self.keys, *self.counts.values()}
        return select_fields(
            SCORED_SCHEMA,
            (name for name in SCORED_SCHEMA.names if name in required_columns),
        )

    def start(self, stream: DataFrame, job: StreamJob) -> StreamingQuery:
        """Start aggregating a stream that contains `sent_at` and the report's `fields`."""
        windowed_df = stream.select(batch_start(self.width), *self.fields.names)
        count_columns = {**self.counts, "received": "*"}
        count_exprs = {name: count(column) for name, column in count_columns.items()}
        metric_exprs = {name: F.sum(name) for name in count_columns}

        def process_batch(batch_df: DataFrame, batch_id: int) -> BatchCounts:
            counts_df = batch_df.groupBy("batch_start", *self.keys).agg(
                *alias_columns(**count_exprs)
            )
            # Sort by time so that time-range queries can skip the rest of each file.
            sorted_df = counts_df.sortWithinPartitions("batch_start")
            metrics = job.store(sorted_df, "intervals", batch_id, **metric_exprs)
            return {name: metrics[name] for name in count_exprs}

        return job.each_batch(windowed_df, process_batch)

    def read(self, spark: SparkSession, job: StreamJob) -> DataFrame:
        """Sum the partial counts into one row per non-empty window and group."""
        key_schema = build_schema(
            *build_schema(batch_start=TimestampType()),
            *select_fields(SCORED_SCHEMA, self.keys)
        )
        schema = build_schema(*key_schema, **dict.fromkeys(self.counts, LONG))
        partial_counts = job.read_batches(spark, "intervals", schema)
        return partial_counts.groupBy(key_schema.names).agg(*sum_columns(*self.counts))


def prediction_report_by(*keys: str) -> IntervalReport:
    """Build a report that counts non-null predictions by window, `keys` and predicted class."""
    return IntervalReport((*keys, "pred_dtree"), {"n": "pred_dtree"})


RECEIVED_REPORT = IntervalReport((), {"received": "*"})
PREDICTIONS_REPORT = IntervalReport(("pred_dtree",), {"n": "*"})
PREDICTED_AND_ACTUAL_REPORT = IntervalReport(
    ("origin", "label", "pred_dtree"), {"n_pred": "pred_dtree", "n_label": "label"}
)
