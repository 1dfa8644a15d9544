"""Storage for a streaming job output: one Parquet directory per batch, merged by compaction.

    batches/period=P/batch_id=N/    one batch's output; a period is 1,800 consecutive batches
    merged/FIRST-LAST/              batches FIRST to LAST, compacted into a few files

Writing a batch needs no directory listing, so its cost does not grow with the history. A compacted
directory is committed with a single rename, after which readers skip everything it supersedes. An
interrupted compaction or a replay of a compacted batch therefore never loses or duplicates rows.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from offblock.schemas import LONG, build_schema
from offblock.sources.folders import StagingDir, entries, exists, make_folder
from offblock.sources.tables import create_small_dataframe, write_with_metrics

# One hour of 2-second batches.
BATCHES_PER_PERIOD = 1800

# Existing directories created by this process, across all histories. It may delete only these.
_own_folders: dict[str, StagingDir] = {}


@dataclass(frozen=True)
class BatchHistory:
    """Batch outputs stored under `folder`. Supports one writer and one compaction at a time."""

    spark: SparkSession
    folder: str

    def store(
        self, rows: DataFrame, batch_id: int, **metric_exprs: Column
    ) -> dict[str, int]:
        """Write a batch atomically and return its `rows` count and the requested metrics.

        Empty batches are skipped, and writing the same batch again is idempotent.
        """
        with StagingDir(self.spark, self.folder) as staging_dir:
            metrics = write_with_metrics(rows, staging_dir.path, **metric_exprs)
            if metrics["rows"]:
                self._make_period(self._period_folder(batch_id // BATCHES_PER_PERIOD))
                self._publish(staging_dir, self._batch_folder(batch_id))
        return metrics

    def read(self, schema: StructType, batch_id: int | None = None) -> DataFrame:
        """Read the stored rows with their `batch_id`, optionally for a single batch."""
        read_schema = build_schema(*schema, batch_id=LONG)
        compacted_spans = self._merged()
        if batch_id is None:
            return self._rows(
                compacted_spans,
                self._batches_from(_first_uncompacted_batch(compacted_spans)),
                read_schema,
            )
        compacted_spans = [span for span in compacted_spans if batch_id in span]
        is_uncompacted = not compacted_spans and exists(
            self.spark, self._batch_folder(batch_id)
        )
        uncompacted_ids = [batch_id] if is_uncompacted else []
        return self._rows(compacted_spans, uncompacted_ids, read_schema).where(
            col("batch_id") == batch_id
        )

    def last_batch(self) -> int | None:
        """Return the ID of the latest non-empty batch, if any."""
        first_uncompacted = _first_uncompacted_batch(self._merged())
        return max(
            self._batches_from(first_uncompacted),
            default=first_uncompacted - 1 if first_uncompacted else None,
        )

    def compact(
        self, fold: Callable[[DataFrame], DataFrame] | None = None
    ) -> list[str]:
        """Merge the batches written since the last compaction into a few files.

        If `fold` is given, it reduces the new and previously compacted rows to a single snapshot.
        Superseded directories created by this process are deleted, so any query reading them must
        be rerun. Other superseded directories are returned for their owner to delete.
        """
        compacted_spans = self._merged()
        if uncompacted_ids := self._batches_from(
            _first_uncompacted_batch(compacted_spans)
        ):
            span = range(
                0 if fold else _first_uncompacted_batch(compacted_spans),
                uncompacted_ids[-1] + 1,
            )
            df = (
                fold(self._rows(compacted_spans, uncompacted_ids))
                if fold
                else self._rows([], uncompacted_ids)
            )
            sort_columns = [
                name for name in ("batch_start", "batch_id") if name in df.columns
            ]
            with StagingDir(self.spark, self.folder) as staging_dir:
                # Sort by time so that time-range queries can skip unrelated files.
                (df if fold else df.orderBy(sort_columns)).write.parquet(
                    staging_dir.path
                )
                self._publish(staging_dir, self._merged_folder(span))
        return self._remove_superseded()

    def _rows(
        self,
        compacted_spans: list[range],
        uncompacted_ids: list[int],
        schema: StructType | None = None,
    ) -> DataFrame:
        """Union compacted and uncompacted batches, inferring the schema if none is given."""

        def read_folders(folders: list[str], **options: str) -> DataFrame:
            df = self.spark.read.load(folders, "parquet", schema, **options).drop(
                "period"
            )
            return df.withColumn("batch_id", col("batch_id").cast("long"))

        dfs = (
            [read_folders([*map(self._merged_folder, compacted_spans)])]
            if compacted_spans
            else []
        )
        if uncompacted_ids:
            dfs.append(
                read_folders(
                    [*map(self._batch_folder, uncompacted_ids)],
                    basePath=f"{self.folder}/batches",
                )
            )
        return reduce(
            DataFrame.unionByName,
            dfs or [create_small_dataframe(self.spark, [], schema)],
        )

    def _all_merged(self) -> list[range]:
        names = entries(self.spark, f"{self.folder}/merged", "*-*")
        return [
            range(int(first), int(last) + 1)
            for first, last in (n.split("-") for n in names)
        ]

    def _merged(self) -> list[range]:
        """Return the sorted compacted batch ranges, excluding any superseded by a wider range."""
        active_spans: list[range] = []
        for span in sorted(
            self._all_merged(), key=lambda span: (span.start, -span.stop)
        ):
            if span.start >= _first_uncompacted_batch(active_spans):
                active_spans.append(span)
        return active_spans

    def _periods(self) -> list[int]:
        return _numbered(self.spark, f"{self.folder}/batches", "period=")

    def _batches_from(self, first: int) -> list[int]:
        """Return the batch IDs >= `first` that have a directory. Earlier periods are not listed."""
        periods = (
            period
            for period in self._periods()
            if period >= first // BATCHES_PER_PERIOD
        )
        ids_per_period = (
            _numbered(self.spark, self._period_folder(p), "batch_id=") for p in periods
        )
        return [
            batch_id
            for batch_ids in ids_per_period
            for batch_id in batch_ids
            if batch_id >= first
        ]

    def _remove_superseded(self) -> list[str]:
        active_spans = self._merged()
        superseded = [
            *(
                self._merged_folder(span)
                for span in set(self._all_merged()) - set(active_spans)
            ),
            *(
                self._batch_folder(n)
                for n in self._batches_from(0)
                if n < _first_uncompacted_batch(active_spans)
            ),
        ]
        unowned_folders = sorted(
            folder for folder in superseded if not _remove_if_owned(folder)
        )
        for period in self._periods():
            folder = self._period_folder(period)
            is_fully_compacted = (
                period < _first_uncompacted_batch(active_spans) // BATCHES_PER_PERIOD
            )
            if is_fully_compacted and not entries(self.spark, folder, "*"):
                _remove_if_owned(folder)
        return unowned_folders

    def _make_period(self, folder: str) -> None:
        if not exists(self.spark, folder):
            with StagingDir(self.spark, self.folder) as staging_dir:
                make_folder(self.spark, staging_dir.path)
                self._publish(staging_dir, folder)

    def _publish(self, staging_dir: StagingDir, folder: str) -> None:
        if staging_dir.publish(folder.removeprefix(f"{self.folder}/")):
            _own_folders[folder] = staging_dir

    def _period_folder(self, period: int) -> str:
        return f"{self.folder}/batches/period={period:09}"

    def _batch_folder(self, batch_id: int) -> str:
        return f"{self._period_folder(batch_id // BATCHES_PER_PERIOD)}/batch_id={batch_id:012}"

    def _merged_folder(self, span: range) -> str:
        return f"{self.folder}/merged/{span[0]:012}-{span[-1]:012}"


def _first_uncompacted_batch(compacted_spans: list[range]) -> int:
    """Return the ID of the first batch that has not been compacted."""
    return compacted_spans[-1].stop if compacted_spans else 0


def _numbered(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    return [
        int(name.removeprefix(prefix)) for name in entries(spark, folder, f"{prefix}*")
    ]


def _remove_if_owned(folder: str) -> bool:
    if is_owned := folder in _own_folders:
        _own_folders[folder].remove()
        del _own_folders[folder]
    return is_owned
