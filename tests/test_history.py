"""Tests for compaction of streaming job output. All messages are synthetic."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from offblock.schemas import LONG, build_schema
from offblock.sources.folders import StagingDir
from offblock.sources.topics import MessageLog
from offblock.streaming import history as history_module
from offblock.streaming import reporting, upserting
from offblock.streaming.history import BATCHES_PER_PERIOD, BatchHistory
from offblock.streaming.job import StreamJob
from tests.helpers import to_multiset, deliver, collect_as_dicts, message, scored_flight

ID_SCHEMA = build_schema(id=LONG)
BATCH_IDS = (0, 1, BATCHES_PER_PERIOD, 2 * BATCHES_PER_PERIOD + 5)


@pytest.fixture
def history(spark, tmp_path):
    batch_history = BatchHistory(spark, str(tmp_path))
    for batch_id in BATCH_IDS:
        batch_history.store(spark.range(2), batch_id)
    return batch_history


@pytest.fixture
def log(spark, tmp_path):
    return MessageLog(spark, str(tmp_path / "log"))


@pytest.fixture
def job(tmp_path):
    return StreamJob(str(tmp_path / "job"), drain=True)


def list_parquet_files(directory):
    return list(Path(directory).rglob("*.parquet"))


def count_stored_rows(directory):
    return sum(
        pq.read_metadata(file).num_rows for file in list_parquet_files(directory)
    )


def assert_contains_batches(history, batch_ids):
    assert sorted(history.read(ID_SCHEMA).collect()) == sorted(
        (row_id, batch_id) for batch_id in batch_ids for row_id in (0, 1)
    )


def crash(*_):
    raise OSError("power cut")


def test_batch_write_is_atomic_and_idempotent(spark, tmp_path):
    history = BatchHistory(spark, str(tmp_path))
    with pytest.raises(SparkRuntimeException):
        history.store(spark.range(9).where("assert_true(id < 8) IS NULL"), 0)
    assert history.store(spark.range(0), 0) == {"rows": 0}
    assert not list(tmp_path.iterdir())
    assert (history.last_batch(), history.compact()) == (None, [])

    assert history.store(spark.range(2), 0, total=F.sum("id")) == {
        "rows": 2,
        "total": 1,
    }
    history.store(spark.range(5), 0)
    assert_contains_batches(history, [0])


def test_batch_write_does_not_list_previous_batches(spark, history, monkeypatch):
    monkeypatch.setattr(history_module, "entries", crash)
    assert history.store(spark.range(2), 9999) == {"rows": 2}


def test_compaction_preserves_all_batches_in_single_file(spark, history):
    assert history.compact() == []
    assert len(list_parquet_files(history.folder)) == 1
    assert len(list(Path(history.folder, "batches").iterdir())) == 1
    assert_contains_batches(history, BATCH_IDS)
    assert history.last_batch() == BATCH_IDS[-1]
    assert sorted(history.read(ID_SCHEMA, 1).collect()) == [(0, 1), (1, 1)]
    assert history.read(ID_SCHEMA, 2).isEmpty()

    for batch_id in (BATCH_IDS[-1], 9999):
        history.store(spark.range(2), batch_id)
    assert_contains_batches(history, [*BATCH_IDS, 9999])
    history.compact()
    assert_contains_batches(history, [*BATCH_IDS, 9999])
    assert count_stored_rows(history.folder) == 10


@pytest.mark.parametrize("step", ["publish", "remove"])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    history, monkeypatch, step
):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(StagingDir, step, crash)
        history.compact()
    assert_contains_batches(history, BATCH_IDS)
    history.compact()
    assert_contains_batches(history, BATCH_IDS)
    assert count_stored_rows(history.folder) == 8


def test_compaction_reports_but_does_not_delete_dirs_from_other_processes(
    history, monkeypatch
):
    original_files = list_parquet_files(history.folder)
    monkeypatch.setattr(history_module, "_own_folders", {})
    assert history.compact() == sorted({str(file.parent) for file in original_files})
    assert all(file.exists() for file in original_files)
    assert all("/merged/" in file for file in history.read(ID_SCHEMA).inputFiles())
    assert_contains_batches(history, BATCH_IDS)


def test_auto_compaction_does_not_change_reports(spark, log, job, tmp_path):
    compacting_job = replace(job, folder=str(tmp_path / "tidy"), compact_every=2)
    for n, second in enumerate([0, 3, 1, 2]):
        deliver(log, [message(n, scored_flight(), second), message(10 + n, None, 9)])
        for stream_job in (job, compacting_job):
            reporting.start_interval_reporting(log, None, stream_job).awaitTermination()
    uncompacted_df, compacted_df = (
        reporting.read_interval_reports(spark, stream_job)
        for stream_job in (job, compacting_job)
    )
    assert to_multiset(collect_as_dicts(compacted_df)) == to_multiset(
        collect_as_dicts(uncompacted_df)
    )
    assert sorted(
        row.n for row in compacted_df.where("report = 'total'").collect()
    ) == [2, 2, 4]
    assert len(list_parquet_files(compacting_job.folder)) == 2


def test_compaction_after_repeated_upserts_keeps_latest_row_per_flight(
    spark, log, job, monkeypatch
):
    latest_by_flight = {}
    for run in range(10):
        second = run * 7 % 10
        flight_ids = {10 * run + n: f"flight-{run + n}" for n in range(4)}
        deliver(
            log,
            [
                message(message_id, scored_flight(_id=flight_id), second)
                for message_id, flight_id in flight_ids.items()
            ],
        )
        for message_id, flight_id in flight_ids.items():
            latest_by_flight[flight_id] = max(
                latest_by_flight.get(flight_id, ()), (second, message_id)
            )
        upserting.start_upserting(log, None, job).awaitTermination()
        if run == 3:
            job.compact(spark, upserting.REDUCERS)
        if run == 6:
            with monkeypatch.context() as patch, pytest.raises(
                OSError, match="power cut"
            ):
                patch.setattr(StagingDir, "remove", crash)
                job.compact(spark, upserting.REDUCERS)
    job.compact(spark, upserting.REDUCERS)

    current_rows = (
        upserting.current_flights(spark, job).select("_id", "message_id").collect()
    )
    assert dict(current_rows) == {
        flight_id: message_id for flight_id, (_, message_id) in latest_by_flight.items()
    }
    assert count_stored_rows(job.path("current_flights")) == len(latest_by_flight)
