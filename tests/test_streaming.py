"""Test streaming jobs across micro-batches, restarts and crashes, with synthetic bad payloads."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from offblock.model.categories import Categories
from offblock.model.store import load_categories, load_model, save_model
from offblock.plans.streams import publish_flight_files
from offblock.schemas import SCORED_SCHEMA
from offblock.sources.topics import FolderBroker, MessageLog
from offblock.streaming import (
    consuming,
    downloads,
    intervals,
    reporting,
    retrying,
    scoring,
    upserting,
)
from offblock.streaming.job import StreamJob
from tests.data_folders import CSV_HEADER
from tests.helpers import (
    START_TIME,
    as_json,
    csv_line,
    deliver,
    collect_as_dicts,
    flight,
    message,
    read_table_rows,
    scored_flight,
    write_text_file,
)


@pytest.fixture
def log(spark, tmp_path):
    return MessageLog(spark, str(tmp_path / "log"))


@pytest.fixture
def reported():
    """Counts reported by `job`, keyed by batch ID."""
    return {}


@pytest.fixture
def job(tmp_path, reported):
    return StreamJob(str(tmp_path / "job"), drain=True, on_batch=reported.__setitem__)


def crash_before_commit(start_query, job):
    """Run the job and fail it after one batch is written but before that batch is committed."""

    def crash(batch_id, counts):
        raise RuntimeError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        start_query(replace(job, on_batch=crash)).awaitTermination()


def test_scoring_is_exactly_once_after_crash(spark, odd_dir, log, job, tmp_path):
    sink = FolderBroker(spark, str(tmp_path / "topics"))

    def start_query(job):
        return scoring.start_scoring(odd_dir, log, "flights", sink, "flightp", job)

    deliver(log, [message(1, flight()), message(2, flight()), message(3, "{cut")])
    crash_before_commit(start_query, job)
    deliver(
        log,
        [
            message(4, flight(dofw=5, depdelay=-2.0)),
            message(5, flight(), topic="other"),
        ],
    )
    for _ in range(2):
        start_query(job).awaitTermination()

    unlabelled = scored_flight(dofw=5, pred_dtree=1.0)
    del unlabelled["label"]
    published = [
        row.payload for row in sink.messages("flightp").orderBy("message_id").collect()
    ]
    assert published == [as_json(scored_flight())] * 2 + [as_json(unlabelled)]
    quarantine_df = scoring.read_quarantine(spark, job).select(
        "message_id", "reason", "payload"
    )
    assert quarantine_df.collect() == [(3, "unreadable", "{cut")]
    assert set(scoring.read_outcomes(spark, job).collect()) == {
        ("DEN", 0.0, None, 2, 0),
        (None, None, "unreadable", 1, 0),
        ("DEN", 1.0, None, 1, 1),
    }


def test_empty_batch_publishes_and_reports_nothing(
    spark, odd_dir, log, job, reported, tmp_path
):
    sink = FolderBroker(spark, str(tmp_path / "topics"))
    deliver(log, [message(1, flight(), topic="other")])
    scoring.start_scoring(
        odd_dir, log, "flights", sink, "flightp", job
    ).awaitTermination()
    assert not reported
    assert (
        scoring.read_outcomes(spark, job).count()
        == sink.messages("flightp").count()
        == 0
    )

    deliver(log, [message(2, flight()), message(3, None)])
    scoring.start_scoring(
        odd_dir, log, "flights", sink, "flightp", job
    ).awaitTermination()
    assert reported == {1: {"received": 2, "published": 1, "rejected": 1}}


def test_quarantine_reports_batches_without_rejections_but_skips_empty_batches(
    spark, odd_dir, log, job, reported
):
    categories = load_categories(spark, odd_dir)
    for batch in ([message(1, flight())], [], [message(2, "{cut")]):
        deliver(log, batch)
        scoring.start_quarantine(categories, log, None, job).awaitTermination()
    assert reported == {
        0: {"received": 1, "rejected": 0},
        2: {"received": 1, "rejected": 1},
    }


def test_batch_without_predictions_is_reported(log, job, reported):
    deliver(log, [message(1, scored_flight(pred_dtree=None))])
    report = intervals.prediction_report_by("origin")
    stream_df = consuming.parse_messages(log.subscribe(), report.fields, ["sent_at"])
    report.start(stream_df, job).awaitTermination()
    assert reported == {0: {"received": 1, "n": 0}}


def test_retry_with_new_categories_publishes_recovered_messages_exactly_once(
    spark, odd_dir, log, job, tmp_path, monkeypatch
):
    base_model = load_model(spark, odd_dir)
    sink = FolderBroker(spark, str(tmp_path / "topics"))
    categories = Categories(base_model.categories.values | {"origin": ("PHX",)})
    updated_model = replace(base_model, categories=categories)
    model_path = save_model(spark, updated_model, str(tmp_path / "wider"))

    def quarantine(*messages):
        deliver(log, messages)
        scoring.start_quarantine(
            base_model.categories, log, None, job
        ).awaitTermination()

    def retry():
        return retrying.retry_quarantine(job, model_path, sink, "flightp")

    def crash(*_):
        raise OSError("power cut")

    payloads = [flight(origin="PHX"), flight(origin="XYZ"), "{cut"]
    quarantine(*(message(n, payload) for n, payload in enumerate(payloads, 1)))
    for target, attr_name in ((FolderBroker, "publish"), (retrying, "make_folder")):
        with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
            patch.setattr(target, attr_name, crash)
            retry()
    quarantine(message(4, flight(origin="PHX", dofw=5)))
    assert [retry(), retry()] == [1, 0]

    published = [
        row.payload for row in sink.messages("flightp").orderBy("message_id").collect()
    ]
    expected = [
        scored_flight(origin="PHX"),
        scored_flight(origin="PHX", dofw=5, pred_dtree=1.0),
    ]
    assert published == list(map(as_json, expected))
    unrecovered_df = retrying.read_unrecovered_messages(spark, job).select(
        "message_id", "payload"
    )
    assert dict(unrecovered_df.collect()) == {
        2: as_json(flight(origin="XYZ")),
        3: "{cut",
    }
    outcomes_df = retrying.read_retry_outcomes(spark, job).drop("topic", "partition_no")
    assert sorted(outcomes_df.collect()) == [
        (1, "unknown_category", True, 0.0, 0.0),
        (2, "unknown_category", False, None, None),
        (3, "unreadable", False, None, None),
        (4, "unknown_category", True, 0.0, 1.0),
    ]


def test_each_batch_writes_eight_reports_exactly_once(spark, log, job, reported):
    def start_query(job):
        return reporting.start_reporting(log, None, job)

    deliver(log, [message(n, scored_flight()) for n in range(3)])
    crash_before_commit(start_query, job)
    for batch in ([], [message(3, scored_flight()), message(4, "feed resumed")]):
        deliver(log, batch)
        start_query(job).awaitTermination()
    start_query(job).awaitTermination()

    assert reported == {0: {"received": 3}, 2: {"received": 2}}
    report_rows = reporting.read_reports(spark, job).where("pred_dtree = 0").collect()
    assert (
        sorted((row.batch_id, row.n) for row in report_rows)
        == [(0, 3)] * 8 + [(2, 1)] * 8
    )
    assert len({row.report for row in report_rows}) == 8
    assert {
        row.batch_id for row in reporting.read_reports(spark, job, 2).collect()
    } == {2}
    assert reporting.read_reports(spark, job, 1).isEmpty()
    totals = reporting.sum_reports(spark, job).where("report = 'total'").collect()
    assert {row.pred_dtree: row.n for row in totals} == {0.0: 4, None: 1}


def test_restart_fails_when_checkpoint_is_missing(log, job, tmp_path):
    deliver(log, [message(1, scored_flight())])
    reporting.start_reporting(log, None, job).awaitTermination()
    Path(job.path("checkpoint")).rename(tmp_path / "mislaid")
    with pytest.raises(FileNotFoundError, match="new job folder"):
        reporting.start_reporting(log, None, job)


def test_running_totals_are_refreshed_after_each_batch(spark, log, job):
    def start_query(job):
        return reporting.start_evaluating(log, None, job)

    def read_totals():
        metrics_df = reporting.read_evaluation(spark, job)
        return metrics_df.select("counttotal", "skipped", "ratio_correct")

    assert read_totals().collect() == [(0, 0, None)]
    deliver(log, [message(1, scored_flight())])
    crash_before_commit(start_query, job)
    assert read_totals().collect() == [(1, 0, 1.0)]
    deliver(
        log,
        [message(2, scored_flight(label=1.0)), message(3, scored_flight(label=0.5))],
    )
    start_query(job).awaitTermination()
    assert read_totals().collect() == [(2, 1, 0.5)]


def test_late_message_is_counted_in_its_event_time_window(spark, log, job):
    for seconds in ([0, 1.999999, 2, 86_400], [-0.5, 1]):
        deliver(log, [message(n, None, second) for n, second in enumerate(seconds)])
        intervals.RECEIVED_REPORT.start(log.subscribe(), job).awaitTermination()
    report_rows = collect_as_dicts(intervals.RECEIVED_REPORT.read(spark, job))
    counts = {row["batch_start"]: row["received"] for row in report_rows}
    expected = {-2: 1, 0: 3, 2: 1, 86_400: 1}
    assert counts == {
        START_TIME + timedelta(seconds=second): n for second, n in expected.items()
    }


def test_positions_and_parsed_rows_accumulate_across_runs(spark, log, job, tmp_path):
    parsing_job = replace(job, folder=str(tmp_path / "parsing"))
    for message_id, second in ((3, 50), (9, 10)):
        deliver(log, [message(message_id, scored_flight(), second)])
        consuming.start_position_tracking(log, "flights", job).awaitTermination()
        consuming.start_parsing(
            log, "flights", SCORED_SCHEMA, parsing_job
        ).awaitTermination()
    (position,) = collect_as_dicts(consuming.read_positions(spark, job))
    assert list(position.values()) == [
        "flights",
        0,
        2,
        3,
        9,
        START_TIME + timedelta(seconds=50),
    ]
    parsed_rows = consuming.read_parsed(spark, SCORED_SCHEMA, parsing_job).collect()
    assert sorted(row.message_id for row in parsed_rows) == [3, 9]


def test_upsert_replaces_entire_record_with_latest_message(spark, log, job, reported):
    def start_query(job):
        return upserting.start_upserting(log, None, job)

    deliver(
        log, [message(n, scored_flight(_id=key), 10) for n, key in enumerate("abc")]
    )
    crash_before_commit(start_query, job)
    deliver(
        log,
        [
            message(4, {"_id": "a"}, 20),
            message(5, scored_flight(_id="b", origin="BOS"), 5),
            message(6, scored_flight(_id="c", origin="SFO"), 10),
            message(7, scored_flight(_id="C")),
            message(8, "feed resumed"),
        ],
    )
    start_query(job).awaitTermination()

    current_df = upserting.current_flights(spark, job).select(
        "_id", "message_id", "origin"
    )
    assert sorted(current_df.collect()) == [
        ("C", 7, "DEN"),
        ("a", 4, None),
        ("b", 1, "DEN"),
        ("c", 6, "SFO"),
    ]
    assert reported[1] == {"received": 5, "without_id": 1}
    assert (
        upserting.read_missing_id_messages(spark, job).first().payload == "feed resumed"
    )


def test_downloads_are_cleaned_once_and_partitioned_by_flight_month(
    spark, job, tmp_path
):
    landing_dir = tmp_path / "landing"
    files = {
        "february.csv": [csv_line(), csv_line(carrier="NK")],
        "march.csv": [csv_line(fl_date="2023-03-02"), csv_line(dep_delay_new=40)],
    }
    for name, lines in files.items():
        write_text_file(landing_dir / name, [CSV_HEADER, *lines])
        downloads.start_cleaning(spark, str(landing_dir), job).awaitTermination()
    downloads.start_cleaning(spark, str(landing_dir), job).awaitTermination()

    assert sorted(downloads.download_counts(spark, job).collect()) == [
        ("february.csv", "2023-02", 1, 0),
        ("march.csv", "2023-02", 1, 1),
        ("march.csv", "2023-03", 1, 0),
    ]
    partitions = sorted(
        path.name for path in Path(job.path("flights")).glob("flight_month=*")
    )
    assert partitions == ["flight_month=2023-02", "flight_month=2023-03"]


def test_replay_from_table_publishes_lines_unchanged(spark, odd_dir):
    published = publish_flight_files(spark, odd_dir).collect()
    lines = [row["line_text"] for row in read_table_rows(odd_dir, "flight_lines")]
    assert sorted(row.payload for row in published) == sorted(lines)
    assert {row[:3] for row in published} == {("flights", n, None) for n in range(3)}
