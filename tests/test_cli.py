"""Test the CLI commands end to end on synthetic CSV downloads."""

import re
from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel

from offblock.cli import build_parser, main
from offblock.sources.topics import FolderBroker
from offblock.streaming import downloads, reporting, upserting
from offblock.streaming.job import StreamJob
from tests.data_folders import CSV_HEADER
from tests.helpers import csv_line, write_text_file


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Write a sample CSV and provide a runner that expands `@` to `tmp_path` and returns stdout."""
    lines = [
        csv_line(
            fl_date=date(2023, month, day),
            fl_num=time,
            crs_dep_time=time,
            dep_delay_new=delay,
        )
        for month in (2, 3)
        for day in range(1, 26)
        for time, delay in ((800, 0), (2000, 90))
    ]
    write_text_file(
        tmp_path / "csv" / "download.csv", [CSV_HEADER, *lines, csv_line(origin="PHX")]
    )

    def run_command(command):
        main([arg.replace("@", str(tmp_path)) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def test_stream_scoring_and_reporting_end_to_end(spark, run, tmp_path):
    train_dir, test_dir = run("prepare @/csv @/input 2023-03-01").split()
    assert "ratio_correct" in run(
        f"train {train_dir} {test_dir} @/model @/training --depths 1,2"
    )
    run(f"publish {test_dir} @/topics flights @/replay")
    assert "mean_accuracy" in run("show-model @/model")
    output = run(
        "score-stream @/model @/topics flights flightp @/scoring --drain --show"
    )
    assert (output.count("|UA_2023-03"), output.count('{"_id":')) == (50, 2)
    assert run("retry @/scoring @/model @/topics flightp") == "0\n"
    assert "origin_label" in run(
        "report-stream @/topics flightp @/report-stream --drain --show"
    )
    for command in ("evaluate-stream", "upsert"):
        run(f"{command} @/topics flightp @/{command} --drain")
    for job_dir in ("report-stream", "evaluate-stream", "upsert"):
        assert run(f"compact @/{job_dir}") == ""

    def get_job(name):
        return StreamJob(str(tmp_path / name))

    assert run("drain @/topics flightp @/drained") == "50\n"
    totals_df = reporting.sum_reports(spark, get_job("report-stream")).where(
        "report = 'total'"
    )
    assert {row.pred_dtree: row.n for row in totals_df.collect()} == {0.0: 25, 1.0: 25}
    assert (
        reporting.read_evaluation(spark, get_job("evaluate-stream"))
        .first()
        .ratio_correct
        == 1
    )
    assert upserting.current_flights(spark, get_job("upsert")).count() == 50


def test_batch_scoring_end_to_end(spark, run, tmp_path):
    assert "'kept_rows': 101" in run(
        "clean @/csv @/cleaned --airports all --carriers AA,UA"
    )
    run("assign-ids @/cleaned @/identified")
    assert "balanced_accuracy" in run("train-csv @/csv 2023-03-01 @/model")
    assert "'unknown_category': 1" in run("score @/model @/identified @/out")
    scored_df = spark.read.json(str(tmp_path / "out" / "scored"))
    assert scored_df.where("label = pred_dtree").count() == 100
    with pytest.raises(FileExistsError):
        run("score @/model @/identified @/out")


def test_train_mllib_saves_loadable_pipeline_model(run):
    train_dir, _ = run("prepare @/csv @/input 2023-03-01").split()
    model_dir = run(f"train-mllib {train_dir} @/model --depths 1").strip()
    assert PipelineModel.load(model_dir).stages[-1].depth == 1
    assert "crsdephour" in run("show-model @/model")


def test_watch_ingests_csv_directory(spark, run, tmp_path):
    run("watch @/csv @/job --drain")
    assert (
        downloads.read_monthly_flights(spark, StreamJob(str(tmp_path / "job"))).count()
        == 100
    )


def test_export_and_publish_table_produce_identical_payloads(
    spark, run, odd_dir, tmp_path
):
    run(f"export {odd_dir}/test_flights.parquet @/files")
    published_count = run(
        f"publish-table {odd_dir}/test_flights.parquet @/topics flights"
    )
    lines = spark.read.text(str(tmp_path / "files")).collect()
    messages_df = FolderBroker(spark, str(tmp_path / "topics")).messages("flights")
    assert int(published_count) == len(lines) > 0
    assert sorted(messages_df.select("payload").collect()) == sorted(lines)


def test_training_on_typed_table_requires_typed_flag(run, odd_dir):
    command = f"train {odd_dir}/train_flights.parquet {odd_dir}/test_flights.parquet @/model @/out"
    with pytest.raises(AnalysisException, match="file_name"):
        run(command)
    assert "ratio_correct" in run(f"{command} --typed")


def test_runs_query_by_name(spark, run, odd_dir, tmp_path):
    assert "delayed" in run(f"query delay_class_counts {odd_dir} --output @/result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 3


def test_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["query", "no_such_query", "tables"])
    assert "delayed_by_route" in capsys.readouterr().err


def test_help_lists_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["query", "--help"])
    assert re.search(
        r"delayed_by_carrier +Delayed flights per carrier", capsys.readouterr().out
    )


def test_kafka_options_are_key_value_pairs(capsys):
    command = [
        "drain",
        "kafka://broker.invalid:9092",
        "flightp",
        "job",
        "--kafka-option",
    ]
    assert build_parser().parse_args([*command, "a=b=c"]).kafka_option == [("a", "b=c")]
    with pytest.raises(SystemExit):
        build_parser().parse_args([*command, "a"])
    assert "expected KEY=VALUE" in capsys.readouterr().err
