"""Test the cleaning operators and flight data preparation jobs."""

import json
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from offblock.jobs.preparing import assign_ids, clean_csv, prepare_model_input
from offblock.operators.cleaning import clean_flights, clean_network, with_flight_id
from offblock.schemas import CLEANED_SCHEMA, FLIGHT_SCHEMA, RAW_SCHEMA
from offblock.sources.json_lines import read_json_folder
from tests.data_folders import CSV_HEADER
from tests.helpers import (
    NAN,
    csv_line,
    collect_as_dicts,
    flight,
    make_df,
    report,
    write_text_file,
)


def read_json_records(directory):
    return [
        json.loads(line)
        for f in directory.glob("*.json")
        for line in f.read_text().splitlines()
    ]


def test_departure_hours_are_rounded_half_up(spark):
    expected_hours = {
        0: 0,
        49: 0,
        50: 1,
        828: 8,
        950: 10,
        1350: 14,
        2349: 23,
        2350: 24,
        2400: 24,
    }
    cleaned_df = clean_network(
        make_df(
            spark, [report(crs_dep_time=time) for time in expected_hours], RAW_SCHEMA
        )
    )
    assert cleaned_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in CLEANED_SCHEMA
    ]
    assert {
        row.crsdeptime: row.crsdephour for row in cleaned_df.collect()
    } == expected_hours


def test_drops_rows_with_null_or_nan_but_keeps_empty_strings(spark):
    raw_rows = [report(arr_delay_new=None), report(distance=NAN), report(fl_num="")]
    assert [
        row.flnum
        for row in clean_network(make_df(spark, raw_rows, RAW_SCHEMA)).collect()
    ] == [""]


def test_airport_and_carrier_filters_match_exactly_and_are_configurable(spark):
    raw_df = make_df(
        spark,
        [report(origin=code) for code in ("JKF", "JFK", "den", "DEN ")],
        RAW_SCHEMA,
    )

    def get_origins(**filters):
        return [row.origin for row in clean_flights(raw_df, **filters).collect()]

    assert get_origins() == ["JKF"]
    assert get_origins(airports=["JFK", "ORD"]) == ["JFK"]
    assert get_origins(carriers=["AA"]) == []


def test_flight_id_uses_null_placeholder_for_missing_fields(spark):
    cleaned_rows = [
        {"carrier": "UA", "fldate": "2023-02-06", "dest": "ORD", "flnum": "212"},
        {},
    ]
    ids = [
        row["_id"]
        for row in with_flight_id(
            make_df(spark, cleaned_rows, CLEANED_SCHEMA)
        ).collect()
    ]
    assert ids == ["UA_2023-02-06_null_ORD_212", "null_null_null_null_null"]


@pytest.fixture
def downloads(tmp_path):
    """Write two CSVs with three complete in-scope flights, one out of scope and one cancelled."""
    february = [csv_line(), csv_line(carrier="NK"), csv_line(dep_delay_new=None)]
    march = [csv_line(fl_date="2023-03-01"), csv_line(fl_date="2023-02-28")]
    write_text_file(tmp_path / "csv" / "february.csv", [CSV_HEADER, *february])
    write_text_file(tmp_path / "csv" / "march.csv", [CSV_HEADER, *march])
    return str(tmp_path / "csv")


def test_cleaning_then_assigning_ids_produces_model_input(spark, downloads, tmp_path):
    cleaned_dir = tmp_path / "cleaned"
    with_ids_dir = tmp_path / "identified"
    counts = clean_csv(spark, downloads, str(cleaned_dir))
    assign_ids(spark, str(cleaned_dir), str(with_ids_dir))

    assert counts == {"raw_rows": 5, "complete_rows": 4, "kept_rows": 3}
    first_fields = [list(record)[:4] for record in read_json_records(cleaned_dir)]
    assert first_fields == [["dofM", "dofW", "carrier", "fldate"]] * 3
    assert not {"dofM", "fldate", "flnum"} & read_json_records(with_ids_dir)[0].keys()
    assert flight() in collect_as_dicts(
        read_json_folder(spark, str(with_ids_dir), FLIGHT_SCHEMA)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        clean_csv(spark, downloads, str(cleaned_dir))
    with pytest.raises(AnalysisException, match="already exists"):
        assign_ids(spark, str(cleaned_dir), str(with_ids_dir))


def test_cleaning_counts_input_when_all_rows_are_filtered_out(
    spark, downloads, tmp_path
):
    counts = clean_csv(spark, downloads, str(tmp_path / "out"), airports=[])
    assert counts == {"raw_rows": 5, "complete_rows": 4, "kept_rows": 0}


@pytest.mark.parametrize(
    ("split_date", "sizes"), [(date(2023, 3, 1), [2, 1]), (date(2030, 1, 1), [3, 0])]
)
def test_train_test_split_uses_flight_date(
    spark, downloads, tmp_path, split_date, sizes
):
    split_dirs = prepare_model_input(
        spark, downloads, str(tmp_path / "out"), split_date
    )
    assert list(split_dirs) == ["train", "test"]
    assert [
        read_json_folder(spark, path, FLIGHT_SCHEMA).count()
        for path in split_dirs.values()
    ] == sizes
