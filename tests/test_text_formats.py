"""Test CSV and JSON reading and writing. The corrupt records are synthetic."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from offblock.model.sql import literal
from offblock.schemas import FLIGHT_SCHEMA, LINE_SCHEMA, RAW_SCHEMA, conform_to_schema
from offblock.sources.json_lines import (
    check_json_folder,
    read_json_folder,
    read_json_lines,
    write_json_folder,
)
from offblock.sources.ontime_csv import read_ontime
from offblock.streaming.publishing import to_messages
from tests.data_folders import CSV_HEADER, EDGE_CASE_CODES
from tests.helpers import (
    NAN,
    as_json,
    to_multiset,
    csv_line,
    collect_as_dicts,
    flight,
    make_df,
    line_rows,
    report,
    write_text_file,
    write_parquet,
)

NO_REPORT = dict.fromkeys(RAW_SCHEMA.names)
NO_FLIGHT = dict.fromkeys(FLIGHT_SCHEMA.names)


@pytest.fixture(params=["text file", "table of lines"])
def store(request, tmp_path):
    """Return a function that writes lines in a supported input format: text or Parquet."""
    if request.param == "text file":
        return lambda lines: write_text_file(tmp_path / "lines.txt", lines)
    return lambda lines: write_parquet(
        tmp_path / "lines.parquet", line_rows("a", lines), LINE_SCHEMA
    )


def test_csv_values_are_parsed_strictly_by_column_type(spark, store):
    cases = [
        ("crs_dep_time", '"0828"', 828),
        ("crs_dep_time", "-5", -5),
        ("crs_dep_time", "+5", 5),
        *(
            ("crs_dep_time", bad, None)
            for bad in ("17:05", "930.5", " 950", "950 ", "9" * 12, "٣")
        ),
        ("distance", "-17.50", -17.5),
        ("distance", "12", 12.0),
        ("distance", ".5", 0.5),
        *(
            ("distance", bad, None)
            for bad in ("n/a", "NaN", "Inf", "12d", "0x1p3", "1 mi", " 1")
        ),
        ("fl_date", '"2024-02-29"', date(2024, 2, 29)),
        *(
            ("fl_date", bad, None)
            for bad in ("2023-02-30", "04/01/2023", "2023-2-6", "2023")
        ),
        ("fl_date", "2023-02-06T00", None),
        ("fl_num", '"12,34"', "12,34"),
        ("fl_num", '"say ""hi"""', 'say "hi"'),
        ("fl_num", '"a\\"', "a\\"),
        ("origin", " den ", " den "),
        ("origin", '""', None),
        ("origin", "", None),
    ]
    path = store(
        [CSV_HEADER, *(csv_line(**{column: text}) for column, text, _ in cases)]
    )
    expected = [report(**{column: value}) for column, _, value in cases]
    assert to_multiset(collect_as_dicts(read_ontime(spark, path))) == to_multiset(
        expected
    )


def test_csv_skips_only_first_line_and_blank_lines(spark, store):
    lines = [
        csv_line(),
        "",
        "   ",
        "# a remark",
        "6,1",
        CSV_HEADER,
        csv_line() + ",x" * 2**20,
    ]
    header_values = {
        column: column.upper() for column in ("carrier", "fl_num", "origin", "dest")
    }
    expected = [
        NO_REPORT,
        NO_REPORT | {"day_of_month": 6, "day_of_week": 1},
        NO_REPORT | header_values,
        report(),
    ]
    assert to_multiset(
        collect_as_dicts(read_ontime(spark, store(lines)))
    ) == to_multiset(expected)


def test_invalid_json_field_does_not_affect_other_fields(spark, store):
    cases = [
        ({"dofw": "7"}, {"dofw": None}),
        ({"crsdephour": 7.0}, {"crsdephour": None}),
        ({"crsdephour": 2**40}, {"crsdephour": None}),
        ({"dist": "n/a"}, {"dist": None}),
        ({"dist": "7"}, {"dist": None}),
        ({"dist": 7}, {"dist": 7.0}),
        ({"dist": 1e22}, {"dist": 1e22}),
        ({"carrier": 9}, {"carrier": "9"}),
        ({"origin": " den "}, {"origin": " den "}),
        ({"origin": 'a","dest":"b'}, {"origin": 'a","dest":"b'}),
        ({"origin": None}, {"origin": None}),
        ({"inbound": {"origin": "BOS"}}, {}),
    ]
    path = store([as_json(flight(**input_fields)) for input_fields, _ in cases])
    expected = [flight(**parsed_fields) for _, parsed_fields in cases]
    assert to_multiset(
        collect_as_dicts(read_json_lines(spark, path, FLIGHT_SCHEMA))
    ) == to_multiset(expected)


def test_json_field_names_are_case_sensitive(spark, store):
    path = store([as_json(flight()).replace("dofW", "dofw")])
    assert collect_as_dicts(read_json_lines(spark, path, FLIGHT_SCHEMA)) == [
        flight(dofw=None)
    ]


def test_line_that_is_not_a_single_json_object_yields_null_row(spark, store):
    valid = as_json(flight(inbound={"gate": 4}))
    malformed = [valid[:length] for length in range(1, len(valid))]
    malformed += [
        f"[{valid}]",
        f"{valid} x",
        valid.replace('"', "'"),
        "feed resumed",
        "7",
        "null",
    ]
    malformed += [valid + valid, f"{valid}, {valid} ", valid + "}"]
    path = store([*malformed, "", "  "])
    assert collect_as_dicts(read_json_lines(spark, path, FLIGHT_SCHEMA)) == [
        NO_FLIGHT
    ] * len(malformed)


def test_json_folder_round_trip_is_lossless(spark, tmp_path):
    flights = [
        *(
            flight(_id=text)
            for text in [*EDGE_CASE_CODES, 'a"b', "line\nbreak\r", "\x00\x1f "]
        ),
        *(
            flight(depdelay=x)
            for x in (NAN, float("inf"), float("-inf"), -3.0, 1e-7, 0.1 + 0.2)
        ),
        *[NO_FLIGHT, flight()] * 2,
    ]
    path = str(tmp_path / "out")
    write_json_folder(make_df(spark, flights), path)
    for reader in (read_json_folder, read_json_lines):
        assert sorted(
            map(repr, collect_as_dicts(reader(spark, path, FLIGHT_SCHEMA)))
        ) == sorted(map(repr, flights))


def test_write_to_existing_folder_fails_and_preserves_contents(spark, tmp_path):
    write_text_file(tmp_path / "kept.txt", ["precious"])
    with pytest.raises(AnalysisException, match="already exists"):
        write_json_folder(make_df(spark, [flight()]), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["kept.txt"]


@pytest.mark.parametrize("fault", [{"dist": None}, {"dofw": "1"}, {"gate": 4}])
def test_check_json_folder_detects_missing_mistyped_and_extra_fields(
    spark, tmp_path, fault
):
    write_text_file(tmp_path / "a.json", [as_json(flight())] * 2)
    assert check_json_folder(spark, str(tmp_path), FLIGHT_SCHEMA) == 2
    write_text_file(tmp_path / "b.json", [as_json(flight(**fault))])
    with pytest.raises(ValueError, match="1 of 3 lines"):
        check_json_folder(spark, str(tmp_path), FLIGHT_SCHEMA)


def test_messages_are_compact_and_omit_nulls(spark):
    edge_case = {
        "_id": 'é"',
        "dofw": 7,
        "crsdeptime": 1700.0,
        "depdelay": NAN,
        "dist": 1e7,
    }
    payloads = [
        row.payload
        for row in to_messages(make_df(spark, [edge_case, NO_FLIGHT])).collect()
    ]
    assert payloads == [
        '{"_id":"é\\"","dofW":7,"crsdeptime":1700.0,"depdelay":"NaN","dist":1.0E7}',
        "{}",
    ]


def test_sql_literals_round_trip(spark):
    values = [
        *EDGE_CASE_CODES,
        "'); DROP --",
        "\n",
        7,
        -0.1,
        1e300,
        float("inf"),
        True,
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_conform_to_schema_reorders_casts_and_requires_all_columns(spark):
    reordered_df = make_df(spark, [flight()]).selectExpr(
        "1 AS extra", "CAST(dist AS INT) AS dist", "* EXCEPT (dist)"
    )
    conformed_df = conform_to_schema(reordered_df, FLIGHT_SCHEMA)
    assert conformed_df.schema == FLIGHT_SCHEMA
    assert collect_as_dicts(conformed_df) == [flight()]
    with pytest.raises(AnalysisException):
        conform_to_schema(reordered_df.drop("origin"), FLIGHT_SCHEMA)
