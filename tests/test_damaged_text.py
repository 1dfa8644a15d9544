"""Fuzz JSON and CSV parsing with corrupted synthetic lines, comparing against Python's parsers."""

import csv
import json
import random
import re
from datetime import date

import pytest

from offblock.model.screening import with_rejection_reason
from offblock.schemas import (
    DOUBLE,
    FLIGHT_SCHEMA,
    INT,
    JSON_FIELD_NAMES,
    LINE_SCHEMA,
    RAW_SCHEMA,
    TEXT,
)
from offblock.sources.json_lines import parse_json
from offblock.sources.ontime_csv import parse_ontime_lines
from tests.helpers import (
    as_json,
    csv_line,
    collect_as_dicts,
    flight,
    make_df,
    line_rows,
)


def generate_corrupted_texts(text, replacements, count=20_000):
    """Return copies of `text` with up to three random insertions, deletions or replacements."""
    rng, corrupted_texts = random.Random(7), []
    for _ in range(count):
        corrupted = text
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(corrupted) + 1)
            end = start + rng.choice([0, 0, 1, 1, 2, 9])
            corrupted = (
                corrupted[:start] + rng.choice(["", *replacements]) + corrupted[end:]
            )
        corrupted_texts.append(corrupted)
    return corrupted_texts


def coerce_json_value(value, data_type):
    if data_type == INT:
        return value if type(value) is int and -(2**31) <= value < 2**31 else None
    if data_type == DOUBLE:
        return float(value) if type(value) in (int, float) else None
    return value if value is None or type(value) is str else json.dumps(value)


def json_record(text):
    try:
        fields = json.loads(text)
    except json.JSONDecodeError:
        fields = {}
    fields = fields if isinstance(fields, dict) else {}
    return {
        field.name: coerce_json_value(
            fields.get(JSON_FIELD_NAMES.get(field.name, field.name)), field.dataType
        )
        for field in FLIGHT_SCHEMA
    }


def parse_csv_value(text, data_type):
    try:
        if data_type == TEXT:
            return text or None
        if data_type == INT:
            return (
                coerce_json_value(int(text), INT)
                if re.fullmatch(r"[-+0-9]+", text)
                else None
            )
        if data_type == DOUBLE:
            return float(text) if re.fullmatch(r"[-+.0-9]+", text) else None
        return date.fromisoformat(text) if re.fullmatch(r"....-..-..", text) else None
    except ValueError:
        return None


def csv_record(text):
    """Parse a CSV line into a record.

    Return None if a quote is unclosed or followed by text, since parsers may differ on such input.
    """
    try:
        values = next(csv.reader([text], strict=True)) + [""] * len(RAW_SCHEMA)
    except csv.Error:
        return None
    return {
        f.name: parse_csv_value(value, f.dataType)
        for f, value in zip(RAW_SCHEMA, values, strict=False)
    }


def find_parse_mismatches(parsed_df, reference_parser):
    """Return lines that `reference_parser` parses differently, skipping its None results."""
    rows_by_text = {row.pop("line_text"): row for row in collect_as_dicts(parsed_df)}
    return [
        text
        for text, row in rows_by_text.items()
        if reference_parser(text) not in (row, None)
    ]


def test_corrupted_json_parsing_matches_python(spark):
    valid_json = as_json(
        flight(inbound={"origin": "BOS", "gates": [4, 5]}, remark="on time")
    )
    lines = line_rows(
        "a.json",
        generate_corrupted_texts(
            valid_json, [*'{}[]",:\\ \t.-e0é', "null", "{}", '""']
        ),
    )
    parsed_df = parse_json(
        make_df(spark, lines, LINE_SCHEMA),
        "line_text",
        FLIGHT_SCHEMA,
        keep=["line_text"],
    )
    assert find_parse_mismatches(parsed_df, json_record) == []


@pytest.mark.parametrize(
    "text",
    [
        '{"carrier":"AA","origin":"DEN\t,"dest":"ORD","dofW":1}',
        '{"carrier":"AA","origin":"DEN\\x,"dest":"ORD","dofW":1}',
        '{"_end":true,"carrier":"AA"} trailing words',
        '{"_end":true,"carrier":"AA"}{"carrier":"UA"}',
        '{"carrier":"AA"}\x0b',
        "{}",
    ],
)
def test_malformed_or_empty_json_is_rejected_as_unreadable(spark, text):
    parsed_df = parse_json(
        make_df(spark, line_rows("a.json", [text]), LINE_SCHEMA),
        "line_text",
        FLIGHT_SCHEMA,
    )
    assert collect_as_dicts(parsed_df) == [dict.fromkeys(FLIGHT_SCHEMA.names)]
    assert with_rejection_reason(parsed_df).first().reason == "unreadable"


def test_duplicate_json_keys_use_last_value(spark):
    lines = line_rows("a.json", ['{"carrier":"AA","dofW":"x","carrier":"UA"}'])
    assert (
        parse_json(make_df(spark, lines, LINE_SCHEMA), "line_text", FLIGHT_SCHEMA)
        .first()
        .carrier
        == "UA"
    )


def test_corrupted_csv_parsing_matches_python(spark):
    replacements = [*",,, \t.-+e0é#\\'", ',"",', ',"a,b",', ',"a""b",', ',"12",']
    lines = line_rows("a.csv", generate_corrupted_texts(csv_line(), replacements))
    parsed_df = parse_ontime_lines(
        make_df(spark, lines, LINE_SCHEMA), keep=["line_text"]
    )
    assert find_parse_mismatches(parsed_df, csv_record) == []
    assert parsed_df.count() == len(lines) - 1
