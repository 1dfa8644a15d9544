"""Helpers for building synthetic test rows and comparing results."""

import json
import math
import random
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from offblock.model.tree import Node, Split, Tree
from offblock.schemas import FLIGHT_SCHEMA, MESSAGE_SCHEMA

NAN = float("nan")
START_TIME = datetime(2025, 5, 1, 12, tzinfo=UTC)
CATEGORY_COLUMNS = ("carrier", "dest", "origin", "dofw")
NUMERIC_COLUMNS = ("crsdephour", "crselapsedtime", "crsarrtime", "crsdeptime", "dist")


def report(**changes):
    """Build a complete raw report that passes the cleaning filters."""
    return {
        "day_of_month": 6,
        "day_of_week": 1,
        "fl_date": date(2023, 2, 6),
        "carrier": "UA",
        "fl_num": "212",
        "origin": "DEN",
        "dest": "ORD",
        "crs_dep_time": 950,
        "dep_delay_new": 12.0,
        "crs_arr_time": 1315,
        "arr_delay_new": 4.0,
        "crs_elapsed_time": 145.0,
        "distance": 888.0,
    } | changes


def csv_line(**changes):
    """Format a `report` as a raw CSV line. Overrides are written without quoting or escaping."""
    return ",".join(
        "" if value is None else str(value) for value in report(**changes).values()
    )


def flight(**changes):
    """Build a valid flight that the deployed test model can score."""
    return {
        "_id": "UA_2023-02-06_DEN_ORD_212",
        "dofw": 1,
        "carrier": "UA",
        "origin": "DEN",
        "dest": "ORD",
        "crsdephour": 10,
        "crsdeptime": 950.0,
        "depdelay": 12.0,
        "crsarrtime": 1315.0,
        "arrdelay": 4.0,
        "crselapsedtime": 145.0,
        "dist": 888.0,
    } | changes


def scored_flight(**changes):
    """Build a flight record in the scoring job's output format."""
    fields = {
        k: v for k, v in flight().items() if k not in ("depdelay", "arrdelay", "dist")
    }
    return fields | {"label": 0.0, "pred_dtree": 0.0} | changes


def random_flights(count, seed=1):
    """Generate flights with a higher delay probability in the evening, from ATL and on Fridays."""
    rng = random.Random(seed)
    flights = []
    for i in range(count):
        origin, dest = rng.sample(["ATL", "BOS", "DEN", "ORD", "SFO"], 2)
        hour = rng.randrange(5, 24)
        weekday = rng.randrange(1, 8)
        delay_probability = (
            0.03 + 0.35 * (hour >= 17) + 0.2 * (origin == "ATL") + 0.1 * (weekday == 5)
        )
        flights.append(
            flight(
                _id=f"flight-{i}",
                dofw=weekday,
                carrier=rng.choice(["AA", "DL", "UA"]),
                origin=origin,
                dest=dest,
                crsdephour=hour,
                crsdeptime=hour * 100.0 + rng.randrange(0, 50, 10),
                depdelay=75.0 if rng.random() < delay_probability else 3.0,
                crsarrtime=rng.randrange(24) * 100.0,
                crselapsedtime=float(rng.randrange(60, 300, 20)),
                dist=float(rng.randrange(200, 2600, 200)),
            )
        )
    return flights


def make_distance_tree(num_leaves):
    """Build a tree with one leaf per integer distance below `num_leaves`. Odd distances predict a delay."""

    def build_subtree(path, low, high):
        middle = (low + high) // 2
        yield path, Node(
            Split("dist", threshold=middle) if low < high else None, low % 2.0, 0.5
        )
        if low < high:
            yield from build_subtree(path + "L", low, middle)
            yield from build_subtree(path + "R", middle + 1, high)

    return Tree(dict(build_subtree("T", 0, num_leaves - 1)))


def as_json(fields):
    """Serialize a record to compact JSON."""
    json_names = {"dofw": "dofW", "dofm": "dofM"}
    return json.dumps(
        {json_names.get(k, k): v for k, v in fields.items()}, separators=(",", ":")
    )


def message(message_id, payload, second=0.0, **changes):
    """Build a message sent `second` seconds after `START_TIME`, serializing a dict payload to JSON."""
    return {
        "message_id": message_id,
        "topic": "flights",
        "partition_no": message_id % 3,
        "sent_at": START_TIME + timedelta(seconds=second),
        "message_key": None,
        "payload": as_json(payload) if isinstance(payload, dict) else payload,
    } | changes


def line_rows(file_name, lines, **extra):
    """Convert a file's lines to table rows with 1-based line numbers."""
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": line, **extra}
        for line_no, line in enumerate(lines, start=1)
    ]


def make_df(spark, rows, schema=FLIGHT_SCHEMA):
    """Create a DataFrame from a list of dicts."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_parquet(path, rows, schema, **options):
    """Write a list of dicts to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path, **options)
    return str(path)


def write_text_file(path, lines):
    """Write lines to a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def deliver(log, messages):
    """Append messages to a `MessageLog` as a new Parquet file."""
    log_dir = Path(log.path)
    write_parquet(
        log_dir / f"{len(list(log_dir.glob('*')))}.parquet", messages, MESSAGE_SCHEMA
    )


def read_table_rows(data_dir, table_name):
    """Read a table from `data_dir` as a list of dicts, without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_as_dicts(df):
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def to_multiset(rows):
    """Convert rows to a multiset, treating NaNs as equal and rounding doubles to 10 significant digits."""
    return Counter(
        tuple((k, _normalize_value(v)) for k, v in sorted(row.items())) for row in rows
    )


def _normalize_value(value):
    if isinstance(value, float):
        return f"{value + 0.0:.10g}"
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value


def assert_matches_sql(actual_df, sql, data_dir):
    """Assert that the columns and rows match DuckDB's result for `sql` on the tables in `data_dir`."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            conn.read_parquet(str(file_pattern)).create_view(table_path.stem)
        relation = conn.sql(sql)
        assert actual_df.columns == relation.columns
        expected = [
            dict(zip(actual_df.columns, row, strict=True))
            for row in relation.fetchall()
        ]
    assert to_multiset(collect_as_dicts(actual_df)) == to_multiset(expected)


def is_missing(value):
    """Return whether the value is null or NaN."""
    return value is None or (isinstance(value, float) and math.isnan(value))


def has_all_features(row):
    """Return whether all nine features are present."""
    return not any(is_missing(row[name]) for name in CATEGORY_COLUMNS + NUMERIC_COLUMNS)


def label_of(row):
    """Compute the flight's class label without Spark."""
    delay = row["depdelay"]
    return None if is_missing(delay) or delay < 0 else float(delay >= 40)


def usable(rows):
    """Return the flights that have the features and label required for training."""
    return [row for row in rows if has_all_features(row) and label_of(row) is not None]


def balanced_accuracy(pairs):
    """Compute the mean recall of both classes from `(label, prediction)` pairs."""
    counts = Counter(pairs)
    recalls = (counts[c, c] / (counts[c, 0.0] + counts[c, 1.0]) for c in (0.0, 1.0))
    return sum(recalls) / 2


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
