"""Builders for test data directories. All rows are synthetic, including the corrupt records."""

from datetime import date

from offblock.schemas import (
    DOUBLE,
    FLIGHT_SCHEMA,
    RAW_SCHEMA,
    SCORED_SCHEMA,
    TEXT,
    build_schema,
)
from offblock.sources.tables import TABLE_SCHEMAS
from tests.helpers import (
    NAN,
    as_json,
    csv_line,
    flight,
    line_rows,
    message,
    random_flights,
    report,
    scored_flight,
    write_parquet,
)

CSV_HEADER = ",".join(name.upper() for name in RAW_SCHEMA.names)
EDGE_CASE_CODES = [
    "",
    " ",
    "den",
    "DEN ",
    "null",
    "O'Hare",
    "a\\b",
    "${x}",
    "Zürich",
    "🛫",
    "A-B",
]
EDGE_CASE_DELAYS = [0.0, 39.9, 40.0, 40.1, -1.0, 900.0]

SAVED_TREE_SCHEMA = build_schema(
    node_path=TEXT,
    feature=TEXT,
    category=TEXT,
    threshold=DOUBLE,
    prediction=DOUBLE,
    delay_share=DOUBLE,
)
SAVED_CATEGORIES_SCHEMA = build_schema(feature=TEXT, category=TEXT)

# The tree predicts that morning flights are on time except on Fridays. Later flights are delayed
# from ATL; the rest reach a node with no split value, then a node with a missing child.
NODES = [
    ("T", "crsdeptime", None, 1200.0, 0.0, 0.4),
    ("TL", "dofw", "5", None, 0.0, 0.2),
    ("TLL", None, None, None, 1.0, 0.6),
    ("TLR", None, None, None, 0.0, 0.1),
    ("TR", "origin", "ATL", None, 1.0, 0.55),
    ("TRL", None, None, None, 1.0, 0.8),
    ("TRR", "carrier", None, None, 0.0, 0.45),
    ("TRRL", None, None, None, 0.0, 0.0),
    ("TRRR", "dist", None, 1000.0, 1.0, 0.51),
    ("TRRRL", None, None, None, 0.0, 0.3),
]
CATEGORIES = {
    "carrier": ["AA", "DL", "UA"],
    "origin": ["ATL", "BOS", "DEN", "ORD", "SFO", "O'Hare", ""],
    "dest": ["ATL", "BOS", "DEN", "ORD", "SFO", "🛫"],
    "dofw": ["1", "2", "3", "4", "5", "6", "7"],
}


def write_model(data_dir):
    """Write the deployed model's tree and category tables and return the directory path."""
    node_rows = [
        dict(zip(SAVED_TREE_SCHEMA.names, node, strict=True)) for node in NODES
    ]
    category_rows = [
        {"feature": f, "category": c}
        for f, values in CATEGORIES.items()
        for c in values
    ]
    write_parquet(data_dir / "saved_tree.parquet", node_rows, SAVED_TREE_SCHEMA)
    write_parquet(
        data_dir / "saved_categories.parquet", category_rows, SAVED_CATEGORIES_SCHEMA
    )
    return str(data_dir)


def write_empty_tables(data_dir):
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", [], schema)
    return write_model(data_dir)


def write_edge_case_tables(data_dir):
    """Write each edge-case table as a directory of two Parquet files, then write the model."""
    train = _edge_case_flights(1)
    test = _edge_case_flights(2) + [flight(origin="XYZ", carrier="ZZ", dofw=0)]
    scored = [
        *_rows_with_missing_values(scored_flight, SCORED_SCHEMA),
        *(scored_flight(origin=code, _id=code) for code in EDGE_CASE_CODES),
        *(
            scored_flight(label=label, pred_dtree=pred)
            for label in (0, 1.0, 2.0)
            for pred in (0.0, 1, 0.5)
        ),
    ]
    cleaned = [
        flight(fldate="2023-02-06", flnum=n, crsdeptime=950) for n in ("7", 7, None, "")
    ]
    tables = {
        "ontime_flights": _edge_case_reports(),
        "ontime_lines": line_rows("a.csv", _edge_case_csv_lines())
        + line_rows("b.csv", [csv_line()] * 3),
        "cleaned_lines": line_rows("a.json", _edge_case_json_lines(cleaned)),
        "flight_lines": line_rows(
            "a.json", _edge_case_json_lines(train), file_set="train"
        )
        + line_rows("b.json", _edge_case_json_lines(test), file_set="test"),
        "train_flights": train,
        "test_flights": test,
        "flight_messages": _edge_case_messages(
            test, ["flights", "flights_backfill", "flights_charter"]
        ),
        "scored_messages": _edge_case_messages(scored, ["flightp"]),
    }
    for name, rows in tables.items():
        for part in (0, 1):
            part_path = data_dir / f"{name}.parquet" / f"{part}.parquet"
            write_parquet(part_path, rows[part::2], TABLE_SCHEMAS[name])
    return write_model(data_dir)


def _rows_with_missing_values(row_factory, schema):
    """Return a row with a null for each field, one with NaN for each double, and two all-null rows."""
    rows = [row_factory(**{name: None}) for name in schema.names]
    rows += [
        row_factory(**{field.name: NAN}) for field in schema if field.dataType == DOUBLE
    ]
    return rows + [dict.fromkeys(schema.names)] * 2


def _edge_case_reports():
    return [
        *_rows_with_missing_values(report, RAW_SCHEMA) * 2,
        *(
            report(origin=code, dep_delay_new=50.0)
            for code in [*EDGE_CASE_CODES, "JFK", "JKF"]
        ),
        *(report(dest=code, dep_delay_new=50.0) for code in EDGE_CASE_CODES),
        *(report(dep_delay_new=delay) for delay in EDGE_CASE_DELAYS),
        *(
            report(crs_dep_time=time, fl_num=str(time))
            for time in (0, 49, 50, 2349, 2350, 2400)
        ),
        report(origin="A", dest="B-ORD"),
        *(
            report(fl_date=date(2022, 6, 30), dep_delay_new=delay)
            for delay in EDGE_CASE_DELAYS
        ),
        report(carrier="NK"),
        report(day_of_week=9),
        *[report(fl_num="1")] * 40,
    ]


def _edge_case_csv_lines():
    return [
        CSV_HEADER,
        *(
            csv_line(**{name: missing})
            for name in RAW_SCHEMA.names
            for missing in (None, '""', "n/a")
        ),
        *(
            csv_line(fl_date=day)
            for day in (date(2023, 3, 1), "2023-02-30", "04/01/2023", "2023")
        ),
        *(
            csv_line(crs_dep_time=time)
            for time in ('"0828"', "+950", "17:05", "930.5", " 950")
        ),
        *(
            csv_line(dep_delay_new=delay)
            for delay in (*EDGE_CASE_DELAYS, "NaN", "12d", ".5")
        ),
        *(csv_line(origin=code) for code in ('"DEN"', "den", "DEN ", "JFK", "JKF")),
        csv_line(fl_num='"12,34"'),
        csv_line() + ',"extra, field",',
        "6,1,2023-02-06,UA",
        "download interrupted",
        "",
        "   ",
        CSV_HEADER,
    ]


def _edge_case_flights(seed):
    return [
        *random_flights(120, seed),
        *_rows_with_missing_values(flight, FLIGHT_SCHEMA),
        *(flight(origin=code, depdelay=50.0) for code in EDGE_CASE_CODES),
        *(flight(dest=code, _id=code) for code in EDGE_CASE_CODES),
        *(flight(depdelay=delay) for delay in EDGE_CASE_DELAYS),
        *(flight(crsdephour=hour, depdelay=40.0) for hour in (0, 24)),
        flight(crsdeptime=1200.0),
        flight(dofw=9, depdelay=NAN),
        flight(
            origin=None,
            dest=None,
            carrier=None,
            dofw=None,
            crsdephour=None,
            depdelay=60.0,
        ),
        *[flight()] * 80,
    ]


def _edge_case_json_lines(records):
    valid_json = as_json(records[0])
    return [
        *map(as_json, records),
        *(
            as_json(records[0] | {"dofw": value})
            for value in ("7", 7.0, 2**40, [7], True)
        ),
        as_json(
            records[0]
            | {"crselapsedtime": "n/a", "inbound": {"origin": "BOS", "dofW": 3}}
        ),
        as_json(dict(reversed(records[0].items())) | {"remark": "遅延 " * 5000}),
        valid_json.replace("dofW", "dofw"),
        f" {valid_json}\t ",
        f"{valid_json} and more",
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json[:20],
        "feed resumed",
        "null",
        "{}",
        "",
        "  ",
    ]


def _edge_case_messages(records, topics):
    """Build messages with timestamps that are out of order, tied, or on 2-second window boundaries."""
    return [
        message(
            10 * n, payload, second=(n * 7 % 23) / 2, topic=topics[n % 5 % len(topics)]
        )
        for n, payload in enumerate([*_edge_case_json_lines(records), None])
    ]
