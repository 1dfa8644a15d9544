"""Shared DuckDB SQL fragments for the plans, independent of the Spark code they validate."""

LABEL = """CAST(CASE WHEN isnan(depdelay) OR depdelay < 0 THEN NULL
    ELSE depdelay >= 40 END AS DOUBLE)"""

MISSING_FEATURE = """(carrier IS NULL OR origin IS NULL OR dest IS NULL OR dofw IS NULL
    OR crsdephour IS NULL OR isnan(crselapsedtime) IS NOT FALSE OR isnan(crsarrtime) IS NOT FALSE
    OR isnan(crsdeptime) IS NOT FALSE OR isnan(dist) IS NOT FALSE)"""

BATCH_START = (
    "time_bucket(INTERVAL 2 SECOND, make_timestamp(epoch_us(sent_at))) AS batch_start"
)

AIRPORT_LIST = "('ORD', 'JKF', 'LGA', 'EWR', 'BOS', 'IAH', 'ATL', 'DEN', 'SFO', 'MIA')"
CARRIER_LIST = "('AA', 'UA', 'DL', 'WN')"
IN_SCOPE = f"(origin IN {AIRPORT_LIST} AND dest IN {AIRPORT_LIST} AND carrier IN {CARRIER_LIST})"

REPORT_COLUMNS = {
    "day_of_month": "INTEGER",
    "day_of_week": "INTEGER",
    "fl_date": "DATE",
    "carrier": "VARCHAR",
    "fl_num": "VARCHAR",
    "origin": "VARCHAR",
    "dest": "VARCHAR",
    "crs_dep_time": "INTEGER",
    "dep_delay_new": "DOUBLE",
    "crs_arr_time": "INTEGER",
    "arr_delay_new": "DOUBLE",
    "crs_elapsed_time": "DOUBLE",
    "distance": "DOUBLE",
}
MISSING_PREDICATES = {
    name: (
        f"(isnan({name}) IS NOT FALSE)" if sql_type == "DOUBLE" else f"({name} IS NULL)"
    )
    for name, sql_type in REPORT_COLUMNS.items()
}
INCOMPLETE = f"({' OR '.join(MISSING_PREDICATES.values())})"

_CSV_PATTERNS = {
    "INTEGER": r"[+-]?\d+",
    "DOUBLE": r"[+-]?(\d+\.?\d*|\.\d+)",
    "DATE": r"\d{4}-\d\d-\d\d",
    "VARCHAR": ".+",
}
_CSV_COLUMNS = ", ".join(
    f"CASE WHEN regexp_full_match(f[{i}], '{_CSV_PATTERNS[sql_type]}') "
    f"THEN TRY_CAST(f[{i}] AS {sql_type}) END AS {name}"
    for i, (name, sql_type) in enumerate(REPORT_COLUMNS.items(), start=1)
)
CSV_REPORTS = f"""(
    SELECT file_name, {_CSV_COLUMNS}
    FROM (
        SELECT file_name, [
            CASE WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END
            FOR x IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS f
        FROM ontime_lines WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
    )
)"""


def cleaned(reports: str) -> str:
    """Build a subquery that drops incomplete raw reports and maps the rest to cleaned flights."""
    return f"""(
        SELECT day_of_month AS dofm, day_of_week AS dofw, carrier,
            strftime(fl_date, '%Y-%m-%d') AS fldate, fl_num AS flnum, origin, dest,
            CAST(floor(crs_dep_time / 100.0 + 0.5) AS BIGINT) AS crsdephour,
            crs_dep_time AS crsdeptime, dep_delay_new AS depdelay, crs_arr_time AS crsarrtime,
            arr_delay_new AS arrdelay, crs_elapsed_time AS crselapsedtime, distance AS dist
        FROM {reports} WHERE NOT {INCOMPLETE}
    )"""


def with_json_fields(
    relation: str, json_col: str, texts: str, integers: str, doubles: str
) -> str:
    """Build a subquery that adds fields of the JSON object in `json_col` to `relation`.

    `texts`, `integers` and `doubles` are space-separated lists of field names.
    """
    integer_types = "'BIGINT', 'UBIGINT'"
    non_finite_values = "'NaN', 'Infinity', '-Infinity'"
    fields = [f"(doc ->> '{name}') AS {name}" for name in texts.split()]
    fields += [
        f"CASE WHEN json_type(doc, '{name}') IN ({integer_types}) "
        f"THEN TRY_CAST(doc ->> '{name}' AS INTEGER) END AS {name.lower()}"
        for name in integers.split()
    ]
    fields += [
        f"CASE WHEN json_type(doc, '{name}') IN ({integer_types}, 'DOUBLE') "
        f"OR (doc ->> '{name}') IN ({non_finite_values}) THEN CAST(doc ->> '{name}' AS DOUBLE) END AS {name}"
        for name in doubles.split()
    ]
    return f"""(
        SELECT * EXCLUDE (doc), {", ".join(fields)}
        FROM (
            SELECT *, CASE WHEN json_valid({json_col}) AND regexp_matches({json_col}, '^\\s*[{{]')
                THEN {json_col} END AS doc
            FROM {relation}
        )
    )"""


def non_blank_lines(table: str) -> str:
    """The rows of a table of lines that hold more than spaces."""
    return f"(SELECT * FROM {table} WHERE trim(line_text, ' ') <> '')"


_CODES = "_id carrier origin dest"
_INTEGERS = "dofW crsdephour"
_FLIGHT_DOUBLES = "crsdeptime depdelay crsarrtime arrdelay crselapsedtime dist"
_SCORED_DOUBLES = "crsdeptime crsarrtime crselapsedtime label pred_dtree"

FLIGHT_COLUMNS = """_id, dofw, carrier, origin, dest, crsdephour, crsdeptime, depdelay,
    crsarrtime, arrdelay, crselapsedtime, dist"""
SCORED_COLUMNS = """_id, dofw, carrier, origin, dest, crsdephour, crsdeptime, crsarrtime,
    crselapsedtime, label, pred_dtree"""

FLIGHT_LINES = with_json_fields(
    non_blank_lines("flight_lines"), "line_text", _CODES, _INTEGERS, _FLIGHT_DOUBLES
)
FLIGHT_MESSAGES = with_json_fields(
    "flight_messages", "payload", _CODES, _INTEGERS, _FLIGHT_DOUBLES
)
SCORED_MESSAGES = with_json_fields(
    "scored_messages", "payload", _CODES, _INTEGERS, _SCORED_DOUBLES
)


def is_saved(feature: str) -> str:
    """Build a predicate that checks a feature's value against the deployed model's categories."""
    return f"""CAST({feature} AS VARCHAR) IN
        (SELECT category FROM saved_categories WHERE feature = '{feature}')"""


def scored(flights: str) -> str:
    """Build a subquery of scorable `flights` with their label and final `saved_tree` node."""
    has_known_categories = " AND ".join(
        map(is_saved, ("carrier", "origin", "dest", "dofw"))
    )
    return f"""(
        WITH RECURSIVE walk AS (
            SELECT *, 'T' AS node_path, false AS ended
            FROM {flights} WHERE NOT {MISSING_FEATURE} AND {has_known_categories}
            UNION ALL
            SELECT step.* EXCLUDE (node_path, ended, next_path),
                coalesce(child.node_path, step.node_path), child.node_path IS NULL
            FROM (
                SELECT walk.*, walk.node_path || CASE
                    WHEN category = CASE feature WHEN 'carrier' THEN carrier WHEN 'dest' THEN dest
                        WHEN 'origin' THEN origin WHEN 'dofw' THEN CAST(dofw AS VARCHAR) END
                    OR threshold >= CASE feature WHEN 'crsdephour' THEN crsdephour
                        WHEN 'crselapsedtime' THEN crselapsedtime WHEN 'dist' THEN dist
                        WHEN 'crsarrtime' THEN crsarrtime WHEN 'crsdeptime' THEN crsdeptime END
                    THEN 'L' ELSE 'R' END AS next_path
                FROM walk JOIN saved_tree ON walk.node_path = saved_tree.node_path WHERE NOT ended
            ) AS step
            LEFT JOIN saved_tree AS child ON child.node_path = step.next_path
        )
        SELECT walk.*, {LABEL} AS label, prediction, prediction AS pred_dtree, delay_share
        FROM walk JOIN saved_tree ON walk.node_path = saved_tree.node_path WHERE ended
    )"""


def category_counts(flights: str) -> str:
    """Build a subquery that counts `flights` by feature and non-null category."""
    unpivot_sql = " UNION ALL ".join(
        f"SELECT '{feature}' AS feature, CAST({feature} AS VARCHAR) AS category FROM {flights}"
        for feature in ("carrier", "origin", "dest", "dofw")
    )
    return f"""(
        SELECT feature, category, count(*) AS flights
        FROM ({unpivot_sql}) WHERE category IS NOT NULL GROUP BY ALL
    )"""


def confusion_metrics(predictions: str) -> str:
    """Build a subquery of confusion matrix counts and ratios for `label` and `pred_dtree`."""
    return f"""(
        SELECT count(*) - count(l) AS skipped, count(l) AS counttotal,
            count(*) FILTER (l = 0) AS label0count, count(*) FILTER (l = 1) AS label1count,
            count(*) FILTER (p = 0) AS pred0count, count(*) FILTER (p = 1) AS pred1count,
            count(*) FILTER (p = l) AS correct, count(*) FILTER (p <> l) AS wrong,
            avg(1 - abs(p - l)) AS ratio_correct, avg(abs(p - l)) AS ratio_wrong,
            avg((1 - p) * (1 - l)) AS truep, avg(p * l) AS truen,
            avg((1 - p) * l) AS falsep, avg(p * (1 - l)) AS falsen
        FROM (
            SELECT label IN (0, 1) AND pred_dtree IN (0, 1) AS counted,
                CASE WHEN counted THEN label END AS l, CASE WHEN counted THEN pred_dtree END AS p
            FROM {predictions}
        )
    )"""


_REPORT_GROUPS = {
    "total": ("NULL", "NULL", "NULL"),
    "hour": ("crsdephour", "NULL", "NULL"),
    "origin": ("origin", "NULL", "NULL"),
    "dest": ("dest", "NULL", "NULL"),
    "weekday": ("dofw", "NULL", "NULL"),
    "carrier": ("carrier", "NULL", "NULL"),
    "route": ("origin", "dest", "NULL"),
    "origin_label": ("origin", "NULL", "label"),
}


def message_reports(leading_keys: str = "") -> str:
    """Build the query for the eight reports on the scored messages.

    `leading_keys` lists extra grouping keys to select first, each followed by a comma.
    """
    union_sql = " UNION ALL ".join(
        f"""SELECT {leading_keys} '{report}' AS report, CAST({group_1} AS VARCHAR) AS group_1,
            CAST({group_2} AS VARCHAR) AS group_2, CAST({label} AS DOUBLE) AS label, pred_dtree
        FROM messages"""
        for report, (group_1, group_2, label) in _REPORT_GROUPS.items()
    )
    return f"""
        WITH messages AS {SCORED_MESSAGES}
        SELECT * EXCLUDE (every, forecast, labelled),
            CASE WHEN report = 'total' THEN every ELSE forecast END AS n,
            CASE WHEN report = 'origin_label' THEN labelled END AS n_label
        FROM (
            SELECT *, count(*) AS every, count(pred_dtree) AS forecast, count(label) AS labelled
            FROM ({union_sql}) GROUP BY ALL
        )"""
