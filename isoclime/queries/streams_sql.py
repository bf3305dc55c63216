"""DuckDB SQL for the final results of the queries in `streams`, after all input is processed."""

from isoclime.queries.inputs_sql import (
    LATEST_MESSAGES,
    MONTHLY_SUMMARY,
    PRESETS,
    RAW_LINES,
    USABLE,
    monthly_points,
    nearest,
    build_statement,
    usable,
)
from isoclime.queries.readings_sql import STATION_MEANS

_LIVE = usable("live", "(SELECT DISTINCT * FROM observation_feed WHERE NOT withdrawn)")

STREAM_INGEST_LINES = build_statement(
    RAW_LINES, "SELECT station, ts, temperature, humidity FROM valid"
)

STREAM_MONTHLY_STATS = build_statement(USABLE, MONTHLY_SUMMARY)

STREAM_STATION_MEANS = STATION_MEANS

STREAM_ASSIGN_STATIONS = build_statement(
    USABLE,
    PRESETS,
    monthly_points("points", "usable"),
    f"""
    SELECT station, count(*) AS readings, cluster_id, distance
    FROM ({nearest("points, presets", "station")}) JOIN usable USING (station) GROUP BY ALL""",
)

STREAM_MONTH_WINDOWS = build_statement(
    _LIVE,
    """
    SELECT station, month_start, count(*) FILTER (in_time) AS readings, count(*) FILTER (NOT in_time) AS late,
        avg(temperature) FILTER (in_time) AS temperature, avg(humidity) FILTER (in_time) AS humidity
    FROM (
        SELECT *, make_date(year, month, 1) AS month_start,
            received_at < make_date(year, month, 8) + INTERVAL 1 MONTH AS in_time
        FROM live)
    GROUP BY ALL""",
)

STREAM_FEED_UPSERT = build_statement(
    LATEST_MESSAGES,
    "SELECT station, ts, message_id, temperature, humidity FROM latest WHERE NOT withdrawn",
)

_ALERTS = " UNION ALL ".join(
    f"""
    SELECT message_id, '{measure}' AS measure, station, ts, '{side}' AS side, {measure} AS value,
        {extreme}_{measure} AS record
    FROM live JOIN records USING (station, month) WHERE {measure} {comparison_op} {extreme}_{measure}"""
    for measure in ("temperature", "humidity")
    for side, comparison_op, extreme in (("low", "<", "min"), ("high", ">", "max"))
)
STREAM_RECORD_ALERTS = build_statement(
    _LIVE, USABLE, f"records AS ({MONTHLY_SUMMARY})", _ALERTS
)
