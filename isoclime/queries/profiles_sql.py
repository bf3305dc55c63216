"""DuckDB reference SQL for the queries in `profiles`."""

from isoclime.queries.inputs_sql import (
    CATALOGUE,
    MONTHS,
    PROFILE_LINES,
    USABLE,
    build_statement,
)
from isoclime.schemas import MEASURES, MONTH_NAMES


def _finite_slot(measure: str, month: int | str) -> str:
    return f"CASE WHEN len({measure}) = 12 AND isfinite({measure}[{month}]) THEN {measure}[{month}] END"


MONTHLY_PROFILE = build_statement(
    USABLE,
    MONTHS,
    """
    SELECT *, count(temperature) OVER (PARTITION BY station) = 12 AS complete FROM (
        SELECT station, month, avg(temperature) AS temperature, avg(humidity) AS humidity
        FROM (SELECT * FROM (SELECT DISTINCT station FROM usable), months) LEFT JOIN usable USING (station, month)
        GROUP BY ALL)""",
)

EXCLUDE_STATIONS = (
    "SELECT station FROM station_profiles ANTI JOIN excluded_stations USING (station)"
)

_WIDE_COLUMNS = ", ".join(
    f"{_finite_slot(measure, month)} AS {month_name}_{measure}"
    for measure in MEASURES
    for month, month_name in enumerate(MONTH_NAMES, start=1)
)
PROFILE_TO_WIDE = f"SELECT station, {_WIDE_COLUMNS} FROM station_profiles"

TO_FEATURES = build_statement(
    CATALOGUE,
    """
    SELECT station, (generate_subscripts(features, 1) - 1)::INT AS position, unnest(features) AS value
    FROM catalogue""",
)

MERGE_PROFILES = build_statement(
    PROFILE_LINES,
    MONTHS,
    """
    newer AS (
        SELECT key AS station, temperature, humidity FROM profiles WHERE kind = 'monthly'
        QUALIFY line_id = max(line_id) OVER (PARTITION BY key))""",
    """
    merged AS (
        SELECT *, if(station IN (SELECT station FROM station_profiles), 'updated', 'inserted') AS status FROM newer
        UNION ALL
        SELECT station, temperature, humidity, 'kept' FROM station_profiles ANTI JOIN newer USING (station))""",
    f"""
    SELECT station, month, status,
        {_finite_slot("temperature", "month")} AS temperature, {_finite_slot("humidity", "month")} AS humidity
    FROM merged, months""",
)
