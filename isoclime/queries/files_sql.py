"""DuckDB reference SQL for the queries in `files`."""

from isoclime.queries.inputs_sql import (
    MONTHS,
    PERIOD_LINES,
    PRESETS,
    PROFILE_LINES,
    RAW_LINES,
    SAVED_CENTROIDS,
    nearest,
    raw_lines,
    build_statement,
)

READ_OBSERVATIONS = build_statement(
    RAW_LINES,
    "SELECT line_id, station, ts, temperature, humidity FROM raw WHERE reason IS NULL",
)

READ_OBSERVATIONS_DAY_FIRST = build_statement(
    raw_lines(r"\d\d?/\d\d?/\d{4} \d\d?:\d\d", "%d/%m/%Y %H:%M"),
    "SELECT line_id, station, ts, temperature, humidity FROM valid",
)

QUARANTINE_OBSERVATION_LINES = build_statement(
    RAW_LINES,
    "SELECT line_id, file_name, line, reason FROM raw WHERE reason IS NOT NULL",
)

LOAD_OBSERVATION_FILES = build_statement(
    RAW_LINES,
    """
    SELECT *, malformed = 0 AS accepted, if(malformed = 0, valid, 0) AS loaded FROM (
        SELECT file_name, count(*) AS lines, count(*) FILTER (reason IS NULL AND NOT missing) AS valid,
            count(*) FILTER (missing) AS missing, count(reason) AS malformed
        FROM raw GROUP BY ALL)""",
)

READ_PERIOD_STATS = build_statement(PERIOD_LINES, "SELECT * FROM periods")

READ_PROFILES = build_statement(
    PROFILE_LINES,
    """
    SELECT line_id, generate_subscripts(temperature, 1)::INT AS slot, kind, key AS station,
        unnest(temperature) AS temperature, unnest(humidity) AS humidity
    FROM profiles""",
)

READ_CENTROIDS = build_statement(
    SAVED_CENTROIDS,
    """
    SELECT model, cluster_id, generate_subscripts(temperature, 1)::INT AS slot, kind,
        unnest(temperature) AS temperature, unnest(humidity) AS humidity
    FROM saved""",
)

WRITE_PERIOD_STATS = build_statement(
    RAW_LINES,
    """
    SELECT kind, station, if(kind = 'monthly', month, year) AS period,
        avg(temperature) AS temperature, avg(humidity) AS humidity
    FROM (SELECT *, unnest(['monthly', 'annual']) AS kind FROM valid) GROUP BY ALL""",
)

WRITE_PROFILES = build_statement(
    PERIOD_LINES,
    MONTHS,
    "monthly AS (SELECT *, period AS month FROM periods WHERE kind = 'monthly')",
    """
    SELECT station, month, arg_max(temperature, line_id) AS temperature, arg_max(humidity, line_id) AS humidity
    FROM (SELECT * FROM (SELECT DISTINCT station FROM monthly), months) LEFT JOIN monthly USING (station, month)
    GROUP BY ALL""",
)

WRITE_ANNUAL_PROFILES = build_statement(
    PERIOD_LINES,
    """
    SELECT station, avg(temperature) AS temperature, avg(humidity) AS humidity
    FROM periods WHERE kind = 'annual' GROUP BY ALL""",
)

WRITE_CENTROIDS = build_statement(
    SAVED_CENTROIDS,
    PROFILE_LINES,
    """
    pairs AS (
        SELECT model, cluster_id, centroid, profiles.* FROM profiles JOIN saved USING (kind) WHERE complete)""",
    f"""
    taken AS (
        SELECT model, cluster_id, generate_subscripts(temperature, 1)::INT AS slot,
            unnest(temperature) AS temperature, unnest(humidity) AS humidity
        FROM ({nearest("pairs", "model, line_id")}))""",
    """
    kept AS (
        SELECT model, cluster_id, generate_subscripts(temperature, 1)::INT AS slot,
            unnest(temperature) AS temperature, unnest(humidity) AS humidity
        FROM saved)""",
    """
    SELECT model, cluster_id, slot,
        coalesce(avg(taken.temperature), min(kept.temperature)) AS temperature,
        coalesce(avg(taken.humidity), min(kept.humidity)) AS humidity,
        count(taken.humidity) AS members
    FROM kept LEFT JOIN taken USING (model, cluster_id, slot) GROUP BY ALL""",
)

WRITE_MEMBERS = build_statement(
    PROFILE_LINES,
    PRESETS,
    f"""
    SELECT cluster_id, count(*) AS members, string_agg(key, ',' ORDER BY key) AS stations
    FROM ({nearest("profiles, presets WHERE complete AND kind = 'monthly'", "line_id")}) GROUP BY ALL""",
)
