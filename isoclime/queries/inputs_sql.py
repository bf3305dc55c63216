"""Shared DuckDB SQL fragments for the brute-force reference queries.

The `*_sql` modules are an independent implementation that the tests compare results against. They
read the tables as views of the same names, are only suitable for small tables, and never run on Spark.
"""


def build_statement(*parts: str) -> str:
    """Build a SQL statement from common table expressions (CTEs) followed by the final query."""
    return "WITH RECURSIVE " + ",".join(parts[:-1]) + "\n" + parts[-1]


def number(expr: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"TRY_CAST({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({value}) THEN {value} END"


def raw_lines(time_pattern: str, time_format: str) -> str:
    """Build the CTEs `raw` (all lines with typed fields, `missing` and `reason`) and `valid` (usable lines only)."""
    return f"""
    raw AS (
        SELECT line_id, file_name, line, fields[1] AS station,
            CASE WHEN regexp_full_match(fields[2], '{time_pattern}') AND NOT contains(fields[2], '0000')
                THEN try_strptime(fields[2], '{time_format}') END AS ts,
            {number("fields[3]")} AS temperature,
            {number("fields[4]")} AS humidity,
            coalesce(fields[3] = 'M' OR fields[4] = 'M', false) AS missing,
            CASE WHEN missing THEN NULL
                WHEN len(fields) < 4 THEN 'short'
                WHEN station = '' OR contains(station, chr(9)) THEN 'station'
                WHEN ts IS NULL THEN 'time'
                WHEN temperature IS NULL THEN 'temperature'
                WHEN humidity IS NULL THEN 'humidity' END AS reason
        FROM (SELECT *, string_split(line, ',') AS fields FROM observation_lines)),
    valid AS (
        SELECT *, month(ts)::INT AS month, year(ts)::INT AS year FROM raw WHERE reason IS NULL AND NOT missing)"""


def usable(name: str, source: str) -> str:
    return f"""
    {name} AS (
        SELECT *, month(ts)::INT AS month, year(ts)::INT AS year FROM {source}
        WHERE station IS NOT NULL AND ts IS NOT NULL AND isfinite(temperature) AND isfinite(humidity))"""


def slot_lines(name: str, source: str, key_pattern: str) -> str:
    """Build a CTE of valid profile or centroid lines with `key`, both measure arrays, `features` and `complete`."""
    return rf"""
    {name} AS (
        SELECT * EXCLUDE (line, texts), split_part(line, chr(9), 1) AS key,
            [{number("text")} FOR text IN texts[1]] AS temperature,
            [{number("text")} FOR text IN texts[2]] AS humidity,
            [{number("text")} FOR text IN flatten(texts)] AS features,
            NOT list_contains(flatten(texts), 'null') AS complete
        FROM (
            SELECT *, [string_split(part, ';') FOR part IN string_split(split_part(line, chr(9), 2), ',')] AS texts
            FROM {source} WHERE regexp_full_match(line, '{key_pattern}\t[^\t]*'))
        WHERE len(texts) = 2 AND len(texts[1]) = len(texts[2]) AND len(texts[1]) = if(kind = 'monthly', 12, 1)
            AND list_bool_and([text = 'null' OR {number("text")} IS NOT NULL FOR text IN flatten(texts)]))"""


def monthly_points(
    name: str, source: str, aggregate: str = "avg", keys: str = "station"
) -> str:
    return f"""
    {name} AS (
        SELECT {keys}, list(temperature ORDER BY month) || list(humidity ORDER BY month) AS features
        FROM (
            SELECT {keys}, month, {aggregate}(temperature) AS temperature, {aggregate}(humidity) AS humidity
            FROM {source} GROUP BY ALL)
        GROUP BY ALL HAVING count(*) = 12)"""


def annual_points(name: str, source: str) -> str:
    return f"""
    {name} AS (
        SELECT station, [avg(temperature), avg(humidity)] AS features, count(*)::INT AS years
        FROM (
            SELECT station, year, avg(temperature) AS temperature, avg(humidity) AS humidity
            FROM {source} GROUP BY ALL)
        GROUP BY ALL)"""


def manhattan(left: str, right: str) -> str:
    return f"list_sum([abs(pair[1] - pair[2]) FOR pair IN list_zip({left}, {right})])"


def euclidean(left: str, right: str) -> str:
    return f"list_distance({left}, {right})"


def nearest(
    pairs: str, point_key: str, distance: str = manhattan("features", "centroid")
) -> str:
    """Build a query that selects the nearest centroid for each `point_key` from the point-centroid `pairs`."""
    return f"""
        SELECT * FROM (
            SELECT *, {distance} AS distance FROM {pairs}
            QUALIFY distance <= min(distance) OVER (PARTITION BY {point_key}) + 1e-9)
        QUALIFY cluster_id = min(cluster_id) OVER (PARTITION BY {point_key})"""


def fits(
    name: str,
    points: str,
    initial_centroids: str,
    metric=manhattan,
    update: str = "avg",
) -> str:
    """Build CTEs for one k-means fit per `run`: `<name>_steps`, `<name>_centroids` and `<name>` (labelled points)."""
    distance = metric("features", "centroid")
    return f"""
    {name}_points AS MATERIALIZED ({points}),
    {name}_steps(run, round, cluster_id, centroid, moved, members, shift) AS (
        SELECT run, 0, cluster_id::BIGINT, centroid, centroid, 0::BIGINT, 'infinity'::DOUBLE FROM ({initial_centroids})
        UNION ALL (
            WITH moving AS (
                SELECT run, round, cluster_id, moved AS centroid FROM {name}_steps WHERE round < 100
                QUALIFY max(shift) OVER (PARTITION BY run) > 0.001),
            coordinates AS (
                SELECT run, cluster_id, position, {update}(value) AS value, count(*) AS members
                FROM (
                    SELECT run, cluster_id, unnest(features) AS value, generate_subscripts(features, 1) AS position
                    FROM ({nearest(f"{name}_points JOIN moving USING (run)", "run, station", distance)}))
                GROUP BY ALL),
            updates AS (
                SELECT run, cluster_id, members, list(value ORDER BY position) AS moved FROM coordinates GROUP BY ALL)
            SELECT run, round + 1, cluster_id, centroid, coalesce(moved, centroid), coalesce(members, 0),
                list_max([abs(pair[1] - pair[2]) FOR pair IN list_zip(centroid, coalesce(moved, centroid))])
            FROM moving LEFT JOIN updates USING (run, cluster_id))),
    {name}_centroids AS MATERIALIZED (
        SELECT run, cluster_id, centroid, round AS rounds,
            max(shift) OVER (PARTITION BY run, round) <= 0.001 AS converged
        FROM {name}_steps QUALIFY round = max(round) OVER (PARTITION BY run)),
    {name} AS MATERIALIZED (
        {nearest(f"{name}_points JOIN {name}_centroids USING (run)", "run, station", distance)})"""


def fit(
    name: str,
    points: str,
    initial_centroids: str = "presets",
    metric=manhattan,
    update: str = "avg",
) -> str:
    """Build the `fits` CTEs for a single run."""
    points_sql = f"SELECT 0 AS run, station, features FROM {points}"
    return fits(
        name,
        points_sql,
        f"SELECT 0 AS run, cluster_id, centroid FROM {initial_centroids}",
        metric,
        update,
    )


RAW_LINES = raw_lines(r"\d{4}-\d\d-\d\d \d\d:\d\d", "%Y-%m-%d %H:%M")
USABLE = usable("usable", "observations")
PROFILE_LINES = slot_lines("profiles", "profile_lines", r"[^,\t]+")

PERIOD_LINES = rf"""
    periods AS (
        SELECT * FROM (
            SELECT line_id, kind, fields[1] AS station, TRY_CAST(fields[2] AS INT) AS period,
                {number("fields[3]")} AS temperature, {number("fields[4]")} AS humidity
            FROM (SELECT *, string_split_regex(line, '[,\t]') AS fields FROM period_lines)
            WHERE regexp_full_match(line, '[^,\t]+,[0-9]{{1,4}}\t[^,\t]+,[^,\t]+'))
        WHERE period BETWEEN 1 AND if(kind = 'monthly', 12, 9999) AND temperature + humidity IS NOT NULL)"""

SAVED_CENTROIDS = f"""{slot_lines("centroid_rows", "centroid_lines", "[0-9]{1,9}")},
    saved AS (
        SELECT model, kind, TRY_CAST(key AS BIGINT) AS cluster_id, temperature, humidity, features AS centroid
        FROM centroid_rows WHERE complete
        QUALIFY line_id = max(line_id) OVER (PARTITION BY model, cluster_id))"""

CATALOGUE = """
    catalogue AS (
        SELECT station, temperature || humidity AS features FROM station_profiles
        WHERE len(temperature) = 12 AND len(humidity) = 12
            AND len([value FOR value IN temperature || humidity IF isfinite(value)]) = 24)"""

PRESETS = """
    presets AS (SELECT cluster_id, temperature || humidity AS centroid FROM preset_centroids)"""

DIAGONAL = """
    diagonal AS (SELECT range AS cluster_id, [range * 10, range * 10]::DOUBLE[] AS centroid FROM range(4))"""

MONTHS = """
    months AS (SELECT range::INT AS month FROM range(1, 13))"""

LATEST_MESSAGES = """
    latest AS (
        SELECT * FROM observation_feed WHERE station IS NOT NULL AND ts IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY station, ts ORDER BY received_at DESC, message_id DESC) = 1)"""

MONTHLY_SUMMARY = """
    SELECT station, month, count(*) AS readings,
        avg(temperature) AS mean_temperature, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
        avg(humidity) AS mean_humidity, min(humidity) AS min_humidity, max(humidity) AS max_humidity
    FROM usable GROUP BY ALL"""
