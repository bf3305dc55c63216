"""DuckDB SQL equivalents of the queries in `cleaning`."""

from isoclime.queries.inputs_sql import CATALOGUE, USABLE, manhattan, build_statement

SCREEN_READINGS = build_statement(
    USABLE,
    """
    checked AS (
        SELECT *, temperature BETWEEN -90 AND 60 AND humidity BETWEEN 0 AND 100 AS possible FROM usable)""",
    """
    deviations AS (
        SELECT *, abs(temperature - median(temperature) OVER peers) AS off_t,
            abs(humidity - median(humidity) OVER peers) AS off_h
        FROM checked WINDOW peers AS (PARTITION BY station, month, possible))""",
    """
    judged AS (
        SELECT *, possible AND count(*) OVER peers >= 10 AND (
            off_t - 10 * greatest(median(off_t) OVER peers, 1) > 1e-9
            OR off_h - 10 * greatest(median(off_h) OVER peers, 1) > 1e-9) AS spike
        FROM deviations WINDOW peers AS (PARTITION BY station, month, possible))""",
    """
    SELECT station, month, count(*) FILTER (NOT possible) AS impossible, count(*) FILTER (spike) AS spikes,
        count(*) FILTER (good) AS kept, avg(temperature) FILTER (good) AS temperature,
        avg(humidity) FILTER (good) AS humidity
    FROM (SELECT *, possible AND NOT spike AS good FROM judged) GROUP BY ALL""",
)

UNIFY_STATION_NAMES = build_statement(
    USABLE,
    """
    spellings AS (
        SELECT station, lower(trim(nfc_normalize(station), ' ')) AS folded, count(*) AS readings
        FROM observations WHERE station IS NOT NULL GROUP BY station)""",
    """
    stations AS (
        SELECT folded, first(station ORDER BY readings DESC, station) AS canonical,
            sum(readings)::BIGINT AS merged_readings
        FROM spellings GROUP BY folded)""",
    "covered AS (SELECT folded, count(DISTINCT month) AS n FROM usable JOIN spellings USING (station) GROUP BY ALL)",
    """
    SELECT station, canonical, readings, merged_readings, coalesce(n, 0)::INT AS months
    FROM spellings JOIN stations USING (folded) LEFT JOIN covered USING (folded)""",
)

MERGE_DUPLICATE_SITES = build_statement(
    CATALOGUE,
    """
    links AS MATERIALIZED (
        SELECT one.station, other.station AS next FROM catalogue AS one, catalogue AS other
        WHERE list_max([abs(pair[1] - pair[2]) FOR pair IN list_zip(one.features, other.features)]) <= 0.5 + 1e-9)""",
    """
    reached(site, station) AS (
        SELECT station, station FROM catalogue UNION SELECT site, next FROM reached JOIN links USING (station))""",
    "members AS (SELECT station, features, min(site) AS site FROM reached JOIN catalogue USING (station) GROUP BY ALL)",
    """
    sites AS (
        SELECT site, stations, list(value ORDER BY position) AS mean FROM (
            SELECT site, position, avg(features[position]) AS value, count(*) AS stations
            FROM members, range(1, 25) AS positions(position) GROUP BY ALL)
        GROUP BY ALL)""",
    f"SELECT station, site, stations, {manhattan('features', 'mean')} AS distance FROM members JOIN sites USING (site)",
)
