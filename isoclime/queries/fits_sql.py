"""DuckDB reference SQL for the queries in `fits`, except those that use random sampling."""

from isoclime.queries.inputs_sql import (
    CATALOGUE,
    MONTHS,
    PRESETS,
    SAVED_CENTROIDS,
    euclidean,
    fit,
    nearest,
    build_statement,
)

_MANHATTAN_FIT = (CATALOGUE, PRESETS, fit("labels", "catalogue"))
_EUCLIDEAN_FIT = (CATALOGUE, PRESETS, fit("labels", "catalogue", metric=euclidean))
_OUTCOME = "station, cluster_id, distance, rounds, converged"

_HISTORY = """
    SELECT round, cluster_id, month, moved[month] AS temperature, moved[month + 12] AS humidity, members, shift,
        max(shift) OVER (PARTITION BY round) <= 0.001 AS converged
    FROM labels_steps, months WHERE round > 0"""

ASSIGN_NEAREST = build_statement(
    CATALOGUE,
    PRESETS,
    f"firsts AS ({nearest('catalogue, presets', 'station')})",
    """
    remaining AS (
        SELECT station, features, presets.* FROM firsts JOIN presets ON firsts.cluster_id <> presets.cluster_id)""",
    f"seconds AS ({nearest('remaining', 'station')})",
    """
    SELECT station, firsts.cluster_id, firsts.distance,
        seconds.cluster_id AS second_id, seconds.distance AS second_distance
    FROM firsts JOIN seconds USING (station)""",
)

UPDATE_CENTROIDS = build_statement(
    *_MANHATTAN_FIT,
    MONTHS,
    f"SELECT cluster_id, month, temperature, humidity, members FROM ({_HISTORY}) WHERE round = 1 AND members > 0",
)

KMEANS_L1 = build_statement(*_MANHATTAN_FIT, f"SELECT {_OUTCOME} FROM labels")

KMEANS_HISTORY = build_statement(*_MANHATTAN_FIT, MONTHS, _HISTORY)

CLUSTER_MEMBERS = build_statement(
    *_MANHATTAN_FIT,
    """
    SELECT cluster_id, count(*) AS members, string_agg(station, ',' ORDER BY station) AS stations
    FROM labels GROUP BY cluster_id""",
)

KMEANS_L2 = build_statement(
    *_EUCLIDEAN_FIT,
    f"SELECT {_OUTCOME}, sum(distance * distance) OVER () AS inertia FROM labels",
)

CLUSTER_VIEW = build_statement(
    *_EUCLIDEAN_FIT,
    MONTHS,
    """
    SELECT month, kind, label, cluster_id, features[month] AS temperature, features[month + 12] AS humidity
    FROM months, (
        SELECT 'station' AS kind, station AS label, cluster_id, features FROM labels
        UNION ALL
        SELECT 'centroid', cluster_id::VARCHAR, cluster_id, centroid FROM labels_centroids)
    WHERE month IN (1, 11)""",
)

KMEDIANS = build_statement(
    CATALOGUE,
    PRESETS,
    fit("labels", "catalogue", update="median"),
    f"SELECT {_OUTCOME} FROM labels",
)


def _standardize_sql(vector: str) -> str:
    return f"[if(deviations[i] = 0, 0, ({vector}[i] - means[i]) / deviations[i]) FOR i IN range(1, 25)] AS {vector}"


KMEANS_STANDARDIZED = build_statement(
    CATALOGUE,
    PRESETS,
    """
    spread AS (
        SELECT list(mean ORDER BY position) AS means, list(deviation ORDER BY position) AS deviations
        FROM (
            SELECT position, avg(value) AS mean, if(min(value) = max(value), 0, stddev_pop(value)) AS deviation
            FROM (SELECT unnest(features) AS value, generate_subscripts(features, 1) AS position FROM catalogue)
            GROUP BY ALL))""",
    f"scaled AS (SELECT station, {_standardize_sql('features')} FROM catalogue, spread)",
    f"scaled_presets AS (SELECT cluster_id, {_standardize_sql('centroid')} FROM presets, spread)",
    fit("labels", "scaled", "scaled_presets"),
    f"SELECT {_OUTCOME} FROM labels",
)

ASSIGN_PARTIAL_PROFILES = build_statement(
    *_MANHATTAN_FIT,
    MONTHS,
    """
    gaps AS (
        SELECT station, cluster_id, count(*)::INT AS months,
            12 * avg(abs(temperature[month] - centroid[month]) + abs(humidity[month] - centroid[month + 12])) AS gap
        FROM station_profiles, months, labels_centroids
        WHERE len(temperature) = 12 AND len(humidity) = 12
            AND isfinite(temperature[month]) AND isfinite(humidity[month])
        GROUP BY ALL HAVING count(*) < 12)""",
    f"SELECT station, months, cluster_id, distance FROM ({nearest('gaps', 'station', 'gap')})",
)

SCORE_SAVED_MODELS = build_statement(
    CATALOGUE,
    SAVED_CENTROIDS,
    "models AS (SELECT model, cluster_id, centroid FROM saved WHERE kind = 'monthly')",
    f"""
    SELECT model, cluster_id, count(station) AS stations, avg(distance) AS mean_distance,
        coalesce(sum(sum(distance)) OVER (PARTITION BY model), 0) AS model_cost
    FROM models LEFT JOIN ({nearest("catalogue, models", "model, station")}) USING (model, cluster_id)
    GROUP BY model, cluster_id""",
)
