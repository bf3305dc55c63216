"""DuckDB reference SQL for the exact queries in `neighbours`."""

from isoclime.queries.inputs_sql import (
    CATALOGUE,
    PRESETS,
    PROFILE_LINES,
    USABLE,
    euclidean,
    fit,
    manhattan,
    monthly_points,
    nearest,
    build_statement,
)
from isoclime.schemas import FEATURE_NAMES


def _nearest_neighbours_sql(name: str, query_points: str, join_condition: str) -> str:
    return f"""
    {name} AS MATERIALIZED (
        SELECT one.line_id, other.line_id AS neighbour, {euclidean("one.features", "other.features")} AS distance
        FROM {query_points} AS one JOIN points AS other ON {join_condition}
        QUALIFY row_number() OVER (PARTITION BY one.line_id ORDER BY distance, other.station, other.line_id)
            <= least(30, (SELECT count(*) - 1 FROM points)))"""


_ANOMALY = (
    "if(lof - (SELECT quantile_cont(lof, 0.95) FROM factors) > 1e-9, -1, 1) AS anomaly"
)

_SCORES = f"""{_nearest_neighbours_sql("edges", "points", "one.line_id <> other.line_id")},
    kdists AS (SELECT line_id AS neighbour, max(distance) AS kdist FROM edges GROUP BY line_id),
    densities AS (
        SELECT line_id, 1 / (1e-10 + avg(greatest(distance, kdist))) AS density
        FROM edges JOIN kdists USING (neighbour) GROUP BY ALL),
    factors AS MATERIALIZED (
        SELECT edges.line_id, avg(other.density) / min(own.density) AS lof
        FROM edges JOIN densities AS own USING (line_id) JOIN densities AS other ON other.line_id = neighbour
        GROUP BY ALL),
    scores AS (SELECT *, {_ANOMALY} FROM points JOIN factors USING (line_id))"""

_MONTHLY_LINES = """
    monthly AS (SELECT line_id, key AS station, features FROM profiles WHERE complete AND kind = 'monthly')"""
_LINE_SCORES = (
    PROFILE_LINES,
    _MONTHLY_LINES,
    "points AS MATERIALIZED (SELECT * FROM monthly ANTI JOIN excluded_stations USING (station))",
    _SCORES,
)
_CATALOGUE_SCORES = (
    CATALOGUE,
    "points AS MATERIALIZED (SELECT row_number() OVER (ORDER BY station) AS line_id, * FROM catalogue)",
    _SCORES,
)

SIMILAR_STATIONS = build_statement(
    CATALOGUE,
    f"""
    SELECT station, (row_number() OVER (PARTITION BY station ORDER BY distance, neighbour))::INT AS rank,
        neighbour, distance
    FROM (
        SELECT one.station, other.station AS neighbour, {manhattan("one.features", "other.features")} AS distance
        FROM catalogue AS one JOIN catalogue AS other ON one.station <> other.station)
    QUALIFY rank <= 10""",
)

CLIMATE_ANALOGUES = build_statement(
    USABLE,
    CATALOGUE,
    monthly_points("reporting", "usable"),
    "candidates AS (SELECT station AS cluster_id, features AS centroid FROM catalogue)",
    f"SELECT station, cluster_id AS analogue, distance FROM ({nearest('reporting, candidates', 'station')})",
)

LOF_OUTLIERS = build_statement(
    *_LINE_SCORES, "SELECT line_id, station, lof, anomaly FROM scores"
)

_VALUES = ", ".join(
    f"features[{position}] AS {name}"
    for position, name in enumerate(FEATURE_NAMES, start=1)
)
OUTLIER_VIEW = build_statement(
    *_LINE_SCORES, f"SELECT line_id, station, {_VALUES}, lof, anomaly FROM scores"
)

OUTLIER_COUNTS = build_statement(
    *_LINE_SCORES,
    "SELECT anomaly, count(*) AS points, min(lof) AS lowest_lof, max(lof) AS highest_lof FROM scores GROUP BY ALL",
)

LOF_NEW_STATIONS = build_statement(
    *_CATALOGUE_SCORES,
    PROFILE_LINES,
    _MONTHLY_LINES,
    "newcomers AS (SELECT * FROM monthly ANTI JOIN station_profiles USING (station))",
    _nearest_neighbours_sql("new_edges", "newcomers", "true"),
    """
    new_factors AS (
        SELECT new_edges.line_id, avg(density) * (1e-10 + avg(greatest(distance, kdist))) AS lof
        FROM new_edges JOIN kdists USING (neighbour) JOIN densities ON densities.line_id = neighbour GROUP BY ALL)""",
    f"SELECT line_id, station, lof, {_ANOMALY} FROM newcomers JOIN new_factors USING (line_id)",
)

CLUSTER_WITHOUT_OUTLIERS = build_statement(
    *_CATALOGUE_SCORES,
    PRESETS,
    fit("normal", "scores WHERE anomaly = 1"),
    f"SELECT station, anomaly, cluster_id, distance FROM ({nearest('scores, normal_centroids', 'station')})",
)
