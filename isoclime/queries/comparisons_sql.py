"""DuckDB SQL equivalents of the queries in `comparisons`."""

from isoclime.queries.inputs_sql import (
    CATALOGUE,
    DIAGONAL,
    PRESETS,
    USABLE,
    annual_points,
    euclidean,
    fit,
    fits,
    manhattan,
    monthly_points,
    nearest,
    build_statement,
)

_CATALOGUE_FIT = (CATALOGUE, PRESETS, fit("labels", "catalogue"))
_ARCHIVE_FIT = (
    USABLE,
    PRESETS,
    monthly_points("points", "usable"),
    fit("labels", "points"),
)

CLUSTER_SUMMARY = build_statement(
    *_CATALOGUE_FIT,
    """
    SELECT cluster_id, count(*) AS stations,
        list_avg(centroid[1:12]) AS temperature, list_avg(centroid[13:24]) AS humidity,
        list_max(centroid[1:12]) - list_min(centroid[1:12]) AS temperature_range,
        avg(distance) AS mean_distance, max(distance) AS max_distance,
        min(station) FILTER (distance <= closest + 1e-9) AS typical_station,
        min(station) FILTER (distance >= farthest - 1e-9) AS farthest_station
    FROM (
        SELECT *, min(distance) OVER own AS closest, max(distance) OVER own AS farthest
        FROM labels WINDOW own AS (PARTITION BY cluster_id))
    GROUP BY cluster_id, centroid""",
)

CLUSTER_SILHOUETTE = build_statement(
    *_CATALOGUE_FIT,
    f"""
    gaps AS (
        SELECT one.station, one.cluster_id AS own_id, other.cluster_id,
            avg({manhattan("one.features", "other.features")}) AS gap
        FROM labels AS one JOIN labels AS other ON one.station <> other.station GROUP BY ALL)""",
    "inside AS (SELECT station, gap AS a FROM gaps WHERE own_id = cluster_id)",
    f"""
    outside AS (
        SELECT station, cluster_id AS neighbour_id, gap AS b
        FROM ({nearest("gaps WHERE own_id <> cluster_id", "station", "gap")}))""",
    """
    SELECT station, cluster_id, neighbour_id, coalesce((b - a) / nullif(greatest(a, b), 0), 0) AS silhouette
    FROM labels LEFT JOIN inside USING (station) LEFT JOIN outside USING (station)""",
)

COMPARE_METRICS = build_statement(
    *_CATALOGUE_FIT,
    fit("straight", "catalogue", metric=euclidean),
    """
    labelled AS (
        SELECT station, labels.cluster_id AS manhattan_cluster, straight.cluster_id AS euclidean_cluster
        FROM labels JOIN straight USING (station))""",
    """
    pairs AS (
        SELECT avg((first AND second)::INT) AS in_both, avg(first::INT) AS in_first, avg(second::INT) AS in_second
        FROM (
            SELECT one.manhattan_cluster = other.manhattan_cluster AS first,
                one.euclidean_cluster = other.euclidean_cluster AS second
            FROM labelled AS one JOIN labelled AS other ON one.station < other.station))""",
    """
    SELECT manhattan_cluster, euclidean_cluster, count(*) AS stations,
        coalesce((in_both - in_first * in_second) / nullif((in_first + in_second) / 2 - in_first * in_second, 0), 1)
            AS adjusted_rand
    FROM labelled, pairs GROUP BY ALL""",
)

_AGGREGATES = ("avg", "median", "min", "max")
COMPARE_STATISTICS = build_statement(
    USABLE,
    PRESETS,
    *(monthly_points(f"{name}_profiles", "usable", name) for name in _AGGREGATES),
    *(fit(f"by_{name}", f"{name}_profiles") for name in _AGGREGATES),
    """
    SELECT station, by_avg.cluster_id AS mean_cluster, by_median.cluster_id AS median_cluster,
        by_min.cluster_id AS min_cluster, by_max.cluster_id AS max_cluster,
        mean_cluster = median_cluster AND mean_cluster = min_cluster AND mean_cluster = max_cluster AS agree
    FROM by_avg JOIN by_median USING (station) JOIN by_min USING (station) JOIN by_max USING (station)""",
)

COMPARE_MONTHLY_ANNUAL = build_statement(
    *_ARCHIVE_FIT,
    DIAGONAL,
    annual_points("long_run", "usable"),
    fit("annual", "long_run", "diagonal"),
    """
    SELECT *, stations / sum(stations) OVER (PARTITION BY monthly_cluster) AS share FROM (
        SELECT labels.cluster_id AS monthly_cluster, annual.cluster_id AS annual_cluster, count(*) AS stations
        FROM labels JOIN annual USING (station) GROUP BY ALL)""",
)

CLUSTER_STABILITY = build_statement(
    *_ARCHIVE_FIT,
    "runs AS (SELECT DISTINCT year AS run FROM usable)",
    monthly_points("reduced", "usable JOIN runs ON year <> run", keys="run, station"),
    fits("refits", "SELECT * FROM reduced", "SELECT * FROM runs, presets"),
    """
    SELECT station, labels.cluster_id, count(refits.run)::INT AS fits,
        (count(*) FILTER (refits.cluster_id = labels.cluster_id))::INT AS agreeing
    FROM labels LEFT JOIN refits USING (station) GROUP BY ALL""",
)

YEARLY_CLUSTER_MOVES = build_statement(
    USABLE,
    PRESETS,
    monthly_points("points", "usable", keys="station, year"),
    f"""
    SELECT *, coalesce(previous_cluster <> cluster_id, false) AS moved FROM (
        SELECT station, year, cluster_id, distance,
            lag(year) OVER by_year AS previous_year, lag(cluster_id) OVER by_year AS previous_cluster
        FROM ({nearest("points, presets", "station, year")})
        WINDOW by_year AS (PARTITION BY station ORDER BY year))""",
)

CLUSTER_TRENDS = build_statement(
    *_ARCHIVE_FIT,
    """
    full_years AS (
        SELECT station, year, avg(temperature) AS temperature, avg(humidity) AS humidity
        FROM usable GROUP BY ALL HAVING count(DISTINCT month) = 12)""",
    """
    slopes AS (
        SELECT station, regr_slope(temperature, year) AS temperature, regr_slope(humidity, year) AS humidity
        FROM full_years GROUP BY ALL HAVING count(*) >= 3)""",
    """
    SELECT cluster_id, count(*) AS stations, avg(temperature) AS temperature_slope, avg(humidity) AS humidity_slope
    FROM slopes JOIN labels USING (station) GROUP BY ALL""",
)

BACKTEST_CLIMATES = build_statement(
    USABLE,
    PRESETS,
    monthly_points("points", "usable WHERE year < 2021"),
    fit("labels", "points"),
    """
    network AS (
        SELECT list(value ORDER BY position) AS mean FROM (
            SELECT position, avg(features[position]) AS value FROM points, range(1, 25) AS positions(position)
            GROUP BY ALL))""",
    """
    cases AS (
        SELECT station, year, month, avg(temperature) AS temperature, avg(humidity) AS humidity
        FROM usable WHERE year >= 2021 GROUP BY ALL)""",
    """
    predictions AS (
        SELECT station, cluster_id, unnest(['station', 'cluster', 'network']) AS predictor,
            unnest([features, centroid, mean]) AS profile
        FROM labels, network)""",
    """
    SELECT predictor, cluster_id, count(*) AS cases, avg(abs(temperature - profile[month])) AS temperature_error,
        avg(abs(humidity - profile[12 + month])) AS humidity_error
    FROM cases JOIN predictions USING (station) GROUP BY ALL""",
)
