"""DuckDB reference SQL for the queries in `jobs`, except those that choose their own initial centroids."""

from isoclime.queries.inputs_sql import (
    DIAGONAL,
    PERIOD_LINES,
    PRESETS,
    RAW_LINES,
    SAVED_CENTROIDS,
    annual_points,
    fit,
    fits,
    monthly_points,
    build_statement,
)

_OUTCOME = "cluster_id, distance, rounds, converged"


def _monthly_fit_sql(aggregate: str) -> str:
    profiles_cte = f"{aggregate}_profiles"
    return (
        monthly_points(profiles_cte, "valid", aggregate)
        + ","
        + fit(f"by_{aggregate}", profiles_cte)
    )


CLUSTER_MONTHLY = build_statement(
    RAW_LINES,
    PRESETS,
    _monthly_fit_sql("avg"),
    f"SELECT station, {_OUTCOME} FROM by_avg",
)

CLUSTER_MONTHLY_RESUME = CLUSTER_MONTHLY

CLUSTER_MONTHLY_MEDIAN = build_statement(
    RAW_LINES,
    PRESETS,
    _monthly_fit_sql("median"),
    f"SELECT station, {_OUTCOME} FROM by_median",
)

CLUSTER_MONTHLY_EXTREMES = build_statement(
    RAW_LINES,
    PRESETS,
    _monthly_fit_sql("min"),
    _monthly_fit_sql("max"),
    f"""
    SELECT 'min' AS statistic, station, {_OUTCOME} FROM by_min
    UNION ALL
    SELECT 'max', station, {_OUTCOME} FROM by_max""",
)

CLUSTER_ANNUAL_PRESET = build_statement(
    RAW_LINES,
    DIAGONAL,
    annual_points("points", "valid"),
    fit("labels", "points", "diagonal"),
    f"SELECT station, features[1] AS temperature, features[2] AS humidity, {_OUTCOME} FROM labels",
)

CLUSTER_FROM_PERIOD_STATS = build_statement(
    PERIOD_LINES,
    SAVED_CENTROIDS,
    """
    last_lines AS (
        SELECT *, period AS month FROM periods WHERE kind = 'monthly'
        QUALIFY line_id = max(line_id) OVER (PARTITION BY station, period))""",
    monthly_points("points", "last_lines"),
    "starts AS (SELECT model AS run, cluster_id, centroid FROM saved WHERE kind = 'monthly')",
    fits(
        "labels",
        "SELECT * FROM (SELECT DISTINCT run FROM starts), points",
        "SELECT * FROM starts",
    ),
    f"SELECT run AS model, station, {_OUTCOME} FROM labels",
)
