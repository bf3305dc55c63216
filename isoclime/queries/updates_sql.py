"""DuckDB SQL equivalents of the queries in `updates`."""

from isoclime.queries.inputs_sql import (
    LATEST_MESSAGES,
    MONTHLY_SUMMARY,
    PRESETS,
    fit,
    monthly_points,
    build_statement,
    usable,
)

_MERGED = """
    merged AS (
        SELECT station, ts, temperature, humidity, 'archive' AS source
        FROM observations ANTI JOIN latest USING (station, ts)
        UNION ALL
        SELECT station, ts, temperature, humidity, 'feed' FROM latest WHERE NOT withdrawn)"""

MERGE_OBSERVATION_FEED = build_statement(
    LATEST_MESSAGES, _MERGED, "SELECT * FROM merged"
)

REFRESH_MONTHLY_STATS = build_statement(
    LATEST_MESSAGES, _MERGED, usable("usable", "merged"), MONTHLY_SUMMARY
)

RECLUSTER_WARM_START = build_statement(
    LATEST_MESSAGES,
    _MERGED,
    PRESETS,
    usable("old_readings", "observations"),
    usable("new_readings", "merged"),
    monthly_points("old_profiles", "old_readings"),
    monthly_points("new_profiles", "new_readings"),
    fit("earlier", "old_profiles"),
    fit("later", "new_profiles", "earlier_centroids"),
    """
    SELECT station, earlier.cluster_id AS old_cluster, later.cluster_id AS new_cluster, later.distance,
        old_cluster IS DISTINCT FROM new_cluster AS changed
    FROM earlier FULL JOIN later USING (station)""",
)
