"""DuckDB SQL equivalents of the queries in `readings`."""

from isoclime.queries.inputs_sql import (
    MONTHLY_SUMMARY,
    USABLE,
    annual_points,
    build_statement,
)


def _station_aggregate_sql(period: str, agg_func: str) -> str:
    measures = (
        f"{agg_func}(temperature) AS temperature, {agg_func}(humidity) AS humidity"
    )
    return build_statement(
        USABLE,
        f"SELECT station, {period}, {measures}, count(*) AS readings FROM usable GROUP BY ALL",
    )


DROP_MISSING = build_statement(
    USABLE, "SELECT station, ts, temperature, humidity, month, year FROM usable"
)
WITH_MONTH = build_statement(
    USABLE, "SELECT station, ts, temperature, humidity, month AS period FROM usable"
)
WITH_YEAR = build_statement(
    USABLE, "SELECT station, ts, temperature, humidity, year AS period FROM usable"
)

MONTHLY_MEAN = _station_aggregate_sql("month", "avg")
MONTHLY_MEDIAN = _station_aggregate_sql("month", "median")
MONTHLY_MIN = _station_aggregate_sql("month", "min")
MONTHLY_MAX = _station_aggregate_sql("month", "max")
YEARLY_MEANS = _station_aggregate_sql("year", "avg")

MONTHLY_EXTREMES = build_statement(
    USABLE,
    f"SELECT * EXCLUDE (readings, mean_temperature, mean_humidity) FROM ({MONTHLY_SUMMARY})",
)

STATION_MEANS = build_statement(
    USABLE,
    annual_points("points", "usable"),
    "SELECT station, features[1] AS temperature, features[2] AS humidity, years FROM points",
)

MONTHLY_ANOMALIES = build_statement(
    USABLE,
    f"usual AS ({MONTHLY_SUMMARY})",
    """
    SELECT station, year, month, count(*) AS readings,
        avg(temperature) - min(mean_temperature) AS temperature_anomaly,
        avg(humidity) - min(mean_humidity) AS humidity_anomaly
    FROM usable JOIN usual USING (station, month) GROUP BY ALL""",
)

STATION_COVERAGE = build_statement(
    USABLE,
    """
    everything AS (
        SELECT station, count(*) AS readings,
            count(*) FILTER (isfinite(temperature) IS NOT true) AS no_temperature,
            count(*) FILTER (isfinite(humidity) IS NOT true) AS no_humidity
        FROM observations WHERE station IS NOT NULL GROUP BY ALL)""",
    """
    SELECT station, readings, no_temperature, no_humidity, count(ts) AS usable,
        count(DISTINCT month)::INT AS months, count(DISTINCT year)::INT AS years,
        min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT month) = 12 AS clusterable
    FROM everything LEFT JOIN usable USING (station) GROUP BY ALL""",
)

REPEATED_READINGS = build_statement(
    USABLE,
    f"over_readings AS ({MONTHLY_SUMMARY})",
    """
    moments AS (
        SELECT station, month, ts, avg(temperature) AS temperature, avg(humidity) AS humidity,
            count(DISTINCT temperature) > 1 OR count(DISTINCT humidity) > 1 AS disagree
        FROM usable GROUP BY ALL)""",
    """
    SELECT station, month, readings, count(*) AS moments, count(*) FILTER (disagree) AS conflicts,
        min(mean_temperature) - avg(temperature) AS temperature_bias,
        min(mean_humidity) - avg(humidity) AS humidity_bias
    FROM moments JOIN over_readings USING (station, month)
    GROUP BY station, month, readings HAVING readings > count(*)""",
)
