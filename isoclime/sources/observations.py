"""Raw readings: headerless, unquoted CSV lines of `station,time,temperature,humidity`.

Every comma splits and further fields are ignored. A line is

* *missing* if its third or fourth field is exactly `M`, whatever else it holds;
* *valid* if it names a station (not empty, no tab), a real time and two numbers;
* *malformed* otherwise, for the first of the reasons short, station, time, temperature, humidity.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isoclime import schemas
from isoclime.functions.values import YEAR_FIRST, parse_number, parse_time
from isoclime.sources.lines import accepted, read_lines, typed_records

MISSING_MARKER = "M"


def parse_observation_lines(
    lines_df: DataFrame,
    time_format: str = YEAR_FIRST,
    missing_marker: str = MISSING_MARKER,
) -> DataFrame:
    """Add the parsed reading columns plus `missing` and `reason`. Unparseable fields become null."""
    station, time, temperature, humidity = (
        F.get("fields", position) for position in range(4)
    )
    split_df = lines_df.withColumn("fields", F.split("line", ",", 5)).withColumn(
        "missing",
        temperature.eqNullSafe(missing_marker) | humidity.eqNullSafe(missing_marker),
    )
    values = [station, parse_time(time, time_format)]
    values += [
        F.when(field != missing_marker, parse_number(field))
        for field in (temperature, humidity)
    ]
    checks = {
        "short": humidity.isNotNull(),
        "station": (station != "") & ~station.contains("\t"),
        "time": F.col("ts").isNotNull(),
        "temperature": F.col("temperature").isNotNull(),
        "humidity": F.col("humidity").isNotNull(),
    }
    checks_allowing_missing = {
        reason: F.col("missing") | passed for reason, passed in checks.items()
    }
    return typed_records(
        split_df, schemas.READING, values, checks_allowing_missing
    ).drop("fields")


def is_valid_line() -> Column:
    """Return a predicate that matches parsed lines that are neither missing nor malformed."""
    return F.col("reason").isNull() & ~F.col("missing")


def read_observations(
    spark: SparkSession,
    path: str,
    time_format: str = YEAR_FIRST,
    missing_marker: str = MISSING_MARKER,
    strict: bool = False,
) -> DataFrame:
    """Read the valid and missing lines of CSV files as readings. Missing measurements are null."""
    parsed_df = parse_observation_lines(
        read_lines(spark, path), time_format, missing_marker
    )
    return accepted(parsed_df, strict).select(*schemas.READING.names)
