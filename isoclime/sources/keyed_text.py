"""Readers and writers for the tab-separated key-value files passed between the stages of a clustering job.

==================  =====================================================
period statistics   ``station,period<TAB>temperature,humidity``
profiles            ``station<TAB>t1;...;t12,h1;...;h12`` (annual: one slot)
centroids           ``cluster_id<TAB>`` followed by the values of a profile
members             ``cluster_id<TAB>station,station,...``
==================  =====================================================

Values are not quoted, trimmed or rounded, so they round-trip exactly. An empty profile slot is
written as the literal `null`. The parsers require a `kind` column in addition to `line`.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from isoclime import schemas
from isoclime.errors import require_choice
from isoclime.functions.values import (
    NUMBER_PATTERN,
    all_finite,
    is_finite,
    parse_number,
)
from isoclime.schemas import KINDS, LAST_PERIOD, MEASURES, MONTHLY, SLOTS
from isoclime.sources.lines import accepted, read_lines, typed_records, write_lines

EMPTY_SLOT = "null"

# External centroid files must have unsigned ids. A job preserves the ids of its initial centroids,
# so its own output is read with the more permissive signed pattern.
UNSIGNED_ID_PATTERN = r"[0-9]{1,9}"
SIGNED_ID_PATTERN = r"-?[0-9]{1,19}"

_STATION_PATTERN = r"[^,\t]+"


def filter_by_kind(lines: DataFrame, kind: str) -> DataFrame:
    """Filter lines by `kind`. If the column is missing, as with plain files, add it and keep every line."""
    require_choice("kind", kind, KINDS)
    return (
        lines.filter(F.col("kind") == kind)
        if "kind" in lines.columns
        else lines.withColumn("kind", F.lit(kind))
    )


def parse_period_lines(lines: DataFrame) -> DataFrame:
    """Parse period statistics, adding their fields and a rejection `reason`: shape, period or number."""
    station, period, temperature, humidity = (
        F.get("fields", index) for index in range(4)
    )
    values = [
        station,
        period.try_cast("int"),
        parse_number(temperature),
        parse_number(humidity),
    ]
    checks = {
        "shape": _matches_line_format(_STATION_PATTERN + ",[0-9]{1,4}"),
        "period": F.col("period").between(1, _by_kind(LAST_PERIOD)),
        "number": F.col("temperature").isNotNull() & F.col("humidity").isNotNull(),
    }
    return typed_records(
        _with_fields(lines), schemas.PERIOD_STATISTIC, values, checks
    ).drop("fields")


def parse_profile_lines(lines: DataFrame, require_complete: bool = False) -> DataFrame:
    """Parse profiles, adding their fields and a rejection `reason`: shape, slots, number or, optionally, incomplete."""
    return _parse_slot_lines(lines, schemas.PROFILE, _STATION_PATTERN, require_complete)


def parse_centroid_lines(
    lines: DataFrame, id_pattern: str = UNSIGNED_ID_PATTERN
) -> DataFrame:
    """Parse centroids, adding their fields and a rejection `reason`. Empty slots are not allowed."""
    return _parse_slot_lines(lines, schemas.CENTROID, id_pattern, require_complete=True)


def parse_member_lines(lines: DataFrame) -> DataFrame:
    """Parse cluster members, adding cluster_id, the member count, the raw station list and a rejection `reason`."""
    cluster_id, stations = (F.substring_index("line", "\t", count) for count in (1, -1))
    comma_count = F.octet_length(stations) - F.octet_length(
        F.replace(stations, F.lit(","))
    )
    values = [cluster_id.try_cast("long"), comma_count + 1, stations]
    is_well_formed = (
        F.col("line").rlike(rf"^{SIGNED_ID_PATTERN}\t[^\t]+\z")
        & F.col("cluster_id").isNotNull()
    )
    return typed_records(lines, schemas.MEMBERS, values, {"shape": is_well_formed})


def read_period_stats(
    spark: SparkSession, path: str, kind: str = MONTHLY, strict: bool = False
) -> DataFrame:
    parsed = parse_period_lines(filter_by_kind(read_lines(spark, path), kind))
    return accepted(parsed, strict).select(*schemas.PERIOD_STATISTIC.names)


def read_profiles(
    spark: SparkSession, path: str, kind: str = MONTHLY, strict: bool = False
) -> DataFrame:
    parsed = parse_profile_lines(filter_by_kind(read_lines(spark, path), kind))
    return accepted(parsed, strict).select(*schemas.PROFILE.names)


def read_members(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    return accepted(parse_member_lines(read_lines(spark, path)), strict).select(
        *schemas.MEMBERS.names
    )


def write_period_stats(statistics: DataFrame, path: str) -> None:
    """Write period statistics sorted by station and period, across as many files as needed."""
    key = F.concat_ws(",", validate_station_name(), "period")
    write_lines(
        statistics.orderBy("station", "period"),
        _format_line(key, *map(F.col, MEASURES)),
        path,
    )


def write_profiles(profiles: DataFrame, path: str) -> None:
    """Write profiles sorted by station in binary order, across as many files as needed."""
    serialised_measures = [
        F.array_join(F.col(measure).cast("array<string>"), ";", EMPTY_SLOT)
        for measure in MEASURES
    ]
    write_lines(
        profiles.orderBy("station"),
        _format_line(validate_station_name(), *serialised_measures),
        path,
    )


def write_members(members: DataFrame, path: str) -> None:
    """Write the output of `cluster_members` sorted by cluster id."""
    station_names = F.array_join(
        F.transform("stations", lambda name: validate_station_name(name)), ","
    )
    write_lines(
        members.orderBy("cluster_id", "part"),
        _format_line(F.col("cluster_id"), station_names),
        path,
    )


def validate_station_name(name: Column | None = None) -> Column:
    """Return the station name, raising on evaluation if it contains a delimiter that would corrupt the line."""
    name = F.col("station") if name is None else name
    error_message = F.concat_ws(" ", F.lit("station cannot be written as text:"), name)
    return F.when(name.rlike(r"^[^,\t\r\n]+\z"), name).otherwise(
        F.raise_error(error_message)
    )


def _format_line(key: Column, *values: Column) -> Column:
    return F.concat_ws("\t", key, F.concat_ws(",", *values))


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "fields", F.split(F.replace("line", F.lit("\t"), F.lit(",")), ",")
    )


def _matches_line_format(key_pattern: str) -> Column:
    return F.col("line").rlike(rf"^{key_pattern}\t[^,\t]*+,[^,\t]*+\z")


def _by_kind(values: Mapping[str, int]) -> Column:
    return F.coalesce(
        *(F.when(F.col("kind") == kind, value) for kind, value in values.items())
    )


def _parse_slot_lines(
    lines: DataFrame, schema: StructType, key_pattern: str, require_complete: bool
) -> DataFrame:
    key, *raw_measures = (F.get("fields", index) for index in range(3))
    values = [
        key.try_cast(schema[0].dataType),
        *(F.split(text, ";").try_cast("array<double>") for text in raw_measures),
    ]
    slot_pattern = f"(?:{NUMBER_PATTERN}|{EMPTY_SLOT})"
    num_slots = _by_kind(SLOTS)
    features = F.concat(*MEASURES)
    max_abs_value = F.greatest(
        F.array_max(features), -F.array_min(features), F.lit(0.0)
    )
    checks = {
        "shape": _matches_line_format(key_pattern) & F.col(schema[0].name).isNotNull(),
        "slots": (F.size("temperature") == num_slots)
        & (F.size("humidity") == num_slots),
        "number": F.col("line").rlike(rf"\t{slot_pattern}(?:[;,]{slot_pattern})*+\z")
        & is_finite(max_abs_value),
    }
    if require_complete:
        checks["incomplete"] = all_finite(features)
    return typed_records(_with_fields(lines), schema, values, checks).drop("fields")
