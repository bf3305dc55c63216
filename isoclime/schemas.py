"""Schemas for every record type that the library reads or writes."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MEASURES = ("temperature", "humidity")
MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
MONTHS = len(MONTH_NAMES)
FEATURE_NAMES = tuple(
    f"{month}_{measure}" for measure in MEASURES for month in MONTH_NAMES
)

# A monthly profile has one slot per calendar month; an annual profile holds only the long-term mean.
MONTHLY = "monthly"
ANNUAL = "annual"
KINDS = (MONTHLY, ANNUAL)
SLOTS = {MONTHLY: MONTHS, ANNUAL: 1}
LAST_PERIOD = {MONTHLY: MONTHS, ANNUAL: 9999}

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampNTZType()
_VECTOR = ArrayType(DoubleType())


def _build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


READING = _build_schema(station=_TEXT, ts=_TIME, temperature=_DOUBLE, humidity=_DOUBLE)
PERIOD_STATISTIC = _build_schema(
    station=_TEXT, period=_INT, temperature=_DOUBLE, humidity=_DOUBLE
)
PROFILE = _build_schema(station=_TEXT, temperature=_VECTOR, humidity=_VECTOR)
CENTROID = _build_schema(cluster_id=_LONG, temperature=_VECTOR, humidity=_VECTOR)
MEMBERS = _build_schema(cluster_id=_LONG, members=_LONG, stations=_TEXT)
STATION = _build_schema(station=_TEXT)
EMBEDDING = _build_schema(vec_id=_LONG, embedding=ArrayType(FloatType()))
MESSAGE = _build_schema(
    message_id=_LONG,
    received_at=_TIME,
    station=_TEXT,
    ts=_TIME,
    temperature=_DOUBLE,
    humidity=_DOUBLE,
    withdrawn=BooleanType(),
)

LINE = _build_schema(line=_TEXT)
FILE_LINE = _build_schema(line_id=_LONG, file_name=_TEXT, line=_TEXT)
KIND_LINE = _build_schema(line_id=_LONG, kind=_TEXT, line=_TEXT)
MODEL_LINE = _build_schema(line_id=_LONG, model=_TEXT, kind=_TEXT, line=_TEXT)
