"""Column expressions for parsing and validating values. None of them raises on bad data."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from isoclime.errors import require_choice

YEAR_FIRST = "yyyy-MM-dd HH:mm"
DAY_FIRST = "d/M/yyyy H:mm"

# Spark's casts also accept NaN, hexadecimal, type suffixes, seconds and time zones, so validate the
# format with a regex first. The casts then reject overflow and invalid dates or times.
NUMBER_PATTERN = r" *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+"
TIME_FORMATS = {
    YEAR_FIRST: r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z",
    DAY_FIRST: r"^([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4}) ([0-9]{1,2}:[0-9]{2})\z",
}


def is_finite(value: Column) -> Column:
    """Return false for NaN or infinity and null for null. Uses a range check to allow predicate pushdown."""
    return (value > -math.inf) & (value < math.inf)


def all_finite(values: Column) -> Column:
    """True only for an array that exists and holds nothing but finite values. Never null."""
    # `arrays_overlap` returns null, not false, if the array contains a null. Unlike `forall`, it supports codegen.
    return F.arrays_overlap(
        values, F.expr("array(double('NaN'), double('inf'), double('-inf'))")
    ).eqNullSafe(False)


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def parse_number(text: Column) -> Column:
    """Parse a finite number with optional sign, decimal point, exponent and surrounding spaces; null if invalid."""
    value = text.try_cast("double")
    return F.when(
        text.rlike(rf"^{NUMBER_PATTERN}\z") & (F.abs(value) < math.inf), value
    )


def parse_time(text: Column, time_format: str = YEAR_FIRST) -> Column:
    """Parse text that exactly matches `time_format` as a timestamp without time zone; null if invalid."""
    pattern = TIME_FORMATS[require_choice("time_format", time_format, TIME_FORMATS)]
    year_first = (
        text
        if time_format == YEAR_FIRST
        else F.regexp_replace(text, pattern, "$3-$2-$1 $4")
    )
    return F.when(text.rlike(pattern), year_first.try_cast("timestamp_ntz"))


def with_pushdown_barrier(*columns: Column | str) -> Column:
    """Project `columns` so that downstream filters and joins reuse their values instead of recomputing them.

    Spark pushes a filter below a projection by inlining the projection's expressions, once per
    reference. It cannot push a filter through the generator that produces the filtered column.
    """
    return F.inline(F.array(F.struct(*columns)))
