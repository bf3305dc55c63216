"""Change feed processing. Messages add, correct or withdraw readings, and may be delivered more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isoclime import schemas
from isoclime.operators.grouping import fits_broadcast, latest_per_key, skew_aware_join
from isoclime.operators.readings import drop_missing, with_month
from isoclime.operators.sieve import KeyFilter
from isoclime.schemas import MEASURES

READING_KEY = ["station", "ts"]
MESSAGE_ORDER = ["received_at", "message_id"]

# A calendar month accepts readings for this many days after it ends.
GRACE_DAYS = 7


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest message per station and timestamp, dropping messages where either is null."""
    return latest_per_key(feed.dropna(subset=READING_KEY), READING_KEY, MESSAGE_ORDER)


def apply_messages(archive: DataFrame, latest_messages: DataFrame) -> DataFrame:
    """Merge `get_latest_messages` output into the archive, tagging each reading's `source` as archive or feed.

    A message deletes all archived rows for its station and timestamp and, unless it is a withdrawal,
    inserts its own. `latest_messages` is read several times, so it should be materialised.

    The archive is not shuffled: a `KeyFilter` passes rows straight through, except the few that may match.
    """
    columns = schemas.READING.names
    keys = latest_messages.select(*READING_KEY)
    if not fits_broadcast(keys):
        # Most messages are newer than the whole archive. They delete nothing and would only bloat the key filter.
        (max_archive_ts,) = archive.agg(F.max("ts").cast("string")).first()
        keys = keys.filter(F.col("ts") <= F.lit(max_archive_ts).cast("timestamp_ntz"))
    unchanged = KeyFilter(keys).without(archive.select(*columns))
    upserts = latest_messages.filter(~F.col("withdrawn"))
    return unchanged.select(*columns, F.lit("archive").alias("source")).unionByName(
        upserts.select(*columns, F.lit("feed").alias("source"))
    )


def live_readings(feed: DataFrame) -> DataFrame:
    """Return the messages that contain a valid reading, including redeliveries."""
    return drop_missing(feed.filter(~F.col("withdrawn")))


def month_windows(messages: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Average the on-time readings and count the late ones per station and calendar month.

    Lateness is based on `received_at` rather than a watermark, so that a replay gives the same result.
    """
    month_start = F.trunc(F.col("ts").cast("date"), "month")
    is_late = F.col("received_at").cast("date") >= F.date_add(
        F.add_months(month_start, 1), grace_days
    )
    return messages.groupBy("station", month_start.alias("month_start")).agg(
        F.count_if(~is_late).alias("readings"),
        F.count_if(is_late).alias("late"),
        *(F.avg(F.when(~is_late, F.col(name))).alias(name) for name in MEASURES),
    )


def merge_month_windows(windows: DataFrame) -> DataFrame:
    """Merge partial `month_windows` aggregates, computed from different messages, by station and month."""
    means = (
        F.try_divide(F.sum(F.col(name) * F.col("readings")), F.sum("readings")).alias(
            name
        )
        for name in MEASURES
    )
    counts = (F.sum(name).alias(name) for name in ("readings", "late"))
    return windows.groupBy("station", "month_start").agg(*counts, *means)


def find_new_extremes(
    messages: DataFrame, summary: DataFrame, can_broadcast: bool | None = None
) -> DataFrame:
    """Return one row per message and measure that falls outside the min/max range in a `monthly_summary`.

    Pass `can_broadcast` if it is already known whether `summary` is small enough to broadcast.
    """
    extreme_cols = [f"{bound}_{name}" for name in MEASURES for bound in ("min", "max")]
    join_keys = ["station", "month"]
    joined = skew_aware_join(
        with_month(messages),
        summary.select(*join_keys, *extreme_cols),
        join_keys,
        small=can_broadcast,
    )
    measure_structs = [
        F.struct(
            F.lit(name).alias("measure"),
            F.col(name).alias("value"),
            F.col(f"min_{name}").alias("least"),
            F.col(f"max_{name}").alias("greatest"),
        )
        for name in MEASURES
    ]
    unpivoted = joined.select(
        "message_id", "station", "ts", F.inline(F.array(*measure_structs))
    )
    is_low = F.col("value") < F.col("least")
    return unpivoted.filter(is_low | (F.col("value") > F.col("greatest"))).select(
        "message_id",
        "measure",
        "station",
        "ts",
        F.when(is_low, "low").otherwise("high").alias("side"),
        "value",
        F.when(is_low, F.col("least")).otherwise(F.col("greatest")).alias("record"),
    )
