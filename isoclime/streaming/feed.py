"""Streaming jobs on the feed, whose messages may be duplicated, late, corrected or withdrawn."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isoclime.operators import feed
from isoclime.operators.grouping import fits_broadcast
from isoclime.operators.readings import drop_missing
from isoclime.operators.statistics import MONTHLY_SUMMARY, monthly_summary
from isoclime.session import materialise
from isoclime.sources.batch_tables import (
    PART,
    AppendTable,
    KeyedTable,
    partition_filter,
    write_parts,
)
from isoclime.sources.folders import Folder
from isoclime.streaming.job import StreamJob


def _year_month(time_col: str) -> Column:
    return 100 * F.year(time_col) + F.month(time_col)


class ProcessedMessageStore(KeyedTable):
    """Tracks the IDs of processed messages for deduplication.

    A message may be redelivered at any time, so IDs can never expire and streaming state would grow
    without bound. A redelivery has the same `ts`, so each batch reads only the month partitions it touches.
    """

    def __init__(self, folder: Folder):
        super().__init__(
            folder,
            "message_id long, ts timestamp_ntz",
            ["message_id", "ts"],
            part=_year_month("ts"),
        )

    def once(
        self, messages_df: DataFrame, batch: int, write_fn: Callable[[DataFrame], None]
    ) -> None:
        """Pass the distinct rows of unprocessed messages to `write_fn`, then mark them as processed.

        `write_fn` must write under this batch ID. Writing first makes retries safe: a retried batch
        finds either its output already written or its messages still unprocessed.
        """
        messages_df = materialise(messages_df.distinct())
        new_df = materialise(
            messages_df.join(
                self.read(messages_df.select(*self.keys)), self.keys, "left_anti"
            )
        )
        write_fn(new_df)
        self.upsert(new_df.select(*self.keys).distinct(), batch)


class LatestReadingsJob(StreamJob):
    """Maintains the current reading for each station and timestamp, based on its latest message.

    The table orders changes by the messages' own sequence, so the stream is stateless.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        schema = (
            "station string, ts timestamp_ntz, message_id long, temperature double, humidity double, "
            "received_at timestamp_ntz"
        )
        self.table = KeyedTable(
            folder / "readings", schema, feed.READING_KEY, feed.MESSAGE_ORDER
        )

    def store(self, batch_df: DataFrame, batch: int) -> None:
        self.table.upsert(
            feed.get_latest_messages(batch_df).withColumnRenamed(
                "withdrawn", "deleted"
            ),
            batch,
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("received_at")


class MonthlyWindowJob(StreamJob):
    """Publishes each station's calendar-month means and counts late readings that arrive after the window closes."""

    def __init__(self, folder: Folder, grace_days: int = feed.GRACE_DAYS):
        super().__init__(folder)
        self.grace_days = grace_days
        schema = "station string, month_start date, readings long, late long, temperature double, humidity double"
        month_partition = _year_month("month_start")
        self.table = KeyedTable(
            folder / "windows", schema, ["station", "month_start"], part=month_partition
        )
        self.seen = ProcessedMessageStore(folder / "seen")

    def store(self, batch_df: DataFrame, batch: int) -> None:
        def upsert_windows(messages_df: DataFrame) -> None:
            updates_df = feed.month_windows(messages_df, self.grace_days)
            existing_df = self.table.read(updates_df.select(*self.table.keys))
            self.table.upsert(
                feed.merge_month_windows(updates_df.unionByName(existing_df)), batch
            )

        self.seen.once(feed.live_readings(batch_df), batch, upsert_windows)

    def result(self) -> DataFrame:
        return self.table.read()


class RecordAlertJob(StreamJob):
    """Appends an alert for each live measurement outside its station's archived extremes for that month.

    The extremes are computed once, when the job's folder is new, and are never updated from the feed.
    Redeliveries are deduplicated on the alerts, which are far fewer than the messages. Each batch
    reads extremes and previous alerts only from the month partitions it touches.
    """

    def __init__(self, folder: Folder, archive: DataFrame):
        super().__init__(folder)
        extremes_df = monthly_summary(drop_missing(archive)).withColumn(
            PART, F.col("month")
        )
        path = (folder / "records").ensure(partial(write_parts, extremes_df))
        self.records = folder.spark.read.schema(
            f"{MONTHLY_SUMMARY}, {PART} int"
        ).parquet(path)
        self._few_records = fits_broadcast(self.records)
        schema = (
            "message_id long, measure string, station string, ts timestamp_ntz, side string, value double, "
            "record double"
        )
        self.alerts = AppendTable(folder / "alerts", schema)
        self.seen = ProcessedMessageStore(folder / "seen")

    def store(self, batch_df: DataFrame, batch: int) -> None:
        messages_df = feed.live_readings(batch_df)
        extremes_df = self.records.filter(partition_filter(messages_df, F.month("ts")))
        alerts_df = feed.find_new_extremes(messages_df, extremes_df, self._few_records)
        self.seen.once(alerts_df, batch, partial(self.alerts.append, batch=batch))

    def result(self) -> DataFrame:
        return self.alerts.read()
