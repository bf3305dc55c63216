"""Jobs that keep the archive of readings and its monthly statistics up to date.

All jobs are safe to rerun after an interruption at any point, and none modifies its inputs.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from isoclime import schemas
from isoclime.functions.values import YEAR_FIRST
from isoclime.operators.feed import apply_messages, get_latest_messages
from isoclime.operators.grouping import skew_aware_join
from isoclime.operators.readings import drop_missing, with_month
from isoclime.operators.sieve import KeyFilter
from isoclime.operators.statistics import MONTHLY_SUMMARY, monthly_summary
from isoclime.session import materialise
from isoclime.sources.batch_tables import AppendTable, KeyedTable
from isoclime.sources.folders import Folder
from isoclime.sources.observations import is_valid_line, parse_observation_lines

MERGED = "merged"

_LOADED_READING = StructType([*schemas.READING, StructField("file_name", StringType())])
_MERGED_READING = StructType([*schemas.READING, StructField("source", StringType())])
_STATION_MONTH = ["station", "month"]


class IncrementalFileLoader:
    """Loads incoming CSV files into a readings table, each file atomically and at most once.

    The readings table is the source of truth for what was loaded. Per-file row counts are stored alongside
    it for each batch, so a load never needs a full table scan; missing counts are recomputed.
    """

    def __init__(self, folder: Folder, time_format: str = YEAR_FIRST):
        self.table = AppendTable(folder / "readings", _LOADED_READING)
        self.time_format = time_format
        self._counts = AppendTable(folder / "files", "file_name string, loaded long")

    def load(self, lines: DataFrame) -> DataFrame:
        """Ingest (file_name, line) rows. A file is accepted if none of its lines is malformed.

        Returns each file's line counts, `accepted` flag and number of rows now in the table.
        """
        parsed = parse_observation_lines(lines, self.time_format)
        counts = parsed.groupBy("file_name").agg(
            F.count("*").alias("lines"),
            F.count_if(is_valid_line()).alias("valid"),
            F.count_if("missing").alias("missing"),
            F.count("reason").alias("malformed"),
        )
        file_stats = counts.withColumn("accepted", F.col("malformed") == 0)
        report = materialise(self._with_loaded(file_stats))
        new_files = report.filter("accepted AND valid > 0 AND loaded = 0").select(
            "file_name"
        )
        if new_files.isEmpty():
            return report
        readings = parse_observation_lines(
            skew_aware_join(lines, new_files, ["file_name"], "left_semi"),
            self.time_format,
        )
        self.table.append(readings.filter(is_valid_line()), self.table.next_batch())
        return self._with_loaded(report.drop("loaded"))

    def _with_loaded(self, file_stats: DataFrame) -> DataFrame:
        for batch_id in sorted(set(self.table.batches()) - set(self._counts.batches())):
            batch_df = self.table.read_batches([batch_id])
            self._counts.append(
                batch_df.groupBy("file_name").agg(F.count("*").alias("loaded")),
                batch_id,
            )
        return file_stats.join(self._counts.read(), "file_name", "left").fillna(
            0, ["loaded"]
        )


def merge_feed(archive: DataFrame, feed: DataFrame, output_path: str) -> DataFrame:
    """Apply the change feed to the archive, write the result to `output_path/merged`, and return that table.

    The write is atomic and idempotent. If the table already exists, its checksum must match the result
    of this merge; otherwise `FileExistsError` is raised.
    """
    spark = archive.sparkSession
    table = Folder(spark, output_path) / MERGED
    merged = apply_messages(archive, materialise(get_latest_messages(feed)))
    already_published = table.finished()
    stored = spark.read.schema(_MERGED_READING).parquet(
        table.publish(merged.write.parquet)
    )
    if already_published and _checksum(stored) != _checksum(merged):
        raise FileExistsError(
            f"{table.path} holds the merge of another archive or feed"
        )
    return stored


def _checksum(df: DataFrame) -> Row:
    return df.agg(
        F.count("*"), F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38, 0)"))
    ).first()


class MonthlyStatisticsStore:
    """Stores an archive's `monthly_summary` in a folder and refreshes it incrementally from a change feed."""

    def __init__(self, folder: Folder):
        self.table = KeyedTable(folder, MONTHLY_SUMMARY, _STATION_MONTH)

    def build(self, archive: DataFrame) -> None:
        """Write the initial statistics from the archive. This is a no-op if they were already built."""
        self.table.upsert(monthly_summary(drop_missing(archive)), batch=0)

    def refresh(self, archive: DataFrame, feed: DataFrame) -> None:
        """Upsert or delete the station months affected by `feed`, which must hold all messages not yet in `archive`.

        They are recomputed from their readings because a deleted minimum or maximum cannot be retracted
        from an aggregate, and recomputing makes reapplying a feed idempotent.
        """
        latest_messages = materialise(get_latest_messages(feed))
        affected_keys = materialise(
            with_month(latest_messages).select(*_STATION_MONTH).distinct()
        )
        # The key filter drops unaffected months during the scan; the join below removes its false positives.
        candidate_readings = KeyFilter(affected_keys).candidates(with_month(archive))
        recomputed = monthly_summary(
            drop_missing(apply_messages(candidate_readings, latest_messages))
        )
        changes = affected_keys.join(recomputed, _STATION_MONTH, "left")
        self.table.upsert(changes.withColumn("deleted", F.col("readings").isNull()))
