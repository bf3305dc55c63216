"""Backfill a streaming job by replaying the rows of a stored table, unchanged, as input files."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isoclime.sources.lines import unpack_lines, watch_lines
from isoclime.sources.tables import read_table_stream
from isoclime.streaming.job import StreamJob

DEFAULT_NUM_BATCHES = 2


def replay_table(
    job: StreamJob, df: DataFrame, deliveries: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Stream `df` through `job` in `deliveries` batches, restarting the job between them, and return its result."""
    write_fn = _assign_batches(df, deliveries).write.partitionBy("delivery").parquet
    return _replay(
        job, write_fn, lambda path: read_table_stream(df.sparkSession, path, df.schema)
    )


def replay_lines(
    job: StreamJob, lines_df: DataFrame, deliveries: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Like `replay_table`, but replay (file_name, line) rows as text files."""
    write_fn = partial(
        unpack_lines, _assign_batches(lines_df, deliveries), by=["delivery"]
    )
    return _replay(job, write_fn, partial(watch_lines, lines_df.sparkSession))


def _assign_batches(df: DataFrame, deliveries: int) -> DataFrame:
    return df.withColumn("delivery", F.monotonically_increasing_id() % deliveries)


def _replay(
    job: StreamJob,
    write_fn: Callable[[str], None],
    read_stream_fn: Callable[[str], DataFrame],
) -> DataFrame:
    """Stage the batches and run `job` on each. A batch is one folder, so a single rename publishes all its files."""
    staging_dir = job.folder / "outbox"
    input_dir = job.folder / "inbox"
    write_fn(staging_dir.path)
    for name in staging_dir.names():
        if name.startswith("delivery="):
            (staging_dir / name).move_to(input_dir / name)
            job.catch_up(read_stream_fn(input_dir.path))
    return job.result()
