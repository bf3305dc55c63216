"""Shared helpers for text formats: line-based I/O and parsing lines into typed, validated records.

Parsers accept any DataFrame with a `line` column, so the same code handles folders of files, streams
and lines archived in a table. They keep the input columns and add the typed fields and `reason`,
which is null for a valid line and otherwise names the first failed check.

Spark's CSV reader is not used because it cannot distinguish a missing field from an empty one, and
it would read a station name that matches its null marker as null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from isoclime import schemas
from isoclime.errors import InvalidInputError
from isoclime.functions.values import with_pushdown_barrier
from isoclime.operators.grouping import skew_aware_join, with_running_totals
from isoclime.session import materialise
from isoclime.sources.tables import read_table_stream

LINE_ORDER_COLUMNS = ("file_name", "split", "position")

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_ORIGIN_COLUMNS = ("line_id", "file_name", "model", "kind", "line", "reason")

# An unpacked file's folder uses its percent-encoded name, with ~ replacing % to avoid double encoding in paths.
_UNPACKED_PATH_PATTERN = r"/unpacked=([^/]*)\.lines[0-9]*/[^/]*\z"
_CHAR_BOUNDARY_PATTERN = r"^(?:[^~]|~[^~]{2})*(?=[^~]|~[0-7C-F])"
_MAX_FOLDER_NAME_LENGTH = 220

# monotonically_increasing_id() stores the row index within a partition in its lowest 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read a text file or a folder of text files as (file_name, line) rows."""
    return _with_file_name(spark.read.schema(schemas.LINE).text(path))


def watch_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream (file_name, line) rows from text files arriving in a folder or its subfolders."""
    return _with_file_name(read_table_stream(spark, path, schemas.LINE, "text"))


def _with_file_name(lines: DataFrame) -> DataFrame:
    return lines.select(F.col("_metadata.file_path").alias("file_name"), "line")


def read_lines_with_position(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read lines with the `LINE_ORDER_COLUMNS`, which sort them by file name and then position in the file."""
    return (
        spark.read.schema(schemas.LINE)
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("position"),
            "line",
        )
    )


def read_numbered_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read (line_id, file_name, line) rows, numbered consecutively from 0 across files in name order.

    A first pass counts the lines in each file split, so only the counts need sorting. The lines are
    checkpointed beforehand, because splits change when a cluster gains or loses executors.
    """
    lines = materialise(read_lines_with_position(spark, path))
    split_keys = ["file_name", "split"]
    counts = lines.groupBy(*split_keys).agg(
        F.count("*").alias("lines"), F.max("position").alias("last")
    )
    running_totals = with_running_totals(
        counts, [], split_keys, {"so_far": F.col("lines")}
    )
    offsets = materialise(
        running_totals.select(
            *split_keys, (F.col("so_far") - 1 - F.col("last")).alias("offset")
        )
    )
    line_id = F.col("position") + F.col("offset")
    return skew_aware_join(lines, offsets, split_keys).select(
        line_id.alias("line_id"), "file_name", "line"
    )


def write_lines(rows: DataFrame, line_expr: Column, path: str) -> None:
    """Write one line per row to a new folder, preserving row order.

    Readers strip a file's leading byte order mark (BOM), so a first line that starts with one gets an extra BOM.
    """
    is_first_line = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) == 0
    lines = rows.select(line_expr.alias("line")).select(
        _preserve_byte_order_mark(is_first_line)
    )
    lines.write.option("maxRecordsPerFile", 0).text(path)


def unpack_lines(lines: DataFrame, path: str, by: Sequence[str] = ()) -> None:
    """Write (file_name, line) rows as text files, partitioned by the `by` columns and then by source file.

    `original_file` recovers the source file name from the output path. Names are truncated only if they
    exceed the folder name limit. A line that starts with a byte order mark is written to a separate file.
    """
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < parallelism:
        # File creation is slow, so repartition even small inputs to use every core.
        lines = lines.repartition(parallelism, "file_name")
    encoded = F.replace(
        F.replace(F.url_encode("file_name"), F.lit("*"), F.lit("%2A")),
        F.lit("%"),
        F.lit("~"),
    )
    truncated = F.regexp_extract(
        F.concat(F.left(encoded, F.lit(_MAX_FOLDER_NAME_LENGTH)), F.lit("~")),
        _CHAR_BOUNDARY_PATTERN,
        0,
    )
    name = F.when(
        F.octet_length(encoded) <= _MAX_FOLDER_NAME_LENGTH, encoded
    ).otherwise(truncated)
    bom_suffix = F.when(
        F.col("line").startswith(_BYTE_ORDER_MARK), F.monotonically_increasing_id()
    )
    folder = F.concat_ws("", name, F.lit(".lines"), bom_suffix).alias("unpacked")
    lines.select(*by, folder, _preserve_byte_order_mark(F.lit(True))).write.partitionBy(
        *by, "unpacked"
    ).text(path)


def original_file() -> Column:
    """Return the source file name encoded in an `unpack_lines` output path, falling back to `file_name`."""
    encoded = F.replace(
        F.regexp_extract("file_name", _UNPACKED_PATH_PATTERN, 1), F.lit("~"), F.lit("%")
    )
    decoded = F.when(
        F.col("file_name").rlike(_UNPACKED_PATH_PATTERN), F.try_url_decode(encoded)
    )
    return F.coalesce(decoded, "file_name").alias("file_name")


def _preserve_byte_order_mark(is_first_line: Column) -> Column:
    prefix = F.when(
        is_first_line & F.col("line").startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    ).otherwise("")
    return F.concat(prefix, "line").alias("line")


def typed_records(
    lines: DataFrame,
    schema: StructType,
    values: Sequence[Column],
    checks: Mapping[str, Column],
) -> DataFrame:
    """Add `values` cast to the fields of `schema`, and the name of the first failed check as `reason`.

    Checks may reference the typed fields by name. A check that evaluates to null counts as failed.
    """
    typed = lines.withColumns(
        {
            field.name: value.cast(field.dataType)
            for field, value in zip(schema, values, strict=True)
        }
    )
    reason = F.coalesce(
        *(
            F.when(condition, None).otherwise(F.lit(name))
            for name, condition in checks.items()
        )
    )
    return typed.select(
        *lines.columns, with_pushdown_barrier(*schema.names, reason.alias("reason"))
    )


def accepted(parsed: DataFrame, strict: bool = False) -> DataFrame:
    """Return the valid records. With `strict`, a malformed line fails the action that reads it."""
    is_valid = F.col("reason").isNull()
    if strict:
        error_message = F.concat(
            F.lit("malformed line ("), "reason", F.lit("): "), "line"
        )
        is_valid = F.assert_true(is_valid, error_message).isNull()
    return parsed.filter(is_valid).drop("line", "reason")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw malformed lines with their source metadata and rejection reason."""
    columns = [
        original_file() if name == "file_name" else name
        for name in _ORIGIN_COLUMNS
        if name in parsed.columns
    ]
    return parsed.filter(F.col("reason").isNotNull()).select(*columns)


def require_empty(quarantined: DataFrame, description: str) -> None:
    """Raise InvalidInputError with an example row if a strict run quarantined any rows."""
    for example in quarantined.take(1):
        raise InvalidInputError(
            f"strict run found {description}, such as {example.asDict()}"
        )
