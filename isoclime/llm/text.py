"""Column expressions and helpers shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isoclime.operators.grouping import skew_aware_join

# Words are separated by ASCII whitespace only.
SPACES = r"\x20\x09-\x0D"
WORD = f"[^{SPACES}]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split a text into words, in order. Null text gives an empty array."""
    return F.regexp_extract_all(or_empty(text), F.lit(WORD), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, _CAPITALS, _CAPITALS.lower())
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda Spark would otherwise evaluate it per element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, value: acc + value)


def document_key() -> Column:
    """Build a composite key of doc_id and text hash, which distinguishes documents with null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")


def join_findings(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join `documents` to `findings` on `document_key`.

    The document columns are nested in the `row` struct to avoid column name collisions.
    """
    return skew_aware_join(
        documents.select(document_key(), F.struct("*").alias("row")),
        findings,
        ["key"],
        "left",
    )


def unpack_documents(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the `row` struct into top-level document columns, adding or replacing `columns`."""
    row = F.col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")
