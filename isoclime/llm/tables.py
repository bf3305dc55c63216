"""Load the Parquet tables of a text corpus from a single directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isoclime.operators.grouping import skew_aware_join

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
TOKENIZER_FILE = "byte_bpe_50k.json"


def load(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Read `<tables_dir>/<table_name>.parquet` without enforcing a schema."""
    return spark.read.parquet(f"{tables_dir}/{table_name}.parquet")


def select_trusted_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the `text` of the documents that `labels` marks as high quality."""
    trusted_ids = labels.filter(F.col("quality") == 1).select("doc_id")
    return skew_aware_join(
        documents.select("doc_id", "text"), trusted_ids, ["doc_id"], "left_semi"
    ).select("text")


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file's path in `tokenizer_dir`, which defaults to the local directory in TOKENIZER_DIR."""
    if tokenizer_dir is None:
        if TOKENIZER_FOLDER_VARIABLE not in os.environ:
            raise RuntimeError(
                f"set {TOKENIZER_FOLDER_VARIABLE} to the folder that holds {TOKENIZER_FILE}"
            )
        tokenizer_dir = (
            f"file://{os.path.abspath(os.environ[TOKENIZER_FOLDER_VARIABLE])}"
        )
    return f"{tokenizer_dir}/{TOKENIZER_FILE}"
