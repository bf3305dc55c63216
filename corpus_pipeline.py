"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py TABLES OUTPUT

TABLES is the directory containing the `documents`, `labels` and `benchmark` Parquet tables. Each
stage writes to its own subdirectory of OUTPUT, which the next stage reads, so an interrupted run
resumes from the last completed stage when restarted with the same paths.

Every stage accepts empty tables, null ids and texts, duplicate rows and extra columns, and handles
them as documented by its operator. All stages except the last preserve their input columns.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isoclime.llm.decontamination import drop_contaminated
from isoclime.llm.line_templates import drop_template_lines
from isoclime.llm.packing import pack_pieces, estimate_shard_count
from isoclime.llm.quality_rules import LikelihoodRatio, drop_low_quality
from isoclime.llm.queries import SEQUENCE_TOKENS
from isoclime.llm.simhash import drop_near_duplicates, text_components
from isoclime.llm.tables import load, tokenizer_path, select_trusted_texts
from isoclime.llm.tokens import tokenize_into_pieces
from isoclime.session import build_session
from isoclime.sources.folders import Folder, new_work_folder

INPUT_RECORD = "_input"
NEARNESS = {"shingle_words": 3, "max_distance": 2}


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive, or dissimilar to those labelled good."""
    return drop_low_quality(
        docs,
        LikelihoodRatio.fit(
            select_trusted_texts(docs, load(spark, sf_dir, "labels")), docs
        ),
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop recurring lines and recompute `n_chars` if present. Rows are kept even if their text becomes empty.

    The first document containing a line or passage keeps it, so heavily duplicated text is not lost.
    Its near duplicates are also preserved, to be deduplicated by the next stage.
    """
    components_fn = partial(text_components, **NEARNESS)
    cleaned = drop_template_lines(
        docs,
        keep_first=True,
        count_column=None,
        spare_copies=True,
        near_copies=components_fn,
    )
    return (
        cleaned.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group. Texts with no words form a single group."""
    return drop_near_duplicates(docs, **NEARNESS)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or lightly edited copy of a benchmark item."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids, their checksum, and its position in a sequence."""
    pieces = tokenize_into_pieces(docs, tokenizer_path(), SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pack_pieces(
        pieces, SEQUENCE_TOKENS, estimate_shard_count(docs, SEQUENCE_TOKENS)
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the output of the final stage.

    If `output` is not set, stage outputs are written to a new directory under `spark.checkpoint.dir`.
    """
    folder = Folder(spark, output) if output else new_work_folder(spark, "corpus")
    folder.claim(INPUT_RECORD, Folder(spark, sf_dir).address())
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = spark.read.parquet(
            (folder / name).ensure(
                lambda path: stage(spark, docs, sf_dir).write.parquet(path)
            )
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="the folder for the stages")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables, arguments.output)
