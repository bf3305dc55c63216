"""Queries that apply the text operators to whole tables. Each takes a session and the tables directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isoclime.llm import packing, simhash, warc
from isoclime.llm.decontamination import find_leaks
from isoclime.llm.line_templates import drop_template_lines
from isoclime.llm.pii import replace_personal_data
from isoclime.llm.quality_classifier import score_quality
from isoclime.llm.quality_rules import LikelihoodRatio, apply_quality_rules
from isoclime.llm.tables import load, tokenizer_path, select_trusted_texts
from isoclime.llm.tokens import tokenize_into_pieces
from isoclime.sources.folders import new_work_folder

SEQUENCE_TOKENS = 2_048
SURROGATE_KEY_SETTING = "spark.isoclime.surrogates.secret"
# Surrogates generated with this public key are open to dictionary attacks. Set a secret key for real data.
PUBLIC_SURROGATE_KEY = "isoclime"


def template_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's text without the lines whose template recurs across documents."""
    return drop_template_lines(
        load(spark, tables_dir, "documents").select("doc_id", "text")
    )


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's fingerprint and near-duplicate component."""
    return simhash.find_near_duplicates(
        load(spark, tables_dir, "documents"), shingle_words=3, max_distance=2
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, holding out 20% of ids from training."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False)
    )
    training_labels = load(spark, tables_dir, "labels").filter(~is_held_out)
    scores = score_quality(
        load(spark, tables_dir, "documents"), training_labels, threshold=0.3
    )
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's quality metrics and rule results, using documents labelled good as trusted text."""
    documents = load(spark, tables_dir, "documents").select("doc_id", "text")
    model = LikelihoodRatio.fit(
        select_trusted_texts(documents, load(spark, tables_dir, "labels")), documents
    )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return apply_quality_rules(documents, model).select(
        "doc_id", *metric_cols, "base_failed", "kept", "log_ratio"
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count, and nearest item with its edit distance."""
    leaks_df = find_leaks(
        load(spark, tables_dir, "documents").select("doc_id", "text"),
        load(spark, tables_dir, "benchmark"),
    )
    nearest_match = F.get("leaks", 0)
    return leaks_df.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").alias("n_items"),
        nearest_match["item_id"].alias("item_id"),
        nearest_match["distance"].alias("distance"),
    )


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read back the record metadata."""
    archive_dir = new_work_folder(spark, "archive").path
    warc.write_warc(load(spark, tables_dir, "pages"), archive_dir, min_revisit_bytes=0)
    records = warc.resolve_revisits(warc.read_warc(spark, archive_dir, payloads=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum of its token ids."""
    documents = load(spark, tables_dir, "documents")
    pieces = tokenize_into_pieces(
        documents, tokenizer_path(), SEQUENCE_TOKENS
    ).withColumn("ids_crc32", F.crc32("ids"))
    return packing.pack_pieces(
        pieces.drop("ids"),
        SEQUENCE_TOKENS,
        packing.estimate_shard_count(documents, SEQUENCE_TOKENS),
    )


def personal_data_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's text with PII and secrets replaced by surrogates."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, PUBLIC_SURROGATE_KEY)
    return replace_personal_data(
        load(spark, tables_dir, "documents").select("doc_id", "text"), key
    )
