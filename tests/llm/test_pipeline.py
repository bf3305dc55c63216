"""Corpus pipeline tests on synthetic data with low-quality text, boilerplate, a quote, duplicates and a benchmark leak."""

from collections import defaultdict
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from isoclime.llm.tokens import ID
from isoclime.session import create_small_dataframe
from tests.llm.support import make_documents_df, generate_text, with_clashing_columns
from tests.llm.test_simhash import plain_fingerprint

CLEAN_TEXTS = [generate_text(seed, 3_000 if seed < 2 else 60) for seed in range(120)]
BENCHMARK_ITEM = generate_text(500, 25)


def write_corpus(spark, directory, doc_ids, texts) -> str:
    documents_df = with_clashing_columns(make_documents_df(spark, texts, doc_ids))
    tables = {
        "documents": documents_df.withColumns(
            {"n_chars": F.length("text").cast("long"), "lines_dropped": F.lit("mine")}
        ),
        "labels": documents_df.filter("doc_id < 60 OR doc_id = 100").select(
            "doc_id", F.lit(1).alias("quality")
        ),
        "benchmark": create_small_dataframe(
            spark, [(0, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{directory}/{name}.parquet")
    return str(directory)


def test_pipeline_applies_all_stages_and_reuses_completed_output(
    spark, tmp_path, tokenizer_file, monkeypatch
):
    texts = [
        f"{text}\nPrinted on page {doc_id} of the site" if doc_id >= 100 else text
        for doc_id, text in enumerate(CLEAN_TEXTS)
    ]
    texts[110] += f"\n{CLEAN_TEXTS[3]}"
    low_quality_texts = [
        None,
        "",
        "too short",
        " | ".join(generate_text(200).split()),
        "again and " * 30,
    ]
    duplicates = [CLEAN_TEXTS[0] + " again", *[CLEAN_TEXTS[5]] * 3, texts[100]]
    injected = [
        *low_quality_texts,
        *duplicates,
        f"{generate_text(300)} {BENCHMARK_ITEM[:50]}x{BENCHMARK_ITEM[50:]}",
    ]
    input_dir = write_corpus(
        spark,
        tmp_path / "tables",
        [*range(120 + len(injected)), 7, None],
        [*texts, *injected, *CLEAN_TEXTS[7:9]],
    )

    output_dir = str(tmp_path / "output")
    pieces = (
        corpus_pipeline.run(spark, input_dir, output_dir)
        .orderBy("doc_id", "piece")
        .collect()
    )
    stage_dfs = [
        spark.read.parquet(f"{output_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [df.count() for df in stage_dfs] == [128, 128, 121, 120]
    assert all(
        df.dtypes == spark.read.parquet(f"{input_dir}/documents.parquet").dtypes
        for df in stage_dfs
    )
    assert stage_dfs[-1].filter("n_chars != length(text)").isEmpty()

    tokens_by_doc = defaultdict(list)
    for piece in pieces:
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, ID).tolist()
    decoded = Tokenizer.from_file(tokenizer_file).decode_batch(
        [token_ids[:-1] for token_ids in tokens_by_doc.values()]
    )
    assert dict(zip(tokens_by_doc, decoded)) == {
        **dict(enumerate(CLEAN_TEXTS)),
        100: texts[100],
    }

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, input_dir, output_dir).count() == len(pieces)
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, str(tmp_path / "other tables"), output_dir)


def test_empty_corpus_produces_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )


def distance(text: str, other_text: str) -> int:
    return (plain_fingerprint(text) ^ plain_fingerprint(other_text)).bit_count()


def run_near_dedup(spark, texts) -> dict[int, str]:
    line_deduped_df = corpus_pipeline.line_dedup(
        spark, make_documents_df(spark, texts), ""
    )
    return dict(corpus_pipeline.near_dedup(spark, line_deduped_df, "").collect())


def test_keeps_one_of_fifty_near_duplicates(spark):
    lines = [generate_text(seed, 40) for seed in range(50)]
    original = "\n".join(lines)
    variants = (
        original.replace(line, f"{word} {line}")
        for word in ("also", "then")
        for line in lines
    )
    near_duplicates = list(
        islice((text for text in variants if distance(text, original) <= 2), 49)
    )
    assert len(near_duplicates) == 49
    assert run_near_dedup(spark, [original, *near_duplicates]) == {0: original}


def test_removes_duplicate_passages_from_quote_heavy_documents(spark):
    source_a = "\n".join(CLEAN_TEXTS[2:6])
    source_b = "\n".join(CLEAN_TEXTS[6:10])
    one_quote = f"{CLEAN_TEXTS[3]}\nWell said."
    two_quotes = f"{CLEAN_TEXTS[4]}\nAnd elsewhere:\n{CLEAN_TEXTS[8]}"
    actual = run_near_dedup(spark, [source_a, source_b, one_quote, two_quotes])
    assert actual == {0: source_a, 1: source_b, 2: "Well said.", 3: "And elsewhere:"}


def test_removes_duplicate_passage_when_cleaning_pushes_near_duplicate_past_threshold(
    spark,
):
    quote = CLEAN_TEXTS[2]
    body = "\n".join(CLEAN_TEXTS[3:6])
    original = f"{quote}\n{body}"
    candidates = (generate_text(seed, 3) for seed in range(1_000, 2_000))
    suffix = next(
        text
        for text in candidates
        if distance(original, f"{original}\n{text}")
        <= 2
        < distance(body, f"{body}\n{text}")
    )
    assert run_near_dedup(spark, [quote, original, f"{original}\n{suffix}"]) == {
        0: quote,
        1: body,
        2: suffix,
    }
