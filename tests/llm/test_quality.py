"""Tests for the quality rules and quality classifier. Low-quality samples are deliberately corrupted prose."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from isoclime.llm.quality_classifier import (
    DIMENSIONS,
    QuadraticDiscriminant,
    score_quality,
)
from isoclime.llm.quality_rules import (
    LikelihoodRatio,
    apply_quality_rules,
    drop_low_quality,
)
from isoclime.session import create_small_dataframe
from tests.llm.support import (
    assert_clashing_columns_preserved,
    make_documents_df,
    only_built_ins,
    generate_text,
    split_words,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_executed_plan

NEUTRAL_MODEL = LikelihoodRatio((0,))
METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def generate_low_quality_text(seed: int) -> str:
    words = generate_text(seed).split()
    variants = [
        " | ".join(words),
        "!! ".join(words).upper(),
        "$$$ ".join(words),
        " ".join(sorted(words[:4] * 20)),
    ]
    return variants[seed % 4]


def corpus(size: int) -> tuple[list[str], list[int]]:
    labels = [int(seed % 5 > 0) for seed in range(size)]
    return [
        (
            generate_text(seed, 20 + seed % 200)
            if label
            else generate_low_quality_text(seed)
        )
        for seed, label in enumerate(labels)
    ], labels


def plain_measures(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_base_metrics_match_brute_force(spark):
    rng, five_gram = random.Random(0), "v w x y z"
    texts = [
        "".join(
            rng.choices(["a ", "b ", "𝒜#\n", "\n", "\r", "\N{NO-BREAK SPACE}"], k=size)
        )
        for size in range(90)
    ]
    texts += [
        None,
        " \n \n",
        "a " * 5,
        "a " * 6,
        generate_text(0, 9),
        generate_text(0, 10),
        generate_text(1, 100_000),
    ]
    texts += [
        f"{five_gram} {generate_text(2, n_words)} {five_gram}" for n_words in (39, 40)
    ]
    scored_df = apply_quality_rules(
        make_documents_df(spark, texts), NEUTRAL_MODEL
    ).orderBy("doc_id")
    rows = scored_df.select(*METRIC_COLUMNS, "kept").collect()
    assert [row[:-1] for row in rows] == list(map(plain_measures, texts))
    assert all(row.kept != row.base_failed for row in rows) and [
        row.kept for row in rows[-2:]
    ] == [False, True]


def test_log_ratio_matches_hand_computed_values(spark):
    # The trusted n-grams are a, a and "a a". The raw corpus adds b, b and "b b", so each
    # n-gram's expected count in the trusted corpus is half its raw count.
    trusted_df = make_documents_df(spark, ["a a"])
    raw_df = make_documents_df(spark, ["a a", "b b", None])
    assert not any(LikelihoodRatio.fit(trusted_df, raw_df).weights)
    model = LikelihoodRatio.fit(trusted_df, raw_df, prior=1, noise=0)
    scored_df = apply_quality_rules(
        make_documents_df(spark, ["a", "b b", "unseen", None]), model
    ).orderBy("doc_id")
    expected = [math.log(3 / 2), (2 * math.log(1 / 2) + math.log(1 / 1.5)) / 3, 0, 0]
    assert [row.log_ratio for row in scored_df.collect()] == pytest.approx(
        expected, abs=1e-3
    )


def test_drops_low_quality_text_and_keeps_prose_outside_trusted_set(spark, monkeypatch):
    texts, labels = corpus(1_000)
    documents_df = with_clashing_columns(make_documents_df(spark, texts)).withColumn(
        "kept", F.lit("mine")
    )
    with only_built_ins(spark, monkeypatch):
        model = LikelihoodRatio.fit(
            documents_df.filter("doc_id % 5 IN (1, 2)"), documents_df
        )
        filtered_df = drop_low_quality(documents_df, model)
        rows = filtered_df.collect()
    assert sorted(row.doc_id for row in rows) == [
        doc_id for doc_id, label in enumerate(labels) if label
    ]
    assert (
        filtered_df.columns == documents_df.columns
        and rows[0].kept == "mine"
        and "Exchange" not in get_executed_plan(filtered_df)
    )
    assert_clashing_columns_preserved(rows)
    assert model == LikelihoodRatio.fit(
        documents_df.filter("doc_id % 5 IN (1, 2)"), documents_df.repartition(3)
    )


def test_rules_handle_empty_input_and_null_or_duplicate_ids(spark):
    empty_df = make_documents_df(spark, [])
    documents_df = make_documents_df(spark, [generate_text(0)] * 3, [1, 1, None])
    for trusted_df, raw_df in [(empty_df, documents_df), (documents_df, empty_df)]:
        assert not any(LikelihoodRatio.fit(trusted_df, raw_df).weights)
    assert_same_rows(drop_low_quality(documents_df, NEUTRAL_MODEL), documents_df)
    assert apply_quality_rules(empty_df, NEUTRAL_MODEL).collect() == []


def make_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, quality int")


def test_classifier_is_accurate_on_held_out_documents(spark):
    texts, labels = corpus(1_000)
    scored_df = score_quality(
        make_documents_df(spark, texts), make_labels_df(spark, enumerate(labels[:700]))
    )
    predicted = [
        row.predicted
        for row in scored_df.filter("doc_id >= 700").orderBy("doc_id").collect()
    ]
    assert np.mean(np.equal(predicted, labels[700:])) >= 0.99


def test_scores_match_reference_qda_with_covariance_shrinkage(spark):
    rng = np.random.default_rng(0)
    samples_by_class = [
        rng.normal(size=(size, DIMENSIONS)) * scale
        for size, scale in ((80, 1.3), (200, 1.0))
    ]
    features = np.vstack(samples_by_class)
    pooled_cov = np.cov(features.T, bias=True)

    def compute_unnormalized_posterior(samples):
        covariance = 0.9 * (
            0.8 * np.cov(samples.T, bias=True) + 0.2 * pooled_cov
        ) + 0.1 * np.diag(pooled_cov.diagonal())
        centered = features - samples.mean(axis=0)
        mahalanobis_sq = np.einsum(
            "ni,ij,nj->n", centered, np.linalg.inv(covariance), centered
        )
        return (
            (len(samples) + 1)
            * np.exp(-mahalanobis_sq / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    rows = [(i, int(i >= 80), vector) for i, vector in enumerate(features)]
    train_df = create_small_dataframe(
        spark, rows, "number int, label int, statistics array<double>"
    )
    model = QuadraticDiscriminant.fit(train_df, pooling=0.2, ridge=0.1)
    negative, positive = map(compute_unnormalized_posterior, samples_by_class)
    assert_same_rows(
        train_df.select("number", model.score(F.col("statistics"))),
        enumerate(positive / (negative + positive)),
    )


def test_classifier_scores_edge_cases_without_broadcasts(spark, no_broadcasts):
    texts = [
        generate_text(0),
        generate_text(0),
        generate_low_quality_text(0),
        None,
        "",
        " \n",
        "𝒜",
        generate_text(1, 100_000),
        generate_text(0),
    ]
    doc_ids = [0, 0, 1, 2, 3, 4, 5, 6, None]
    labels_df = make_labels_df(
        spark,
        [(0, 1), (0, 1), (1, 0), (2, None), (3, 7), (None, 1), (4, 0), (4, 1), (99, 1)],
    )
    rows = score_quality(
        with_clashing_columns(make_documents_df(spark, texts, doc_ids)),
        labels_df,
        threshold=0.3,
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter(doc_ids)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert len({round(row.score, 9) for row in rows if not row.doc_id}) == 1


def test_classifier_handles_no_labels_single_class_and_empty_input(spark):
    documents_df = make_documents_df(spark, [generate_text(0), generate_text(1), None])
    for labels, expected_score in [([], 0.5), ([(0, 1), (1, 1)], 0.75)]:
        assert_same_rows(
            score_quality(documents_df, make_labels_df(spark, labels)).select("score"),
            [(expected_score,)] * 3,
        )
    assert (
        score_quality(
            make_documents_df(spark, []), make_labels_df(spark, [(0, 1)])
        ).collect()
        == []
    )
