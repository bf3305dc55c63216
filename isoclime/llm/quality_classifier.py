"""Score document quality with regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over a few text features. High-quality text clusters tightly and
low-quality text varies widely, which per-class covariances capture and a linear classifier cannot.
"""

from __future__ import annotations

import math
import operator
import unicodedata
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isoclime.operators.grouping import skew_aware_join
from isoclime.session import materialise

# Counts and lengths, log-transformed.
SIZE_FEATURES = ("words", "word_length", "words_per_line")
# Proportions, with an arcsine square root transform to stabilise their variance.
RATIO_FEATURES = (
    "capitals",
    "digits",
    "stops",
    "other_marks",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_triples",
    "plain_words",
    "repeated_lines",
    "compressed_size",
)
DIMENSIONS = len(SIZE_FEATURES) + len(RATIO_FEATURES)
# Smoothing term added to each denominator, so one unusual word cannot give a short text an extreme ratio.
_DAMPING = 10
# Full stops and commas, counted separately because they are common in ordinary prose.
_STOP_PUNCTUATION = ".,。，、"
_KINDS = _CAPITAL, _DIGIT, _STOP, _MARK, _OTHER = range(5)


@dataclass(frozen=True)
class Gaussian:
    """A class's mean and the lower Cholesky factor of its covariance, computed once at fit time."""

    mean: np.ndarray
    factor: np.ndarray

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log density up to a constant, using forward substitution to avoid a matrix inverse."""
        whitened = points - self.mean
        for i, row in enumerate(self.factor):
            whitened[:, i] = (whitened[:, i] - whitened[:, :i] @ row[:i]) / row[i]
        return -0.5 * (whitened**2).sum(axis=1) - np.log(self.factor.diagonal()).sum()


@dataclass(frozen=True)
class QuadraticDiscriminant:
    bad: Gaussian
    good: Gaussian
    prior_log_odds: float

    @classmethod
    def fit(
        cls, training_df: DataFrame, pooling: float = 0.02, ridge: float = 0.02
    ) -> QuadraticDiscriminant:
        """Fit the model on all (statistics, label) rows, ignoring labels other than 0 and 1.

        Each class covariance is shrunk by `pooling` towards the overall covariance, then by `ridge`
        towards that matrix's diagonal. Small classes are shrunk further. An empty class falls back
        to the overall Gaussian, so the score depends only on the smoothed class priors.
        """
        if not (0 <= pooling <= 1 and 0 < ridge <= 1):
            raise ValueError("pooling must lie in [0, 1] and ridge in (0, 1]")
        class_moments = _compute_class_moments(training_df)
        class_counts = class_moments[:, 0, 0]
        overall_mean, overall_cov = _mean_and_covariance(class_moments.sum(axis=0))
        diagonal = np.diag(np.maximum(overall_cov.diagonal(), 1e-4))

        def fit_gaussian(moments: np.ndarray, count: float) -> Gaussian:
            mean, covariance = (
                _mean_and_covariance(moments) if count else (overall_mean, overall_cov)
            )
            shrinkage = max(pooling, 1 / (count + 1))
            covariance = (1 - ridge) * (
                (1 - shrinkage) * covariance + shrinkage * overall_cov
            ) + ridge * diagonal
            return Gaussian(mean, np.linalg.cholesky(covariance))

        return cls(
            *map(fit_gaussian, class_moments, class_counts),
            math.log((class_counts[1] + 1) / (class_counts[0] + 1)),
        )

    def score(self, features: Column) -> Column:
        """Return the predicted probability of label 1."""

        def predict_proba(batch: pa.Array) -> pa.Array:
            points = batch.flatten().to_numpy().reshape(-1, DIMENSIONS)
            log_odds = (
                self.good.log_density(points)
                - self.bad.log_density(points)
                + self.prior_log_odds
            )
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return F.arrow_udf(predict_proba, "double")(features)


def text_statistics(text: Column) -> Column:
    """Compute the transformed `SIZE_FEATURES` and `RATIO_FEATURES` of the full text, treating null as empty."""

    def extract_features(texts: pa.Array) -> pa.Array:
        kind_table = _CharacterKindTable()
        return pa.array(
            [_statistics(text.as_py() or "", kind_table) for text in texts],
            pa.list_(pa.float64()),
        )

    return F.arrow_udf(extract_features, "array<double>")(text)


def score_quality(
    documents: DataFrame, labels: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Train on the labelled documents and return (doc_id, score, predicted) for every row.

    `labels` holds (doc_id, quality), with 1 for good and 0 for bad. Features come only from the text,
    which is read once. `predicted` is 1 if the score is at least `threshold`. Null and empty texts are
    scored too, and duplicate rows are preserved. Null ids are unlabelled, labels are deduplicated,
    and a document with both labels trains both classes. Without labels all scores are 0.5.
    """
    features_df = materialise(
        documents.select("doc_id", text_statistics(F.col("text")).alias("statistics"))
    )
    distinct_labels = labels.select(
        "doc_id", F.col("quality").alias("label")
    ).distinct()
    model = QuadraticDiscriminant.fit(
        skew_aware_join(features_df, distinct_labels, ["doc_id"])
    )
    scored_df = features_df.select(
        "doc_id", model.score(F.col("statistics")).alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _compute_class_moments(training_df: DataFrame) -> np.ndarray:
    """Sum the outer products of (1, *statistics) per class, giving the count, sums and sums of products."""
    augmented_df = training_df.filter(F.col("label").isin(0, 1)).select(
        "label", F.array_prepend("statistics", 1.0).alias("x")
    )
    exploded_df = augmented_df.select(
        "label", "x", F.posexplode("x").alias("row", "value")
    )
    product_sums = F.array(
        *(
            F.sum(F.col("value") * F.col("x")[column])
            for column in range(DIMENSIONS + 1)
        )
    )
    moments = np.zeros((2, DIMENSIONS + 1, DIMENSIONS + 1))
    for label, row, sums in (
        exploded_df.groupBy("label", "row").agg(product_sums).collect()
    ):
        moments[int(label), row] = sums
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    normalised = moments / max(moments[0, 0], 1)
    mean = normalised[0, 1:]
    return mean, normalised[1:, 1:] - np.outer(mean, mean)


class _CharacterKindTable(dict):
    """A lazily populated `str.translate` table that maps each code point to its character kind."""

    def __missing__(self, code_point: int) -> int:
        category = unicodedata.category(chr(code_point))
        punctuation_kind = _STOP if chr(code_point) in _STOP_PUNCTUATION else _MARK
        self[code_point] = (
            punctuation_kind
            if category[0] in "PS"
            else {"Lu": _CAPITAL, "Nd": _DIGIT}.get(category, _OTHER)
        )
        return self[code_point]


def _statistics(text: str, kind_table: _CharacterKindTable) -> list[float]:
    words = text.split()
    encoded = text.encode()
    char_kinds = text.translate(kind_table)
    lines = [line for line in text.split("\n") if line.strip()]
    word_counts = Counter(words)
    n_trigrams = max(len(words) - 2, 0)

    sizes = (
        len(words),
        sum(map(len, words)) / max(len(words), 1),
        len(words) / max(len(lines), 1),
    )
    ratios = (
        *(
            (char_kinds.count(chr(kind)), len(text))
            for kind in (_CAPITAL, _DIGIT, _STOP, _MARK)
        ),
        (len(word_counts), len(words)),
        (max(word_counts.values(), default=0), len(words)),
        (sum(map(operator.eq, words, words[1:])), len(words)),
        (n_trigrams - len(set(zip(words, words[1:], words[2:]))), n_trigrams),
        (sum(map(str.isalpha, words)), len(words)),
        (len(lines) - len(set(lines)), len(lines)),
        (min(len(zlib.compress(encoded, 1)), len(encoded)), len(encoded)),
    )
    return [
        *map(math.log1p, sizes),
        *(math.asin(math.sqrt(count / (total + _DAMPING))) for count, total in ratios),
    ]
