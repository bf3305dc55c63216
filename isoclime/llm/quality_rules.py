"""Filter out documents that are too short, repetitive, or dissimilar to trusted text.

The last check compares two multinomials over hashed unigrams and bigrams, one fitted on trusted
text and one on the raw corpus (Xie et al., "Data selection for language models via importance
resampling", 2023). A document's score is its mean log-likelihood ratio per n-gram. A fixed
threshold replaces resampling, so the result is deterministic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isoclime.llm.text import WORD, let, or_empty, total, unpack_documents, words
from isoclime.session import materialise

# The model has one weight per bucket regardless of corpus size, and is embedded in the query plan.
BUCKETS = 1 << 16
MAX_BUCKETS = 1 << 20
SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 5
# Weights are stored as integer thousandths of a nat, so summing them adds no rounding error.
_UNITS_PER_NAT = 1_000


@dataclass(frozen=True)
class Thresholds:
    """min_words and max_repeat_percent configure the base rules; min_log_ratio is in nats per n-gram."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_log_ratio: float = -0.07


@dataclass(frozen=True)
class LikelihoodRatio:
    """log(p_trusted / p_raw) for each n-gram hash bucket."""

    weights: tuple[int, ...]

    @classmethod
    def fit(
        cls,
        trusted_df: DataFrame,
        raw_df: DataFrame,
        n_buckets: int = BUCKETS,
        prior: float = 2.0,
        noise: float = 1.0,
    ) -> LikelihoodRatio:
        """Fit the weights from n-gram counts in the `text` of both tables, including duplicate rows.

        A bucket's ratio is its trusted count over the count expected from the raw frequencies, with
        `prior` added to both. Differences of up to `noise` standard deviations are discounted as
        sampling noise; otherwise a rare n-gram would penalise the document it came from. Sparse
        counts therefore give a ratio of one, as does an empty table.
        """
        if not 1 <= n_buckets <= MAX_BUCKETS or prior <= 0 or noise < 0:
            raise ValueError(
                f"buckets must be between 1 and {MAX_BUCKETS}, prior above zero and noise not below"
            )
        texts = trusted_df.select("text", F.lit(True).alias("trusted")).union(
            raw_df.select("text", F.lit(False))
        )
        ngrams = texts.select(
            "trusted",
            F.explode(
                let(_hash_words(words("text")), _unigram_and_bigram_hashes)
            ).alias("ngram"),
        )
        by_bucket = ngrams.groupBy(F.pmod("ngram", F.lit(n_buckets)).alias("bucket"))
        counts = by_bucket.agg(
            F.count_if("trusted").alias("in_trusted"),
            F.count_if(~F.col("trusted")).alias("in_raw"),
        )
        counts = materialise(counts)

        expected = (
            F.col("in_raw")
            * counts.agg(F.try_divide(F.sum("in_trusted"), F.sum("in_raw"))).scalar()
        )
        lower_bound, upper_bound = (
            F.col("in_trusted") + sign * noise * F.sqrt(expected) for sign in (-1, 1)
        )
        ratio = (F.least(F.greatest(expected, lower_bound), upper_bound) + prior) / (
            expected + prior
        )
        weights = dict(
            counts.select(
                "bucket", F.round(_UNITS_PER_NAT * F.log(ratio)).cast("int")
            ).collect()
        )
        return cls(tuple(weights.get(bucket) or 0 for bucket in range(n_buckets)))

    def mean_over(self, ngrams: Column) -> Column:
        # Sending one string to the JVM is much faster than one literal per weight. Spark constant-folds it into an array.
        weights = F.split(F.lit(",".join(map(str, self.weights))), ",").cast(
            "array<int>"
        )
        ngram_weights = F.transform(
            ngrams,
            lambda ngram: weights[F.pmod(ngram, F.lit(len(self.weights))).cast("int")],
        )
        return (
            total(ngram_weights) / F.greatest(F.size(ngrams), F.lit(1)) / _UNITS_PER_NAT
        )


def apply_quality_rules(
    documents: DataFrame, model: LikelihoodRatio, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add quality metrics for the full `text` and the rule results to every row, including duplicates.

    n_words, word_chars: the number of words, and of code points in those words.
    n_symbols: the number of characters that match `SYMBOLS`.
    n_dup_lines: the number of non-blank lines that duplicate an earlier line.
    n_repeat_words: the number of words covered by a repeated 5-gram, compared by 64-bit hash.
    base_failed: whether the text has too few words or too high a proportion of repeated words.
    log_ratio: the score under `model`. A text that is null or has no words scores zero.
    kept: whether the text passes the base rules and scores at least `min_log_ratio`.
    """
    evaluated_df = documents.select(
        F.struct("*").alias("row"), _evaluate_rules(F.col("text"), model, thresholds)
    )
    return unpack_documents(
        evaluated_df, **{name: F.col(name) for name in evaluated_df.columns[1:]}
    )


def drop_low_quality(
    documents: DataFrame, model: LikelihoodRatio, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the rows that pass `apply_quality_rules`, unchanged and without a shuffle."""
    evaluated_df = documents.select(
        F.struct("*").alias("row"), _evaluate_rules(F.col("text"), model, thresholds)
    )
    return evaluated_df.filter("kept").select("row.*")


def _evaluate_rules(
    text: Column, model: LikelihoodRatio, thresholds: Thresholds
) -> Column:
    """Evaluate the rules in a single-row generator, which blocks predicate pushdown so metrics are computed once."""
    lines = F.filter(F.split(or_empty(text), "\n"), lambda line: line.rlike(WORD))

    def compute_metrics(tokens: Column, hashes: Column) -> Column:
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            F.regexp_count(or_empty(text), F.lit(SYMBOLS))
            .cast("long")
            .alias("n_symbols"),
            let(lines, _count_duplicates).cast("long").alias("n_dup_lines"),
            let(_windows(hashes), _count_words_in_repeated_windows).alias(
                "n_repeat_words"
            ),
            let(_unigram_and_bigram_hashes(hashes), model.mean_over).alias("log_ratio"),
        )

    def apply_thresholds(metrics: Column) -> Column:
        is_repetitive = (
            100 * metrics["n_repeat_words"]
            > thresholds.max_repeat_percent * metrics["n_words"]
        )
        base_failed = (metrics["n_words"] < thresholds.min_words) | is_repetitive
        passed = ~base_failed & (metrics["log_ratio"] >= thresholds.min_log_ratio)
        return metrics.withField("base_failed", base_failed).withField("kept", passed)

    text_metrics = let(
        words(text),
        lambda tokens: let(
            _hash_words(tokens), lambda hashes: compute_metrics(tokens, hashes)
        ),
    )
    return F.inline(F.transform(F.array(text_metrics), apply_thresholds))


def _hash_words(tokens: Column) -> Column:
    return F.transform(tokens, lambda word: F.xxhash64(word))


def _hash_ngrams(hashes: Column, n: int) -> Column:
    """Return the hash of every word n-gram of length `n`."""
    first_hashes = F.slice(hashes, 1, F.greatest(F.size(hashes) - n + 1, F.lit(0)))
    return F.transform(
        first_hashes,
        lambda first, i: F.xxhash64(
            first, *(hashes[i + offset] for offset in range(1, n))
        ),
    )


def _unigram_and_bigram_hashes(hashes: Column) -> Column:
    return F.concat(hashes, _hash_ngrams(hashes, 2))


def _windows(hashes: Column) -> Column:
    return _hash_ngrams(hashes, WINDOW_WORDS)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    Sorting makes duplicate windows adjacent. To count overlaps once, each repeated window
    contributes the words up to the start of the next one, capped at `WINDOW_WORDS`.
    """

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                F.get(sorted_windows, i - 1)["hash"],
                F.get(sorted_windows, i + 1)["hash"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        return total(
            F.transform(
                starts,
                lambda start, i: F.least(
                    F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)
                ),
            )
        )

    sorted_windows = F.sort_array(
        F.transform(
            windows, lambda window, i: F.struct(window.alias("hash"), i.alias("start"))
        )
    )
    return F.when(_count_duplicates(windows) == 0, 0).otherwise(
        let(let(sorted_windows, find_duplicate_starts), count_covered)
    )
