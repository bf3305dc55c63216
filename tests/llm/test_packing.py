"""Tests for tokenization and sequence packing, checked against the reference tokenizer and an exhaustive search."""

import math
import random
from collections import Counter, defaultdict
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from isoclime.llm import packing, tokens
from isoclime.llm.bin_completion import best_fit_decreasing, complete_bins
from isoclime.llm.packing import assemble_sequences, pack_pieces, estimate_shard_count
from isoclime.llm.tokens import ID, CachingEncoder, tokenize_into_pieces
from tests.llm.support import make_documents_df, generate_text, with_clashing_columns
from tests.support import assert_same_rows

WHITESPACE = [" ", " ", "  ", "\n", "\t", "\r\n", "\N{NO-BREAK SPACE}", "\x1c", "\x85"]
FRAGMENTS = [*WHITESPACE, "the", "'s", "7", "?!", "é", "観", "🙂", "<|endoftext|>"]


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    """Return the minimum bin count, using bitmask DP to minimize (bin count, last bin load) for each subset."""
    dp = [(0, capacity)]
    for mask in range(1, 1 << len(lengths)):
        transitions = (
            (*dp[mask ^ 1 << i], length)
            for i, length in enumerate(lengths)
            if mask >> i & 1
        )
        dp.append(
            min(
                (bins, load + size) if load + size <= capacity else (bins + 1, size)
                for bins, load, size in transitions
            )
        )
    return dp[-1][0]


def assert_valid_packing(bins, lengths, capacity: int) -> None:
    assert Counter(chain.from_iterable(bins)) == Counter(lengths)
    assert all(0 < sum(bin_lengths) <= capacity for bin_lengths in bins)


def test_bin_completion_is_optimal_even_when_best_fit_is_not():
    rng, improved_count = random.Random(0), 0
    for _ in range(1_500):
        capacity = rng.choice([12, 21, 60])
        min_length, max_length = rng.choice(
            [(1, capacity), (capacity // 6, capacity // 2)]
        )
        lengths = [
            rng.randint(min_length, max_length) for _ in range(rng.randrange(10))
        ]
        bins = complete_bins(lengths, capacity, steps=10**6)
        assert_valid_packing(bins, lengths, capacity)
        assert len(bins) == optimal_bin_count(lengths, capacity)
        improved_count += len(bins) < len(best_fit_decreasing(lengths, capacity))
    assert improved_count > 20


@pytest.mark.parametrize("steps", [0, 300, 200_000])
def test_step_limited_search_packs_all_pieces(steps):
    rng = random.Random(0)
    lengths = [rng.randint(400, 900) for _ in range(3_000)]
    bins = complete_bins(lengths, 2_048, steps)
    baseline_bins = best_fit_decreasing(lengths, 2_048)
    assert_valid_packing(bins, lengths, 2_048)
    assert len(bins) <= len(baseline_bins) * (0.98 if steps > 300 else 1)


def test_rejects_pieces_exceeding_capacity():
    with pytest.raises(ValueError):
        complete_bins([3, 11], 10, 100)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(tokenizer_file, monkeypatch, name):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 300)
    tokenizer_json = Path(tokenizer_file).with_name(name).read_text()
    rng = random.Random(0)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = CachingEncoder(tokenizer_json)
    for size in range(40):
        texts = ["".join(rng.choices(FRAGMENTS, k=size)) for _ in range(40)]
        actual = [
            np.frombuffer(ids, ID).tolist()
            for ids in encoder.encode(pa.array(["skipped", *texts])[1:])
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_splits_only_long_documents_with_remainder_first(spark, tokenizer_file):
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, [" a" * 3, " a" * 4, " a" * 7, None]),
        tokenizer_file,
        capacity=4,
    )
    expected = [
        (0, 0, 0, 4),
        (1, 0, 0, 1),
        (1, 1, 1, 4),
        (2, 0, 0, 4),
        (2, 1, 4, 4),
        (3, 0, 0, 1),
    ]
    assert_same_rows(pieces_df.select("doc_id", "piece", "start", "length"), expected)


def test_documents_round_trip_through_packed_sequences(
    spark, tokenizer_file, monkeypatch
):
    monkeypatch.setattr(packing, "SHARD_PIECES", 1_000)
    texts = [generate_text(seed, seed % 70) for seed in range(400)] + [
        None,
        "",
        generate_text(0, 30_000),
    ]
    documents_df = with_clashing_columns(make_documents_df(spark, texts))
    num_shards = estimate_shard_count(documents_df, 128)
    packed_df = pack_pieces(
        tokenize_into_pieces(documents_df, tokenizer_file, 128), 128, num_shards
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID).tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    rows = packed_df.orderBy("doc_id", "piece").collect()
    restored = defaultdict(list)
    for row in rows:
        assert row.start == len(restored[row.doc_id])
        restored[row.doc_id] += sequences[row.sequence_id][row.offset :][: row.length]

    tokenizer = Tokenizer.from_file(tokenizer_file)
    assert list(restored.values()) == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    total_tokens = sum(map(len, restored.values()))
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) == 128
    )
    assert (
        num_shards > 1 and len(sequences) <= math.ceil(total_tokens / 128) + num_shards
    )
    assert_same_rows(
        pack_pieces(
            tokenize_into_pieces(documents_df.repartition(3), tokenizer_file, 128),
            128,
            num_shards,
        ),
        rows,
    )


def test_duplicate_and_null_ids_are_packed_without_shard_skew(spark, tokenizer_file):
    documents_df = make_documents_df(spark, ["same"] * 200, [1, None] * 100).coalesce(2)
    rows = pack_pieces(
        tokenize_into_pieces(documents_df, tokenizer_file, 1_000), 1_000, shards=4
    ).collect()
    assert Counter(row.doc_id for row in rows) == {1: 100, None: 100}
    assert len({(row.sequence_id, row.offset) for row in rows}) == 200
    assert max(Counter(row.sequence_id for row in rows).values()) < 80


def test_empty_input_produces_no_sequences(spark, tokenizer_file):
    empty_df = make_documents_df(spark, [])
    assert (
        assemble_sequences(
            pack_pieces(
                tokenize_into_pieces(empty_df, tokenizer_file, 8),
                8,
                estimate_shard_count(empty_df, 8),
            )
        ).collect()
        == []
    )
