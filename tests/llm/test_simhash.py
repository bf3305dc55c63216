"""Tests for SimHash near-deduplication, checked against bit-by-bit fingerprints and an all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from isoclime.llm import simhash
from isoclime.session import create_small_dataframe
from tests import brute_force
from tests.llm.support import (
    assert_clashing_columns_preserved,
    make_documents_df,
    only_built_ins,
    generate_text,
    split_words,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def plain_fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def perturb_text(text: str, seed: int) -> str:
    words = text.split()
    words[random.Random(seed).randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


def test_fingerprints_and_components_match_brute_force(spark):
    originals = [generate_text(seed, 500) for seed in range(4)]
    texts = [
        *originals * 2,
        *(perturb_text(originals[seed % 2], seed) for seed in range(40)),
        originals[3].upper(),
    ]
    texts += [None, "", " \t\n", "one", "One two", "one\ttwo", "a b c d"]
    texts += ["É x", "é x", "a\N{NO-BREAK SPACE}b\x1cc", generate_text(9, 30_000)]
    fingerprints = list(map(plain_fingerprint, texts))
    near_pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    components = brute_force.components(range(len(texts)), near_pairs)
    assert len(set(components.values())) < len(set(fingerprints)) - 10
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in enumerate(fingerprints)
    ]
    assert_same_rows(
        simhash.find_near_duplicates(
            with_clashing_columns(make_documents_df(spark, texts))
        ),
        expected,
    )


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_index_preserves_components_and_limits_links_in_dense_cluster(
    spark, monkeypatch, max_distance
):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 40)
    rng = random.Random(max_distance)
    centers = [rng.getrandbits(64) for _ in range(300)]
    fingerprints = {
        center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for center in centers * 2
    }
    dense_cluster = {(2**64 - 1) ^ rng.getrandbits(13) << 51 for _ in range(300)}
    signed_fingerprints = [
        value - (value >> 63 << 64) for value in fingerprints | dense_cluster
    ]
    near_pairs = [
        (a, b)
        for a, b in combinations(signed_fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]

    links = simhash.fingerprint_links(
        create_small_dataframe(spark, zip(signed_fingerprints), "fingerprint long"),
        max_distance,
    )
    links = links.distinct().collect()
    assert brute_force.components(signed_fingerprints, links) == brute_force.components(
        signed_fingerprints, near_pairs
    )
    assert len(links) < 10 * len(signed_fingerprints)


def test_handles_null_and_duplicate_ids(spark):
    text_a, text_b, text_c = (generate_text(seed) for seed in range(3))
    documents_df = make_documents_df(
        spark,
        [text_a, text_a, text_a, text_a, text_b, text_c],
        [None, 4, 4, 9, None, 9],
    )
    actual_df = simhash.find_near_duplicates(documents_df).drop("fingerprint")
    assert_same_rows(
        actual_df, [(None, 4), (4, 4), (4, 4), (9, 4), (None, None), (9, 9)]
    )
    assert_same_rows(
        simhash.drop_near_duplicates(documents_df),
        [(4, text_a), (None, text_b), (9, text_c)],
    )


def test_deduplicates_skewed_group_without_broadcasts(spark, no_broadcasts):
    texts = [generate_text(seed % 3 and seed) for seed in range(90)] + [None, ""]
    rows = simhash.drop_near_duplicates(
        with_clashing_columns(make_documents_df(spark, texts))
    ).collect()
    assert sorted(row.doc_id for row in rows) == [
        0,
        *(seed for seed in range(90) if seed % 3),
        90,
    ]
    assert_clashing_columns_preserved(rows)


def test_handles_empty_input_and_rejects_invalid_max_distance(spark):
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        simhash.find_near_duplicates(make_documents_df(spark, []), max_distance=4)


def test_built_in_functions_produce_same_fingerprints_and_components(
    spark, monkeypatch
):
    variants = [
        f"{generate_text(0, 400)} {generate_text(seed, 2)}" for seed in range(30)
    ]
    texts = [
        None,
        "",
        " \n",
        "One",
        "one  TWO",
        "É é\tA\vb\fc\r\nd\u00a0e",
        generate_text(1, 70_000),
        *variants,
    ]
    documents_df = make_documents_df(spark, texts)
    with only_built_ins(spark, monkeypatch):
        rows = simhash.text_components(
            documents_df.union(documents_df).toDF("key", "text")
        ).collect()
    min_key_by_component = {
        row.component: row.key for row in sorted(rows, key=lambda row: -row.key)
    }
    actual = [
        (
            row.key,
            f"{row.fingerprint % 2**64:016x}",
            min_key_by_component[row.component],
        )
        for row in rows
    ]
    assert sorted(actual) == sorted(
        simhash.find_near_duplicates(documents_df).collect()
    )
