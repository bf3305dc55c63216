"""Test benchmark leak detection against a reference edit distance. Items are synthetic and deliberately corrupted."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from isoclime.llm import decontamination
from isoclime.llm.decontamination import (
    EditBudget,
    PieceIndex,
    drop_contaminated,
    find_leaks,
)
from isoclime.session import create_small_dataframe
from tests.llm.support import (
    assert_clashing_columns_preserved,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_executed_plan

BENCHMARK_ITEM = "which planet lies closest to the sun now"


def reference_edit_distance(item: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, item_char in enumerate(item, start=1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_char != item_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def assert_matches_brute_force(items: list[str], text: str, percent: int) -> int:
    distances = [
        (reference_edit_distance(item, text), item_id)
        for item_id, item in enumerate(items)
    ]
    expected = sorted(
        match
        for match, item in zip(distances, items)
        if match[0] <= len(item) * percent // 100
    )
    assert sorted(PieceIndex(list(enumerate(items)), percent).search(text)) == expected
    return len(expected)


def make_benchmark_df(spark, rows):
    return create_small_dataframe(spark, rows, "item_id long, text string")


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab𝒜", min_size=1, max_size=16), max_size=4),
    st.text("ab𝒜", max_size=60),
    st.integers(0, 49),
)
def test_search_matches_brute_force(items, text, percent):
    assert_matches_brute_force(items, text, percent)


def test_long_items_near_edit_budget_match_brute_force():
    rng, num_matches = random.Random(0), 0
    for seed in range(80):
        item = generate_text(seed, 18)
        corrupted = list(item)
        for _ in range(len(item) // 10 + rng.randrange(3)):
            i = rng.randrange(len(corrupted))
            corrupted[i : i + 1] = rng.choice([[], ["#"], ["#", corrupted[i]]])
        num_matches += assert_matches_brute_force(
            [item],
            generate_text(-seed, seed % 3) + "".join(corrupted) + item[: seed % 2 * 30],
            10,
        )
    assert 20 < num_matches < 70


@pytest.mark.parametrize("block_chars", [decontamination.BLOCK_CHARS, 50])
def test_finds_leaks_in_edge_case_documents(spark, monkeypatch, block_chars):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block_chars)
    other_item = generate_text(1, 30)
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, BENCHMARK_ITEM),
            (1, BENCHMARK_ITEM),
            (2, other_item),
            (None, other_item),
            (3, None),
            (4, ""),
            (5, "sun"),
        ],
    )
    expected = [
        (
            0,
            f"{generate_text(2, 100_000)} {BENCHMARK_ITEM.upper().replace(' ', ' \n')}",
            [(0, 1)],
        ),
        (1, "whch planet lies closest too the son no", [(4, 1)]),
        (2, "whch plant lies closest too the son no", []),
        *[
            (
                3,
                f"{BENCHMARK_ITEM[1:]} {other_item} {other_item}",
                [(0, None), (0, 2), (1, 1)],
            )
        ]
        * 2,
        (None, BENCHMARK_ITEM, [(0, 1)]),
        (None, generate_text(3), []),
        (4, None, []),
        (5, "", []),
    ]
    ids, texts, _ = zip(*expected)
    documents_df = with_clashing_columns(
        make_documents_df(spark, texts, ids)
    ).withColumn("leaks", F.lit("mine"))
    rows = find_leaks(documents_df, benchmark_df).collect()
    assert_same_rows([(row.doc_id, row.text, row.leaks) for row in rows], expected)
    assert_clashing_columns_preserved(rows)
    clean_df = drop_contaminated(documents_df, benchmark_df).select(
        "doc_id", "text", "leaks"
    )
    assert_same_rows(
        clean_df,
        [(doc_id, text, "mine") for doc_id, text, leaks in expected if not leaks],
    )


def test_search_stays_linear_with_many_index_hits():
    assert PieceIndex([(0, "a" * 200 + "b")], 10).search("a" * 30_000) == [(1, 0)]


def test_handles_empty_inputs_and_rejects_invalid_budget(spark):
    documents_df = make_documents_df(spark, [BENCHMARK_ITEM])
    clean_df = drop_contaminated(documents_df, make_benchmark_df(spark, []))
    assert clean_df.count() == 1 and "Exchange" not in get_executed_plan(clean_df)
    assert (
        find_leaks(
            make_documents_df(spark, []),
            make_benchmark_df(spark, [(1, BENCHMARK_ITEM)]),
        ).collect()
        == []
    )
    with pytest.raises(ValueError):
        EditBudget(percent=50)
