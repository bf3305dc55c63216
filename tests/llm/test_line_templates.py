"""Tests for template-based line deduplication. The boilerplate lines are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from isoclime.llm.line_templates import (
    TemplateTree,
    drop_template_lines,
    find_recurring_lines,
)
from tests.llm.support import (
    assert_clashing_columns_preserved,
    make_documents_df,
    only_built_ins,
    generate_text,
    split_words,
    with_clashing_columns,
)
from tests.support import assert_same_rows

TREE = TemplateTree(min_documents=3)
NOTICE = "All rights are reserved here."


def reference_dedup(texts: list[str], tree: TemplateTree) -> list[str]:
    def mask_line(line):
        masked = tuple(
            "<*>" if re.search("[0-9@]|://", token) else token
            for token in split_words(line)
        )
        return (
            (*split_words(line),)
            if is_short(masked) and not any(map(str.isalpha, "".join(masked)))
            else masked
        )

    def is_short(tokens):
        return len(" ".join(tokens)) < tree.min_length

    def is_recurring(tokens):
        return len(docs_by_template[tokens]) >= max(
            tree.min_documents, tree.short_documents if is_short(tokens) else 0
        )

    def get_token_keys(tokens):
        return [
            (len(tokens), tokens[: tree.depth], i, tokens[i])
            for i in range(tree.depth, len(tokens))
        ]

    def to_template(tokens):
        counts = [support[key] for key in get_token_keys(tokens)]
        baseline = (
            sorted(counts)[-math.ceil(tree.similarity * len(counts))] if counts else 0
        )
        tail = (
            "<*>" if 2 * count <= baseline else token
            for token, count in zip(tokens[tree.depth :], counts)
        )
        return *tokens[: tree.depth], *tail

    lines = [
        (doc_id, mask_line(line))
        for doc_id, text in enumerate(texts)
        for line in text.split("\n")
    ]
    lines = [(doc_id, tokens) for doc_id, tokens in lines if tokens]
    support = Counter(key for _, tokens in lines for key in get_token_keys(tokens))
    docs_by_template = defaultdict(set)
    for doc_id, tokens in lines:
        docs_by_template[to_template(tokens)].add(doc_id)
    boilerplate = {tokens for _, tokens in lines if is_recurring(to_template(tokens))}

    def get_dedup_key(line):
        tokens = mask_line(line)
        return (
            tokens
            if len(tokens) - tokens.count("<*>") >= tree.similarity * len(tokens)
            else (*split_words(line),)
        )

    seen_keys, cleaned = set(), []
    for text in texts:
        doc_lines, runs = text.split("\n"), [[]]
        dropped = {
            i for i, line in enumerate(doc_lines) if mask_line(line) in boilerplate
        }
        for i, line in enumerate(doc_lines):
            if get_dedup_key(line) in seen_keys:
                runs[-1].append(i)
            elif split_words(line) and i not in dropped:
                runs.append([])
        dropped.update(
            *(
                run
                for run in runs
                if sum(len(split_words(doc_lines[i])) for i in run)
                > tree.passage_tokens
            )
        )
        seen_keys.update(filter(None, map(get_dedup_key, doc_lines)))
        cleaned.append(
            "\n".join(line for i, line in enumerate(doc_lines) if i not in dropped)
        )
    return cleaned


def test_numbers_and_rare_words_become_wildcards(spark):
    names = ["ada", "brook", "cyan", "dune"]
    texts = [
        f"Posted by {name}  on 2020-01-0{day} at noon\n{generate_text(day)}\nPage {day} of 9"
        for day, name in enumerate(names)
    ]
    result_df = (
        find_recurring_lines(make_documents_df(spark, texts), TREE)
        .groupBy("line", "template", "documents")
        .count()
    )
    assert_same_rows(
        result_df,
        [(0, "Posted by <*> on <*> at noon", 4, 4), (2, "Page <*> of <*>", 4, 4)],
    )


def test_drops_only_lines_that_recur_across_documents(spark, monkeypatch):
    repeated_line = "a refrain within one text only"
    long_line = generate_text(9, 200_000)
    expected = [
        (
            0,
            f"{NOTICE}\n kept  as it is \r\n\nYes.\n{NOTICE}",
            " kept  as it is \r\n\nYes.",
            2,
        ),
        (1, f"Yes.\n{long_line}\n\t{NOTICE}\r\n", f"Yes.\n{long_line}\n", 1),
        (2, NOTICE, "", 1),
        (6, f"{NOTICE}\n" * 100_000, "", 100_000),
        (None, f"Yes.\n{NOTICE}", "Yes.", 1),
        (0, "All rights of way end there.", "All rights of way end there.", 0),
        *[(3, f"{repeated_line}\n" * 5, f"{repeated_line}\n" * 5, 0)] * 3,
        (4, None, None, 0),
        (5, "", "", 0),
    ]
    ids, texts, _, _ = zip(*expected)
    with only_built_ins(spark, monkeypatch):
        rows = drop_template_lines(
            with_clashing_columns(make_documents_df(spark, texts, ids)), TREE
        ).collect()
    assert Counter(
        (row.doc_id, row.text, row.lines_dropped) for row in rows
    ) == Counter((row[0], *row[2:]) for row in expected)
    assert_clashing_columns_preserved(rows)


def test_drops_short_lines_found_in_at_least_ten_documents(spark):
    expected = [
        f"{generate_text(doc_id)}\n\n{doc_id}\n- https://example.org/{doc_id}"
        for doc_id in range(10)
    ]
    expected[1:] = [f"{text}\nYes." for text in expected[1:]]
    texts = [
        f"Advertisement\n{text}\nRead more\nPage {doc_id}\n404"
        for doc_id, text in enumerate(expected)
    ]
    assert_same_rows(
        drop_template_lines(make_documents_df(spark, texts), count_column=None),
        enumerate(expected),
    )


def test_keep_first_preserves_lines_in_first_document(spark):
    documents_df = make_documents_df(spark, [NOTICE] * 3, ids=[7, 5, 9])
    assert_same_rows(
        drop_template_lines(documents_df, TREE, keep_first=True),
        [(5, NOTICE, 0), (7, "", 1), (9, "", 1)],
    )


def generate_paragraph(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(num_words))


@pytest.mark.parametrize("spare_copies", [False, True])
def test_keeps_duplicate_passage_only_in_first_document(
    spark, no_broadcasts, monkeypatch, spare_copies
):
    passage = generate_paragraph(0, 50)
    short_passage = generate_paragraph(1, 50)
    unique_lines = [generate_paragraph(seed, 60) for seed in range(2, 6)]
    numeric_lines = [" ".join(map(str, range(start, start + 60))) for start in (0, 100)]
    unchanged_docs = [
        (
            1,
            f"{unique_lines[0]}\n{passage} 2019\n{short_passage}\n{passage} 2019\n{numeric_lines[0]}",
        ),
        (
            4,
            f"{unique_lines[3]}\n{short_passage}\n{numeric_lines[1]}\n{unique_lines[3]}",
        ),
        (5, None),
    ]
    docs_with_duplicates = [
        (2, f"{passage}  2020\n{unique_lines[1]}"),
        *[(3, f"{unique_lines[2]}\n{passage} 2021")] * 3,
    ]
    ids, texts = zip(*unchanged_docs, *docs_with_duplicates)
    with only_built_ins(spark, monkeypatch):
        result_df = drop_template_lines(
            make_documents_df(spark, texts, ids), spare_copies=spare_copies
        )
        assert_same_rows(
            result_df,
            [
                *((*row, 0) for row in unchanged_docs),
                (2, unique_lines[1], 1),
                *[(3, unique_lines[2], 1)] * 3,
            ],
        )


@pytest.mark.parametrize("spare_copies", [False, True])
def test_drops_multiline_passage_from_later_documents(spark, spare_copies):
    a, b, c = (generate_paragraph(seed, 17) for seed in range(3))
    unique_lines = [generate_paragraph(seed, 30) for seed in range(3, 6)]
    expected = [
        (f"{a}\n{b}\n{c}\n1 2 3", f"{a}\n{b}\n{c}\n1 2 3"),
        (f"{unique_lines[0]}\n{a}\n{b}\n{c}\n4 5 6", f"{unique_lines[0]}\n4 5 6"),
        (f"{a}\n\n{b}\n \r\n{c}\n{unique_lines[1]}", f"\n \r\n{unique_lines[1]}"),
        (f"{a}\n{b}\n{unique_lines[2]}\n{c}", f"{a}\n{b}\n{unique_lines[2]}\n{c}"),
    ]
    texts, cleaned = zip(*expected)
    result_df = drop_template_lines(
        make_documents_df(spark, texts), count_column=None, spare_copies=spare_copies
    )
    assert_same_rows(result_df, enumerate(cleaned))


def test_spare_copies_keeps_duplicates_identical_to_first_document(spark):
    first = f"{NOTICE}\n{generate_paragraph(0, 20)}"
    other = generate_paragraph(1, 20)
    documents_df = make_documents_df(spark, [first, first, first, f"{NOTICE}\n{other}"])
    result_df = drop_template_lines(
        documents_df, TREE, keep_first=True, count_column=None, spare_copies=True
    )
    assert_same_rows(result_df, enumerate([first, first, first, other]))


def test_spare_copies_preserves_documents_for_near_duplicate_removal(spark):
    passage = generate_paragraph(0, 60)
    body = generate_paragraph(1, 40)
    other = generate_paragraph(2, 40)
    original = f"{passage}\n{body}"
    quoting_text = f"{other}\n{passage}"
    documents_df = make_documents_df(
        spark,
        [
            original,
            original,
            f"{original}\nA new last line.",
            quoting_text,
            quoting_text,
        ],
    )

    def cluster_by_first_line(texts_df):
        return texts_df.select(
            "key", F.xxhash64(F.substring_index("text", "\n", 1)).alias("component")
        )

    preserved_df = drop_template_lines(
        documents_df,
        count_column=None,
        spare_copies=True,
        near_copies=cluster_by_first_line,
    )
    assert_same_rows(
        preserved_df,
        enumerate([original, original, f"{original}\nA new last line.", other, other]),
    )
    deduplicated_df = drop_template_lines(documents_df, count_column=None)
    assert_same_rows(
        deduplicated_df, enumerate([original, "", "A new last line.", other, ""])
    )


@pytest.mark.parametrize(
    "tree", [TemplateTree(1, 0.5, 4, 1), TemplateTree(2, 0.75, 3, 9)]
)
def test_skewed_leaves_match_brute_force_without_broadcasts(spark, no_broadcasts, tree):
    rng = random.Random(1)

    def generate_line():
        return " ".join(
            rng.choices(
                ["up", "on", "to", "at", "is", "be", "x1", "é"],
                range(8, 0, -1),
                k=rng.randrange(7),
            )
        )

    texts = [
        "\n".join(
            [
                *(generate_line() for _ in range(6)),
                f"up on {generate_text(seed, 1)} to at is",
            ]
        )
        for seed in range(90)
    ]
    expected = reference_dedup(texts, tree)
    assert 0.1 < len("".join(expected)) / len("".join(texts)) < 0.9
    result_df = drop_template_lines(
        make_documents_df(spark, texts).repartition(5), tree, count_column=None
    )
    assert_same_rows(result_df, enumerate(expected))


def test_handles_empty_input_and_rejects_invalid_similarity(spark):
    assert drop_template_lines(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        TemplateTree(similarity=0)
