"""Tests for the text queries on the sample tables, checked against reference SQL or values derived from the data."""

import base64
import math
import re
import zlib

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from isoclime.llm import queries, queries_sql
from isoclime.llm.line_templates import TemplateTree
from isoclime.llm.tokens import ID
from tests.llm.test_line_templates import reference_dedup
from tests.llm.test_simhash import plain_fingerprint
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def tables(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def sql(tables):
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "benchmark", "pages"):
            connection.read_parquet(f"{tables}/{name}.parquet").create_view(name)
        yield lambda statement: connection.sql(statement).fetchall()


@pytest.fixture(scope="module")
def texts(sql) -> dict[int, str]:
    return dict(sql("SELECT doc_id, text FROM documents"))


def test_template_line_dedup(spark, tables, texts):
    actual_df = queries.template_line_dedup(spark, tables).select("doc_id", "text")
    assert_same_rows(
        actual_df, zip(texts, reference_dedup(list(texts.values()), TemplateTree()))
    )


def test_simhash_near_duplicates(spark, tables, texts):
    rows = queries.simhash_near_duplicates(spark, tables).collect()
    assert {row.doc_id: int(row.fingerprint, 16) for row in rows} == dict(
        zip(texts, map(plain_fingerprint, texts.values()))
    )
    assert (
        len({row.component_id for row in rows}) <= len(set(texts.values())) < len(rows)
    )


def test_quality_scores(spark, tables, sql):
    labels = dict(sql("SELECT doc_id, quality FROM labels"))
    rows = queries.quality_scores(spark, tables).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean(is_correct) >= 0.95


def test_quality_rules(spark, tables, sql):
    rows = queries.quality_rules(spark, tables).collect()
    assert_same_rows([row[:7] for row in rows], sql(queries_sql.BASE_QUALITY_MEASURES))
    labels = dict(sql("SELECT doc_id, quality FROM labels"))
    is_correct = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert np.mean(is_correct) >= 0.98


def test_benchmark_leaks(spark, tables, sql):
    actual_df = (
        queries.benchmark_leaks(spark, tables)
        .filter("contaminated AND distance = 0")
        .select("doc_id")
    )
    assert_same_rows(actual_df, sql(queries_sql.VERBATIM_LEAKS))


def test_archive_pages(spark, tables, sql):
    rows = queries.archive_pages(spark, tables).collect()
    hex_digest_rows = [
        (*row[:2], base64.b32decode(row.payload_digest).hex(), *row[3:]) for row in rows
    ]
    assert_same_rows(hex_digest_rows, sql(queries_sql.ARCHIVE_RECORDS))


def test_packed_sequences(spark, tables, texts, tokenizer_file):
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    tokens_by_doc = {
        doc_id: np.array([*encoding.ids, 0], ID)
        for doc_id, encoding in zip(texts, encodings)
    }
    rows = queries.packed_sequences(spark, tables).collect()
    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert all(
        row.ids_crc32
        == zlib.crc32(tokens_by_doc[row.doc_id][row.start :][: row.length])
        for row in rows
    )
    assert sum(row.length for row in rows) == total_tokens
    assert (
        len({row.sequence_id for row in rows})
        <= math.ceil(total_tokens / queries.SEQUENCE_TOKENS) + 1
    )


def test_personal_data_surrogates(spark, tables, texts):
    pii_pattern = r"[\w.]+@[\w.]+|\d{16}|\(\d{3}\) \d{3}-\d{4}|(?:\d+\.){3}\d+|AKIA\w{16}|(?<=password=)\w+|[0-9a-f]{40}"
    rows = queries.personal_data_surrogates(spark, tables).collect()
    assert len(rows) == len(texts) and any(row.n_replaced for row in rows)
    for row in rows:
        pii_values = re.findall(pii_pattern, texts[row.doc_id])
        assert (
            not any(value in row.text for value in pii_values)
            if pii_values
            else row.text == texts[row.doc_id]
        )
