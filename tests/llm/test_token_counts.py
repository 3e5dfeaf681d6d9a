"""Tests for token counting, validated against the tokenizers library."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from jobwharf.llm import queries
from jobwharf.llm.token_counts import MergeTable, count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    plan_matches,
    random_texts,
    texts_frame,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, frame


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return f"{tokenizer_dir}/byte_bpe_50k.json"


@pytest.fixture(scope="module")
def table(path):
    return MergeTable.load(path)


@pytest.fixture(scope="module")
def library_count(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_corpus_counts_match_library_without_shuffle(
    spark, corpus_dir, documents, library_count
):
    counts = [
        (row["doc_id"], len(row["text"].encode()), library_count(row["text"]))
        for row in documents
    ]
    result_df = queries.token_counts(spark, corpus_dir)
    assert_rows_equal(result_df, [(*row, row[2] > 1024) for row in counts])
    assert not plan_matches(result_df, "Exchange")


def test_edge_case_counts_match_library(spark, path, library_count):
    texts = EDGE_CASE_TEXTS + random_texts(2_000)
    expected = [
        (doc_id, len((text or "").encode()), library_count(text))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        count_tokens(texts_frame(spark, texts), path).drop("text"), expected
    )


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs", "Cn"]))))
def test_arbitrary_unicode_counts_match_library(table, library_count, texts):
    assert table.count(pa.array(texts, pa.string())).tolist() == list(
        map(library_count, texts)
    )


@pytest.mark.parametrize(
    "letters", ["ACGT", "abcdefghijklmnopqrstuvwxyz", "0123456789"]
)
def test_very_long_pre_token_count_matches_library(table, library_count, letters):
    text = "".join(random.Random(1).choices(letters, k=200_000))
    assert table.count(pa.array([text])).tolist() == [library_count(text)]


def test_handles_null_ids_duplicates_and_conflicting_columns(spark, path):
    docs = add_conflicting_columns(
        frame(spark, "doc_id bigint, text string", [(None, "Hello world")] * 2),
        "n_tokens row",
    )
    assert_rows_equal(
        count_tokens(docs, path).select("doc_id", "n_tokens", "row"),
        [(None, 2, "mine")] * 2,
    )
    assert_rows_equal(count_tokens(docs.limit(0), path), [])


def test_rejects_unsupported_tokenizer_type(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        MergeTable.load(f"{tokenizer_dir}/word_bpe_49k.json")
