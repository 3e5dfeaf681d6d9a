"""Tests for SentencePiece encoding, validated against the sentencepiece library, and for decoding."""

import struct
from pathlib import Path

import pytest
from pyspark.sql.functions import from_json
from sentencepiece import SentencePieceProcessor

from jobwharf.llm import queries
from jobwharf.llm.piece_model import PieceModel
from jobwharf.llm.pieces import decode_pieces, encode_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    plan_matches,
    random_texts,
    texts_frame,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, frame

# Protobuf fields that, when appended to a model, override its type or make it remove extra whitespace.
AS_UNIGRAM = b"\x12\x02\x18\x01"
SQUEEZING_SPACES = b"\x1a\x02\x20\x01"
AS_WORD_MODEL = b"\x12\x02\x18\x03"


@pytest.fixture(scope="module")
def model_file(tokenizer_dir):
    return Path(tokenizer_dir, "piece_bpe_32k.model").read_bytes()


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    return PieceModel.load(f"{tokenizer_dir}/piece_bpe_32k.model")


def load(tmp_path, model_bytes):
    (tmp_path / "changed.model").write_bytes(model_bytes)
    return PieceModel.load(str(tmp_path / "changed.model"))


def assert_encoding_matches_library(spark, model, texts, **options):
    processor = SentencePieceProcessor(model_proto=model.cutter.model_file)
    encoded_df = encode_pieces(texts_frame(spark, texts), model, **options)
    assert_rows_equal(
        encoded_df.drop("text"),
        [(doc_id, processor.encode(text or "")) for doc_id, text in enumerate(texts)],
    )


def test_corpus_encoding_matches_library_and_round_trips(
    spark, corpus_dir, documents, model_file
):
    processor = SentencePieceProcessor(model_proto=model_file)
    expected = {row["doc_id"]: processor.encode(row["text"]) for row in documents}
    result_df = queries.piece_ids(spark, corpus_dir)
    assert sorted(map(tuple, result_df.collect())) == [
        (doc_id, ids, len(ids), True) for doc_id, ids in sorted(expected.items())
    ]
    assert plan_matches(result_df, r"ReusedExchange \[block") and plan_matches(
        result_df, r"ReusedExchange \[lane"
    )
    assert not plan_matches(result_df, r"hashpartitioning\(word#")


def test_encodes_edge_case_texts_with_small_block_size(spark, model):
    assert_encoding_matches_library(
        spark,
        model,
        [*EDGE_CASE_TEXTS, "a\u2581b", *random_texts(1_500)],
        block_bytes=700,
    )


def test_unigram_viterbi_encoding_matches_library(spark, model_file, tmp_path):
    # Spaces score -1e9 in this vocabulary. At that magnitude, floats lack the precision to distinguish paths.
    unigram = (
        model_file.replace(struct.pack("<f", -1e9), struct.pack("<f", -5_000))
        + AS_UNIGRAM
    )
    assert_encoding_matches_library(
        spark, load(tmp_path, unigram), [*EDGE_CASE_TEXTS, *random_texts(1_500)]
    )


def test_whitespace_normalization_matches_library(spark, model_file, tmp_path):
    assert_encoding_matches_library(
        spark, load(tmp_path, model_file + SQUEEZING_SPACES), EDGE_CASE_TEXTS
    )


def test_consecutive_unknown_characters_encode_to_one_id_without_byte_fallback(
    spark, tmp_path
):
    def serialize_piece(text, kind=1):
        entry = (
            bytes([0x0A, len(text.encode())])
            + text.encode()
            + b"\x15\x00\x00\x80\xbf"
            + bytes([0x18, kind])
        )
        return bytes([0x0A, len(entry)]) + entry

    # Every piece in this synthetic unigram model scores -1, so 'abc' has two equally good segmentations.
    tiny_model = load(
        tmp_path,
        serialize_piece("<unk>", kind=2)
        + b"".join(map(serialize_piece, ["\u2581", "a", "b", "c", "ab", "bc"])),
    )
    assert_encoding_matches_library(
        spark, tiny_model, ["abc", "a漢字b ?", "??", "", "abab  cbc"]
    )


def test_decodes_special_invalid_and_null_ids(spark, model):
    cases = {
        "[1, 22557, 2, null, -1, 99999, 1526]": "Hello world",
        "[243, 162, 155, 131]": "😀",
        "[243]": "\ufffd",
    }
    ids_df = frame(spark, "ids string", [(ids,) for ids in [*cases, "[]", None]])
    decoded_df = ids_df.select(
        "ids", decode_pieces(from_json("ids", "array<int>"), model)
    )
    assert_rows_equal(decoded_df, [*cases.items(), ("[]", ""), (None, None)])


def test_handles_null_ids_duplicates_and_conflicting_columns(spark, model):
    docs = frame(
        spark,
        "doc_id bigint, text string",
        [(None, "Hello world")] * 2 + [(None, None)],
    )
    encoded_df = encode_pieces(
        add_conflicting_columns(docs, "ids row block word"), model
    )
    expected = [(None, "Hello world", [22557, 1526], "mine", "mine", "mine")] * 2 + [
        (None, None, [], *["mine"] * 3)
    ]
    assert_rows_equal(encoded_df, expected)
    assert_rows_equal(encode_pieces(docs.limit(0), model), [])


def test_rejects_unsupported_model_type(model_file, tmp_path):
    with pytest.raises(ValueError, match="unigram or BPE"):
        load(tmp_path, model_file + AS_WORD_MODEL)
