"""SentencePiece model loading, and pre-tokenization of texts into words that can be encoded independently.

Pieces and texts use plain spaces throughout this module; the model file stores them as U+2581.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from jobwharf.llm.arrays import (
    split_strings,
    lengths_to_offsets,
    unpack_string_array,
    text_slices,
)

# The lattice stores a word's boundaries as a bitmask, which must fit in a long.
MAX_LATTICE_CHARS = 61

_SPLIT_BATCH_BYTES = 524_288
_SPACE_MARKER = "\u2581"

# Field numbers and enum values from the model file's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _UNKNOWN_SURFACE = 3, 24, 44
_CHARACTER_MAP, _ADD_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2
# Appending this to a serialised model overrides its normaliser with a no-op.
_IDENTITY_NORMALIZER_SPEC = bytes(
    [
        _NORMALIZER << 3 | 2,
        6,
        _CHARACTER_MAP << 3 | 2,
        0,
        _ADD_PREFIX << 3,
        0,
        _SQUEEZE_SPACES << 3,
        0,
    ]
)


@dataclass(frozen=True)
class PreTokenizer:
    """The part of a model needed on executors. Splits text into words at boundaries that no piece can span."""

    model_file: bytes
    adds_prefix: bool
    rewrites_text: bool
    cut_between: (
        np.ndarray
    )  # Whether to split between two bytes, indexed by the pair as a 16-bit integer.
    outside_lattice: str  # Regex matching words that the lattice does not support.

    def cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Normalise and split one or more texts, returning the words and each text's offset into them."""
        words, offsets = zip(
            *(
                self._cut_portion(texts[rows])
                for rows in text_slices(texts, _SPLIT_BATCH_BYTES)
            )
        )
        return pa.chunked_array(words).combine_chunks(), lengths_to_offsets(
            np.concatenate(list(map(np.diff, offsets)))
        )

    def fits_lattice(self, words: pa.Array) -> np.ndarray:
        is_unsupported = pc.match_substring_regex(words, self.outside_lattice).to_numpy(
            zero_copy_only=False
        )
        return (pc.utf8_length(words).to_numpy() <= MAX_LATTICE_CHARS) & ~is_unsupported

    def encode_directly(self, words: list[str]) -> list[list[int]]:
        """Encode with the sentencepiece library, as a fallback for the rare words that do not fit the lattice."""
        if not words:
            return []
        processor = sentencepiece.SentencePieceProcessor(
            model_proto=self.model_file + _IDENTITY_NORMALIZER_SPEC
        )
        return processor.encode(words, num_threads=1)

    def _cut_portion(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        data, offsets = unpack_string_array(self._normalise(texts))
        return split_strings(
            data,
            offsets,
            self.cut_between[np.roll(data, 1).astype(np.uint16) << 8 | data],
        )

    def _normalise(self, texts: pa.Array) -> pa.Array:
        if self.rewrites_text:
            processor = sentencepiece.SentencePieceProcessor(
                model_proto=self.model_file
            )
            texts = pa.array(
                map(processor.normalize, texts.to_pylist()), pa.large_string()
            )
        elif self.adds_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return pc.replace_substring(texts, _SPACE_MARKER, " ")


@dataclass(frozen=True)
class PieceModel:
    is_bpe: bool
    pieces: Mapping[
        str, tuple[int, float]
    ]  # The id and score of each piece that text can match.
    surfaces: list[bytes]  # Decoded bytes, indexed by id.
    unknown_id: int
    byte_ids: list[int]  # Empty if the model has no byte fallback.
    cutter: PreTokenizer

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a unigram or BPE model. One with user-defined or unused pieces, or with trailing spaces, is refused."""
        model_proto = Path(path).read_bytes()
        entries = []
        specs = {_TRAINER: {}, _NORMALIZER: {}}
        for field_number, message in _fields(model_proto):
            if field_number == _PIECES:
                entry = dict(_fields(message))
                [score] = struct.unpack("<f", entry.get(_SCORE, bytes(4)))
                entries.append(
                    (
                        entry[_TEXT].decode().replace(_SPACE_MARKER, " "),
                        score,
                        entry.get(_TYPE, _NORMAL),
                    )
                )
            elif field_number in specs:
                specs[field_number].update(_fields(message))
        trainer = specs[_TRAINER]
        normalizer = specs[_NORMALIZER]
        kinds = [kind for _, _, kind in entries]
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        custom_whitespace = trainer.get(_SPACE_AS_SUFFIX) or not normalizer.get(
            _ESCAPE_SPACES, True
        )
        if (
            model_type not in (_UNIGRAM, _BPE)
            or custom_whitespace
            or set(kinds) - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}
        ):
            raise ValueError(f"{path} is not a plain unigram or BPE model")

        def decode_piece(text: str, kind: int) -> bytes:
            if kind == _BYTE:
                return bytes.fromhex(text[3:5])
            if kind == _UNKNOWN:
                return trainer.get(
                    _UNKNOWN_SURFACE, " \N{DOUBLE QUESTION MARK} ".encode()
                )
            return b"" if kind == _CONTROL else text.encode()

        pieces = {
            text: (piece_id, score)
            for piece_id, (text, score, kind) in enumerate(entries)
            if kind == _NORMAL
        }
        surfaces = [decode_piece(text, kind) for text, _, kind in entries]
        out_of_order = [
            piece
            for piece in pieces
            if model_type == _BPE and not _merges_in_order(piece, pieces)
        ]
        pre_tokenizer = PreTokenizer(
            model_proto,
            adds_prefix=bool(normalizer.get(_ADD_PREFIX, True)),
            rewrites_text=bool(
                normalizer.get(_CHARACTER_MAP) or normalizer.get(_SQUEEZE_SPACES, True)
            ),
            cut_between=_build_split_table(pieces),
            outside_lattice="|".join(
                "".join(rf"\x{{{ord(char):x}}}" for char in text)
                for text in ["\0", *out_of_order]
            ),
        )
        byte_ids = sorted(
            (piece_id for piece_id, kind in enumerate(kinds) if kind == _BYTE),
            key=surfaces.__getitem__,
        )
        return cls(
            model_type == _BPE,
            pieces,
            surfaces,
            kinds.index(_UNKNOWN),
            byte_ids,
            pre_tokenizer,
        )


def _build_split_table(pieces: Mapping[str, object]) -> np.ndarray:
    """Build a byte-pair lookup table that allows a split before any character, unless a piece contains that pair."""
    can_split = np.arange(1 << 16) & 0xC0 != 0x80
    piece_bytes = np.frombuffer(
        b"\xff".join(piece.encode() for piece in pieces), np.uint8
    ).astype(np.uint16)
    can_split[piece_bytes[:-1] << 8 | piece_bytes[1:]] = False
    return can_split


def _merges_in_order(piece: str, pieces: Mapping[str, tuple[int, float]]) -> bool:
    """Check that the piece's BPE merges occur by descending score, then left to right.

    If so, a single pass over the sorted edges finds the piece.
    """
    bounds, merges = list(range(len(piece) + 1)), []
    while spans := [
        (start, end)
        for start, end in zip(bounds, bounds[2:])
        if piece[start:end] in pieces
    ]:
        merges.append(
            min((-pieces[piece[start:end]][1], start, end) for start, end in spans)
        )
        del bounds[bounds.index(merges[-1][1]) + 1]
    return merges == sorted(merges)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and raw value of each field in a protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte = message[position]
            position, value, shift = (
                position + 1,
                value | (byte & 0x7F) << shift,
                shift + 7,
            )
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field_number, message[position - size : position]
