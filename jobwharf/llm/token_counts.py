"""Count byte-level BPE tokens using vectorized merges.

The distinct pre-tokens in a batch of text are stored in one ragged array. Each iteration merges the lowest-ranked
pair within every pre-token, using a fixed number of array operations regardless of the number of pre-tokens.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length

from jobwharf.llm.arrays import (
    split_strings,
    unpack_list_array,
    lengths_to_offsets,
    positions_in_runs,
    row_sums,
    unpack_string_array,
    text_slices,
)
from jobwharf.llm.frames import to_valid_utf8

# Pre-tokenization regex that a byte-level tokenizer applies before BPE merges.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_RANK = np.iinfo(np.uint32).max
_WHITESPACE_CHARS = regex.findall(r"\s", "".join(map(chr, range(0x3001))))
_WHITESPACE_END_BYTE_MASK = np.isin(
    np.arange(256), [char.encode()[-1] for char in _WHITESPACE_CHARS]
)


@dataclass(frozen=True)
class MergeTable:
    """The parts of a byte-level BPE vocabulary needed to count tokens."""

    byte_symbols: np.ndarray
    end_symbol: int  # End-of-sequence sentinel; never merged.
    pairs: (
        pd.Index
    )  # Ordered by merge rank. Left symbol in the high 32 bits, right symbol in the low 32 bits.
    merged_symbols: np.ndarray  # Indexed by merge rank.
    neighbours: np.ndarray  # Whether each pair of bytes is adjacent in any token.
    special_strings: tuple[str, ...]

    @classmethod
    def load(cls, path: str) -> MergeTable:
        """Load a ``tokenizers`` JSON file. Raise ``ValueError`` unless it is plain byte-level BPE."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_bpe(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = config["model"]["vocab"]
        alphabet = _byte_level_alphabet()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        byte_adjacency = np.zeros((256, 256), bool)
        for left, right in merges:
            byte_adjacency[alphabet.index(left[-1]), alphabet.index(right[0])] = True
        return cls(
            byte_symbols=np.array([vocab[char] for char in alphabet], np.int32),
            end_symbol=max(vocab.values()) + 1,
            pairs=pd.Index(
                [vocab[left] << 32 | vocab[right] for left, right in merges],
                dtype=np.int64,
            ),
            merged_symbols=np.array(
                [vocab[left + right] for left, right in merges], np.int32
            ),
            neighbours=byte_adjacency,
            special_strings=tuple(
                sorted(
                    (token["content"] for token in config["added_tokens"]),
                    key=len,
                    reverse=True,
                )
            ),
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text. Each special token counts as one."""
        if not self.special_strings:
            return self._count_ordinary(texts)
        special_pattern = "|".join(map(re.escape, self.special_strings))
        segments, offsets = unpack_list_array(
            pc.split_pattern_regex(texts, special_pattern)
        )
        return row_sums(self._count_ordinary(segments) + 1, offsets) - 1

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        """Count tokens in texts that contain no special tokens.

        A space after non-whitespace always starts a pre-token, so the regex only runs once per distinct word.
        """
        data, offsets = unpack_string_array(texts)
        words, word_offsets = split_strings(
            data, offsets, (data == 0x20) & ~_WHITESPACE_END_BYTE_MASK[np.roll(data, 1)]
        )
        matches = map(
            regex.compile(PRE_TOKEN_PATTERN).findall,
            words.dictionary.to_numpy(zero_copy_only=False),
        )
        pre_tokens, pre_token_offsets = unpack_list_array(
            pa.array(matches, pa.list_(pa.large_string()))
        )
        pre_tokens = pre_tokens.dictionary_encode()
        tokens_per_pre_token = self._count_pre_tokens(pre_tokens.dictionary)
        tokens_per_word = row_sums(
            tokens_per_pre_token[pre_tokens.indices.to_numpy()], pre_token_offsets
        )
        return row_sums(tokens_per_word[words.indices.to_numpy()], word_offsets)

    def _count_pre_tokens(self, pre_tokens: pa.Array) -> np.ndarray:
        """Count the tokens in each pre-token.

        Bytes that are not adjacent in any token cannot merge, so splitting between them shortens very long pre-tokens.
        """
        data, offsets = unpack_string_array(pre_tokens)
        is_boundary = np.append(~self.neighbours[np.roll(data, 1), data], True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        symbols = np.insert(self.byte_symbols[data], boundaries[1:], self.end_symbol)
        return row_sums(
            self._merge(symbols, np.diff(boundaries) + 1) - 1,
            np.searchsorted(boundaries, offsets),
        )

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each sequence's length after all merges. Finished sequences are dropped from the working arrays."""
        final_lengths = lengths.copy()
        active_ids = np.arange(len(lengths))
        ranks = self._rank(symbols, np.roll(symbols, -1))
        while len(active_ids):
            offsets = lengths_to_offsets(lengths)
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            can_merge = min_ranks != _NO_RANK
            keep_mask = np.repeat(can_merge, lengths)
            merge_idx = np.flatnonzero(
                (ranks == np.repeat(min_ranks, lengths)) & keep_mask
            )
            # Candidate pairs overlap in runs such as 'aaaa', so merge every other one.
            merge_idx = merge_idx[
                positions_in_runs(np.diff(merge_idx, prepend=-2) != 1) % 2 == 0
            ]

            symbols[merge_idx] = self.merged_symbols[ranks[merge_idx]]
            keep_mask[merge_idx + 1] = False
            is_merged = np.zeros(len(symbols), bool)
            is_merged[merge_idx] = True
            lengths = (
                lengths - np.add.reduceat(is_merged, offsets[:-1], dtype=np.int32)
            )[can_merge]
            active_ids = active_ids[can_merge]
            final_lengths[active_ids] = lengths

            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            ranks = ranks[keep_idx]
            updated_idx = np.flatnonzero(is_merged[keep_idx])
            for left_idx in (updated_idx - 1, updated_idx):
                ranks[left_idx] = self._rank(symbols[left_idx], symbols[left_idx + 1])
        return final_lengths

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank. The unsigned cast wraps the -1 for missing pairs to ``_NO_RANK``."""
        return self.pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.uint32
        )


def _byte_level_alphabet() -> str:
    """Return the vocabulary character for each byte: itself if printable, otherwise a placeholder from U+0100 up."""
    placeholders = map(chr, range(256, 512))
    return "".join(
        chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(placeholders)
        for byte in range(256)
    )


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(option)
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        "merges" in model
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each row's full ``text``. Token counts match the ``tokenizers`` library.

    No special tokens are added, and those already in the text count as one each. Requires no shuffle. Null and
    empty texts have zero bytes and tokens. Duplicate rows are counted independently, and empty input produces
    empty output. Existing ``n_bytes`` and ``n_tokens`` columns are overwritten; all others pass through unchanged.
    """
    merge_table = MergeTable.load(tokenizer_path)

    @arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for batch_slice in text_slices(texts):
            counts[batch_slice] = merge_table.count(texts[batch_slice])
        return pa.array(counts)

    text = to_valid_utf8("text")
    return docs.withColumns(
        {"n_bytes": octet_length(text).cast("long"), "n_tokens": token_count(text)}
    )
