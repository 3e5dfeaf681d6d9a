"""Task-local computation of shingle sets and their parity sketches.

A sketch hashes a set's shingles into buckets and XORs each bucket. Shared shingles cancel out, so the number of
buckets in which two sketches differ is a lower bound on the size of the sets' symmetric difference. Buckets come in
two sizes: 64-bit segments generate candidate pairs by exact match, and single bits are used to prune them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from jobwharf.llm.arrays import unpack_list_array, run_start_mask, sorted_distinct

# Number of low bits in a segment key that encode its size band.
BAND_BITS = 5


@dataclass(frozen=True)
class Similarity:
    """Two texts are similar if their sets of ``words``-word shingles have a Jaccard index of at least ``percent``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must lie in (0, 100] percent"
            )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes.

        A text shorter than the shingle width produces a single shingle, and a blank text produces none.
        """
        trimmed = pc.ascii_trim_whitespace(texts)
        words, offsets = unpack_list_array(
            pc.ascii_split_whitespace(pc.ascii_lower(trimmed))
        )
        words = words.cast(pa.large_binary()).dictionary_encode()
        hashes = np.fromiter(
            map(
                xxhash.xxh3_64_intdigest,
                words.dictionary.to_numpy(zero_copy_only=False),
            ),
            np.uint64,
        )
        hashes = hashes[words.indices.to_numpy()]
        window_hashes = _hash_windows(hashes, self.words)
        for (start, end), length in zip(
            pairwise(offsets.tolist()), pc.binary_length(trimmed).to_pylist()
        ):
            if not length:
                yield hashes[:0]
            elif end - start < self.words:
                yield _hash_windows(hashes[start:end], end - start)
            else:
                yield sorted_distinct(window_hashes[start : end - self.words + 1])

    def allowances(self, size: int) -> dict[int, int]:
        """Map each size band that a set must probe to the maximum symmetric difference allowed for a match.

        Band b covers sizes up to 2**b, and a pair is compared in the band of its smaller set.
        """
        min_match_size = -(-size * self.percent // 100)
        bands = (
            range((min_match_size - 1).bit_length(), (size - 1).bit_length() + 1)
            if size
            else ()
        )
        return {band: self._most_differences(min(size, 1 << band)) for band in bands}

    def segment_keys(
        self, shingles: np.ndarray, band: int, max_distance: int
    ) -> np.ndarray:
        """Return one blocking key for each non-empty segment of the set's sketch.

        A similar set lacks at most ``max_distance`` of these keys, so by the pigeonhole principle it shares one of any
        ``max_distance + 1``. In the rare case of too few non-empty segments, the band's key 0 is added as a fallback.
        """
        num_segments = self._most_differences(1 << band) * 4 // 3 + 12
        starts = np.flatnonzero(run_start_mask((shingles >> 32) * num_segments >> 32))
        parities = np.bitwise_xor.reduceat(shingles, starts).view(np.int64)
        return (
            parities if len(parities) > max_distance else np.append(parities, 0)
        ) << BAND_BITS | band

    def links(
        self, sets: Sequence[np.ndarray], split: int, labels: np.ndarray | None
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(left index, right index, intersection size)`` for each pair of similar sets.

        Compares ``sets[:split]`` with ``sets[split:]``, or all pairs if ``split`` is 0. If ``labels`` is given, pairs
        in the same connected component are skipped, and each match merges its two components in place under the
        smaller label.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        sketches = _build_bit_sketches(sets)
        for i in range(split or len(sets) - 1):
            candidates = np.arange(split or i + 1, len(sets))
            if labels is not None:
                candidates = candidates[labels[candidates] != labels[i]]
            distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
                axis=1, dtype=np.int64
            )
            mask = self._is_close(
                np.maximum(distances, abs(sizes[candidates] - sizes[i])),
                sizes[candidates] + sizes[i],
            )
            for j in candidates[mask][np.argsort(distances[mask])].tolist():
                if labels is not None and labels[j] == labels[i]:
                    continue
                overlap = _intersection_size(sets[i], sets[j])
                total_size = sizes[i] + sizes[j]
                if self._is_close(total_size - 2 * overlap, total_size):
                    if labels is not None:
                        labels[labels == max(labels[i], labels[j])] = min(
                            labels[i], labels[j]
                        )
                    yield i, j, overlap

    def slack[Amount](self, total_size: Amount, distance: Amount) -> Amount:
        """Return a pair's margin over the similarity threshold; a negative margin means it is not similar.

        ``total_size`` is the sum of the two set sizes, and ``distance`` is the size of their symmetric difference.
        """
        return total_size * (100 - self.percent) - distance * (100 + self.percent)

    def _most_differences(self, smaller_size: int) -> int:
        return smaller_size * (100 - self.percent) // self.percent

    def _is_close(self, distance: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        return self.slack(total_size, distance) >= 0


def _hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    num_windows = max(len(hashes) - width + 1, 0)
    window_hashes = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        window_hashes += hashes[offset : offset + num_windows]
        window_hashes *= 0x9E3779B97F4A7C15
        window_hashes ^= window_hashes >> 29
    return window_hashes


def _build_bit_sketches(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one bit sketch per set as a row of 64-bit words, with about two bits per shingle of the average set."""
    num_bits = 64 * (sum(map(len, sets)) // len(sets) // 32 + 2)
    parities = (
        np.bincount((shingles % num_bits).view(np.int64), minlength=num_bits) & 1
        for shingles in sets
    )
    return np.array([np.packbits(row) for row in parities]).view(np.uint64)


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    merged = np.sort(np.concatenate((left, right)))
    return int(np.count_nonzero(merged[1:] == merged[:-1]))
