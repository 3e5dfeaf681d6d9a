"""Binary encoding of vectors and executor-side multi-index hashing search.

Vectors are encoded using rotations learned by iterative quantisation (Gong and Lazebnik, CVPR 2011). Each code is
split into m substrings. Two codes within Hamming distance r differ by at most (r - t) // m bits in some substring t,
so probing each substring table to that radius finds every code within r (Norouzi, Punjani and Fleet, CVPR 2012).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from jobwharf.llm.arrays import concat_ranges

_ROTATION_STEPS = 20
_CALIBRATION_QUERIES = 200
_CALIBRATION_NEIGHBOURS = 50
_CALIBRATION_STEPS = 20
# Approximate cost of one key lookup, measured in brute-force comparisons.
_COMPARISONS_PER_LOOKUP = 30
_COMPARISON_BATCH_SIZE = 2_000_000


@dataclass(frozen=True)
class BinaryEncoder:
    """Encodes vectors as binary codes and maps vector distances to calibrated Hamming radii."""

    centre: np.ndarray
    projection: np.ndarray
    substring_bits: int
    distances: np.ndarray
    radii: (
        np.ndarray
    )  # One radius per upper bound in distances, then the full code length for larger distances.

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        substrings: int,
        substring_bits: int,
        recall: float,
        seed: int,
    ) -> BinaryEncoder:
        centre = sample.mean(axis=0)
        projection = _learn_projection(
            sample - centre, substrings * substring_bits, np.random.default_rng(seed)
        )
        return cls(
            centre,
            projection,
            substring_bits,
            *_calibrate_radii(sample - centre, projection, recall),
        )

    @property
    def bits(self) -> int:
        return self.projection.shape[1]

    @property
    def substrings(self) -> int:
        return self.bits // self.substring_bits

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's binary code, packed as one integer per substring."""
        bits = ((vectors - self.centre) @ self.projection > 0).reshape(
            len(vectors), -1, self.substring_bits
        )
        return (bits @ (1 << np.arange(self.substring_bits))).astype(np.int32)

    def radius(self, distances: np.ndarray) -> np.ndarray:
        return self.radii[np.searchsorted(self.distances, distances)]


def _learn_projection(
    centred: np.ndarray, bits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return PCA axes rotated to minimise quantisation error, using several rotations if bits outnumber dimensions."""
    num_components = min(bits, centred.shape[1])
    scaled = centred / (np.abs(centred).max() or 1.0)
    axes = np.linalg.eigh(scaled.T @ scaled).eigenvectors[:, -num_components:]
    projected, rotated_axes = scaled @ axes, []
    for _ in range(math.ceil(bits / num_components)):
        rotation = np.linalg.qr(rng.normal(size=(num_components, num_components))).Q
        for _ in range(_ROTATION_STEPS):
            u, _, vh = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
            rotation = u @ vh
        rotated_axes.append(axes @ rotation)
    return np.hstack(rotated_axes)[:, :bits]


def _calibrate_radii(
    centred: np.ndarray, projection: np.ndarray, recall: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return distance bin upper bounds and each bin's Hamming radius that achieves ``recall`` on sample neighbours."""
    signs = centred @ projection > 0
    squared_norms = np.square(centred).sum(axis=1)
    pairs = []
    for query in range(
        min(len(centred), _CALIBRATION_QUERIES)
        if len(centred) > _CALIBRATION_NEIGHBOURS
        else 0
    ):
        distances = np.sqrt(
            np.maximum(
                squared_norms + squared_norms[query] - 2 * (centred @ centred[query]), 0
            )
        )
        nearest = np.argsort(distances)[1 : _CALIBRATION_NEIGHBOURS + 1]
        pairs += zip(distances[nearest], (signs[nearest] != signs[query]).sum(axis=1))
    bins = np.array_split(np.array(sorted(pairs)), _CALIBRATION_STEPS) if pairs else []
    radii = [math.ceil(np.quantile(bin_pairs[:, 1], recall)) for bin_pairs in bins]
    return np.array([bin_pairs[-1, 0] for bin_pairs in bins]), np.maximum.accumulate(
        [*radii, projection.shape[1]]
    )


def substring_radii(radii: np.ndarray, substrings: int) -> np.ndarray:
    """Return the search radius per substring table for each Hamming radius, or -1 if the table can be skipped."""
    return (radii[:, None] - np.arange(substrings)) // substrings


def flip_masks(bits: int, max_flips: int) -> np.ndarray:
    """Return all bitmasks of width ``bits`` with at most ``max_flips`` bits set."""
    masks = np.zeros(int(max_flips >= 0), np.int32)
    for bit in range(bits):
        masks = np.append(masks, masks[np.bitwise_count(masks) < max_flips] | 1 << bit)
    return masks


def find_codes_within_radius(
    codes: np.ndarray,
    queries: np.ndarray,
    radii: np.ndarray,
    table: int,
    suffix_bits: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Probe a bucket of ``codes`` whose substring at index ``table`` differs only in its lowest ``suffix_bits``.

    Yield arrays of query indices, code indices and Hamming distances for pairs within the query's radius. To avoid
    duplicates, skip pairs that also match in an earlier table.
    """
    order = np.argsort(codes[:, table])
    keys = codes[order, table]
    table_radii = substring_radii(radii, codes.shape[1])
    suffix_mask = (1 << suffix_bits) - 1
    prefix = keys[0] >> suffix_bits << suffix_bits
    suffix_radii = table_radii[:, table] - np.bitwise_count(
        queries[:, table] & ~suffix_mask ^ prefix
    )
    for radius in np.unique(suffix_radii[suffix_radii >= 0]).tolist():
        group = np.flatnonzero(suffix_radii == radius)
        for query_idx, key_idx in _find_near_keys(
            keys, queries[group, table] & suffix_mask | prefix, suffix_bits, radius
        ):
            query_idx = group[query_idx]
            code_idx = order[key_idx]
            flips = np.bitwise_count(queries[query_idx] ^ codes[code_idx])
            distances = flips.sum(axis=1, dtype=np.int32)
            matches = np.flatnonzero(distances <= radii[query_idx])
            new_matches = matches[
                (flips[matches, :table] > table_radii[query_idx[matches], :table]).all(
                    axis=1
                )
            ]
            yield query_idx[new_matches], code_idx[new_matches], distances[new_matches]


def _find_near_keys(
    keys: np.ndarray, queries: np.ndarray, bits: int, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices of queries and sorted keys within ``radius`` bits, by binary search or, if faster, brute force."""
    lookup_cost = _COMPARISONS_PER_LOOKUP * sum(
        math.comb(bits, flips) for flips in range(radius + 1)
    )
    masks = flip_masks(bits, radius) if lookup_cost < len(keys) else None
    batch_size = _COMPARISON_BATCH_SIZE // len(keys) + 1
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size, None]
        if masks is None:
            query_idx, key_idx = np.nonzero(np.bitwise_count(batch ^ keys) <= radius)
        else:
            lo, hi = (
                np.searchsorted(keys, (batch ^ masks).ravel(), side)
                for side in ("left", "right")
            )
            query_idx = np.repeat(np.arange(len(lo)) // len(masks), hi - lo)
            key_idx = concat_ranges(lo, hi - lo)
        yield start + query_idx, key_idx
