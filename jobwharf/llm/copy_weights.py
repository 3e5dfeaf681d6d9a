"""Sample weights that make exact and near-duplicate texts count as one document in a bounded sample."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from jobwharf.llm.arrays import split_batches
from jobwharf.llm.parity_sketch import Similarity

# MinHash LSH: two texts match if any band is equal. These settings match 95% of pairs at 80% similarity,
# nearly all pairs above that, and 0.1% of pairs at 30% similarity.
_BANDS, _HASHES_IN_BAND = 16, 8
_SHINGLE_BATCH_SIZE = 4_096
# Weights are rounded up to a multiple of this step so that their sums do not depend on row order.
_WEIGHT_STEP = 2.0**-20


def with_copy_weights(sample: DataFrame) -> DataFrame:
    """Add a ``weight`` column: 1 / the number of rows in the near-duplicate cluster of the row's ``text``."""
    sample = sample.withColumn("digest", xxhash64("text"))
    signatures = sample.select("digest", "text").mapInArrow(
        _compute_minhash_bands, "digest long, bands array<long>"
    )
    texts = signatures.groupBy("digest", "bands").count().toArrow()
    labels = _find_connected_components(
        texts["bands"].combine_chunks().flatten().to_numpy().reshape(-1, _BANDS)
    )
    cluster_sizes = np.bincount(labels, texts["count"].to_numpy())[labels]
    weights = pa.table(
        {
            "digest": texts["digest"],
            "weight": np.ceil(1 / cluster_sizes / _WEIGHT_STEP) * _WEIGHT_STEP,
        }
    )
    duplicates = sample.sparkSession.createDataFrame(
        weights.filter(pa.array(cluster_sizes > 1)).combine_chunks()
    )
    return (
        sample.join(broadcast(duplicates), "digest", "left")
        .fillna(1.0, "weight")
        .drop("digest")
    )


def _compute_minhash_bands(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    factors = (
        np.random.default_rng(0).integers(
            0, 2**64, (_BANDS * _HASHES_IN_BAND, 1), np.uint64
        )
        | 1
    )
    for batch in split_batches(batches):
        bands = []
        for shingles in Similarity().shingle_sets(batch["text"]):
            minhash = np.full(len(factors), 2**64 - 1, np.uint64)
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                minhash = np.minimum(
                    minhash,
                    (factors * shingles[start : start + _SHINGLE_BATCH_SIZE]).min(
                        axis=1
                    ),
                )
            bands.append(minhash.reshape(_BANDS, -1).sum(axis=1).view(np.int64))
        yield pa.record_batch(
            {"digest": batch["digest"], "bands": pa.array(bands, pa.list_(pa.int64()))}
        )


def _find_connected_components(bands: np.ndarray) -> np.ndarray:
    """Label each row with the lowest row index in its component. Rows are connected if they match in any band."""
    buckets_by_band = [np.unique(band, return_inverse=True)[1] for band in bands.T]
    labels = np.arange(len(bands))
    previous_labels = None
    while not np.array_equal(labels, previous_labels):
        previous_labels = labels
        for bucket_ids in buckets_by_band:
            min_labels = np.full(len(bands), len(bands))
            np.minimum.at(min_labels, bucket_ids, labels)
            labels = labels[min_labels[bucket_ids]]
    return labels
