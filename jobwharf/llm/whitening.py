"""Embedding whitening using an incremental eigendecomposition.

Each partition computes the spectrum of its own vectors using centred rank-one updates. The spectra are tree-merged,
also with rank-one updates. A second pass over all vectors then refines the leading axes with the Rayleigh-Ritz
method, which removes the accumulated rounding error. The input vectors are never sampled or shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    isnotnull,
    posexplode,
    size,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from jobwharf.llm.spectrum import Spectrum, ScatterFactor
from jobwharf.llm.vectors import is_finite_vector, to_matrix
from jobwharf.storage import publish, write_and_read

# Maximum number of spectra combined in a single merge.
FAN_IN = 16

# Block size, in vectors per dimension. An update costs O(d^3) and adding a vector O(d^2), so blocks scale with d.
_VECTORS_PER_UPDATE = 1_000
# Extra axes included in the refinement, in case their eigenvalues are close to those of the requested axes.
_OVERSAMPLING_AXES = 8
# Axes whose variance is below this fraction of the largest variance are treated as numerical noise.
_NOISE_TOLERANCE = 1e-13

_SPECTRUM_SCHEMA = pa.schema(
    {"length": pa.int32(), "part": pa.int64(), "count": pa.int64()}
    | dict.fromkeys(("mean", "values", "axes"), pa.list_(pa.float64()))
)
_COMPONENTS_SCHEMA = pa.schema(
    {"count": pa.int64()}
    | dict.fromkeys(("mean", "axes", "variances"), pa.list_(pa.float64()))
    | {"total_variance": pa.float64()}
)

# (vector length, additive statistics) pairs for one batch.
_Moments = Iterator[tuple[int, np.ndarray]]


class PrincipalComponents(NamedTuple):
    """PCA result for ``count`` vectors. The columns of ``axes`` are sorted by descending population variance."""

    count: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        return self.variances / self.total_variance


@dataclass(frozen=True)
class WhiteningModel:
    """PCA whitening model with independently fitted ``PrincipalComponents`` for each vector length."""

    by_length: Mapping[int, PrincipalComponents]

    @classmethod
    def fit(
        cls, vectors: DataFrame, components: int | None = None, fan_in: int = FAN_IN
    ) -> WhiteningModel:
        """Fit the top ``components`` principal components of the ``embedding`` column (all by default).

        Vectors that are null, empty, or contain null or non-finite values are ignored. Rows are not deduplicated.
        Zero-variance axes are dropped, so few or identical vectors yield fewer components, and empty input yields none.
        Each axis is signed so its largest-magnitude entry is positive. Tied variances get an arbitrary orthonormal
        basis of their eigenspace.
        """
        if fan_in < 2 or (components is not None and components < 1):
            raise ValueError(
                "a merge takes at least two spectra, and a whitening at least one component"
            )
        embeddings = vectors.select(_finite_embedding().alias("embedding"))
        spectra = _tree_merge_spectra(
            write_and_read(
                embeddings.mapInArrow(
                    _compute_partition_spectra, from_arrow_schema(_SPECTRUM_SCHEMA)
                )
            ),
            fan_in,
        )
        return cls(_refine_components(embeddings, spectra, components))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Atomically write the model to a new folder so that future vectors can be projected into the same space."""
        rows = [
            pca._replace(axes=pca.axes.ravel())._asdict()
            for pca in self.by_length.values()
        ]
        publish(
            spark,
            folder,
            spark.createDataFrame(
                pa.Table.from_pylist(rows, _COMPONENTS_SCHEMA)
            ).write.parquet,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> WhiteningModel:
        """Load a model written by ``save``, with no loss of precision."""
        by_length = {}
        for row in spark.read.parquet(folder).toArrow().to_pylist():
            mean, axes, variances = (
                np.array(row[name]) for name in ("mean", "axes", "variances")
            )
            axes = axes.reshape(len(mean), len(variances))
            by_length[len(mean)] = PrincipalComponents(
                row["count"], mean, axes, variances, row["total_variance"]
            )
        return cls(by_length)

    def transform(self, vectors: DataFrame) -> DataFrame:
        """Add or replace ``whitened``: the centred vector projected onto each axis and scaled to unit variance.

        The result is null for vectors that ``fit`` would ignore, or whose length was not seen during fitting.
        """
        whiten_udf = arrow_udf(
            lambda batch: _whiten(self.by_length, batch), "array<double>"
        )
        return vectors.withColumn("whitened", whiten_udf(_finite_embedding()))

    def identity_errors(self, whitened: DataFrame) -> dict[int, float]:
        """Return the maximum of ``abs(covariance - identity)`` for each vector length in ``transform`` output."""
        valid_df = whitened.where(isnotnull("whitened")).select(
            size("embedding").alias("length"), "whitened"
        )
        errors = {}
        for length, sums in _sum_moments(valid_df, _whitened_moments).items():
            num_components = len(self.by_length[length].variances)
            moments = sums.reshape(1 + num_components, -1) / sums[0]
            covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
            errors[length] = float(
                np.abs(covariance - np.eye(num_components)).max(initial=0)
            )
        return errors


def _finite_embedding() -> Column:
    return when(is_finite_vector("embedding"), col("embedding").cast("array<double>"))


def _blocks(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Group non-empty vectors by length and yield (length, row indices, matrix) for each group."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    for length in np.unique(lengths[lengths > 0]).tolist():
        indices = np.flatnonzero(lengths == length)
        yield length, indices, to_matrix(vectors.take(indices))


def _spectrum_to_batch(partition_id: int, spectrum: Spectrum) -> pa.RecordBatch:
    fields = (
        len(spectrum.mean),
        partition_id,
        spectrum.count,
        spectrum.mean,
        spectrum.values,
        spectrum.axes.ravel(),
    )
    return pa.record_batch([[field] for field in fields], _SPECTRUM_SCHEMA)


def _iter_spectra(table: pa.Table) -> Iterator[Spectrum]:
    for count, *arrays in zip(
        table["count"], table["mean"], table["values"], table["axes"]
    ):
        mean, values, axes = (array.values.to_numpy() for array in arrays)
        yield Spectrum(count.as_py(), mean, values, axes.reshape(len(mean), -1))


def _iter_triangular_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[ScatterFactor]:
    """Accumulate equal-length vectors into blocks. Blocks span batches because few long vectors fit in one batch."""
    pending_blocks = {}
    for batch in batches:
        for length, _, matrix in _blocks(batch["embedding"]):
            pending_blocks[length] = pending_blocks.get(
                length, ScatterFactor.empty(length)
            ).extended(matrix)
            if pending_blocks[length].count >= _VECTORS_PER_UPDATE * length:
                yield pending_blocks.pop(length)
    yield from pending_blocks.values()


def _compute_partition_spectra(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    spectra = {}
    for block in _iter_triangular_blocks(batches):
        spectra.setdefault(len(block.mean), Spectrum.empty(len(block.mean))).add(block)
    for spectrum in spectra.values():
        yield _spectrum_to_batch(TaskContext.get().partitionId(), spectrum)


def _tree_merge_spectra(spectra: DataFrame, fan_in: int) -> dict[int, Spectrum]:
    """Merge the spectra of adjacent partitions, level by level, until one remains per vector length."""

    def merge_group(group: pa.Table) -> pa.Table:
        merged, *others = _iter_spectra(group.sort_by("part"))
        for other in others:
            merged.merge(other)
        return pa.table(_spectrum_to_batch(group["part"][0].as_py() // fan_in, merged))

    max_partition_id = spectra.agg(F.max("part")).first()[0]
    while max_partition_id:
        # Merges are CPU-heavy on small inputs, so set the partition count explicitly to prevent size-based coalescing.
        num_tasks = max_partition_id // fan_in + 1
        grouped = spectra.withColumn("group", expr(f"part div {fan_in}")).repartition(
            num_tasks, "length", "group"
        )
        spectra, max_partition_id = (
            grouped.groupBy("length", "group").applyInArrow(
                merge_group, spectra.schema
            ),
            num_tasks - 1,
        )
    return {
        len(spectrum.mean): spectrum for spectrum in _iter_spectra(spectra.toArrow())
    }


def _refine_components(
    embeddings: DataFrame, spectra: Mapping[int, Spectrum], components: int | None
) -> dict[int, PrincipalComponents]:
    """Apply Rayleigh-Ritz: project the full covariance onto the leading axes and rotate them to its eigenvectors."""
    num_axes = components and components + _OVERSAMPLING_AXES
    frames = {
        length: (spectrum.mean, spectrum.axes[:, ::-1][:, :num_axes].copy())
        for length, spectrum in spectra.items()
    }
    sums = _sum_moments(embeddings, partial(_projected_moments, frames))

    by_length = {}
    for length, (mean, basis) in frames.items():
        count = spectra[length].count
        (mean_sq_norm,), mean_offset, projected = np.split(
            sums[length] / count, [1, 1 + length]
        )
        covariance = projected.reshape(basis.shape[1], -1) - np.outer(
            mean_offset @ basis, mean_offset @ basis
        )
        variances, rotation = np.linalg.eigh(covariance)
        top_indices = np.flatnonzero(
            variances > max(variances[-1], 0) * _NOISE_TOLERANCE
        )[::-1][:components]
        axes = basis @ rotation[:, top_indices]
        axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(top_indices))])
        by_length[length] = PrincipalComponents(
            count,
            mean + mean_offset,
            axes,
            variances[top_indices],
            float(mean_sq_norm - mean_offset @ mean_offset),
        )
    return by_length


def _sum_moments(
    df: DataFrame, compute_moments: Callable[[pa.RecordBatch], _Moments]
) -> dict[int, np.ndarray]:
    """Sum the moments for each vector length, first within each partition and then across partitions."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for length, moments in compute_moments(batch):
                sums[length] = sums.get(length, 0) + moments
        for length, moments in sums.items():
            yield pa.record_batch({"length": [length], "moments": [moments]})

    partial_sums = df.mapInArrow(sum_partition, "length long, moments array<double>")
    totals = (
        partial_sums.select("length", posexplode("moments"))
        .groupBy("length", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    table = totals.toArrow().sort_by("pos")
    lengths = table["length"].to_numpy()
    sums = table["sum"].to_numpy()
    return {length: sums[lengths == length] for length in np.unique(lengths).tolist()}


def _projected_moments(
    frames: Mapping[int, tuple[np.ndarray, np.ndarray]], batch: pa.RecordBatch
) -> _Moments:
    """Centre the vectors and sum their squared norms, their values and the outer products of their projections."""
    for length, _, matrix in _blocks(batch["embedding"]):
        mean, basis = frames[length]
        centred = matrix - mean
        projected = centred @ basis
        yield length, np.hstack(
            [
                np.vdot(centred, centred),
                centred.sum(axis=0),
                (projected.T @ projected).ravel(),
            ]
        )


def _whitened_moments(batch: pa.RecordBatch) -> _Moments:
    """Sum the outer products, prepending a 1 to each vector so the first row holds the count and element-wise sums."""
    lengths = batch["length"].to_numpy()
    for length in np.unique(lengths).tolist():
        augmented = np.insert(
            to_matrix(batch["whitened"].filter(lengths == length)), 0, 1, axis=1
        )
        yield length, (augmented.T @ augmented).ravel()


def _whiten(
    by_length: Mapping[int, PrincipalComponents], vectors: pa.Array
) -> pa.Array:
    chunks = [pa.nulls(1, pa.list_(pa.float64()))]
    take_indices = np.zeros(len(vectors), np.int64)
    for length, indices, matrix in _blocks(vectors):
        if pca := by_length.get(length):
            whitened = (matrix - pca.mean) @ (pca.axes / np.sqrt(pca.variances))
            take_indices[indices] = sum(map(len, chunks)) + np.arange(len(matrix))
            chunks.append(
                pa.ListArray.from_arrays(
                    np.arange(len(matrix) + 1) * whitened.shape[1], whitened.ravel()
                )
            )
    return pa.concat_arrays(chunks).take(take_indices)
