"""Approximate nearest neighbour search using multi-index hashing.

Each substring of the binary codes has a hash table, partitioned into cells by its prefix bits. A query is joined
only to the cells within its Hamming radius, then only to the vector blocks that contain a matching code.
Candidates are reranked by exact distance. The radius expands each round until it covers the k-th result's distance.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    flatten,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftleft,
    shiftright,
    size,
    struct,
    xxhash64,
)

from jobwharf.llm.arrays import unpack_list_array, run_start_mask, slices_by_weight
from jobwharf.llm.binary_codes import (
    BinaryEncoder,
    find_codes_within_radius,
    flip_masks,
    substring_radii,
)
from jobwharf.llm.exact_search import top_inner_products
from jobwharf.llm.frames import bounded_sample
from jobwharf.llm.vectors import (
    top_k_pair_indices,
    is_finite_vector,
    to_matrix,
    search_in_blocks,
)
from jobwharf.operators.grouping import (
    salted_lookup_join,
    get_shuffle_partitions,
    top_k_per_key,
)
from jobwharf.storage import write_and_read

_NEIGHBOUR_SCHEMA = "query long, query_id long, number long, vec_id long, score double"
_FEWEST_KEY_BITS, _MOST_KEY_BITS = 8, 30
# Queries per tile. Block tiles take fewer than cell tiles because each query carries a candidate list.
_QUERIES_PER_CELL = 16_384
_QUERIES_PER_BLOCK = 1_024
_MAX_BATCH_ELEMENTS = 1_000_000


@dataclass(frozen=True)
class _IndexLayout:
    """The encoder and partitioning scheme of an index, sent to executor tasks."""

    coder: BinaryEncoder
    prefix_bits: int
    blocks: int

    @property
    def free_bits(self) -> int:
        return self.coder.substring_bits - self.prefix_bits

    @property
    def cells(self) -> int:
        return self.coder.substrings << self.prefix_bits

    def cells_to_probe(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replicate each query to every cell whose prefix is within that substring's Hamming radius."""
        for queries in filter(len, batches):
            prefixes = to_matrix(queries["code"]) >> self.free_bits
            for table, radii in enumerate(
                substring_radii(queries["radius"].to_numpy(), prefixes.shape[1]).T
            ):
                for radius in np.unique(radii[radii >= 0]).tolist():
                    masks = flip_masks(self.prefix_bits, radius)
                    query_idx = np.flatnonzero(radii == radius)
                    for chunk in np.array_split(
                        query_idx,
                        len(query_idx) * len(masks) // _MAX_BATCH_ELEMENTS + 1,
                    ):
                        cells = (prefixes[chunk, table, None] ^ masks).astype(
                            np.int64
                        ) | table << self.prefix_bits
                        yield queries.take(np.repeat(chunk, len(masks))).append_column(
                            "place", cells.ravel()
                        )

    def probe(
        self, cell: int, asks: pa.StructArray, entries: pa.StructArray
    ) -> Iterator[pa.RecordBatch]:
        """Yield the cell's in-radius vector ``numbers`` per query and block, skipping those from earlier rounds."""
        codes = (to_matrix(side.field("code")) for side in (entries, asks))
        radii = asks.field("radius").to_numpy()
        for query_idx, row_idx, dist in find_codes_within_radius(
            *codes, radii, cell >> self.prefix_bits, self.free_bits
        ):
            is_new = dist > asks.field("searched").to_numpy()[query_idx]
            numbers = entries.field("number").to_numpy()[row_idx[is_new]]
            group_keys = query_idx[is_new] * self.blocks + numbers % self.blocks
            order = np.argsort(group_keys)
            starts = np.flatnonzero(run_start_mask(group_keys[order]))
            query_idx, block = np.divmod(group_keys[order[starts]], self.blocks)
            candidates = pa.ListArray.from_arrays(
                np.append(starts, len(order)), numbers[order]
            )
            yield pa.record_batch(
                {
                    "query": asks.field("query").take(query_idx),
                    "place": block,
                    "numbers": candidates,
                }
            )


@dataclass(frozen=True)
class HashIndex:
    """An index of a table's valid ``rows``, with the deduplicated vectors partitioned into cells and blocks.

    Rows and queries need ``vec_id`` and ``embedding``; other columns are ignored. They are skipped if the id
    is null, or if the vector is null, zero or has a null or non-finite component. Duplicate rows count once,
    and queries with the same id share one ranking. A search returns no rows if the index or the query set
    is empty.

    A query is compared only with vectors of the same dimension. The encoder is trained on the most common
    dimension; vectors of any other dimension fall back to brute-force search.
    """

    rows: DataFrame
    layout: _IndexLayout
    cells: DataFrame  # (vector number, code) ``entries`` per ``place``; oversized cells are split into parts.
    blocks: DataFrame  # (vector number, embedding, min id, max id) ``entries`` per ``place``.
    copies: DataFrame  # Maps ``number`` to every ``vec_id`` for vectors that have multiple ids.

    @classmethod
    def build(
        cls,
        df: DataFrame,
        bits: int = 128,
        coverage: float = 0.97,
        sample_rows: int = 8192,
        block_rows: int = 8192,
        seed: int = 0,
    ) -> HashIndex:
        """Index all valid rows, training the encoder on at most ``sample_rows`` of them.

        Codes are roughly ``bits`` long, with substrings long enough to give most vectors a unique key. ``coverage``
        is the approximate recall for neighbours at the distance of the k-th result; recall is higher for closer ones.
        Cells and blocks hold about ``block_rows`` vectors each.
        """
        df = _filter_valid_vectors(df)
        vectors = df.groupBy("embedding").agg(
            F.min("vec_id").alias("vec_id"), F.max("vec_id").alias("last_id")
        )
        vectors = write_and_read(
            vectors.withColumn("number", monotonically_increasing_id())
        )
        dim_counts = vectors.groupBy(size("embedding").alias("length")).count()
        count, dim = dim_counts.agg(F.max(struct("count", "length"))).first()[0] or (
            1,
            1,
        )
        vectors = vectors.filter(size("embedding") == dim)

        sample = bounded_sample(vectors, "vec_id", sample_rows).toArrow()["embedding"]
        sample = (
            to_matrix(sample).astype(np.float64) if len(sample) else np.zeros((1, dim))
        )
        key_bits = min(max(count.bit_length(), _FEWEST_KEY_BITS), _MOST_KEY_BITS)
        blocks = math.ceil(count / block_rows)
        encoder = BinaryEncoder.fit(
            sample, max(round(bits / key_bits), 1), key_bits, coverage, seed
        )
        layout = _IndexLayout(encoder, min((blocks - 1).bit_length(), key_bits), blocks)

        keyed = vectors.select("number", _encode_embedding(encoder)).select(
            "*", posexplode("code").alias("table", "key")
        )
        cell = shiftleft(col("table").cast("long"), layout.prefix_bits) + shiftright(
            "key", layout.free_bits
        )
        keyed = keyed.select(cell.alias("place"), "number", "code")
        part_size = 2 * block_rows
        cells = _pack_entries(keyed, "number", count, part_size, layout.cells)
        blocks_df = _collect_entries(
            vectors.withColumns({"place": col("number") % blocks, "part": lit(0)})
        )
        shared = write_and_read(
            vectors.filter("vec_id != last_id").select("embedding", "number")
        )
        copies = salted_lookup_join(
            df,
            shared.limit(0) if shared.isEmpty() else shared,
            ["embedding"],
            ["vec_id"],
        )
        tables = (
            _serialize_entries(cells),
            _serialize_entries(blocks_df),
            copies.select("number", "vec_id").distinct(),
        )
        return cls(df, layout, *map(write_and_read, tables))

    @property
    def coder(self) -> BinaryEncoder:
        return self.layout.coder

    def search(
        self,
        queries: DataFrame,
        k: int,
        radius: int | None = None,
        block_rows: int = 8192,
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        Scores are Euclidean distances in double precision, and ties go to the smaller id. Rows with the query's id
        are excluded. If ``radius`` is set, exactly the codes within that Hamming distance are ranked. Otherwise the
        radius expands per query, and all rows are returned if there are fewer than ``k``.
        """
        queries = _filter_valid_vectors(queries)
        has_index_dim = size("embedding") == len(self.coder.centre)
        nearest = self._nearest_vectors(queries.filter(has_index_dim), k, radius)
        copies = write_and_read(
            top_k_per_key(self.copies, ["number"], ["vec_id"], k + 1).toDF(
                "number", "copy", "rank"
            )
        )
        matches = salted_lookup_join(
            nearest,
            copies,
            ["number"],
            spread_by=["query"],
            how="left",
            lookup_rows=copies.count(),
        )
        matches = matches.select(
            "query_id", coalesce("copy", "vec_id").alias("vec_id"), "score"
        )

        if not queries.filter(~has_index_dim).isEmpty():
            unindexed = queries.filter(~has_index_dim), self.rows.filter(~has_index_dim)
            exact = search_in_blocks(
                *unindexed,
                lambda a, b: _brute_force_search(k, a, b),
                matches.schema,
                block_rows,
            )
            matches = matches.union(exact)
        ranked = top_k_per_key(
            matches.filter("vec_id != query_id"), ["query_id"], ["score", "vec_id"], k
        )
        return ranked.select("query_id", "rank", "vec_id", "score")

    def recall(self, queries: DataFrame, k: int) -> float:
        """Return the recall@k of ``search`` against exact search, or 1 if there are no true neighbours.

        The row x nearest to q is the one that maximizes the inner product of (x, -|x|^2/2) and (q, 1).
        """
        vector = col("embedding").cast("array<double>")
        squared_norm = aggregate(vector, lit(0.0), lambda acc, x: acc + x * x)
        expected = top_inner_products(
            _filter_valid_vectors(queries).withColumn(
                "embedding", array_append(vector, 1.0)
            ),
            self.rows.withColumn("embedding", array_append(vector, -squared_norm / 2)),
            k,
        )
        actual = self.search(queries, k).select(
            "query_id", "vec_id", lit(1).alias("hit")
        )
        hits, total = (
            expected.join(actual, ["query_id", "vec_id"], "left")
            .agg(F.count("hit"), F.count("*"))
            .first()
        )
        return hits / total if total else 1.0

    def _nearest_vectors(
        self, queries: DataFrame, k: int, fixed_radius: int | None
    ) -> DataFrame:
        """Find each query's nearest distinct vectors, keeping ``k + 1`` because one may have the query's own id."""
        radius = lit(int(self.coder.radii[0]) if fixed_radius is None else fixed_radius)
        encoded = queries.distinct().select(
            col("vec_id").alias("query_id"), "embedding", _encode_embedding(self.coder)
        )
        initial_state = {
            "query": monotonically_increasing_id(),
            "searched": lit(-1),
            "radius": radius,
        }
        pending = write_and_read(encoded.withColumns(initial_state))
        nearest = queries.sparkSession.createDataFrame([], _NEIGHBOUR_SCHEMA).limit(0)
        while count := pending.count():
            requests = self._candidates(pending, count).join(
                pending.select("query", "query_id", "embedding"), "query"
            )
            requests = _pack_entries(
                requests, "query", count, _QUERIES_PER_BLOCK, self.layout.blocks
            )
            matches = _apply_in_tiles(
                requests, self.blocks, partial(_rerank, k + 1), _NEIGHBOUR_SCHEMA
            )
            ranked = write_and_read(
                top_k_per_key(
                    nearest.union(matches), ["query"], ["score", "vec_id"], k + 1
                )
            )
            nearest = ranked.drop("rank")
            if fixed_radius is not None:
                break
            pending = write_and_read(
                _expand_search_radius(
                    pending, ranked.filter(col("rank") == k), self.coder
                )
            )
        return nearest

    def _candidates(self, queries: DataFrame, num_queries: int) -> DataFrame:
        """Return the candidate vector ``numbers`` to rerank for each ``query`` and block (``place``)."""
        query_codes = queries.select("query", "code", "searched", "radius")
        probes = query_codes.mapInArrow(
            self.layout.cells_to_probe, f"{query_codes.schema.toDDL()}, place long"
        )
        probes = _pack_entries(
            probes, "query", num_queries, _QUERIES_PER_CELL, self.layout.cells
        )
        matches = _apply_in_tiles(
            probes,
            self.cells,
            self.layout.probe,
            "query long, place long, numbers array<long>",
        )
        return matches.groupBy("query", "place").agg(
            flatten(collect_list("numbers")).alias("numbers")
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_nonzero = exists("embedding", lambda component: component != 0)
    valid_df = df.filter(
        isnotnull("vec_id") & is_finite_vector("embedding") & is_nonzero
    )
    return valid_df.select(col("vec_id").cast("long"), "embedding")


def _encode_embedding(encoder: BinaryEncoder) -> Column:
    @arrow_udf("array<int>")
    def encode(vectors: pa.Array) -> pa.Array:
        codes = encoder.encode(to_matrix(vectors))
        return pa.FixedSizeListArray.from_arrays(codes.ravel(), codes.shape[1]).cast(
            pa.list_(pa.int32())
        )

    return encode("embedding").alias("code")


def _collect_entries(df: DataFrame) -> DataFrame:
    entry = struct(*df.drop("place", "part").columns)
    return df.groupBy("place", "part").agg(collect_list(entry).alias("entries"))


def _pack_entries(
    df: DataFrame, id_column: str, num_ids: int, part_size: int, num_places: int
) -> DataFrame:
    """Collect ``entries`` by ``place`` in parts of about ``part_size``. Assumes at most one row per id and place."""
    if num_ids <= part_size:
        return _collect_entries(df.withColumn("part", lit(0)))
    df = write_and_read(df)
    part_counts = df.groupBy("place").agg(ceil(F.count("*") / part_size).alias("parts"))
    joined = salted_lookup_join(
        df, part_counts, ["place"], spread_by=[id_column], lookup_rows=num_places
    )
    return _collect_entries(
        joined.withColumn("part", pmod(xxhash64(id_column), "parts")).drop("parts")
    )


def _serialize_entries(df: DataFrame) -> DataFrame:
    """Serialize ``entries`` to Arrow IPC bytes so that later searches can pass them through without conversion."""

    def to_ipc_bytes(entries: pa.ListScalar) -> bytes:
        batch = pa.RecordBatch.from_struct_array(entries.values)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write_batch(batch)
        return sink.getvalue().to_pybytes()

    serialize = arrow_udf(
        lambda entry_lists: pa.array(map(to_ipc_bytes, entry_lists), pa.binary()),
        "binary",
    )
    return df.withColumn("entries", serialize("entries"))


def _apply_in_tiles(
    asks: DataFrame, index_df: DataFrame, func: Callable, schema: str
) -> DataFrame:
    """Apply ``func`` to each tile: a query part from ``asks`` paired with an index part of the same ``place``."""

    def process_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, queries, entries in zip(
                batch["place"].to_pylist(), batch["asks"], batch["entries"]
            ):
                deserialized = pa.ipc.open_stream(entries.as_py()).read_next_batch()
                yield from func(place, queries.values, deserialized.to_struct_array())

    tiles = asks.toDF("place", "share", "asks").join(index_df, "place")
    return tiles.repartition(
        get_shuffle_partitions(tiles), "place", "share", "part"
    ).mapInArrow(process_tiles, schema)


def _expand_search_radius(
    queries: DataFrame, kth_results: DataFrame, encoder: BinaryEncoder
) -> DataFrame:
    """Return the queries whose radius does not cover their k-th result, with the radius expanded.

    Growth is capped at 50% plus one bit per substring, because the next round may find a closer k-th result.
    """

    @arrow_udf("int")
    def get_required_radius(distances: pa.Array) -> pa.Array:
        return pa.array(
            encoder.radius(distances.fill_null(math.inf).to_numpy()), pa.int32()
        )

    radius = least(
        get_required_radius("score"),
        (col("radius") * 1.5).cast("int") + encoder.substrings,
    )
    joined = queries.join(kth_results.select("query", "score"), "query", "left")
    return (
        joined.withColumns({"searched": col("radius"), "radius": radius})
        .filter("radius > searched")
        .drop("score")
    )


def _rerank(
    k: int, _: int, asks: pa.StructArray, entries: pa.StructArray
) -> Iterator[pa.RecordBatch]:
    """Yield each query's ``k`` nearest candidates in a block, excluding vectors whose only id is the query's own."""
    numbers, ids, last_ids = (
        entries.field(name).to_numpy() for name in ("number", "vec_id", "last_id")
    )
    vectors = to_matrix(entries.field("embedding"))
    order = np.argsort(numbers)
    for chunk in slices_by_weight(
        np.diff(unpack_list_array(asks.field("numbers"))[1]), _MAX_BATCH_ELEMENTS
    ):
        batch = asks[chunk]
        candidates, offsets = unpack_list_array(batch.field("numbers"))
        query_idx = np.repeat(np.arange(len(batch)), np.diff(offsets))
        row_idx = order[np.searchsorted(numbers, candidates.to_numpy(), sorter=order)]
        eligible = (ids[row_idx] != batch.field("query_id").to_numpy()[query_idx]) | (
            last_ids[row_idx] != ids[row_idx]
        )
        query_idx, row_idx = query_idx[eligible], row_idx[eligible]
        dist = _euclidean_distances(
            to_matrix(batch.field("embedding")), query_idx, vectors, row_idx
        )
        top = top_k_pair_indices(query_idx, dist, ids[row_idx], k)
        keys = {
            name: batch.field(name).take(query_idx[top])
            for name in ("query", "query_id")
        }
        yield pa.record_batch(
            {
                **keys,
                "number": numbers[row_idx[top]],
                "vec_id": ids[row_idx[top]],
                "score": dist[top],
            }
        )


def _brute_force_search(k: int, queries: pa.Table, corpus: pa.Table) -> pa.Table:
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    results = []
    ids = corpus["vec_id"].to_numpy()
    for batch in filter(
        len, queries.to_batches(_MAX_BATCH_ELEMENTS // len(ids) + 1) if len(ids) else ()
    ):
        query_idx, row_idx = np.nonzero(batch["vec_id"].to_numpy()[:, None] != ids)
        dist = _euclidean_distances(
            to_matrix(batch["embedding"]),
            query_idx,
            to_matrix(corpus["embedding"]),
            row_idx,
        )
        top = top_k_pair_indices(query_idx, dist, ids[row_idx], k)
        results.append(
            pa.record_batch(
                [batch["vec_id"].take(query_idx[top]), ids[row_idx[top]], dist[top]],
                schema,
            )
        )
    return pa.Table.from_batches(results, schema)


def _euclidean_distances(
    queries: np.ndarray, query_idx: np.ndarray, corpus: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    distances = np.empty(len(row_idx))
    batch_size = _MAX_BATCH_ELEMENTS // queries.shape[1] + 1
    for start in range(0, len(row_idx), batch_size):
        chunk = slice(start, start + batch_size)
        differences = np.subtract(
            corpus[row_idx[chunk]], queries[query_idx[chunk]], dtype=np.float64
        )
        distances[chunk] = np.sqrt(np.square(differences).sum(axis=1))
    return distances
