"""Exact similarity self-join of documents on the Jaccard index of their word shingles.

1. Deduplicate identical shingle sets into equivalence classes, each represented by its minimum id.
2. Count parity sketch segments per size band. A set with more unique segments than the mismatch allowance cannot
   match any other set. This prunes most of a corpus without a join.
3. Apply prefix filtering: keep only as many of each set's rarest segments as the pigeonhole principle requires, so
   common boilerplate generates no candidates. Sets that retain the same segment form a neighbourhood.
4. Verify each neighbourhood in bounded-size tiles (block pairs), first by Hamming distance and then exactly.
5. Templated texts can form a large neighbourhood without matching each other. In that case, use each set's unique
   shingles to prune the tiles in which it cannot match.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    element_at,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_entries,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    spark_partition_id,
    stack,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from jobwharf.llm.arrays import split_batches
from jobwharf.llm.frames import uniform_hash, unpack_row, pack_row, to_valid_utf8
from jobwharf.llm.parity_sketch import BAND_BITS, Similarity
from jobwharf.operators.graph import connected_components
from jobwharf.operators.grouping import salted_lookup_join, get_shuffle_partitions
from jobwharf.storage import write_and_read

# Fixed overhead added to each set's shingle count when sizing tiles. Bounds the number of small sets per tile.
_SET_WEIGHT = 500
# Approximate number of sets replicated to every block of a large neighbourhood to connect near-duplicate clusters.
_PIVOTS = 8
_SALT_BUCKETS = 64
_SIDES = 4

_PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "allowances": pa.map_(pa.int64(), pa.int64()),
    }
)
_LINK_SCHEMA = pa.schema(
    {"one": pa.int64(), "other": pa.int64(), "jaccard": pa.float64()}
)


@dataclass(frozen=True)
class JaccardJoin:
    """Self-join candidates, verified on demand by ``components``, ``pairs`` and ``link_counts``.

    Text is tokenised on ASCII whitespace, A-Z is lower-cased, and shingles are compared by 64-bit hash. Null or
    blank texts have no shingles and never match. Rows with a null id never match either. Rows with duplicate ids
    each produce an output row but count as one node. Long texts are never truncated, so one can fill an entire
    block. Other columns are ignored, and empty input produces empty output.
    """

    similarity: Similarity
    block_shingles: int
    classes: DataFrame  # One row per input row: doc_id, n_shingles and class_id (minimum id with an identical set).
    suspects: DataFrame  # Candidate classes that may have a match: a unique node id, class_id and text.
    members: DataFrame  # The nodes of each neighbourhood, with their weight and the neighbourhood's totals.

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        similarity: Similarity = Similarity(),
        block_shingles: int = 500_000,
    ) -> JaccardJoin:
        """Generate candidates from all rows of ``docs`` (``doc_id``, ``text``).

        Each task holds two blocks of about ``block_shingles`` shingles in memory.
        """
        docs = docs.select(
            col("doc_id").cast("long"), to_valid_utf8("text").alias("text")
        )
        profiles = write_and_read(
            docs.mapInArrow(
                partial(_profile_documents, similarity),
                from_arrow_schema(_PROFILE_SCHEMA),
            )
        )
        classes = write_and_read(_assign_equivalence_classes(profiles))
        candidate_ids = write_and_read(
            _find_candidate_ids(
                docs.where(isnotnull("doc_id")), profiles, classes, similarity
            )
        )
        texts = (
            docs.join(candidate_ids, "doc_id", "left_semi")
            .distinct()
            .withColumnRenamed("doc_id", "class_id")
        )
        candidates = write_and_read(
            texts.withColumn("node", monotonically_increasing_id())
        )
        return cls(
            similarity,
            block_shingles,
            classes,
            candidates,
            _build_neighbourhoods(candidates, similarity),
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (minimum id in its connected component).

        Already connected pairs are skipped, so a near-duplicate cluster takes linear time. The first pass finds
        components within each block. The second compares across blocks, but only for sets outside their
        neighbourhood's largest component.
        """
        num_blocks = self._blocks("total_weight")
        hashed_block = array(pmod(xxhash64("node"), num_blocks))
        is_pivot = uniform_hash(1, "node") * col("total_sets") < _PIVOTS
        assigned_blocks = when(is_pivot, sequence(lit(0), num_blocks - 1)).otherwise(
            hashed_block
        )
        diagonal_tiles = self.members.withColumn(
            "block", explode(assigned_blocks)
        ).withColumn("partner", col("block"))
        component_mappings = [
            _find_connected_components(
                self._verify(diagonal_tiles, self.suspects, spanning=True)
            )
        ]

        multi_block_members = self.members.where(num_blocks > 1)
        if not multi_block_members.isEmpty():
            relabelled = _relabel_classes(self.suspects, component_mappings[0])
            residual_tiles = write_and_read(
                self._stray_tiles(multi_block_members, relabelled)
            )
            if not residual_tiles.isEmpty():
                component_mappings.append(
                    _find_connected_components(
                        self._verify(residual_tiles, relabelled, spanning=True)
                    )
                )

        result = self.classes
        for mapping in component_mappings:
            result = _relabel_classes(result, mapping)
        return result.select(
            "doc_id", "n_shingles", col("class_id").alias("component_id")
        )

    def pairs(self) -> DataFrame:
        """Return all matching class pairs as ``class_id`` (the smaller id), ``other_class_id`` and ``jaccard``."""
        num_blocks = self._blocks("total_weight")
        block_members = self.members.withColumn(
            "block", pmod(xxhash64("node"), num_blocks)
        )
        tiles = block_members.withColumn(
            "partner", explode(sequence(lit(0), num_blocks - 1))
        )
        links = self._verify(tiles, self.suspects, spanning=False).where("one != other")
        pair_keys = least("one", "other").alias("class_id"), greatest(
            "one", "other"
        ).alias("other_class_id")
        return links.groupBy(*pair_keys).agg(F.max("jaccard").alias("jaccard"))

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``n_links``, the number of other matching rows including exact duplicates."""
        class_sizes = write_and_read(
            self.classes.where("n_shingles > 0").groupBy("class_id").count()
        )
        endpoints = stack(
            lit(2), "class_id", "other_class_id", "other_class_id", "class_id"
        ).alias("linked", "class_id")
        neighbour_sizes = salted_lookup_join(
            write_and_read(self.pairs().select(endpoints)),
            class_sizes,
            ["class_id"],
            spread_by=["linked"],
        )
        counts = class_sizes.select(
            "class_id", (col("count") - 1).alias("count")
        ).union(neighbour_sizes.select("linked", "count"))
        totals = counts.groupBy("class_id").agg(F.sum("count").alias("n_links"))
        doc_counts = salted_lookup_join(
            self.classes, totals, ["class_id"], spread_by=["doc_id"], how="left"
        )
        return doc_counts.select("doc_id", "n_links").fillna(0, "n_links")

    def _blocks(self, weight_col: str) -> Column:
        return ceil(col(weight_col) / self.block_shingles)

    def _stray_tiles(self, members: DataFrame, candidates: DataFrame) -> DataFrame:
        """Build tiles for residual sets, which are those outside their neighbourhood's largest component.

        Residual sets are compared with each other and with the largest component, which is never compared with
        itself. Both groups are split by whether slack is negative, giving four sides. A set is replicated to a
        side's blocks only if its slack plus that side's maximum slack is non-negative.
        """
        members = members.join(candidates.select("node", "class_id"), "node")
        component_weights = members.groupBy("hood", "class_id").agg(
            F.sum("weight").alias("weight")
        )
        neighbourhoods = component_weights.groupBy("hood").agg(
            max_by("class_id", struct("weight", "class_id")).alias("main"),
            (F.sum("weight") - F.max("weight")).alias("stray_weight"),
        )
        unresolved = write_and_read(neighbourhoods.where("stray_weight > 0"))
        num_unresolved = unresolved.count()
        unresolved_members = write_and_read(
            salted_lookup_join(
                members,
                unresolved,
                ["hood"],
                spread_by=["node"],
                lookup_rows=num_unresolved,
            )
        )

        # Skip slack pruning when the residual sets fit in one block, since the cost is already linear.
        needs_pruning = self._blocks("stray_weight") > 1
        slacks = write_and_read(
            _compute_slacks(
                candidates.join(
                    unresolved_members.where(needs_pruning), "node", "left_semi"
                ),
                self.similarity,
            )
        )
        slack = when(needs_pruning, col("slack")).otherwise(0)
        side = 2 * (col("class_id") == col("main")).cast("int") + (slack < 0).cast(
            "int"
        )
        side_members = unresolved_members.join(slacks, "node", "left").withColumns(
            {"side": side, "slack": slack}
        )

        side_stats = side_members.groupBy("hood", "side").agg(
            F.sum("weight").alias("weight"), F.max("slack").alias("slack")
        )
        side_entries = collect_list(
            struct("side", struct(self._blocks("weight").alias("blocks"), "slack"))
        )
        layouts = side_stats.groupBy("hood").agg(
            map_from_entries(side_entries).alias("sides")
        )
        with_layouts = salted_lookup_join(
            side_members,
            layouts,
            ["hood"],
            spread_by=["node"],
            lookup_rows=num_unresolved,
        )
        comparisons = with_layouts.select(
            "*", explode("sides").alias("other_side", "other")
        )
        comparisons = comparisons.where(
            "least(side, other_side) < 2 and slack + other.slack >= 0"
        )
        block = pmod(
            xxhash64("node"), element_at("sides", col("side"))["blocks"]
        ) * _SIDES + col("side")
        partner_blocks = sequence(
            "other_side", col("other.blocks") * _SIDES - 1, lit(_SIDES)
        )
        return comparisons.select(
            "hood",
            "node",
            block.alias("block"),
            explode(partner_blocks).alias("partner"),
        )

    def _verify(
        self, assignments: DataFrame, candidates: DataFrame, spanning: bool
    ) -> DataFrame:
        """Compare each ``block`` of a neighbourhood with its ``partner`` block."""
        block, partner = col("block"), col("partner")
        tile_key = concat_ws(
            " ", "hood", least(block, partner), greatest(block, partner)
        )
        tile_members = assignments.select(
            "node", tile_key.alias("tile"), (block < partner).alias("is_first")
        ).join(candidates, "node")
        tiles = tile_members.repartition(
            get_shuffle_partitions(tile_members), "tile"
        ).sortWithinPartitions("tile", desc("is_first"))
        return tiles.mapInArrow(
            partial(_verify_tiles, self.similarity, spanning),
            from_arrow_schema(_LINK_SCHEMA),
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the rows with the minimum id in each connected component.

    Rows with the same non-null id and text are reduced to one. All other unmatched rows are kept, and column order
    is preserved.
    """
    jaccard_join = JaccardJoin.of(docs, similarity)
    dropped_ids = (
        jaccard_join.components().where("doc_id != component_id").select("doc_id")
    )
    retained = docs.select(pack_row(), "doc_id").join(
        dropped_ids, "doc_id", "left_anti"
    )
    duplicate_ids = write_and_read(
        jaccard_join.classes.groupBy("doc_id")
        .count()
        .where("doc_id is not null and count > 1")
    )
    if num_duplicate_ids := duplicate_ids.count():
        row_json = to_json("row")
        salted = retained.withColumn("spread", xxhash64(row_json, spark_partition_id()))
        with_counts = salted_lookup_join(
            write_and_read(salted),
            duplicate_ids,
            ["doc_id"],
            ["spread"],
            "left",
            lookup_rows=num_duplicate_ids,
        )
        deduplicated = (
            with_counts.where("count > 1")
            .groupBy("doc_id", "row.text")
            .agg(min_by("row", row_json).alias("row"))
        )
        retained = (
            with_counts.where(isnull("count"))
            .select("row")
            .union(deduplicated.select("row"))
        )
    return unpack_row(retained, [])


def _assign_equivalence_classes(profiles: DataFrame) -> DataFrame:
    is_matchable = isnotnull("doc_id") & (col("size") > 0)
    groups = (
        profiles.where(is_matchable)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), count("*").alias("rows"))
    )
    duplicates = write_and_read(groups.where("rows > 1"))
    joined = salted_lookup_join(
        profiles,
        duplicates,
        ["digest"],
        spread_by=["doc_id"],
        how="left",
        lookup_rows=duplicates.count(),
    )
    class_id = coalesce(when(is_matchable, col("first")), "doc_id")
    return joined.select(
        "doc_id", col("size").alias("n_shingles"), class_id.alias("class_id")
    )


def _extract_band(key_col: str) -> Column:
    return col(key_col).bitwiseAND((1 << BAND_BITS) - 1).alias("band")


def _find_candidate_ids(
    docs: DataFrame, profiles: DataFrame, classes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the ids of classes that share enough segments in at least one band for a match to be possible."""
    keys = _explode_segment_keys(
        docs.withColumnRenamed("doc_id", "node"), similarity, ["node", "key"]
    )
    key_counts = keys.groupBy("key").agg(
        count("*").alias("holders"), F.min("node").alias("doc_id")
    )
    unique_counts = (
        key_counts.where("holders = 1").groupBy("doc_id", _extract_band("key")).count()
    )

    bands = profiles.select("doc_id", explode("allowances").alias("band", "allowance"))
    # Never prune a duplicate id, because its counts cannot be attributed to individual texts.
    allowances = bands.groupBy("doc_id", "band").agg(
        when(count("*") == 1, F.max("allowance")).alias("allowance")
    )
    candidates = allowances.join(unique_counts, ["doc_id", "band"], "left").where(
        "(count > allowance) is not true"
    )
    return (
        classes.select(col("class_id").alias("doc_id"))
        .distinct()
        .join(candidates, "doc_id", "left_semi")
    )


def _build_neighbourhoods(candidates: DataFrame, similarity: Similarity) -> DataFrame:
    """Return (``hood``, ``node``) memberships such that any two similar sets share at least one neighbourhood.

    Segments are ordered by document frequency and then by their minimum node id, which is also the neighbourhood id.
    Near-duplicates share most segments, so they map to only a few neighbourhoods.
    """
    keys = _explode_segment_keys(
        candidates.select("node", "text"), similarity, ["node", "key", "size", "spare"]
    )
    keys = keys.withColumn(
        "salt", pmod(xxhash64("node"), lit(_SALT_BUCKETS)).cast("int")
    )
    salt_bitmask = bit_or(expr("shiftleft(1L, salt)")).alias("salts")
    key_stats = keys.groupBy("key").agg(
        count("*").alias("holders"), F.min("node").alias("hood"), salt_bitmask
    )
    salted_stats = key_stats.where("holders > 1").withColumn(
        "salt", explode(sequence(lit(0), lit(_SALT_BUCKETS - 1)))
    )
    matched = keys.join(salted_stats.where("getbit(salts, salt) = 1"), ["key", "salt"])

    counts = matched.groupBy(
        "node", "size", "spare", _extract_band("key"), "holders", "hood"
    ).count()
    frequency_window = Window.partitionBy("node", "band").orderBy(
        desc("holders"), desc("hood")
    )
    prefixes = counts.withColumn("reach", F.sum("count").over(frequency_window)).where(
        "reach > spare"
    )
    members = prefixes.select(
        "hood", "node", (col("size") + _SET_WEIGHT).alias("weight")
    ).distinct()
    totals = F.sum("weight").alias("total_weight"), count("*").alias("total_sets")
    return _with_group_totals(members, "hood", *totals).where("total_sets > 1")


def _compute_slacks(candidates: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute ``slack`` per ``node``. Sets from different classes can match only if their slacks sum to at least 0.

    Shingles that occur in every set of a class and in no other class give a lower bound on the set difference.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = [
                shingles.view(np.int64)
                for shingles in similarity.shingle_sets(batch["text"])
            ]
            yield batch.select(["node", "class_id"]).append_column(
                "shingles", pa.array(sets, pa.list_(pa.int64()))
            )

    sets = write_and_read(
        candidates.mapInArrow(
            shingle_batches, "node long, class_id long, shingles array<long>"
        )
    )
    shingles = sets.select("class_id", explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    min_class_id = F.min("class_id").alias("class_id")
    max_class_id = F.max("class_id").alias("last")
    shingle_stats = shingles.agg(min_class_id, max_class_id, count("*").alias("count"))
    exclusive_by_frequency = (
        shingle_stats.where("class_id = last")
        .groupBy("class_id", "count")
        .agg(count("*").alias("own"))
    )
    exclusive_counts = write_and_read(
        exclusive_by_frequency.join(
            sets.groupBy("class_id").count(), ["class_id", "count"]
        )
    )
    sizes = sets.select("node", "class_id", size("shingles").cast("long").alias("size"))
    joined = salted_lookup_join(
        sizes,
        exclusive_counts,
        ["class_id"],
        spread_by=["node"],
        how="left",
        lookup_rows=exclusive_counts.count(),
    )
    return joined.select(
        "node", similarity.slack(col("size"), zeroifnull("own")).alias("slack")
    )


def _with_group_totals(
    nodes: DataFrame, group_key: str, *aggregates: Column
) -> DataFrame:
    """Join group aggregates onto each node. Both join inputs are materialised, so the result is cheap to reuse."""
    nodes = write_and_read(nodes)
    groups = write_and_read(nodes.groupBy(group_key).agg(*aggregates))
    return salted_lookup_join(
        nodes, groups, [group_key], spread_by=["node"], lookup_rows=groups.count()
    )


def _find_connected_components(links: DataFrame) -> DataFrame:
    """Map each linked ``class_id`` to the ``smallest`` id in its connected component."""
    components = connected_components(
        links.select("one", "other").toDF("node", "neighbour").distinct()
    )
    labelled = _with_group_totals(
        components, "component", F.min("node").alias("smallest")
    )
    return labelled.select(col("node").alias("class_id"), "smallest")


def _relabel_classes(df: DataFrame, mapping: DataFrame) -> DataFrame:
    id_col = "node" if "node" in df.columns else "doc_id"
    joined = salted_lookup_join(
        df,
        mapping,
        ["class_id"],
        spread_by=[id_col],
        how="left",
        lookup_rows=mapping.count(),
    )
    return joined.withColumn("class_id", coalesce("smallest", "class_id")).drop(
        "smallest"
    )


def _profile_documents(
    similarity: Similarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        sets = list(similarity.shingle_sets(batch["text"]))
        sizes = [len(shingles) for shingles in sets]
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        yield pa.record_batch(
            [batch["doc_id"], sizes, digests, list(map(similarity.allowances, sizes))],
            _PROFILE_SCHEMA,
        )


def _explode_segment_keys(
    texts: DataFrame, similarity: Similarity, columns: list[str]
) -> DataFrame:
    """Return one row per ``node`` and segment ``key``, with the set ``size`` and number of prunable keys (``spare``)."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            keys, metadata = [], []
            for node, shingles in zip(
                batch["node"].to_pylist(), similarity.shingle_sets(batch["text"])
            ):
                for band, allowance in similarity.allowances(len(shingles)).items():
                    keys.append(similarity.segment_keys(shingles, band, allowance))
                    metadata.append(
                        (node, len(shingles), len(keys[-1]) - allowance - 1)
                    )
            if keys:
                nodes, sizes, spare_counts = np.repeat(
                    np.array(metadata).T, [len(band_keys) for band_keys in keys], axis=1
                )
                segments = {
                    "node": nodes,
                    "key": np.concatenate(keys),
                    "size": sizes,
                    "spare": spare_counts,
                }
                yield pa.record_batch(segments).select(columns)

    return texts.mapInArrow(
        sketch_batches, ", ".join(f"{name} long" for name in columns)
    )


def _iter_tile_members(
    similarity: Similarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple]:
    for batch in split_batches(batches):
        metadata = (
            batch[name].to_pylist() for name in ("tile", "is_first", "class_id")
        )
        yield from zip(*metadata, similarity.shingle_sets(batch["text"]))


def _verify_tiles(
    similarity: Similarity, spanning: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield all links per tile or, if ``spanning``, one from each class to its component's minimum id in that tile."""
    buffer = []
    for _, tile in groupby(_iter_tile_members(similarity, batches), itemgetter(0)):
        _, is_first, ids, sets = zip(*tile)
        labels = np.array(ids) if spanning else None
        links = list(similarity.links(sets, sum(is_first), labels))
        if spanning:
            buffer += {
                (old_id, new_id, None)
                for old_id, new_id in zip(ids, labels.tolist())
                if old_id != new_id
            }
        else:
            buffer += [
                (ids[a], ids[b], overlap / (len(sets[a]) + len(sets[b]) - overlap))
                for a, b, overlap in links
            ]
        if len(buffer) >= 10_000:
            yield pa.record_batch(list(zip(*buffer)), _LINK_SCHEMA)
            buffer = []
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), _LINK_SCHEMA)
