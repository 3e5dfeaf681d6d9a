"""SentencePiece word segmentation in Spark SQL.

Joining a word's substrings to the vocabulary produces its lattice edges, and a fold over those edges selects the
path. A path is a bitmask in a long, where bit i marks a boundary before character i. Edges are also packed into
longs, since Spark collects and sorts numbers much faster than structs.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    bit_count,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    conv,
    element_at,
    explode,
    flatten,
    isnotnull,
    least,
    lit,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from jobwharf.llm.piece_model import PieceModel

# SentencePiece scores an unknown character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
# Prefix length for looking up the longest possible piece at a position, to avoid generating longer substrings.
_HEAD_CHARS = 4
# Bit offsets of a packed edge's fields. The sort key for the fold is in the high bits, the piece id in the low bits.
_TURN_BIT, _START_BIT, _END_BIT = 36, 30, 24


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add token ``ids`` to distinct rows whose ``word`` has from 1 to ``MAX_LATTICE_CHARS`` characters.

    Edges are grouped by all input columns, so there is no shuffle if the input is partitioned by any of them.
    """
    keys = ["word", *(name for name in words.columns if name != "word")]
    # The aggregation sorts the edges, which takes only one pass if the words are presorted.
    edges = _build_edges(words.sortWithinPartitions(*keys), model)
    lattices = edges.groupBy(*keys).agg(sort_array(collect_list("edge")).alias("edges"))

    def path_to_ids(path: Column) -> Column:
        path_edges = F.filter("edges", lambda edge: _is_on_path(path, edge))
        by_start = sort_array(
            transform(path_edges, lambda edge: edge.bitwiseAND((1 << _TURN_BIT) - 1))
        )
        return flatten(transform(by_start, lambda edge: _edge_token_ids(edge, model)))

    if model.is_bpe:
        merges = transform(
            F.filter("edges", lambda edge: edge >= 1 << _TURN_BIT), _edge_boundary_mask
        )
        ids = aggregate(
            merges, _bit_mask(F.length("word") + 1) - 1, _bpe_merge_step, path_to_ids
        )
    else:
        costs = _costs_by_id(model)
        initial_states = F.array(_path_state(lit(0), _bit_mask(lit(0))))
        ids = aggregate(
            "edges",
            initial_states,
            lambda best_paths, edge: _viterbi_step(
                best_paths, edge, costs[_edge_piece_id(edge)]
            ),
            lambda best_paths: path_to_ids(_last_element(best_paths)["path"]),
        )
    return lattices.select(*words.columns, ids.alias("ids"))


def _build_edges(words: DataFrame, model: PieceModel) -> DataFrame:
    """Build an ``edge`` for each substring in the vocabulary. Out-of-vocabulary characters get the unknown id.

    For BPE, the sort key is the 1-based merge rank, or 0 for a single character. For unigram, it is the end offset.
    """
    pieces, prefixes = _build_piece_tables(words.sparkSession, model)
    length = col("length")
    start = col("start")
    end = col("end")
    with_length = words.withColumn("length", F.length("word"))
    starts = with_length.withColumn("start", explode(sequence(lit(0), length - 1)))
    starts = starts.withColumn("head", substring("word", start + 1, _HEAD_CHARS)).join(
        prefixes, "head", "left"
    )
    max_end = least(length, start + coalesce("longest", lit(_HEAD_CHARS - 1)))
    spans = starts.withColumn("end", explode(sequence(start + 1, max_end)))
    substrings = spans.withColumn("piece", substring("word", start + 1, end - start))
    matches = substrings.join(pieces, "piece", "left").filter(
        isnotnull("id") | (end == start + 1)
    )

    fields = {
        _TURN_BIT: zeroifnull("rank") if model.is_bpe else end,
        _START_BIT: start,
        _END_BIT: end,
    }
    packed_fields = sum(
        shiftleft(value.cast("long"), bit) for bit, value in fields.items()
    )
    return matches.withColumn(
        "edge", packed_fields + coalesce("id", lit(model.unknown_id))
    )


def _build_piece_tables(spark: SparkSession, model: PieceModel) -> list[DataFrame]:
    """Build two lookup tables: ``id`` and ``rank`` by ``piece``, and ``longest`` piece length by ``head`` prefix.

    Both are bounded by the vocabulary size and are broadcast.
    """
    scores = sorted({score for _, score in model.pieces.values()}, reverse=True)
    rank_by_score = {score: rank for rank, score in enumerate(scores, start=1)}
    pieces = {
        "piece": list(model.pieces),
        "id": [piece_id for piece_id, _ in model.pieces.values()],
        "rank": [
            rank_by_score[score] if len(piece) > 1 else 0
            for piece, (_, score) in model.pieces.items()
        ],
    }
    max_lengths = {
        piece[:_HEAD_CHARS]: len(piece) for piece in sorted(model.pieces, key=len)
    }
    prefixes = {
        "head": list(max_lengths),
        "longest": pa.array(max_lengths.values(), pa.int32()),
    }
    return [
        broadcast(spark.createDataFrame(pa.table(columns)))
        for columns in (pieces, prefixes)
    ]


def _costs_by_id(model: PieceModel) -> Column:
    costs = {piece_id: -score for piece_id, score in model.pieces.values()}
    unknown_cost = max(costs.values()) + _UNKNOWN_PENALTY
    return _array_literal(
        (costs.get(piece_id, unknown_cost) for piece_id in range(len(model.surfaces))),
        "float",
    )


def _viterbi_step(best_paths: Column, edge: Column, cost: Column) -> Column:
    """Update the lowest-cost unigram path to each position with one edge. Edges must be sorted by end offset."""
    previous = best_paths[_edge_start(edge)]
    end = _edge_end(edge)
    candidate = _path_state(previous["cost"] + cost, previous["path"] + _bit_mask(end))
    is_better = (size(best_paths) == end) | (
        candidate["cost"] < _last_element(best_paths)["cost"]
    )
    return when(
        is_better, array_append(F.slice(best_paths, 1, end), candidate)
    ).otherwise(best_paths)


def _bpe_merge_step(path: Column, ends: Column) -> Column:
    """Apply a BPE merge if the edge spans exactly two adjacent pieces. Edges must be sorted by rank.

    BPE scores are merge ranks, so maximising their sum would not give the segmentation the model was trained on.
    """
    start_bit = ends.bitwiseAND(-ends)
    inner_bits = path.bitwiseAND(ends - 3 * start_bit)
    return when(
        (path.bitwiseAND(ends) == ends) & (bit_count(inner_bits) == 1),
        path - inner_bits,
    ).otherwise(path)


def _is_on_path(path: Column, edge: Column) -> Column:
    """Check that the path has boundaries at both ends of the edge and none between them."""
    start_bit = _bit_mask(_edge_start(edge))
    span_mask = _bit_mask(_edge_end(edge) + 1) - start_bit
    return (path.bitwiseAND(start_bit) != 0) & (
        path.bitwiseAND(span_mask) == _edge_boundary_mask(edge)
    )


def _edge_token_ids(edge: Column, model: PieceModel) -> Column:
    if not model.byte_ids:
        return F.array(_edge_piece_id(edge))
    hex_bytes = regexp_extract_all(
        F.hex(substring("word", _edge_end(edge), 1)), lit(".."), 0
    )
    byte_ids = _array_literal(model.byte_ids, "int")
    fallback_ids = transform(
        hex_bytes, lambda byte: byte_ids[conv(byte, 16, 10).cast("int")]
    )
    return when(_edge_piece_id(edge) == model.unknown_id, fallback_ids).otherwise(
        F.array(_edge_piece_id(edge))
    )


def _array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build an array that appears in the query plan as a single literal."""
    return split(lit(" ".join(map(str, values))), " ").cast(f"array<{element_type}>")


def _path_state(cost: Column, path: Column) -> Column:
    return struct(cost.cast("float").alias("cost"), path.alias("path"))


def _last_element(array: Column) -> Column:
    return element_at(array, -1)


def _edge_piece_id(edge: Column) -> Column:
    return edge.bitwiseAND((1 << _END_BIT) - 1).cast("int")


def _edge_start(edge: Column) -> Column:
    return shiftright(edge, _START_BIT).bitwiseAND(63).cast("int")


def _edge_end(edge: Column) -> Column:
    return shiftright(edge, _END_BIT).bitwiseAND(63).cast("int")


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position)


def _edge_boundary_mask(edge: Column) -> Column:
    return _bit_mask(_edge_start(edge)).bitwiseOR(_bit_mask(_edge_end(edge)))
