"""SentencePiece encoding and decoding of whole texts.

Exploding a corpus into one row per word would shuffle several times its size, so documents are shuffled in
compressed blocks instead. Each block emits lookup requests for its distinct words, the lattice segments each word
once per pool of blocks, and the responses are reassembled in text order.
"""

from __future__ import annotations

import base64
import json
import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    from_json,
    get,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    split,
    substr,
    to_json,
    transform,
    xxhash64,
)

from jobwharf.llm.arrays import (
    unpack_list_array,
    lengths_to_offsets,
    split_batches,
    release_memory,
    row_sums,
    slices_by_weight,
    unpack_string_array,
)
from jobwharf.llm.frames import unpack_row, pack_row, to_valid_utf8
from jobwharf.llm.piece_lattice import segment_words
from jobwharf.llm.piece_model import PieceModel, PreTokenizer
from jobwharf.operators.grouping import get_shuffle_partitions

# Words are deduplicated within a pool of blocks and hashed into buckets (the ``lane`` column). One bucket of a pool
# is the largest group that any task holds, and has about as many words as four blocks, regardless of word skew.
_BLOCKS_PER_POOL = 512
_NUM_BUCKETS = 128
_WORD_BATCH_SIZE = 100_000
_BYTE_WEIGHTS = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)
_IDS_TYPE = pa.list_(pa.int32())

# Blocks and requests each have two consumers, which reuse one shuffle only if both read all columns and rows.
# A request is therefore a single string: the zero-padded block id, followed by its NUL-separated words.
_BLOCK_SCHEMA = "block long not null, rows binary not null"
_REQUEST_SCHEMA = "lane long not null, request string not null"
_BLOCK_ID_DIGITS = 19


def encode_pieces(
    docs: DataFrame, model: PieceModel, block_bytes: int = 4 * 1_048_576
) -> DataFrame:
    """Add the token ``ids`` of each row's full ``text``, matching the sentencepiece library without BOS or EOS.

    A null or empty text has no ids, and invalid UTF-8 becomes U+FFFD. Duplicate rows are preserved, and empty
    input gives empty output. Other columns pass through, except an existing ``ids`` column.
    Ties are broken as in the library: the leftmost merge, or the path with the longest last piece.
    """
    rows = docs.withColumn("text", make_valid_utf8("text")).select(pack_row())
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 1
    pools = math.ceil(total_bytes / (block_bytes * _BLOCKS_PER_POOL))
    partitions = get_shuffle_partitions(docs)
    cutter = model.cutter

    # Sort deterministically so that a retried task produces the same blocks.
    metadata_json = to_json(col("row").withField("text", isnull("row.text")))
    sorted_rows = rows.sortWithinPartitions(
        xxhash64(to_valid_utf8("row.text"), metadata_json)
    )
    blocks = sorted_rows.mapInArrow(
        partial(_pack_blocks, block_bytes), _BLOCK_SCHEMA
    ).repartition(partitions, "block")

    requests = blocks.mapInArrow(
        partial(_build_requests, cutter, pools), _REQUEST_SCHEMA
    ).repartition(partitions, "lane")
    requested_words = split(substr("request", lit(_BLOCK_ID_DIGITS + 1)), "\0")
    words = requests.select(
        col("lane").alias("word_lane"), explode(requested_words).alias("word")
    )
    segmented = segment_words(words.distinct(), model)
    buckets = requests.groupBy("lane").cogroup(segmented.groupBy("word_lane"))
    responses = buckets.applyInArrow(
        _build_responses, "asker long, lane long, ids binary"
    )

    collapse_id = None if model.byte_ids else model.unknown_id

    def assemble(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        return _assemble_block(block, block_responses, cutter, collapse_id)

    schema = rows.withColumn("ids", lit(None).cast("array<int>")).schema
    return unpack_row(
        blocks.groupBy("block")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(assemble, schema),
        ["ids"],
    )


def decode_pieces(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text in Spark SQL. A null array returns null.

    Control, null and out-of-range ids are skipped. Invalid UTF-8 becomes U+FFFD.
    """
    surfaces = from_json(lit(_base64_array(model.surfaces)), "array<binary>").cast(
        "array<string>"
    )
    text = make_valid_utf8(
        array_join(transform(ids, lambda piece_id: get(surfaces, piece_id)), "")
    )
    return regexp_replace(text, r"\A ", "") if model.cutter.adds_prefix else text


def _base64_array(values: list[bytes]) -> str:
    return json.dumps([base64.b64encode(value).decode() for value in values])


def _pack_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialise rows into compressed blocks.

    A block's id is a hash of its content and position, so a response cannot be routed to the wrong block.
    """
    flattened = (pa.RecordBatch.from_struct_array(batch["row"]) for batch in batches)
    for position, rows in enumerate(
        split_batches(flattened, block_bytes),
        start=TaskContext.get().partitionId() << 32,
    ):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema) as writer:
            writer.write_batch(rows)
        packed = zstandard.compress(sink.getvalue())
        yield pa.record_batch(
            {
                "block": [xxhash.xxh3_64_intdigest(packed, position) >> 1],
                "rows": [packed],
            }
        )


def _unpack_block(
    packed: pa.Scalar, cutter: PreTokenizer
) -> tuple[pa.RecordBatch, pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Return a block's rows, their words and offsets, and each distinct word's bucket (-1 if it skips the lattice)."""
    rows = pa.ipc.open_stream(
        zstandard.decompress(packed.as_buffer())
    ).read_next_batch()
    words, offsets = cutter.cut(rows["text"].fill_null(""))
    data, word_offsets = unpack_string_array(words.dictionary)
    buckets = row_sums(_BYTE_WEIGHTS[data], word_offsets) % _NUM_BUCKETS
    release_memory()
    return (
        rows,
        words,
        offsets,
        np.where(cutter.fits_lattice(words.dictionary), buckets, -1),
    )


def _build_requests(
    cutter: PreTokenizer, pools: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, packed in zip(batch["block"].to_pylist(), batch["rows"]):
            _, words, _, buckets = _unpack_block(packed, cutter)
            bucket_ids, counts = np.unique(buckets, return_counts=True)
            words_by_bucket = words.dictionary.take(
                np.argsort(buckets, stable=True)
            ).cast(pa.string())
            joined = pc.binary_join(
                pa.ListArray.from_arrays(lengths_to_offsets(counts), words_by_bucket),
                "\0",
            )
            requests = pc.binary_replace_slice(
                joined, 0, 0, str(block_id).zfill(_BLOCK_ID_DIGITS)
            )
            yield pa.record_batch(
                {
                    "lane": block_id % pools * _NUM_BUCKETS + bucket_ids,
                    "request": requests,
                }
            ).filter(bucket_ids >= 0)


def _build_responses(requests: pa.Table, segmented: pa.Table) -> pa.Table:
    """Look up each request's token ids in word order. Ids are shifted left, and the low bit flags the end of a word."""
    payloads = requests["request"].combine_chunks()
    words, offsets = unpack_list_array(
        pc.split_pattern(
            pc.binary_replace_slice(payloads, 0, _BLOCK_ID_DIGITS, ""), "\0"
        )
    )
    ids_by_word = (
        segmented["ids"]
        .combine_chunks()
        .take(pc.index_in(words, segmented["word"].combine_chunks()))
    )
    ids, id_offsets = unpack_list_array(ids_by_word)
    flagged_ids = ids.to_numpy() * 2
    flagged_ids[id_offsets[1:] - 1] += 1
    packed = [
        zstandard.compress(flagged_ids[start:end].tobytes())
        for start, end in pairwise(id_offsets[offsets])
    ]
    block_ids = pc.utf8_slice_codeunits(payloads, 0, _BLOCK_ID_DIGITS).cast(pa.int64())
    return pa.table(
        {
            "asker": block_ids,
            "lane": requests["lane"],
            "ids": pa.array(packed, pa.binary()),
        }
    )


def _assemble_block(
    block: pa.Table, responses: pa.Table, cutter: PreTokenizer, collapse_id: int | None
) -> pa.Table:
    [packed] = block["rows"]
    rows, words, offsets, buckets = _unpack_block(packed, cutter)
    flagged_ids = np.frombuffer(
        b"".join(
            map(zstandard.decompress, responses.sort_by("lane")["ids"].to_pylist())
        ),
        np.int32,
    )
    lattice_ids = pa.ListArray.from_arrays(
        np.append(0, np.flatnonzero(flagged_ids & 1) + 1), flagged_ids >> 1
    )
    if len(lattice_ids) != np.count_nonzero(buckets >= 0):
        raise RuntimeError(
            "a block lacks answers; the input changed while it was being encoded"
        )
    fallback_ids = pa.array(
        cutter.encode_directly(words.dictionary.filter(buckets < 0).to_pylist()),
        _IDS_TYPE,
    )
    ids_by_word = pa.concat_arrays([fallback_ids, lattice_ids]).take(
        np.argsort(np.argsort(buckets, stable=True))
    )

    encoded = []
    for row_slice in slices_by_weight(np.diff(offsets), _WORD_BATCH_SIZE):
        bounds = offsets[row_slice.start : row_slice.stop + 1]
        ids, id_offsets = unpack_list_array(
            ids_by_word.take(words.indices[bounds[0] : bounds[-1]])
        )
        id_lists = _to_id_lists(
            ids.to_numpy(), id_offsets[bounds - bounds[0]], collapse_id
        )
        encoded.append(
            pa.record_batch({"row": rows[row_slice].to_struct_array(), "ids": id_lists})
        )
    return pa.Table.from_batches(encoded)


def _to_id_lists(
    ids: np.ndarray, offsets: np.ndarray, collapse_id: int | None
) -> pa.Array:
    """Build one list of ids per text, collapsing consecutive occurrences of ``collapse_id`` into one."""
    if collapse_id is not None:
        keep_mask = np.append(
            (ids != collapse_id) | (np.roll(ids, 1) != collapse_id), True
        )
        keep_mask[offsets] = True
        ids = ids[keep_mask[:-1]]
        offsets = lengths_to_offsets(keep_mask[:-1])[offsets]
    return pa.ListArray.from_arrays(offsets, ids, _IDS_TYPE)
