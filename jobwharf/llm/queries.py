"""Queries that run the corpus operators on a data directory with production settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``embeddings``
(vec_id, embedding), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text), each as
``<name>.parquet``.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    crc32,
    floor,
    get,
    lit,
    octet_length,
    posexplode,
    sort_array,
    struct,
    transform,
    try_add,
    try_multiply,
    zip_with,
)

from jobwharf.llm.conversations import repair_conversations, get_repaired_turns
from jobwharf.llm.exact_search import top_inner_products
from jobwharf.llm.frames import to_valid_utf8, word_count
from jobwharf.llm.hash_search import HashIndex
from jobwharf.llm.jaccard_join import JaccardJoin
from jobwharf.llm.mixing import mix_sources, prose_quality
from jobwharf.llm.piece_model import PieceModel
from jobwharf.llm.pieces import decode_pieces, encode_pieces
from jobwharf.llm.sharding import assign_shards
from jobwharf.llm.surrogates import replace_personal_data
from jobwharf.llm.token_counts import count_tokens
from jobwharf.llm.toxicity import ToxicityModel
from jobwharf.llm.vectors import is_finite_vector
from jobwharf.llm.warc import read_archive, write_archive
from jobwharf.llm.whitening import WhiteningModel
from jobwharf.operators.grouping import salted_lookup_join
from jobwharf.operators.ordering import with_position
from jobwharf.storage import scratch_dir, write_and_read

SURROGATE_KEY_SETTING = "spark.jobwharf.surrogates.secret"
TOXICITY_THRESHOLD = 0.5
CONTEXT_TOKENS = 1024
WHITENED_COMPONENTS = 8
NUM_SHARDS = 24
# Size of the length header stored with each record's text in a shard.
RECORD_HEADER_BYTES = 8


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's secret key. The default is open to dictionary attacks, so use it only for testing."""
    return spark.conf.get(SURROGATE_KEY_SETTING, "jobwharf trial key")


def is_held_out(id_col: str) -> Column:
    """Check whether a document is in the 20% holdout set used for model evaluation."""
    return crc32(col(id_col).cast("string").cast("binary")) % 5 == 0


def train_toxicity(docs: DataFrame, data_dir: str) -> ToxicityModel:
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return ToxicityModel.train(docs, labels.filter(~is_held_out("doc_id")))


def round_robin_weights(docs: DataFrame) -> DataFrame:
    """Assign the repeating weights 1, 2, 3 to sources in code point order, nulls last."""
    sources = with_position(
        write_and_read(docs.select("source").distinct()), [asc_nulls_last("source")]
    )
    return sources.select("source", ((col("position") - 1) % 3 + 1).alias("weight"))


def encode_and_verify(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's ``doc_id``, piece ``ids``, piece count, and whether the text round-trips through decoding."""
    model = PieceModel.load(_get_tokenizer_path(tokenizer_dir, "piece_bpe_32k.model"))
    round_trip = decode_pieces("ids", model) == to_valid_utf8("text")
    encoded = encode_pieces(docs.select("doc_id", "text"), model)
    return encoded.select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_pieces"),
        round_trip.alias("round_trip"),
    )


def _get_tokenizer_path(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates and report their positions."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, get_surrogate_key(spark)).withColumn(
        "n_replaced", F.size("surrogates")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    scored = train_toxicity(docs, data_dir).score(docs)
    return scored.select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that each document contributes to a corpus-sized mix, capped at three epochs."""
    metrics = word_count("text").alias("size"), prose_quality("text").alias("quality")
    docs = write_and_read(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id", "source", *metrics
        )
    )
    mixed = mix_sources(docs, round_robin_weights(docs), col("size"), col("quality"))
    sampled_words = col("size") * col("copies")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and byte-level BPE tokens, and flag those that exceed the context window."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    counts = count_tokens(docs, _get_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json"))
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, with a round-trip check."""
    return encode_and_verify(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every 50th vector, after quantising to steps of 1/256."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").filter(
        is_finite_vector("embedding")
    )
    fixed_point = transform("embedding", lambda x: floor(x.cast("double") * 256))
    quantised = vectors.select("vec_id", fixed_point.alias("embedding"))
    return top_inner_products(quantised.filter(col("vec_id") % 50 == 0), quantised, k=5)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents linked by at least 80% Jaccard similarity on five-word shingles."""
    return JaccardJoin.of(read_corpus_table(spark, data_dir, "documents")).components()


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive in a scratch directory and read back the record metadata."""
    archive_dir = scratch_dir(spark, "warc")
    write_archive(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = read_archive(spark, archive_dir, with_payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbours for every 100th vector using the hash index."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return HashIndex.build(vectors).search(
        vectors.filter(col("vec_id") % 100 == 0), k=10
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's turns after applying its minimum-cost repair."""
    return get_repaired_turns(
        repair_conversations(read_corpus_table(spark, data_dir, "conversations"))
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten each vector on the top eight principal components and report their explained variance ratios.

    Values are converted to fixed point, in steps of 1/1024 with an offset of 100,000. This makes ``deviation``
    exact: the squared distance from the mean, times ``n`` squared, or null if it overflows a long.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings").filter(
        is_finite_vector("embedding")
    )
    fixed_point = transform(
        "embedding", lambda x: floor(x.cast("double") * 1024) + 100_000
    )
    quantised = vectors.select(
        "vec_id", fixed_point.alias("embedding"), F.size("embedding").alias("length")
    )
    model = WhiteningModel.fit(quantised, WHITENED_COMPONENTS)
    whitened = write_and_read(model.transform(quantised))

    fit_stats = _describe_fits(model, whitened)
    with_stats = salted_lookup_join(
        whitened, fit_stats, ["length"], ["vec_id"], lookup_rows=len(model.by_length)
    )
    scaled_diffs = zip_with("embedding", "sums", lambda x, total: col("n") * x - total)
    deviation = aggregate(
        scaled_diffs,
        lit(0).cast("long"),
        lambda acc, x: try_add(acc, try_multiply(x, x)),
    )
    exploded = with_stats.withColumn("deviation", deviation).select(
        "*", posexplode("whitened").alias("axis", "value")
    )
    return exploded.select(
        "vec_id",
        (col("axis") + 1).alias("component"),
        "n",
        "deviation",
        col("value").alias("whitened"),
        get("explained", "axis").alias("explained"),
        "identity_error",
    )


def _describe_fits(model: WhiteningModel, whitened: DataFrame) -> DataFrame:
    errors = model.identity_errors(whitened)
    stats = {
        "length": pa.array(model.by_length, pa.int32()),
        "n": pa.array([fit.count for fit in model.by_length.values()], pa.int64()),
        "explained": pa.array(
            [fit.explained for fit in model.by_length.values()], pa.list_(pa.float64())
        ),
        "identity_error": pa.array(
            [errors[length] for length in model.by_length], pa.float64()
        ),
    }
    exploded = whitened.select("length", posexplode("embedding"))
    totals = exploded.groupBy("length", "pos").agg(F.sum("col").alias("sum"))
    sums = totals.groupBy("length").agg(
        sort_array(collect_list(struct("pos", "sum")))["sum"].alias("sums")
    )
    return sums.join(whitened.sparkSession.createDataFrame(pa.table(stats)), "length")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards, balanced by row count and stratified by source.

    With this strategy (``law``), adding a shard would move rows between all shards, so ``grown_shard`` is null.
    """
    payload = coalesce("text", lit("")).cast("binary")
    size = octet_length(payload).cast("long") + RECORD_HEADER_BYTES
    checksum = crc32(payload)
    docs = read_corpus_table(spark, data_dir, "documents")
    sharded = assign_shards(
        docs.select(
            "doc_id", "source", size.alias("size"), checksum.alias("text_crc32")
        ),
        NUM_SHARDS,
    )
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard, "source"
    )
