"""Pipeline from raw documents to training tokens: filter toxic text, deduplicate, mask PII, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All stages but the last
preserve the input columns and their order, regardless of column names. Every stage accepts an empty DataFrame
and nulls in any column, and processes text of any length without truncation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, when

from jobwharf.llm import queries
from jobwharf.llm.frames import unpack_row, pack_row, word_count
from jobwharf.llm.jaccard_join import drop_near_duplicates
from jobwharf.llm.mixing import mix_sources, prose_quality, repeat_copies
from jobwharf.llm.surrogates import replace_personal_data
from jobwharf.storage import write_and_read


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold, including those with null or empty text.

    The score depends only on the text, so duplicate rows get the same result. A score of exactly 0.5 is toxic.
    """
    scored = queries.train_toxicity(docs, sf_dir).score(docs.select(pack_row(), "text"))
    return unpack_row(scored.filter(col("score") < queries.TOXICITY_THRESHOLD), [])


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id per cluster and one copy of any repeated row.

    The 0.8 similarity threshold is inclusive. Rows with no words or a null id are not clustered.
    """
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars`` where the text changed.

    No rows are dropped, and identical texts remain identical. On a collision, the smaller entity keeps the surrogate.
    """
    metadata = pack_row().withField("text", lit(None).cast("string")).alias("rest")
    masked = replace_personal_data(
        docs.select(metadata, "text"), queries.get_surrogate_key(spark)
    )
    n_chars = when(size("surrogates") > 0, length("text")).otherwise(
        col("rest.n_chars")
    )
    row = col("rest").withField("text", col("text")).withField("n_chars", n_chars)
    return unpack_row(masked.select(row.alias("row")), [])


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source mixture weights, emitting zero to three copies of each document.

    Duplicate rows each count towards their source's size, and null is treated as a source of its own.
    """
    packed = docs.select(pack_row(), "doc_id", "source")
    weights = queries.round_robin_weights(docs)
    return unpack_row(
        repeat_copies(
            mix_sources(
                packed, weights, word_count("row.text"), prose_quality("row.text")
            )
        ),
        [],
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as SentencePiece ids and drop other columns. Null text yields no ids."""
    return queries.encode_and_verify(docs)


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_per_group),
    ("pii", hide_personal_data),
    ("mixing", mix_to_weights),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = write_and_read(stage(spark, docs, sf_dir))
    return docs
