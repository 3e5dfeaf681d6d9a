"""Toxicity scoring with weak supervision.

Lexicon and regex labeling functions (LFs) are applied to every document. A label model estimates their accuracies
and correlations, and converts their votes into probabilistic labels. A linear classifier trained on those labels
produces the final scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    posexplode,
    xxhash64,
)

from jobwharf.llm.arrays import (
    unpack_list_array,
    lengths_to_offsets,
    split_batches,
    text_slices,
)
from jobwharf.llm.copy_weights import with_copy_weights
from jobwharf.llm.frames import bounded_sample, to_valid_utf8
from jobwharf.llm.label_model import LabelModel, VotePatterns, sigmoid
from jobwharf.llm.term_learning import (
    MIN_PRECISION,
    MIN_SUPPORT,
    TrainingExamples,
    fit_classifier,
    induce_labeling_functions,
)
from jobwharf.llm.voters import (
    DEFAULT_LABELING_FUNCTIONS,
    FeatureExtractor,
    LabelingFunction,
    find_terms,
    noisy_or_prior,
    vote_matrix,
)
from jobwharf.storage import write_and_read

# Maximum vote matrix size (distinct patterns x LFs) to collect to the driver. Above it, Spark aggregates each step.
COLLECTED_VOTES = 2_000_000

_COUNTS = ("documents", "toxic", "groups", "toxic_groups")


@dataclass(frozen=True)
class ToxicityModel:
    reader: FeatureExtractor
    label_model: LabelModel
    weights: np.ndarray
    bias: float

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame | None = None,
        lfs: Sequence[LabelingFunction] = DEFAULT_LABELING_FUNCTIONS,
        max_training_rows: int = 50_000,
    ) -> ToxicityModel:
        """Train on ``docs`` (``doc_id``, ``text``) and optional ``labels`` (``doc_id``, ``toxic`` 0 or 1).

        Labels anchor the label model and are used to induce extra LFs from the words and stems of toxic documents
        that ``lfs`` miss. The label model is fitted on the votes of all documents. The induced LFs and the
        classifier are each fitted on at most ``max_training_rows`` labeled documents, with no vocabulary limit.
        Exact and near duplicates count as one document during term selection.

        Null labels and labels with no matching document are ignored; conflicting labels are averaged. With no
        labels, training relies on the LFs alone. With no documents, the classifier always predicts non-toxic.
        """
        if not lfs:
            raise ValueError("give at least one voter")
        docs = docs.select("doc_id", to_valid_utf8("text").alias("text"))
        labels = docs.limit(0).withColumn("toxic", lit(0)) if labels is None else labels
        doc_labels = labels.filter(col("toxic").cast("int").isin(0, 1)).groupBy(
            "doc_id"
        )
        doc_labels = write_and_read(
            doc_labels.agg(avg(col("toxic").cast("int")).alias("target"))
        )
        lfs = [
            *lfs,
            *_induce_labeling_functions(
                _sample_training_data(docs, doc_labels, max_training_rows), lfs
            ),
        ]

        votes = write_and_read(
            _extract_features(docs, FeatureExtractor(lfs)).toDF("doc_id", "votes")
        )
        label_model = _fit_label_model(votes.join(doc_labels, "doc_id", "left"), lfs)

        posteriors = votes.select(
            "doc_id", _posterior("votes", label_model).alias("target")
        )
        sample = _sample_training_data(docs, posteriors, max_training_rows)
        extractor = FeatureExtractor(
            lfs,
            _collect_terms(_find_discriminative_terms(sample).filter("is_widespread")),
        )
        return cls(
            extractor,
            label_model,
            *fit_classifier(_collect_examples(sample, extractor), extractor.width),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a toxicity ``score`` from 0 to 1 that depends only on each row's full ``text``.

        Null or empty text gets the same score as text with no features. All rows are preserved, including nulls
        and duplicates. An existing ``score`` column is overwritten; other columns are unchanged.
        """
        extractor = self.reader
        weights = self.weights
        bias = self.bias

        @arrow_udf("double")
        def predict_toxicity(texts: pa.Array) -> pa.Array:
            log_odds = np.full(len(texts), bias)
            for chunk in text_slices(texts):
                _, text_idx, feature_idx = extractor.read(texts[chunk])
                np.add.at(log_odds[chunk], text_idx, weights[feature_idx])
            return pa.array(sigmoid(log_odds))

        return docs.withColumn("score", predict_toxicity(to_valid_utf8("text")))


def _sample_training_data(
    docs: DataFrame, targets: DataFrame, max_rows: int
) -> DataFrame:
    """Sample ``text`` and ``target`` for up to ``max_rows`` ids, with a ``weight`` summing to 1 per duplicate group."""
    sampled = (
        bounded_sample(targets, "doc_id", max_rows)
        .groupBy("doc_id")
        .agg(avg("target").alias("target"))
    )
    return with_copy_weights(
        docs.join(broadcast(write_and_read(sampled)), "doc_id").select("text", "target")
    )


def _extract_features(docs: DataFrame, extractor: FeatureExtractor) -> DataFrame:
    """Replace ``text`` with ``features``, a sorted array of feature indices."""

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            votes, text_idx, feature_idx = extractor.read(batch["text"])
            offsets = lengths_to_offsets(np.bincount(text_idx, minlength=len(votes)))
            features = pa.ListArray.from_arrays(
                offsets, feature_idx[np.argsort(text_idx, stable=True)].astype(np.int32)
            )
            yield batch.drop_columns("text").append_column("features", features)

    return docs.mapInArrow(
        extract_batches, f"{docs.drop('text').schema.toDDL()}, features array<int>"
    )


def _with_counts(sample: DataFrame) -> DataFrame:
    """Return each ``text`` with its count contributions. These sum exactly, which keeps training deterministic."""
    toxic = F.round(col("target") * 1024) / 1024
    weight = col("weight")
    return sample.select("text", lit(1.0), toxic, weight, toxic * weight).toDF(
        "text", *_COUNTS
    )


def _sum_counts(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _COUNTS))


def _find_discriminative_terms(sample: DataFrame) -> DataFrame:
    """Find each ``term`` seen mostly in toxic documents. ``is_widespread`` means this also holds when deduplicated."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            text_idx, term_idx, vocabulary = find_terms(batch["text"])
            sums = {
                name: pa.array(
                    np.bincount(term_idx, batch[name].to_numpy()[text_idx]),
                    pa.float64(),
                )
                for name in _COUNTS
            }
            yield pa.record_batch({"term": vocabulary, **sums})

    def is_discriminative(toxic_col: str, total_col: str) -> Column:
        return col(toxic_col) >= greatest(
            lit(MIN_SUPPORT), col(total_col) * MIN_PRECISION
        )

    counts = _with_counts(sample).mapInArrow(
        count_terms, "term string" + "".join(f", {name} double" for name in _COUNTS)
    )
    discriminative_terms = _sum_counts(counts, "term").filter(
        is_discriminative("toxic", "documents")
    )
    return discriminative_terms.select(
        "term", is_discriminative("toxic_groups", "groups").alias("is_widespread")
    )


def _collect_terms(terms: DataFrame) -> list[str]:
    return terms.select("term").toArrow()["term"].to_pylist()


def _collect_examples(
    sample: DataFrame, extractor: FeatureExtractor
) -> TrainingExamples:
    aggregated = _sum_counts(
        _extract_features(_with_counts(sample), extractor), "features"
    )
    table = (
        aggregated.withColumn("order", xxhash64("features")).toArrow().sort_by("order")
    )
    feature_lists = table["features"].combine_chunks()
    features, offsets = unpack_list_array(feature_lists)
    example_idx = np.repeat(np.arange(table.num_rows), np.diff(offsets))
    counts = (table[name].to_numpy() for name in _COUNTS)
    return TrainingExamples(
        example_idx,
        features.to_numpy(),
        vote_matrix(feature_lists, len(extractor.voters)),
        *counts,
    )


def _induce_labeling_functions(
    sample: DataFrame, lfs: Sequence[LabelingFunction]
) -> list[LabelingFunction]:
    """Induce LFs from widespread terms, adding terms from uncovered toxic documents until no new ones are found.

    Terms from a heavily duplicated text are therefore only considered if no other LF covers it.
    """
    candidate_terms = write_and_read(_find_discriminative_terms(sample))
    extractor = FeatureExtractor(
        lfs, _collect_terms(candidate_terms.filter("is_widespread"))
    )
    while True:
        induced_lfs = induce_labeling_functions(
            _collect_examples(sample, extractor), extractor
        )
        uncovered = _filter_uncovered_docs(
            sample.filter(col("target") > 0), FeatureExtractor([*lfs, *induced_lfs])
        )
        extra_terms = _collect_terms(
            candidate_terms.join(
                _find_discriminative_terms(uncovered), "term", "left_semi"
            )
        )
        if set(extra_terms) <= set(extractor.terms):
            return induced_lfs
        extractor = FeatureExtractor(lfs, extractor.terms + extra_terms)


def _filter_uncovered_docs(docs: DataFrame, extractor: FeatureExtractor) -> DataFrame:
    """Keep the rows that the extractor's LFs classify as non-toxic."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield batch.filter(
                pa.array(
                    noisy_or_prior(extractor.read(batch["text"])[0], extractor.voters)
                    < 0.5
                )
            )

    return docs.mapInArrow(filter_batches, docs.schema)


def _fit_label_model(votes: DataFrame, lfs: Sequence[LabelingFunction]) -> LabelModel:
    label = coalesce(F.round("target", 1), lit(np.nan)).alias("label")
    patterns = write_and_read(
        votes.groupBy("votes", label).count().orderBy("votes", "label")
    )

    def to_patterns(rows: pa.RecordBatch) -> VotePatterns:
        matrix = vote_matrix(rows["votes"], len(lfs))
        return VotePatterns(
            matrix,
            rows["count"].to_numpy(),
            rows["label"].to_numpy(),
            noisy_or_prior(matrix, lfs),
        )

    def aggregate_stats(stats_fn: Callable[[VotePatterns], np.ndarray]) -> np.ndarray:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                {
                    "sums": [
                        sum(
                            (stats_fn(to_patterns(batch)) for batch in batches),
                            np.zeros(1),
                        )
                    ]
                }
            )

        # Sum as decimals so that the result does not depend on the order of the partial sums.
        partials = patterns.mapInArrow(sum_partition, "sums array<double>").select(
            posexplode("sums")
        )
        sums = partials.groupBy("pos").agg(
            F.sum(col("col").cast("decimal(32, 14)")).cast("double").alias("sum")
        )
        return sums.toArrow().sort_by("pos")["sum"].to_numpy()

    if patterns.count() * len(lfs) > COLLECTED_VOTES:
        return LabelModel.fit_in_parts(aggregate_stats)
    table = patterns.orderBy("votes", "label").toArrow()
    return LabelModel.fit(
        *to_patterns(
            pa.record_batch([column.combine_chunks() for column in table], table.schema)
        )
    )


def _posterior(votes_col: str, label_model: LabelModel) -> Column:
    @arrow_udf("double")
    def predict_posterior(votes: pa.Array) -> pa.Array:
        return pa.array(
            label_model.posterior(vote_matrix(votes, len(label_model.parents)))
        )

    return predict_posterior(votes_col)
