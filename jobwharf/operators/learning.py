"""Multinomial naive Bayes text classification for job postings.

The model is stored as two DataFrames, so it scales to any number of labels and tokens, and training is a single
aggregation. During scoring, tokens shared by many labels are held in task memory and only the rest are joined.
Sums use fixed-point arithmetic, so they do not depend on row order.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_repeat,
    arrays_zip,
    col,
    collect_list,
    concat,
    concat_ws,
    exp,
    floor,
    greatest,
    inline,
    lit,
    log,
    log1p,
    lower,
    min_by,
    pmod,
    regexp_extract_all,
    size,
    split,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from jobwharf.functions.text import or_empty
from jobwharf.operators.grouping import salted_skew_join
from jobwharf.storage import write_and_read

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A gain is the fixed-point log-likelihood ratio of a token to an unseen token under the same label.
GAINS = "token string, label string, gain bigint"
# Each label's log prior and the log-likelihood of an unseen token under that label (its floor).
LABELS = "label string, prior double, floor double"

_ONE = 2**16
# Most tokens are unseen under any one label, so add-one smoothing would outweigh a small training set.
_SMOOTHING, _ASSUMED_VOCABULARY = 0.02, 65_536

# Approximate number of labels and maximum number of gains held in task memory. More labels require more passes.
HELD_LABELS, HELD_GAINS = 10_000, 1_000_000
_SUMS_AT_ONCE = 2_000_000


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def _unigrams_and_bigrams(field: str) -> Column:
    """Return a field's unigrams and bigrams, prefixed with the field name."""
    words = array_join(_tokenize(or_empty(field)), " ")
    ngrams = concat(
        split(words, " "), regexp_extract_all(words, lit(r"(?<!\S)(?=(\S+ \S+))"))
    )
    return transform(ngrams, lambda ngram: concat(lit(f"{field}:"), ngram))


@dataclass(frozen=True)
class TextFeatures:
    """The text fields used as model features.

    Tokens from ``key_fields`` get full weight. Tokens from ``prose_fields`` are jointly normalised to unit
    length so that a long description does not outweigh the title.
    """

    key_fields: Sequence[str]
    prose_fields: Sequence[str]

    def weighted_tokens(self, postings: DataFrame, passthrough_col: str) -> DataFrame:
        """Return each posting's ``passthrough_col``, total weight (``mass``) and ``tokens`` as (token, weight) structs."""
        prose = array_distinct(_tokenize(concat_ws(" ", *self.prose_fields)))
        ngrams = array_distinct(
            concat(*(_unigrams_and_bigrams(field) for field in self.key_fields))
        )
        tokenized = postings.select(
            passthrough_col, prose.alias("prose"), ngrams.alias("phrases")
        )
        key_weight = lit(_ONE).cast("bigint")
        prose_weight = floor(_ONE / greatest(floor(sqrt(size("prose"))), lit(1)))
        total_weight = key_weight * size("phrases") + prose_weight * size("prose")
        weights = concat(
            array_repeat(key_weight, size("phrases")),
            array_repeat(prose_weight, size("prose")),
        )
        tokens = arrays_zip(
            concat("phrases", "prose").alias("token"), weights.alias("weight")
        )
        return tokenized.select(
            passthrough_col, total_weight.alias("mass"), tokens.alias("tokens")
        )


class _LabelGains:
    """An Arrow batch scorer that holds a subset of the labels and token gains in task memory."""

    def __init__(self, labels: pa.Table, token_gains: pa.Table) -> None:
        self._labels, self._prior, self._floor = (
            column.combine_chunks() for column in labels.sort_by("label")
        )
        self._tokens, gain_lists = (column.combine_chunks() for column in token_gains)
        self._widths = pc.list_value_length(gain_lists).to_numpy().astype(np.int64)
        self._label_of, self._gains = self._numbered(gain_lists)

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each posting's best label, its ``score``, and the summed ``odds`` of all labels relative to it."""
        for batch in batches:
            tokens = batch["tokens"].flatten()
            token_idx = (
                pc.index_in(tokens.field("token"), self._tokens)
                .fill_null(-1)
                .to_numpy()
            )
            row = pc.list_parent_indices(batch["tokens"]).to_numpy()
            weight = tokens.field("weight").to_numpy()
            row = row[token_idx >= 0]
            weight = weight[token_idx >= 0]
            token_idx = token_idx[token_idx >= 0]
            cumulative_cost = np.cumsum(
                np.bincount(row, self._widths[token_idx], len(batch))
                + len(self._labels)
            )
            for start, end in pairwise(
                [
                    *np.unique(cumulative_cost // _SUMS_AT_ONCE, return_index=True)[1],
                    len(batch),
                ]
            ):
                chunk = slice(*np.searchsorted(row, [start, end]))
                yield self._judge(
                    batch[start:end],
                    row[chunk] - start,
                    weight[chunk],
                    token_idx[chunk],
                )

    def _judge(
        self,
        batch: pa.RecordBatch,
        row: np.ndarray,
        weight: np.ndarray,
        token_idx: np.ndarray,
    ) -> pa.RecordBatch:
        num_labels = len(self._labels)
        widths = self._widths[token_idx]
        gain_idx = np.arange(widths.sum()) + np.repeat(
            np.cumsum(self._widths)[token_idx] - np.cumsum(widths), widths
        )
        gain_sums = np.zeros(len(batch) * num_labels, np.int64)
        weighted_gains = np.repeat(weight, widths) * self._gains[gain_idx]
        np.add.at(
            gain_sums,
            np.repeat(row * num_labels, widths) + self._label_of[gain_idx],
            weighted_gains,
        )
        joined_labels, joined_gains = self._numbered(batch["joined"])
        gain_sums[
            pc.list_parent_indices(batch["joined"]).to_numpy() * num_labels
            + joined_labels
        ] += joined_gains

        unseen_scores = np.outer(batch["mass"], self._floor) / _ONE
        scores = (
            self._prior.to_numpy()
            + unseen_scores
            + gain_sums.reshape(-1, num_labels) / _ONE**2
        )
        max_scores = scores.max(axis=1)
        predictions = [
            self._labels.take(scores.argmax(axis=1)),
            max_scores,
            np.exp(scores - max_scores[:, None]).sum(axis=1),
        ]
        return pa.record_batch(
            [batch["key"], *predictions], ["key", "label", "score", "odds"]
        )

    def _numbered(self, gain_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        labels, gains = gain_lists.flatten().flatten()
        return pc.index_in(labels, self._labels).to_numpy(), gains.to_numpy()


@dataclass(frozen=True)
class TextClassifier:
    """A trained model, stored as ``GAINS`` and ``LABELS`` tables. Both are empty if the training set was empty."""

    features: TextFeatures
    gains: DataFrame
    labels: DataFrame

    @classmethod
    def train(cls, examples: DataFrame, features: TextFeatures) -> TextClassifier:
        """Train a model to predict the string column ``label``."""
        tokens = features.weighted_tokens(examples, "label").select(
            "label", inline("tokens")
        )
        counts = write_and_read(
            tokens.groupBy("token", "label").agg(F.sum("weight").alias("weight"))
        )
        gain = F.round(log1p(col("weight") / (_ONE * _SMOOTHING)) * _ONE).cast("bigint")

        unseen_log_prob = -log(
            F.sum("weight") / (_ONE * _SMOOTHING) + _ASSUMED_VOCABULARY
        )
        priors = examples.groupBy("label").agg(log(F.count("*")).alias("prior"))
        labels = priors.join(
            counts.groupBy("label").agg(unseen_log_prob.alias("floor")), "label"
        )
        return cls(
            features, counts.select("token", "label", gain.alias("gain")), labels
        )

    def classify(self, postings: DataFrame, key: str) -> DataFrame:
        """Return the most likely label (``predicted``) and its probability (``confidence``) for each distinct ``key``.

        Ties go to the label that sorts first. An untrained model returns no rows.
        """
        tokenized = self.features.weighted_tokens(postings, key).withColumnRenamed(
            key, "key"
        )
        passes = max(math.ceil(self.labels.count() / HELD_LABELS), 1)
        pass_results = (
            self._contest(tokenized, pmod(xxhash64("label"), lit(passes)) == i)
            for i in range(passes)
        )
        candidates = reduce(DataFrame.union, pass_results)
        odds = col("odds") * exp(
            col("score") - F.max("score").over(Window.partitionBy("key"))
        )
        return (
            candidates.withColumn("odds", odds)
            .groupBy(col("key").alias(key))
            .agg(
                min_by("label", struct(-col("score"), "label")).alias("predicted"),
                F.round(1 / F.sum("odds"), 6).alias("confidence"),
            )
        )

    def _contest(self, listed: DataFrame, label_filter: Column) -> DataFrame:
        labels, (in_memory, overflow) = self.labels.filter(
            label_filter
        ).toArrow(), split_gains(self.gains.filter(label_filter))
        if count := overflow.count():
            matched = salted_skew_join(
                listed.select("key", inline("tokens")),
                overflow,
                ["token"],
                ["key"],
                ["label"],
                count,
            )
            gain_sums = matched.groupBy("key", "label").agg(
                F.sum(col("weight") * col("gain")).alias("gain")
            )
            listed = listed.join(
                gain_sums.groupBy("key").agg(_collect_gains().alias("joined")),
                "key",
                "left",
            )
        else:
            listed = listed.withColumn(
                "joined", lit(None).cast("array<struct<label string, gain bigint>>")
            )
        schema = f"{listed.select('key').schema.toDDL()}, label string, score double, odds double"
        scorer = _LabelGains(
            labels, in_memory.groupBy("token").agg(_collect_gains()).toArrow()
        )
        return listed.filter(lit(len(labels) > 0)).mapInArrow(scorer, schema)


def split_gains(gains: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the gains into those of the tokens with the most labels (at most ``HELD_GAINS`` rows) and the rest."""
    if gains.count() <= HELD_GAINS:
        return gains, gains.limit(0)
    gains = write_and_read(
        gains.withColumn("width", F.count("*").over(Window.partitionBy("token")))
    )
    widths, counts = zip(
        *sorted(gains.groupBy("width").count().collect(), reverse=True)
    )
    fits_in_memory = col("width") > next(
        width for width, total in zip(widths, accumulate(counts)) if total > HELD_GAINS
    )
    return gains.filter(fits_in_memory).drop("width"), gains.filter(
        ~fits_in_memory
    ).drop("width")


def _collect_gains() -> Column:
    return collect_list(struct("label", "gain"))
