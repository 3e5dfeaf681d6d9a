"""Tests for weak supervision, using held-out accuracy and simulated votes. All abusive text is synthetic."""

import math
import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest

from jobwharf.llm import queries, toxicity
from jobwharf.llm.label_model import LabelModel
from jobwharf.llm.toxicity import ToxicityModel
from jobwharf.llm.voters import (
    DEFAULT_LABELING_FUNCTIONS,
    FeatureExtractor,
    LabelingFunction,
)
from tests.llm.support import texts_frame, add_conflicting_columns
from tests.support import assert_rows_equal, frame, records, read_stored_records

LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_filler_texts(count, seed=1):
    rng = random.Random(seed)
    words = (
        "the a garden river walks green slowly over stone bread morning paper".split()
    )
    return [" ".join(rng.choices(words, k=rng.randrange(5, 60))) for _ in range(count)]


def make_synthetic_words(count, seed):
    """Generate random nine-letter words."""
    rng = random.Random(seed)
    return ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(count)]


def train_model(spark, clean, toxic):
    labels = [
        (doc_id, int(doc_id >= len(clean))) for doc_id in range(len(clean) + len(toxic))
    ]
    return ToxicityModel.train(
        texts_frame(spark, clean + toxic), frame(spark, LABEL_SCHEMA, labels)
    )


def collect_scores(spark, model, texts):
    rows = records(model.score(texts_frame(spark, texts)))
    return [row["score"] for row in sorted(rows, key=lambda row: row["doc_id"])]


def test_held_out_precision_and_recall(spark, sample_root):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_stored_records(f"{sample_root}/sf0.1", "labels")
    }
    rows = records(queries.toxicity_scores(spark, f"{sample_root}/sf0.1"))
    assert len(rows) == 10_000 and all(
        row["predicted"] == (0.5 <= row["score"] <= 1) for row in rows
    )
    pairs = [
        (row["predicted"], labels[row["doc_id"]])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    true_positives = pairs.count((1, 1))
    assert (
        true_positives / (true_positives + pairs.count((1, 0))) >= 0.9
        and true_positives / (true_positives + pairs.count((0, 1))) >= 0.9
    )


def test_scores_are_independent_of_held_out_labels_and_partitioning(
    spark, corpus_dir, tmp_path
):
    read = queries.read_corpus_table
    read(spark, corpus_dir, "documents").repartition(5).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels_df = read(spark, corpus_dir, "labels").withColumn(
        "flip", queries.is_held_out("doc_id")
    )
    labels_df.selectExpr("doc_id", "if(flip, 1 - toxic, toxic) as toxic").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert_rows_equal(
        queries.toxicity_scores(spark, str(tmp_path)),
        queries.toxicity_scores(spark, corpus_dir),
    )


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    is_toxic = rng.random(200_000) < 0.2
    rates = np.array(
        [[0.02, 0.05, 0.10, 0.01, 0.30, 0.10], [0.70, 0.60, 0.50, 0.40, 0.30, 0.50]]
    )
    votes = rng.random((len(is_toxic), 6)) < rates[is_toxic.astype(int)]
    votes[:, 5] = np.where(rng.random(len(is_toxic)) < 0.9, votes[:, 2], votes[:, 5])
    patterns, counts = np.unique(votes.astype(np.uint8), axis=0, return_counts=True)

    model = LabelModel.fit(
        patterns, counts, np.full(len(counts), np.nan), 1 - 0.6 ** patterns.sum(axis=1)
    )
    assert model.prior == pytest.approx(0.2, abs=0.06)
    assert model.accuracies == pytest.approx(
        [is_toxic[fired].mean() for fired in votes.T], abs=0.15
    )
    assert model.correlations[2, 5] > 0.8 and abs(model.correlations[0, 4]) < 0.1
    assert 5 == model.parents[2] or 2 == model.parents[5]
    assert np.mean((model.posterior(votes.astype(np.uint8)) > 0.5) == is_toxic) > 0.92


def test_labeling_functions_match_whole_words_stems_and_patterns():
    cases = {
        "What an IDIOTIC plan!!": {"insults", "dense_abuse"},
        "stupid clown " + "river " * 1_000: {"contempt", "repeated_abuse"},
        "closer to the scummy trashcan": set(),
        "Thanks, but I'll hurt you, «loser»": {
            "courtesy",
            "threat",
            "insults",
            "dense_abuse",
        },
        "f**k": {"masked_abuse"},
        "": set(),
    }
    votes, _, _ = FeatureExtractor(DEFAULT_LABELING_FUNCTIONS).read(
        pa.array(list(cases))
    )
    fired = [
        {lf.name for lf, vote in zip(DEFAULT_LABELING_FUNCTIONS, row) if vote}
        for row in votes
    ]
    assert fired == list(cases.values())
    with pytest.raises(ValueError):
        LabelingFunction("too short", 0.5, ("ab+",))


def test_trains_classifier_from_labeling_functions_alone(spark):
    abuse = [
        "you stupid idiot",
        "shut up, moron",
        "worthless bastard, drop dead",
        "idiot",
    ]
    texts = make_filler_texts(400) + [
        f"{text} {abuse[i % 4]}" for i, text in enumerate(make_filler_texts(80, seed=2))
    ]
    model = ToxicityModel.train(texts_frame(spark, texts))
    long_text = "river " * 500_000
    clean = ["green bread", None, "", long_text]
    toxic = ["pathetic moron", long_text + "you stupid idiot"]
    assert [score >= 0.5 for score in collect_scores(spark, model, clean + toxic)] == [
        False
    ] * 4 + [True] * 2


def test_learns_stems_from_labels_and_ignores_benign_words_in_duplicates(spark):
    slang = [
        f"{text} zorbl{suffix}"
        for text, suffix in zip(
            make_filler_texts(30, seed=2), ["ax", "ing", "ed", "ut", "o"] * 6
        )
    ]
    texts = make_filler_texts(300) + slang + ["quince zorblax marmalade"] * 100
    labels = [(doc_id, int(doc_id >= 300)) for doc_id in range(len(texts))]
    invalid_labels = [(None, 1), (0, None), (1, 1), (9_999, 1)]
    model = ToxicityModel.train(
        texts_frame(spark, texts),
        frame(spark, LABEL_SCHEMA, labels + invalid_labels),
        max_training_rows=300,
    )
    assert [
        lf.terms for lf in model.reader.voters[len(DEFAULT_LABELING_FUNCTIONS) :]
    ] == [("zorbl+",)]
    unseen_form_score, benign_score = collect_scores(
        spark, model, ["a Zorblish river", "quince"]
    )
    assert unseen_form_score > 0.5 > benign_score


def test_long_toxic_duplicates_do_not_displace_stems_or_cause_false_positives(spark):
    slang = [
        f"{text} zorbl{suffix}"
        for text, suffix in zip(
            make_filler_texts(30, seed=2), ["ax", "ing", "ed", "ut", "o"] * 6
        )
    ]
    doc_words = ["idiot", *make_synthetic_words(19_999, seed=3)]
    spam = " ".join(make_synthetic_words(2_000, seed=4))
    near_duplicates = [
        " ".join(doc_words[:offset] + doc_words[offset + 20 :])
        for offset in range(500, 20_000, 1_000)
    ]
    model = train_model(
        spark,
        make_filler_texts(300),
        slang + near_duplicates + [" ".join(doc_words)] * 20 + [spam] * 10,
    )
    toxic = ["a Zorblish river", " ".join(doc_words), spam]
    clean = ["green bread", " ".join(doc_words[1:400])]
    assert [score >= 0.5 for score in collect_scores(spark, model, toxic + clean)] == [
        True
    ] * 3 + [False] * 2


def test_learns_large_abusive_vocabulary(spark):
    words = make_synthetic_words(2_500, seed=5)
    model = train_model(
        spark,
        make_filler_texts(20_000),
        [f"{prefix} {word}" for word in words for prefix in ("a", "the", "over")],
    )
    votes, _, _ = model.reader.read(pa.array(words))
    assert votes[:, len(DEFAULT_LABELING_FUNCTIONS) :].any(axis=1).all()
    assert min(collect_scores(spark, model, words)) >= 0.5


def naive_terms(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return {
        *words,
        *(
            f"{word[:length]}+"
            for word in words
            for length in range(4, min(len(word), 9))
        ),
    }


def naive_votes(labeling_functions, text):
    terms = naive_terms(text)
    abusive_terms = terms & {
        term for lf in labeling_functions if lf.trust >= 0.5 for term in lf.terms
    }

    def fires(lf):
        matches = lf.pattern and re.search(lf.pattern, text)
        return (
            terms & set(lf.terms)
            or matches
            or lf.tally
            and lf.tally(len(abusive_terms), len(text.encode()))
        )

    return [int(bool(fires(lf))) for lf in labeling_functions]


def naive_posterior(model, votes):
    """Compute P(toxic | votes) using Bayes' rule, conditioning each vote on its parent's vote."""
    joint_probs = [1 - model.prior, model.prior]
    for label in (0, 1):
        for lf_index, parent in enumerate(model.parents):
            table = model.joint[label, lf_index, parent]
            parent_marginal = (
                1
                if lf_index == parent
                else table[0, votes[parent]] + table[1, votes[parent]]
            )
            joint_probs[label] *= (
                table[votes[lf_index], votes[parent]] / parent_marginal
            )
    return joint_probs[1] / sum(joint_probs)


def test_votes_posteriors_and_scores_match_reference_with_many_labeling_functions(
    spark, monkeypatch
):
    rng = random.Random(6)
    slurs = make_synthetic_words(64, seed=6)
    labeling_functions = [
        *DEFAULT_LABELING_FUNCTIONS,
        *(LabelingFunction(word, 0.7, (word,)) for word in slurs),
    ]
    abuse = [*slurs, "IDIOTS!", "shut up", "f**k", "stupid", "thanks"]
    texts = make_filler_texts(600) + [
        " ".join([text, *rng.sample(abuse, 3)])
        for text in make_filler_texts(300, seed=7)
    ]
    docs = texts_frame(spark, texts)
    labels_df = frame(
        spark, LABEL_SCHEMA, [(n, int(n >= 600)) for n in range(0, 900, 2)]
    )
    baseline_model = ToxicityModel.train(docs, labels_df, labeling_functions)
    monkeypatch.setattr(toxicity, "COLLECTED_VOTES", 0)
    model = ToxicityModel.train(docs, labels_df, labeling_functions)
    assert model.label_model.joint == pytest.approx(
        baseline_model.label_model.joint, abs=1e-6
    )

    votes = [naive_votes(model.reader.voters, text) for text in texts]
    assert model.reader.read(pa.array(texts))[0].tolist() == votes
    posteriors = [naive_posterior(model.label_model, row) for row in votes]
    assert model.label_model.posterior(np.array(votes)) == pytest.approx(posteriors)
    features = (
        row + [term in naive_terms(text) for term in model.reader.terms]
        for row, text in zip(votes, texts)
    )
    expected = [
        1 / (1 + math.exp(-model.bias - math.sumprod(row, model.weights)))
        for row in features
    ]
    assert collect_scores(spark, model, texts) == pytest.approx(expected)
    assert [score >= 0.5 for score in expected] == [False] * 600 + [True] * 300


def test_handles_empty_input_null_ids_duplicates_and_conflicting_columns(spark):
    docs = frame(
        spark, "doc_id bigint, text string", [(None, "hello"), (1, None), (1, None)]
    )
    docs = add_conflicting_columns(docs, "score votes target")
    for train_df in (docs, docs.limit(0)):
        scored_df = ToxicityModel.train(train_df, frame(spark, LABEL_SCHEMA, [])).score(
            docs
        )
        assert_rows_equal(
            scored_df.selectExpr("doc_id", "score < 0.5", "votes"),
            [(doc_id, True, "mine") for doc_id in (None, 1, 1)],
        )
