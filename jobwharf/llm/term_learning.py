"""Learn lexicons and classifier weights from the feature sets of a bounded sample."""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import numpy as np

from jobwharf.llm.label_model import sigmoid
from jobwharf.llm.voters import FeatureExtractor, LabelingFunction, noisy_or_prior

# Thresholds for a candidate term: the number of toxic documents containing it, and the toxic fraction of its documents.
MIN_SUPPORT, MIN_PRECISION = 2.5, 0.7

# Fewer than 1 in 10,000 terms occur by chance in this many unrelated toxic documents and no clean ones.
_COMPANION_SUPPORT = 5
_COMPANION_CONTEXTS = 3
_COMPANION_PRECISION = 0.8
_STEPS = 500
_STEP_SIZE = 2.0
_L1 = 0.25
_L2 = 0.01


class TrainingExamples(NamedTuple):
    """The distinct feature sets of a sample, with ``example`` and ``feature`` as sparse (COO) row and column indices.

    ``groups`` and ``toxic_groups`` are the deduplicated versions of the ``documents`` and ``toxic`` counts.
    """

    example: np.ndarray
    feature: np.ndarray
    votes: np.ndarray
    documents: np.ndarray
    toxic: np.ndarray
    groups: np.ndarray
    toxic_groups: np.ndarray


def induce_labeling_functions(
    examples: TrainingExamples, extractor: FeatureExtractor
) -> list[LabelingFunction]:
    """Learn lexicons covering what existing labeling functions miss: one per term form, plus co-occurring words."""
    feature_names = [""] * len(extractor.voters) + extractor.terms
    existing_terms = {
        term for labeling_fn in extractor.voters for term in labeling_fn.terms
    }
    known_mask = np.array([name in existing_terms for name in feature_names])
    lexicons = defaultdict(list)
    for idx in _select_covering_features(examples, extractor, feature_names):
        lexicons[
            (
                f"stems_{len(feature_names[idx]) - 1}"
                if "+" in feature_names[idx]
                else "words"
            )
        ].append(feature_names[idx])
        known_mask[idx] = True
    # A stem that adds no coverage is only a prefix of known words, e.g. 'path' in 'pathetic'.
    stems = tuple(
        name[:-1]
        for name, is_known in zip(feature_names, known_mask)
        if is_known and name.endswith("+")
    )
    words = (
        feature_names[idx]
        for idx in _find_cooccurring_features(examples, known_mask)
        if not feature_names[idx].endswith("+")
    )
    lexicons["companions"] = [
        word for word in words if word and not word[:-1].startswith(stems)
    ]
    return [
        LabelingFunction(f"learned_{form}", MIN_PRECISION, tuple(terms))
        for form, terms in sorted(lexicons.items())
        if terms
    ]


def _select_covering_features(
    examples: TrainingExamples, extractor: FeatureExtractor, feature_names: list[str]
) -> list[int]:
    """Select terms by greedy set cover, scoring uncovered documents as +1 if toxic and -2 if clean.

    Terms are ranked on deduplicated counts. Selection stops when no term covers enough documents.
    """
    (
        example_ids,
        feature_ids,
        votes,
        doc_counts,
        toxic_counts,
        group_counts,
        toxic_group_counts,
    ) = examples
    # Break ties in favour of longer terms, which are less likely to overmatch on unseen documents.
    tiebreaker = np.array(
        [
            -1 / (len(name.rstrip("+")) + 100) if name else -np.inf
            for name in feature_names
        ]
    )
    doc_scores = 3 * toxic_counts - 2 * doc_counts
    dedup_scores = 3 * toxic_group_counts - 2 * group_counts
    is_uncovered = noisy_or_prior(votes, extractor.voters) < 0.5
    selected = []
    while True:
        example_ids, feature_ids = (
            example_ids[is_uncovered[example_ids]],
            feature_ids[is_uncovered[example_ids]],
        )
        gains, dedup_gains = (
            np.bincount(feature_ids, scores[example_ids], extractor.width)
            for scores in (doc_scores, dedup_scores)
        )
        candidates = np.flatnonzero(
            (gains + tiebreaker >= MIN_SUPPORT) & (dedup_gains > 0)
        )
        if not len(candidates):
            return selected
        selected.append(candidates[(dedup_gains + tiebreaker)[candidates].argmax()])
        is_uncovered[example_ids[feature_ids == selected[-1]]] = False


def _find_cooccurring_features(
    examples: TrainingExamples, known_mask: np.ndarray
) -> np.ndarray:
    """Find new features that occur mostly in toxic documents, alongside many distinct sets of known features.

    This excludes words from a heavily duplicated toxic text, since they always appear in the same context.
    """
    example_ids = examples.example
    feature_ids = examples.feature
    group_counts = examples.groups
    toxic_counts = examples.toxic_groups
    feature_hashes = (
        np.random.default_rng(0).integers(1, 2**32, len(known_mask)) * known_mask
    )
    _, context_ids = np.unique(
        np.bincount(example_ids, feature_hashes[feature_ids], len(toxic_counts)),
        return_inverse=True,
    )
    pairs, pair_ids = np.unique(
        feature_ids.astype(np.int64) << 32 | context_ids[example_ids],
        return_inverse=True,
    )
    support_sq_sum = np.bincount(
        pairs >> 32,
        np.bincount(pair_ids, toxic_counts[example_ids]) ** 2,
        len(known_mask),
    )
    support, total = (
        np.bincount(feature_ids, counts[example_ids], len(known_mask))
        for counts in (toxic_counts, group_counts)
    )
    is_predictive = support >= np.maximum(
        _COMPANION_SUPPORT, _COMPANION_PRECISION * total
    )
    return np.flatnonzero(
        is_predictive
        & (support**2 >= _COMPANION_CONTEXTS * support_sq_sum)
        & ~known_mask
    )


def fit_classifier(
    examples: TrainingExamples, num_features: int
) -> tuple[np.ndarray, float]:
    """Fit logistic regression on soft labels with proximal AdaGrad. L1 keeps uninformative terms at exactly 0."""
    example_ids, feature_ids, _, doc_counts, toxic_counts, *_ = examples
    weights = np.zeros(num_features)
    grad_sq_sum = np.ones(num_features)
    bias = float(
        np.log((toxic_counts.sum() + 1) / (doc_counts.sum() - toxic_counts.sum() + 9))
    )
    for _ in range(_STEPS if len(doc_counts) else 0):
        probabilities = sigmoid(
            bias + np.bincount(example_ids, weights[feature_ids], len(doc_counts))
        )
        errors = doc_counts * probabilities - toxic_counts
        gradient = (
            np.bincount(feature_ids, errors[example_ids], num_features) + _L2 * weights
        )
        grad_sq_sum += gradient**2
        step_sizes = _STEP_SIZE / np.sqrt(grad_sq_sum)
        updated_weights = weights - step_sizes * gradient
        weights = np.sign(updated_weights) * np.maximum(
            np.abs(updated_weights) - step_sizes * _L1, 0
        )
        bias -= 4 * float(errors.sum() / doc_counts.sum())
    return weights, bias
