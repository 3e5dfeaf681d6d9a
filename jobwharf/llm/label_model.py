"""Generative label model that infers a document's latent label from the votes of labelling functions (voters).

Conditional on the label, voter dependencies form a tree that maximises mutual information (Chow and Liu, 1968),
so highly correlated voters count roughly once. The tree structure and its parameters are estimated jointly by
expectation maximisation (EM), as in data programming (Ratner et al., NeurIPS 2016).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

# Cap the total weight of unlabelled documents at this many labelled documents (Nigam et al., 2000).
_UNLABELLED_WEIGHT = 100.0
# Weight of the initial estimates, which determine which class is toxic when there are no labels.
_PRIOR_WEIGHT = 1.0
_SMOOTHING = 0.02
_MAX_STEPS = 100


class VotePatterns(NamedTuple):
    """Aggregated ``votes``. Each row represents ``counts`` documents with the same label: 0, 1 or NaN (unlabelled)."""

    votes: np.ndarray
    counts: np.ndarray
    labels: np.ndarray
    guesses: np.ndarray


@dataclass(frozen=True)
class LabelModel:
    prior: float
    joint: (
        np.ndarray
    )  # [label, i, j, a, b]: P(voter i votes a, voter j votes b | label).
    parents: (
        np.ndarray
    )  # Each voter's parent in the dependency tree; the root is its own parent.

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        initial_probs: np.ndarray,
    ) -> LabelModel:
        """Fit the model to in-memory ``VotePatterns`` arrays."""
        return cls.fit_in_parts(
            lambda compute_stats: compute_stats(
                VotePatterns(votes, counts, labels, initial_probs)
            )
        )

    @classmethod
    def fit_in_parts(
        cls, aggregate: Callable[[Callable[[VotePatterns], np.ndarray]], np.ndarray]
    ) -> LabelModel:
        """Fit the model to partitioned data. ``aggregate`` must apply a function to each partition and sum the results.

        EM is initialised from ``guesses``. Unlabelled documents are down-weighted relative to labelled ones, so
        a large corpus cannot make the classes converge on an unrelated split, such as by language.
        """
        num_docs, num_unlabelled = aggregate(
            lambda part: np.array(
                [part.counts.sum(), part.counts @ np.isnan(part.labels)]
            )
        )
        weights = np.array(
            [
                1,
                min(_UNLABELLED_WEIGHT / max(num_unlabelled, 1), 1),
                _PRIOR_WEIGHT / max(num_docs, 1),
            ]
        )
        weights *= num_docs / max(
            weights @ [num_docs - num_unlabelled, num_unlabelled, num_docs], 1
        )

        model, previous_masses = None, 0
        for _ in range(_MAX_STEPS):
            masses = aggregate(partial(_expected_masses, weights, model)).reshape(2, -1)
            model = cls._from_masses(*masses)
            if np.allclose(masses, previous_masses, rtol=1e-6, atol=1e-6):
                break
            previous_masses = masses
        return model

    @classmethod
    def _from_masses(
        cls, clean_masses: np.ndarray, toxic_masses: np.ndarray
    ) -> LabelModel:
        prior = (toxic_masses[0] + 1) / (clean_masses[0] + toxic_masses[0] + 10)
        joint = np.array(
            [
                _pairwise_joint_probabilities(clean_masses),
                _pairwise_joint_probabilities(toxic_masses),
            ]
        )
        marginal_product = joint.sum(axis=4, keepdims=True) * joint.sum(
            axis=3, keepdims=True
        )
        mutual_info = np.tensordot(
            [1 - prior, prior],
            (joint * np.log(joint / marginal_product)).sum(axis=(3, 4)),
            1,
        )
        return cls(prior, joint, _maximum_spanning_tree(mutual_info))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the toxic class for each row of ``votes``."""
        log_odds = np.full(len(votes), np.log(self.prior / (1 - self.prior)))
        for voter, parent in enumerate(self.parents):
            pair_probs = self.joint[:, voter, parent]
            clean_probs, toxic_probs = (
                pair_probs
                if parent == voter
                else pair_probs / pair_probs.sum(axis=1, keepdims=True)
            )
            log_odds += np.log(toxic_probs / clean_probs)[
                votes[:, voter], votes[:, parent]
            ]
        return sigmoid(log_odds)

    @property
    def fire_rates(self) -> np.ndarray:
        """Each voter's positive rate on clean documents (row 0) and toxic documents (row 1)."""
        return np.diagonal(self.joint[..., 1, 1], axis1=1, axis2=2)

    @property
    def accuracies(self) -> np.ndarray:
        """Each voter's precision: P(toxic | positive vote)."""
        false_positives, true_positives = self.fire_rates * [
            [1 - self.prior],
            [self.prior],
        ]
        return true_positives / (false_positives + true_positives)

    @property
    def correlations(self) -> np.ndarray:
        """Pairwise voter correlations, conditional on the label."""
        rates = self.fire_rates
        class_covariances = (
            self.joint[..., 1, 1] - rates[:, :, None] * rates[:, None, :]
        )
        covariance = np.tensordot([1 - self.prior, self.prior], class_covariances, 1)
        return covariance / np.sqrt(np.outer(np.diag(covariance), np.diag(covariance)))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _expected_masses(
    weights: np.ndarray, model: LabelModel | None, part: VotePatterns
) -> np.ndarray:
    """Compute E-step statistics per class (clean, then toxic): total mass and weighted positive-vote co-occurrences."""
    has_label = ~np.isnan(part.labels)
    weighted_counts = weights[:, None] * [
        part.counts * has_label,
        part.counts * ~has_label,
        part.counts,
    ]
    posterior = model.posterior(part.votes) if model else part.guesses
    toxic_mass = (
        weighted_counts * [np.nan_to_num(part.labels), posterior, part.guesses]
    ).sum(axis=0)
    class_masses = np.maximum(weighted_counts.sum(axis=0) - toxic_mass, 0), toxic_mass
    return np.concatenate(
        [
            np.append(mass.sum(), (part.votes.T * mass) @ part.votes)
            for mass in class_masses
        ]
    )


def _pairwise_joint_probabilities(masses: np.ndarray) -> np.ndarray:
    total_mass = masses[0]
    both = masses[1:].reshape(math.isqrt(len(masses) - 1), -1)
    first_only = np.diag(both)[:, None] - both
    second_only = np.diag(both)[None, :] - both
    contingency = (
        np.maximum(
            [
                [total_mass - both - first_only - second_only, second_only],
                [first_only, both],
            ],
            0,
        )
        + _SMOOTHING
    )
    return np.moveaxis(contingency / contingency.sum(axis=(0, 1)), (0, 1), (2, 3))


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree rooted at node 0, using Prim's algorithm."""
    parents = np.zeros(len(weights), int)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        candidate_weights = np.where(~in_tree[:, None] & in_tree, weights, -np.inf)
        node, parent = np.unravel_index(
            candidate_weights.argmax(), candidate_weights.shape
        )
        parents[node], in_tree[node] = parent, True
    return parents
