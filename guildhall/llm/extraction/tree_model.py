"""A tree-structured conditional random field that labels each node as content or non-content.

Each parent-child edge has one potential. The log-potential is 0 if neither node is content, and
otherwise linear in the child's features, with separate weights for the enter, stay and leave
transitions. On a tree, one upward and one downward pass of sum-product message passing give exact
marginals. Both passes are vectorised level by level across a batch of pages.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Self

import numpy as np

from guildhall.llm.extraction.features import FEATURES

# Mean of the Gaussian prior on the (enter, stay, leave) weights; zero for unlisted features.
# Training falls back to these values for features that never occur in the labelled pages.
PRIOR_WEIGHTS = {
    "bias": (-6, 0, -3),
    "is_marked_content": (1, 0, 0),
    "is_headline": (2, 2, 0),
    "is_core": (9, 0, 0),
    "is_densest": (1, 0, 0),
    "in_core": (0, 0.5, 0),
    "outside_core": (-1, -2, 0),
    "in_furniture": (-8, -10, 0),
    "in_link_list": (-4, -6, 0),
    "in_thread": (-3, -4, 0),
    "on_margin": (-3, -7, 0),
    "link_density": (-2, -1, 0),
    "prose_share": (1, 0, 0),
}
PRIOR_VARIANCE = 0.25
_STEPS, _FIRST_STEP = 40, 0.1
# Log-odds used to clamp a labelled node to its label.
_CERTAIN_LOG_ODDS = 50.0


@dataclass(frozen=True)
class Forest:
    """A batch of trees, stored as each node's parent (-1 for a root), depth and features."""

    parents: np.ndarray
    depths: np.ndarray
    features: np.ndarray

    @classmethod
    def join(cls, trees: Sequence[Self]) -> Self:
        """Concatenate trees into one forest, preserving node order."""
        sizes = np.array([len(tree.parents) for tree in trees])
        parents = np.concatenate([tree.parents for tree in trees])
        return cls(
            np.where(
                parents < 0, -1, parents + np.repeat(np.cumsum(sizes) - sizes, sizes)
            ),
            np.concatenate([tree.depths for tree in trees]),
            np.concatenate([tree.features for tree in trees], dtype=float),
        )

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, roots first."""
        return np.split(
            np.argsort(self.depths), np.cumsum(np.bincount(self.depths))[:-1]
        )


def _build_prior_weights() -> np.ndarray:
    return np.array([PRIOR_WEIGHTS.get(name, (0, 0, 0)) for name in FEATURES], float)


@dataclass(frozen=True)
class TreeModel:
    """A tree CRF with one row of (enter, stay, leave) weights per feature."""

    weights: np.ndarray = field(default_factory=_build_prior_weights)

    @classmethod
    def fit(cls, forest: Forest, labels: np.ndarray, prior: Self | None = None) -> Self:
        """Fit MAP weights to labels of 1 (content), -1 (non-content) or 0 (unlabelled).

        The likelihood gradient is the clamped minus the unclamped feature expectation. Rprop moves
        each weight along its gradient's sign, with a step size that grows until the sign flips.
        """
        mean = (prior or cls()).weights
        model = cls(mean)
        step_sizes = np.full(mean.shape, _FIRST_STEP)
        prev_direction = np.zeros(mean.shape)
        for _ in range(_STEPS):
            residuals = model.transitions(
                forest, labels * _CERTAIN_LOG_ODDS
            ) - model.transitions(forest)
            prior_gradient = (mean - model.weights) / PRIOR_VARIANCE
            direction = np.sign(forest.features.T @ residuals + prior_gradient)
            step_sizes *= np.where(direction * prev_direction < 0, 0.5, 1.2)
            model = cls(model.weights + direction * np.minimum(step_sizes, 1))
            prev_direction = direction
        return model

    def marginals(self, forest: Forest) -> np.ndarray:
        """Return the marginal probability that each node is content."""
        return self.transitions(forest)[:, :2].sum(axis=1)

    def transitions(
        self, forest: Forest, evidence: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Return the (enter, stay, leave) probabilities for the edge from each node's parent."""
        enter, stay, leave = (forest.features @ self.weights).T
        # The last entry is a sentinel parent for the roots and is never content.
        upward = np.zeros(len(enter) + 1)
        marginals = np.zeros(len(enter) + 1)
        upward[:-1] = evidence
        for level in reversed(forest.levels):
            subtree_log_odds = upward[level]
            content_message = np.logaddexp(leave[level], stay[level] + subtree_log_odds)
            non_content_message = np.logaddexp(0, enter[level] + subtree_log_odds)
            np.add.at(
                upward, forest.parents[level], content_message - non_content_message
            )

        p_enter = _sigmoid(enter + upward[:-1])
        p_stay = _sigmoid(stay + upward[:-1] - leave)
        for level in forest.levels:
            p_parent = marginals[forest.parents[level]]
            marginals[level] = (
                p_parent * p_stay[level] + (1 - p_parent) * p_enter[level]
            )
        p_parent = marginals[forest.parents]
        return np.column_stack(
            ((1 - p_parent) * p_enter, p_parent * p_stay, p_parent * (1 - p_stay))
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
