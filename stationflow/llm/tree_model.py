"""Tree-structured conditional random field (CRF) with exact marginals from sum-product message passing.

Each node is labelled *wrapper* (encloses the article), *content* or *boilerplate*. The pairwise potential between
parent and child states is log-linear in the child's features. Content cannot contain a wrapper, and boilerplate can
only contain boilerplate. Evidence therefore propagates both down (e.g. from a comment section to its paragraphs) and
up (from paragraphs to their ancestors).
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

WRAPPER, CONTENT, BOILERPLATE = range(3)
# Parent-child state pairs with learned weights. The boilerplate-boilerplate pair has a fixed potential of 1.
_PARENT_STATES = [WRAPPER, WRAPPER, WRAPPER, CONTENT, CONTENT]
_CHILD_STATES = [WRAPPER, CONTENT, BOILERPLATE, CONTENT, BOILERPLATE]
_LBFGS_HISTORY_SIZE = 12


@dataclass(frozen=True)
class Forest:
    """A batch of trees with one row per node. Roots have depth 0 and parent -1, which is treated as a wrapper."""

    parents: np.ndarray
    depths: np.ndarray
    features: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        return np.split(
            np.argsort(self.depths, kind="stable"),
            np.bincount(self.depths).cumsum()[:-1],
        )


@dataclass(frozen=True)
class TreeModel:
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        forest: Forest,
        states: np.ndarray,
        l2_penalty: float = 1.0,
        max_iter: int = 80,
    ) -> "TreeModel":
        """Fit the weights by maximising the L2-regularised log-likelihood of ``states``."""
        parent_states = np.append(states, WRAPPER)[forest.parents]
        observed = forest.features.T @ (
            (parent_states[:, None] == _PARENT_STATES)
            & (states[:, None] == _CHILD_STATES)
        )

        def loss(flat_weights: np.ndarray) -> tuple[float, np.ndarray]:
            weights = flat_weights.reshape(observed.shape)
            marginals, log_partition = cls(weights).infer(forest)
            expected = forest.features.T @ marginals[:, _PARENT_STATES, _CHILD_STATES]
            value = (
                log_partition
                - (weights * observed).sum()
                + l2_penalty / 2 * (flat_weights @ flat_weights)
            )
            return value, (expected - observed + l2_penalty * weights).ravel()

        return cls(
            _minimise(loss, np.zeros(observed.size), max_iter).reshape(observed.shape)
        )

    def content_marginals(self, forest: Forest) -> np.ndarray:
        return self.infer(forest)[0][:, :, CONTENT].sum(axis=1)

    def log_potentials(self, forest: Forest) -> np.ndarray:
        """Return log potentials indexed by ``[node, parent_state, node_state]``."""
        potentials = np.full((len(forest.parents), 3, 3), -np.inf)
        potentials[:, _PARENT_STATES, _CHILD_STATES] = forest.features @ self.weights
        potentials[:, BOILERPLATE, BOILERPLATE] = 0
        return potentials

    def infer(self, forest: Forest) -> tuple[np.ndarray, float]:
        """Return each node's (parent state, node state) marginals and the forest's log partition function."""
        pairwise = self.log_potentials(forest)
        # The extra last row is a virtual parent shared by all roots.
        upward_messages = np.zeros((len(pairwise) + 1, 3))
        for level in reversed(forest.levels):
            scores = pairwise[level] + upward_messages[level, None, :]
            max_score = np.maximum(
                np.maximum(scores[..., 0], scores[..., 1]), scores[..., 2]
            )
            exp_scores = np.exp(scores - max_score[..., None])
            total = exp_scores[..., 0] + exp_scores[..., 1] + exp_scores[..., 2]
            pairwise[level] = exp_scores / total[..., None]
            np.add.at(upward_messages, forest.parents[level], max_score + np.log(total))

        beliefs = np.zeros_like(upward_messages)
        beliefs[-1, WRAPPER] = 1
        for level in forest.levels:
            pairwise[level] = joint = (
                pairwise[level] * beliefs[forest.parents[level], :, None]
            )
            beliefs[level] = joint[:, 0] + joint[:, 1] + joint[:, 2]
        return pairwise, upward_messages[-1, WRAPPER]


def _minimise(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search. ``loss`` must be strictly convex and return ``(value, gradient)``."""
    value, gradient = loss(params)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(max_iter):
        if np.abs(gradient).max() < 1e-4:
            break
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
        for step, grad_diff in history:
            direction += step * (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            )

        while (trial := loss(params + direction))[0] > value + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        if trial[0] >= value:
            break
        history = [*history, (direction, trial[1] - gradient)][-_LBFGS_HISTORY_SIZE:]
        params, (value, gradient) = params + direction, trial
    return params
