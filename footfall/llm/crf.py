"""A linear-chain conditional random field with two labels, good and bad.

A line's log-odds of being good depend on its own features and those of its two neighbours. Adjacent
lines with the same label add the pairwise weight ``coupling``. With two labels, and with features
for the first and last line, this single parameter is as expressive as a full transition matrix.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from footfall.llm.fitting import minimize, sigmoid
from footfall.llm.words import offsets_to_parent_indices

# Bounds scores away from 0 and 1 so that a single mislabelled document cannot dominate the loss.
_LABEL_NOISE = 1e-3
_FINITE_DIFFERENCE_STEP = 1e-5


@dataclass(frozen=True)
class LineChains:
    """The lines of a batch of documents. Document ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    features: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @cached_property
    def owners(self) -> np.ndarray:
        """The document index of each line."""
        return offsets_to_parent_indices(self.offsets)

    @cached_property
    def followers(self) -> np.ndarray:
        """The indices of lines that have a predecessor in the same document."""
        return np.flatnonzero(np.diff(self.owners) == 0) + 1

    @cached_property
    def shares(self) -> np.ndarray:
        """Each line's length as a fraction of its document's length."""
        return self.lengths / self.totals(self.lengths)[self.owners]

    @cached_property
    def sweeps(self) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Line indices grouped by depth for the forward and backward passes, excluding depth 0."""
        line_indices = np.arange(len(self.lengths))
        forward_depths = line_indices - self.offsets[self.owners]
        backward_depths = self.offsets[self.owners + 1] - 1 - line_indices
        return _group_by_depth(forward_depths), _group_by_depth(backward_depths)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-line values by document."""
        return np.bincount(self.owners, values, len(self.offsets) - 1).astype(
            np.float64
        )


def _group_by_depth(depths: np.ndarray) -> list[np.ndarray]:
    return np.split(
        np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
    )[1:]


def forward_backward(
    chains: LineChains, log_odds: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probabilities that each line is good and that each adjacent pair shares a label."""
    forward = log_odds.copy()
    backward = log_odds.copy()
    for belief, sweep, step in zip(
        (forward, backward), chains.sweeps, (-1, 1), strict=True
    ):
        for line_indices in sweep:
            incoming = belief[line_indices + step]
            belief[line_indices] += np.logaddexp(incoming + coupling, 0) - np.logaddexp(
                incoming, coupling
            )
    left = forward[chains.followers - 1]
    right = backward[chains.followers]
    agreement_log_odds = (
        coupling + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
    )
    return sigmoid(forward + backward - log_odds), sigmoid(agreement_log_odds)


@dataclass(frozen=True)
class LineCrf:
    """A line CRF. ``weights`` has a row per feature and previous, current and next line columns."""

    weights: np.ndarray
    coupling: float

    def log_odds(self, chains: LineChains) -> np.ndarray:
        """Return each line's unary log-odds, computed from the features without coupling."""
        prev_scores, current_scores, next_scores = (chains.features @ self.weights).T
        result = current_scores.copy()
        successors = chains.followers
        result[successors] += prev_scores[successors - 1]
        result[successors - 1] += next_scores[successors]
        return result

    def marginals(self, chains: LineChains) -> np.ndarray:
        """Return the marginal probability that each line is good."""
        return forward_backward(chains, self.log_odds(chains), self.coupling)[0]

    def scores(self, chains: LineChains) -> np.ndarray:
        """Return the expected fraction of each document's length covered by good lines."""
        return np.clip(chains.totals(chains.shares * self.marginals(chains)), 0, 1)


def document_loss(
    model: LineCrf, chains: LineChains, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the document-level log loss and its gradient with respect to weights and coupling.

    Marginals are first derivatives of the log partition function, so their Jacobian is symmetric.
    One extra pass, with the log-odds perturbed along the loss gradient, therefore gives the full
    gradient (Domke, "Implicit Differentiation by Perturbation", 2010).
    """
    log_odds = model.log_odds(chains)
    marginals, agreement = forward_backward(chains, log_odds, model.coupling)
    scores = chains.totals(chains.shares * marginals)
    likelihoods = _LABEL_NOISE + (1 - 2 * _LABEL_NOISE) * np.where(
        labels, scores, 1 - scores
    )
    score_grad = (1 - 2 * _LABEL_NOISE) * np.where(labels, -1, 1) / likelihoods
    marginal_grad = score_grad[chains.owners] * chains.shares

    eps = _FINITE_DIFFERENCE_STEP / np.abs(marginal_grad).max(initial=1)
    perturbed_marginals, perturbed_agreement = forward_backward(
        chains, log_odds + eps * marginal_grad, model.coupling
    )
    line_grad = np.zeros((len(log_odds), 3))
    successors = chains.followers
    line_grad[:, 1] = (perturbed_marginals - marginals) / eps
    line_grad[successors - 1, 0] = line_grad[successors, 1]
    line_grad[successors, 2] = line_grad[successors - 1, 1]
    gradient = np.append(
        chains.features.T @ line_grad, (perturbed_agreement - agreement).sum() / eps
    )
    return float(-np.log(likelihoods).sum()), gradient


def fit_crf(chains: LineChains, labels: np.ndarray, penalty: float) -> LineCrf:
    """Fit the CRF on document-level labels, treating line labels as latent.

    A bad document may therefore contain good lines. ``penalty`` is the L2 regularisation strength.
    """

    def build_model(params: np.ndarray) -> LineCrf:
        return LineCrf(params[:-1].reshape(-1, 3), float(params[-1]))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = document_loss(build_model(params), chains, labels)
        return loss + penalty * params @ params / 2, gradient + penalty * params

    return build_model(
        minimize(objective, np.zeros(3 * chains.features.shape[1] + 1), tolerance=1e-4)
    )
