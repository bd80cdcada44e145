"""A linear-chain conditional random field (CRF) with binary labels.

Sequences are concatenated into one array, with one feature row per item, and are processed as
a batch. An item's label depends on its own features, on those of both its neighbours,
and on the adjacent labels (Lafferty et al., "Conditional random fields", 2001).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from pitchlab.llm.training import minimize_with_adam

TRAINING_STEPS = 150
LEARNING_RATE = 0.1
# L2 penalty: the inverse variance of the Gaussian prior on every weight.
PENALTY = 1.0


def _iter_step_indices(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the item indices of all sequences at each time step, starting from the second."""
    ends = np.cumsum(lengths)
    indices = ends - lengths + 1
    while (is_active := indices < ends).any():
        indices = indices[is_active]
        ends = ends[is_active]
        yield indices
        indices = indices + 1


def _has_previous(lengths: np.ndarray) -> np.ndarray:
    """Return the indices of items that are not first in their sequence."""
    starts = np.repeat(np.cumsum(lengths) - lengths, lengths)
    return np.flatnonzero(np.arange(len(starts)) > starts)


def _propagate_belief(belief: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Propagate one label's log-odds through the transition scores to the next label."""
    to_one = np.logaddexp(transitions[0, 1], belief + transitions[1, 1])
    return to_one - np.logaddexp(transitions[0, 0], belief + transitions[1, 0])


@dataclass(frozen=True)
class ChainCrf:
    """The parameters of a linear-chain CRF.

    Attributes:
        centre: The per-feature offset subtracted during standardisation.
        spread: The per-feature scale that the centred features are divided by.
        weights: One column each for the features of the previous, current and next item.
        bias: The log-odds of label 1 for average features.
        transitions: Transition scores, indexed by label and next label.
    """

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute each item's emission score for label 1 from its own and adjacent features."""
        scaled_weights = self.weights / self.spread[:, None]
        as_previous, as_current, as_next = (
            features @ scaled_weights - self.centre @ scaled_weights
        ).T
        scores = as_current + self.bias
        non_first = _has_previous(lengths)
        scores[non_first] += as_previous[non_first - 1]
        scores[non_first - 1] += as_next[non_first]
        return scores

    def _messages(
        self, emissions: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward and return each item's two incoming messages as log-odds."""
        forward, backward = np.zeros((2, len(emissions)))
        directions = (
            (forward, emissions, lengths, self.transitions),
            (backward[::-1], emissions[::-1], lengths[::-1], self.transitions.T),
        )
        for message, scores, seq_lengths, transitions in directions:
            for indices in _iter_step_indices(seq_lengths):
                message[indices] = _propagate_belief(
                    message[indices - 1] + scores[indices - 1], transitions
                )
        return forward, backward

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for every item in sequences of the given lengths."""
        emissions = self.emissions(features, lengths)
        return _sigmoid(emissions + sum(self._messages(emissions, lengths)))

    def gradients(
        self, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return penalised negative log-likelihood gradients for weights, bias and transitions."""
        emissions = self.emissions(features, lengths)
        non_first = _has_previous(lengths)
        forward, backward = self._messages(emissions, lengths)
        errors = np.zeros((len(labels), 3))
        errors[:, 1] = _sigmoid(emissions + forward + backward) - labels
        errors[non_first - 1, 0] = errors[non_first, 1]
        errors[non_first, 2] = errors[non_first - 1, 1]
        weight_grads = features.T @ errors - np.outer(self.centre, errors.sum(axis=0))

        pair_scores = np.repeat(self.transitions[:, :, None], len(non_first), axis=2)
        pair_scores[1, :] += (emissions + forward)[non_first - 1]
        pair_scores[:, 1] += (emissions + backward)[non_first]
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=(0, 1)))
        expected = (pair_scores / pair_scores.sum(axis=(0, 1))).sum(axis=2)
        observed = np.bincount(
            2 * labels[non_first - 1] + labels[non_first], minlength=4
        ).reshape(2, 2)
        return (
            weight_grads / self.spread[:, None] + PENALTY * self.weights,
            errors[:, 1].sum() + PENALTY * self.bias,
            expected - observed + PENALTY * self.transitions,
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_crf(features: np.ndarray, labels: np.ndarray, lengths: np.ndarray) -> ChainCrf:
    """Fit a CRF by penalised maximum likelihood. With no data, both labels stay equally likely."""
    samples = features if len(features) else np.zeros((1, features.shape[1]))
    crf = ChainCrf(
        centre=samples.mean(axis=0),
        spread=samples.std(axis=0) + 0.01,
        weights=np.zeros((features.shape[1], 3)),
        bias=np.zeros(1),
        transitions=np.zeros((2, 2)),
    )
    parameters = crf.weights, crf.bias, crf.transitions
    minimize_with_adam(
        parameters,
        lambda: crf.gradients(features, labels, lengths),
        TRAINING_STEPS,
        LEARNING_RATE,
    )
    return crf
