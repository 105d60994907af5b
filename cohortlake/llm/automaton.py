"""A backoff n-gram model as a weighted automaton with failure arcs.

Each state is a history seen in training. An arc consumes one token and is weighted by its smoothed
log10 probability. If a state has no arc for a token, its failure arc applies the backoff weight and
transitions to the next shorter history (Allauzen, Mohri and Roark, "Generalized algorithms for
constructing statistical language models", 2003).
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

_ROOT = 0
_LANE_TOKENS = 128


@dataclass(frozen=True)
class NGrams:
    """The n-grams of one order, as parallel arrays.

    ``label`` is the last token. ``prefix`` and ``suffix`` index the (n-1)-grams formed by dropping
    the last and first token, respectively. ``mass`` and ``successors`` are the total count and the
    number of distinct (n+1)-grams that extend the n-gram; both are None for the highest order.
    """

    label: np.ndarray
    prefix: np.ndarray
    suffix: np.ndarray
    count: np.ndarray
    mass: np.ndarray | None
    successors: np.ndarray | None


class BackoffAutomaton:
    """An n-gram automaton with interpolated absolute discounting, built from unigrams upwards.

    The root has an arc for every unigram, seen in training or not, so backoff always terminates.
    """

    def __init__(
        self,
        orders: Iterable[NGrams],
        discounts: Sequence[float],
        vocabulary: int,
        mass: int,
    ):
        self._memory = len(discounts) - 1
        # Statistics for the previous order, initialized to the empty history.
        history_counts = np.array([mass])
        successors = np.array([vocabulary])
        probability = np.array([1 / (vocabulary + 1)])
        state = np.array([_ROOT], np.int32)
        arcs = []
        failure_arcs = [(state, np.zeros(1))]
        state_count = 1

        for n, ngrams in enumerate(orders):
            discounted = (
                np.maximum(ngrams.count - discounts[n], 0)
                / np.maximum(history_counts, 1)[ngrams.prefix]
            )
            backoff = _compute_backoff_weights(discounts[n], history_counts, successors)
            probability = (
                discounted + backoff[ngrams.prefix] * probability[ngrams.suffix]
            )
            source = state[ngrams.prefix]
            state = state[ngrams.suffix]
            if ngrams.mass is not None:
                history_counts = ngrams.mass
                successors = ngrams.successors
                is_state = history_counts > 0
                weights = np.log10(
                    _compute_backoff_weights(
                        discounts[n + 1], history_counts, successors
                    )[is_state]
                )
                failure_arcs.append((state[is_state], weights))
                state[is_state] = state_count + np.arange(len(weights))
                state_count += len(weights)
            is_arc = (ngrams.count > 0) | (n == 0)
            keys = _compute_arc_keys(source[is_arc], ngrams.label[is_arc])
            arcs.append((keys, state[is_arc], np.log10(probability[is_arc])))

        keys, self._arc_target, self._arc_weight = map(np.concatenate, zip(*arcs))
        self._arcs = pd.Index(keys)
        self._failure_target, self._failure_weight = map(
            np.concatenate, zip(*failure_arcs)
        )

    def step(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per state and return the next states and log10 probabilities."""
        states, weights = states.copy(), np.zeros(len(states))
        arcs = self._arcs.get_indexer(_compute_arc_keys(states, labels))
        while len(unmatched := np.flatnonzero(arcs < 0)):
            weights[unmatched] += self._failure_weight[states[unmatched]]
            states[unmatched] = self._failure_target[states[unmatched]]
            arcs[unmatched] = self._arcs.get_indexer(
                _compute_arc_keys(states[unmatched], labels[unmatched])
            )
        return self._arc_target[arcs], weights + self._arc_weight[arcs]

    def traverse(self, labels: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given the preceding tokens.

        The stream is split into chunks (lanes) for vectorized scoring. A state depends only on the
        last few tokens, so warming up each lane on the tokens before it matches a sequential scan.
        """
        starts = np.arange(0, len(labels), _LANE_TOKENS)
        states = np.full(len(starts), _ROOT, np.int32)
        weights = np.empty((len(starts), _LANE_TOKENS))
        for offset in range(-self._memory, _LANE_TOKENS):
            states, step_weights = self.step(
                states, labels.take(starts + offset, mode="clip")
            )
            if offset < 0:
                states[starts + offset < 0] = _ROOT
            else:
                weights[:, offset] = step_weights
        return weights.ravel()[: len(labels)]


def _compute_arc_keys(states: np.ndarray, labels: np.ndarray) -> np.ndarray:
    # The odd multiplier spreads keys across the hash table and exceeds every state and label.
    return states.astype(np.int64) * 0x9E3779B1 + labels


def _compute_backoff_weights(
    discount: float, mass: np.ndarray, successors: np.ndarray
) -> np.ndarray:
    return np.where(mass > 0, discount * successors / np.maximum(mass, 1), 1.0)
