"""Numerical routines for context-tree weighting (CTW) over binary-decomposed bytes.

Each byte is decomposed into eight binary decisions, with a separate tree for each of the 255 bit prefixes.
A node at depth ``d`` counts the zeros and ones that followed its ``d``-byte context and predicts the next bit
with the Krichevsky-Trofimov (KT) estimator. Its weighted probability is the mean of its KT probability and the
product of its children's weighted probabilities. Prediction uses frozen counts and mixes the estimates of all
depths, weighted by the posterior probability of stopping at each.

A node's key is its bit prefix followed by its context, most recent byte first, so ``key >> 8`` is the parent key.
"""

import math

import numpy as np

from civiclake.llm.arrays import Groups, find_run_starts

# Initial mixture passed to a root: no probability mass on either bit value, and all of the weight remaining.
UNMIXED = np.array([[0.0, 0.0, 1.0]])


class Tier:
    """A range of consecutive context-tree levels, weighted bottom-up.

    ``stats`` has one row per key: zero count, one count, and the children's log weighted probability (ignored for
    leaves). Rows with the same key are summed. ``parent_keys`` and ``parent_sums`` are the input to the parent tier.
    """

    def __init__(
        self, keys: np.ndarray, stats: np.ndarray, num_levels: int, leaves: bool
    ):
        self._rows = Groups(keys)
        self._levels = []
        keys = self._rows.keys
        stats = self._rows.reduce(np.add, stats)
        for height in range(num_levels):
            counts, log_children = stats[:, :2], stats[:, 2]
            log_kt = _kt_log_probability(counts)
            if leaves and height == 0:
                log_weighted = log_kt
                stop_prob = np.ones(len(log_kt))
            else:
                log_weighted = np.logaddexp(log_kt, log_children) - math.log(2)
                stop_prob = 0.5 + 0.5 * np.tanh((log_kt - log_children) / 2)
            starts = find_run_starts(keys >> 8)
            estimates = (counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 1)
            self._levels.append(
                (estimates, stop_prob, np.diff(starts, append=len(keys)))
            )
            keys = keys[starts] >> 8
            stats = np.add.reduceat(np.column_stack([counts, log_weighted]), starts)
        self.parent_keys, self.parent_sums = keys, stats

    def mix(self, mixtures: np.ndarray) -> np.ndarray:
        """Propagate the parent mixtures down to each row as (mass of bit 0, mass of bit 1, remaining weight)."""
        for estimates, stop_prob, child_counts in reversed(self._levels):
            mixtures = np.repeat(mixtures, child_counts, axis=0)
            mixtures[:, :2] += (mixtures[:, 2] * stop_prob)[:, None] * estimates
            mixtures[:, 2] *= 1 - stop_prob
        return self._rows.spread(mixtures)


class LeafTier(Tier):
    """The deepest tier, built from n-gram counts. Each n-gram is a byte followed by ``depth`` bytes of context."""

    def __init__(
        self, ngrams: np.ndarray, counts: np.ndarray, depth: int, num_levels: int
    ):
        symbols, contexts = np.divmod(ngrams[:, None], np.uint64(1 << 8 * depth))
        shifts = np.arange(8, 0, -1, dtype=np.uint64)
        self._bits = (symbols >> shifts - 1 & 1).astype(np.int64).ravel()
        stats = np.zeros((len(self._bits), 3))
        stats[np.arange(len(stats)), self._bits] = np.repeat(counts, 8)
        super().__init__(
            ((symbols | 256) >> shifts << 8 * depth | contexts).ravel(),
            stats,
            num_levels,
            leaves=True,
        )

    def code_lengths(self, parent_mixtures: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's byte, given its context."""
        mixtures = self.mix(parent_mixtures)
        return (
            -np.log2(mixtures[np.arange(len(mixtures)), self._bits])
            .reshape(-1, 8)
            .sum(axis=1)
        )


def _kt_log_probability(counts: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given zero and one counts."""
    zeros, ones = counts.T
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1)
        - math.log(math.pi)
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct = np.unique(values)
    return np.fromiter(map(math.lgamma, distinct.tolist()), float)[
        np.searchsorted(distinct, values)
    ]
