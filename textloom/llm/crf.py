"""A linear-chain conditional random field with two states, over many chains at once."""

from __future__ import annotations

import numpy as np

CHAIN_WORDS = 64


class Chains:
    """Texts' words cut into chains of ``CHAIN_WORDS`` words, as the columns of a matrix.

    ``first[i]`` is the number of the first word of text ``i``.  ``copies``,
    for texts of one chain each, says how often each of them stands.
    """

    def __init__(self, first: np.ndarray, copies: np.ndarray | float = 1.0):
        self.copies = copies
        counts = np.diff(first)
        chains = -(-counts // CHAIN_WORDS)
        self.shape = (CHAIN_WORDS, int(chains.sum()))
        before = np.cumsum(chains) - chains
        place = np.arange(first[0], first[-1]) - np.repeat(first[:-1], counts)
        self.cells = place % CHAIN_WORDS * self.shape[1] + np.repeat(before, counts) + place // CHAIN_WORDS
        self.used = np.zeros(self.shape, bool)
        self.used.flat[self.cells] = True

    def marginals(self, scores: np.ndarray, moves: np.ndarray, with_moves: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probability of state 1, and the expected number of each move.

        ``scores`` holds each word's log-odds of state 1 by itself, ``moves``
        the 2 x 2 log-weights of one state after another.  With two states,
        the forward and the backward pass need only the odds of state 1, and
        each steps through all chains together.
        """
        length = self.shape[0]
        own = np.ones(self.shape)
        own.flat[self.cells] = np.exp(np.clip(scores, -30, 30))
        (s00, s01), (s10, s11) = np.exp(moves)
        forward, backward = own.copy(), np.ones_like(own)
        for t in range(1, length):
            before = forward[t - 1]
            forward[t] *= (s01 + before * s11) / (s00 + before * s10)
        expected = np.zeros((2, 2))
        for t in range(length - 2, -1, -1):
            inside, ahead, here = self.used[t + 1], own[t + 1] * backward[t + 1], forward[t]
            backward[t] = np.where(inside, (s10 + s11 * ahead) / (s00 + s01 * ahead), 1.0)
            if with_moves:
                pairs = np.stack([np.full_like(here, s00), s01 * ahead, s10 * here, s11 * here * ahead])
                expected += (pairs / pairs.sum(0) * self.copies).sum(1, where=inside).reshape(2, 2)
        odds = (forward * backward).flat[self.cells]
        return odds / (1 + odds), expected

    def moves_of(self, states: np.ndarray) -> np.ndarray:
        """How often each state follows each other one within the chains."""
        grid = np.zeros(self.shape, np.int64)
        grid.flat[self.cells] = states
        copies = np.broadcast_to(self.copies, self.shape)[1:][self.used[1:]]
        pair = (grid[:-1] * 2 + grid[1:])[self.used[1:]]
        return np.bincount(pair, copies, minlength=4).reshape(2, 2)


def fit(first: np.ndarray, copies: np.ndarray, features: np.ndarray, n_features: int, states: np.ndarray,
        rounds: int = 50, rate: float = 0.3, ridge: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the features and of the moves that make the labelled ``states`` likely.

    Each text is a chain of at most ``CHAIN_WORDS`` words that stands ``copies``
    times.  ``features`` holds, per word, the numbers of its features; the number
    ``n_features`` stands for none.  Its weight stays a common offset.
    """
    chains = Chains(first, copies)
    seen = chains.moves_of(states)
    times = np.repeat(copies, np.diff(first))
    theta = np.zeros(n_features + 1 + 4)
    theta[n_features] = -3.0 / features.shape[1]
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for k in range(1, rounds + 1):
        scores = theta[features].sum(1)
        chance, expected = chains.marginals(scores, theta[-4:].reshape(2, 2), with_moves=True)
        gap = np.repeat((chance - states) * times, features.shape[1])
        slope = np.concatenate([np.bincount(features.ravel(), gap, n_features + 1), (expected - seen).ravel()])
        slope = slope / max(1.0, times @ states) + ridge * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        theta -= rate * (mean / (1 - 0.9 ** k)) / (np.sqrt(square / (1 - 0.99 ** k)) + 1e-8)
    return theta[:-4], theta[-4:].reshape(2, 2)
