"""Estimates how reliable voters are, and what their votes mean, without labels."""

from __future__ import annotations

import numpy as np

ROUNDS = 50


def good_probabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The probability of a good item for each vote pattern, by expectation-maximisation.

    ``votes`` has a row per distinct pattern and ``counts`` its items. Starting
    from the balance of votes keeps the meaning of good and bad. Estimates are
    smoothed, so ties and rules that always abstain stay defined.
    """
    shown = (votes[:, :, None] == np.array([-1, 0, 1])).astype(float)
    good = 1 / (1 + np.exp(-2.0 * (votes.sum(axis=1) - 0.5)))
    for _ in range(ROUNDS):
        chances = []
        for weight in (counts * good, counts * (1 - good)):
            table = np.einsum("p,prv->rv", weight, shown) + 1
            chances.append(np.log(weight.sum() + 1) + np.einsum("prv,rv->p", shown, np.log(table / table.sum(axis=1, keepdims=True))))
        good = 1 / (1 + np.exp(np.clip(chances[1] - chances[0], -500, 500)))
    return good
