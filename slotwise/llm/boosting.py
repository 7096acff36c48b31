"""Gradient-boosted trees for small training sets; each level of a tree asks one question of all rows."""

from __future__ import annotations

import dataclasses

import numpy as np

LEVELS = 4
TREES = 60
RATE = 0.3
_CUTS = 16


@dataclasses.dataclass
class Trees:
    """Per tree the features asked for, their thresholds, and a value for each combination of answers."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log odds of each row."""
        total = np.zeros(len(x))
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            total += leaves[(x[:, features] > thresholds) @ (1 << np.arange(LEVELS))]
        return total


def fit(x: np.ndarray, y: np.ndarray) -> Trees:
    """Trees that predict 0/1 labels `y` from rows `x`, by Newton steps on the logistic loss."""
    asked = [(f, c) for f in range(x.shape[1])
             for c in np.unique(np.quantile(x[:, f], np.linspace(0, 1, _CUTS + 2)[1:-1], method="lower"))]
    answers = np.stack([x[:, f] > c for f, c in asked], 1).astype(np.float32)
    odds, found = np.zeros(len(x)), []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-odds))
        slope, curve = (y - p).astype(np.float32), (p * (1 - p)).astype(np.float32)
        leaf, chosen = np.zeros(len(x), int), []
        for level in range(LEVELS):
            gain = np.zeros(len(asked))
            for part in range(1 << level):
                own = leaf == part
                g, h = slope[own] @ answers[own], curve[own] @ answers[own]
                gain += g ** 2 / (h + 1) + (slope[own].sum() - g) ** 2 / (curve[own].sum() - h + 1)
            chosen.append(int(gain.argmax()))
            leaf += answers[:, chosen[-1]].astype(int) << level
        values = RATE * np.bincount(leaf, slope, 1 << LEVELS) / (np.bincount(leaf, curve, 1 << LEVELS) + 1)
        odds += values[leaf]
        found.append(([asked[i][0] for i in chosen], [asked[i][1] for i in chosen], values))
    return Trees(*(np.array(v) for v in zip(*found)))
