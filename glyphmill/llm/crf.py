"""A linear-chain conditional random field with two labels, in NumPy.

A sequence is a matrix with one row of features per line. The score of a labelling is the
sum of each content line's emission and of the transition between neighbouring labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BOILERPLATE, CONTENT = 0, 1


@dataclass(frozen=True)
class Crf:
    weights: np.ndarray  # per feature, for the label CONTENT; BOILERPLATE has 0
    moves: np.ndarray  # 2 x 2, from the previous label to this one

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The most likely label of each row (Viterbi)."""
        (stay00, to1), (to0, stay11) = self.moves.tolist()
        low, high, came = 0.0, 0.0, []
        for row, gain in enumerate((features @ self.weights).tolist()):
            if not row:
                high = gain
                continue
            came.append((low + stay00 < high + to0, low + to1 < high + stay11))
            low, high = max(low + stay00, high + to0), max(low + to1, high + stay11) + gain
        label = int(high >= low)
        labels = [label]
        for back in reversed(came):
            label = int(back[label])
            labels.append(label)
        return np.array(labels[::-1] if len(features) else [], np.int8)


def fit(sequences: list[np.ndarray], labels: list[np.ndarray], steps: int = 300, rate: float = 0.1, ridge: float = 1e-3) -> Crf:
    """The field of highest conditional likelihood, by gradient steps (Adam).

    All sequences are walked at once, one line position after the other; the gradient is
    the observed minus the expected count of each feature and transition.
    """
    order = np.argsort([-len(s) for s in sequences], kind="stable")
    sequences, labels = [sequences[i] for i in order], [labels[i] for i in order]
    width, longest = sequences[0].shape[1], len(sequences[0])
    alive = [sum(len(s) > t for s in sequences) for t in range(longest)]
    x = [np.array([s[t] for s in sequences[:n]]) for t, n in enumerate(alive)]
    y = [np.array([l[t] for l in labels[:n]]) for t, n in enumerate(alive)]
    total = sum(alive)
    theta, mean, square = np.zeros(width + 4), np.zeros(width + 4), np.zeros(width + 4)
    for step in range(1, steps + 1):
        weights, moves = theta[:width], theta[width:].reshape(2, 2)
        emit = [np.stack([np.zeros(n), rows @ weights], 1) for n, rows in zip(alive, x)]
        ahead = [emit[0]]
        for t in range(1, longest):
            ahead.append(np.logaddexp.reduce(ahead[-1][: alive[t], :, None] + moves, 1) + emit[t])
        behind = np.zeros((alive[-1], 2))
        gradient = np.zeros(width + 4)
        for t in range(longest - 1, -1, -1):
            both = ahead[t] + behind
            norm = np.logaddexp.reduce(both, 1)
            gradient[:width] += (y[t] - np.exp(both[:, 1] - norm)) @ x[t]
            if t:
                pair = ahead[t - 1][: alive[t], :, None] + moves + (emit[t] + behind)[:, None, :]
                seen = np.bincount(y[t - 1][: alive[t]] * 2 + y[t], minlength=4)
                gradient[width:] += seen - np.exp(pair - norm[:, None, None]).sum(0).ravel()
                back = np.logaddexp.reduce(moves + (emit[t] + behind)[:, None, :], 2)
                behind = np.concatenate([back, np.zeros((alive[t - 1] - alive[t], 2))])
        gradient = gradient / total - ridge * theta
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        theta = theta + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Crf(theta[:width], theta[width:].reshape(2, 2))
