"""Linear-chain conditional random fields in numpy, over many sequences at once.

Sequences lie end to end in flat arrays. A step advances all sequences that are still running, so
the number of numpy calls follows the longest sequence and not their count.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np


def _steps(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places of the sequences, longest first, and how many are running at each step."""
    begins = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    running = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), "right")
    return begins[order], running


class Crf:
    """Labels, one weight per known feature and label, and one per pair of neighbouring labels.

    An item (a word) is a list of feature names. Features that were not seen in training weigh nothing.
    """

    def __init__(self, labels: list[str]) -> None:
        self.labels = labels
        self.rows: dict[str, int] = {}
        self.weights = np.zeros((1, len(labels)), np.float32)
        self.turns = np.zeros((len(labels), len(labels)), np.float32)

    def _flat(self, items: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Weight rows of all items end to end, each item led by the zero row, and where items begin."""
        get = self.rows.get
        begins = np.cumsum([0, *(len(x) + 1 for x in items[:-1])])
        flat = []
        for x in items:
            flat.append(0)
            flat += map(get, x, repeat(0))
        return np.array(flat, np.int32), begins

    def scores(self, items: list[list[str]]) -> np.ndarray:
        """Score of every label for every item."""
        if not items:
            return np.zeros((0, len(self.labels)), np.float32)
        flat, begins = self._flat(items)
        return np.add.reduceat(self.weights[flat], begins, axis=0)

    def marginals(self, scores: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities of every place, and expected counts of label pairs (forward-backward)."""
        begins, running = _steps(lengths)
        local = np.exp(scores - scores.max(1, keepdims=True, initial=-np.inf)) + np.float32(1e-12)
        turn = np.exp(self.turns)
        ahead, back = np.empty_like(local), np.ones_like(local)
        now = None
        for t, k in enumerate(running.tolist()):
            at = begins[:k] + t
            now = local[at] if now is None else (now[:k] @ turn) * local[at]
            now /= now.sum(1, keepdims=True)
            ahead[at] = now
        for t in range(len(running) - 1, 0, -1):
            at = begins[:running[t]] + t
            now = (back[at] * local[at]) @ turn.T
            back[at - 1] = now / now.sum(1, keepdims=True)
        both = ahead * back
        both /= both.sum(1, keepdims=True)
        inner = np.ones(len(scores), bool)
        inner[np.cumsum(lengths)[lengths > 0] - 1] = False
        inner = np.flatnonzero(inner)
        left, right = ahead[inner], local[inner + 1] * back[inner + 1]
        left = left / ((left @ turn) * right).sum(1, keepdims=True)
        return both, turn * (left.T @ right)

    def best(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The most probable label sequence of every sequence (Viterbi)."""
        begins, running = _steps(lengths)
        origin = np.zeros(scores.shape, np.int16)
        total = np.array(scores)
        for t, k in enumerate(running.tolist()):
            if t:
                at = begins[:k] + t
                ways = total[at - 1][:, :, None] + self.turns
                origin[at] = ways.argmax(1)
                total[at] += ways.max(1)
        out = total.argmax(1)
        for t in range(len(running) - 1, 0, -1):
            at = begins[:running[t]] + t
            out[at - 1] = origin[at, out[at]]
        return out

    def fit(self, items: list[list[str]], places: np.ndarray, lengths: np.ndarray, truth: np.ndarray,
            passes: int = 40, rate: float = 0.5, decay: float = 1e-5) -> Crf:
        """Maximize the likelihood of ``truth`` with per-weight step sizes; same input, same model.

        ``places`` holds the item of every place of the sequences, which lie end to end.
        """
        n = len(self.labels)
        self.rows = {f: i for i, f in enumerate(dict.fromkeys(f for x in items for f in x), 1)}
        self.weights = np.zeros((len(self.rows) + 1, n), np.float32)
        flat, begins = self._flat(items)
        owner = np.repeat(np.arange(len(items)), np.diff(np.r_[begins, len(flat)]))
        order = np.argsort(flat, kind="stable")
        owner, firsts = owner[order], np.searchsorted(flat[order], np.arange(len(self.rows) + 1))
        inner = np.ones(len(truth), bool)
        inner[np.cumsum(lengths) - 1] = False
        inner = np.flatnonzero(inner)
        pairs = np.zeros((n, n))
        np.add.at(pairs, (truth[inner], truth[inner + 1]), 1)
        wanted = np.eye(n, dtype=np.float32)[truth]
        seen, seen_turns = np.full(self.weights.shape, 1e-12), np.full((n, n), 1e-12)
        for _ in range(passes):
            given, given_pairs = self.marginals(
                np.add.reduceat(self.weights[flat], begins, axis=0)[places], lengths)
            miss = given - wanted
            by_item = np.stack([np.bincount(places, miss[:, k], len(items)) for k in range(n)], 1)
            slope = np.add.reduceat(by_item[owner], firsts, axis=0) / len(truth) + decay * self.weights
            seen += slope ** 2
            self.weights -= (rate * slope / np.sqrt(seen)).astype(np.float32)
            self.weights[0] = 0
            slope = (given_pairs - pairs) / len(truth) + decay * self.turns
            seen_turns += slope ** 2
            self.turns -= (rate * slope / np.sqrt(seen_turns)).astype(np.float32)
        return self
