"""A linear-chain conditional random field over word shapes, in numpy."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

RUNS = re.compile(r"[0-9]+|[A-Z]+|[a-z]+|[^0-9A-Za-z]")


def shape(word: str) -> str:
    """The word with digit runs as their length and letter runs as X or x: ``+1`` is ``+1d``."""
    def run(match: re.Match) -> str:
        text = match[0]
        if text[0].isdigit():
            return f"{min(len(text), 20)}d"
        return ("X" if text[0].isupper() else "x") if text.isascii() and text.isalpha() else text
    return RUNS.sub(run, word)


@lru_cache(100_000)
def shape_features(form: str) -> tuple[str, ...]:
    """The shape itself and coarser facts that carry over to unseen shapes."""
    digits = sum(map(int, re.findall(r"(\d+)d", form)))
    kind = "plain" if not digits and "@" not in form else "mixed" if re.search("[Xx]", form) else "number"
    return (form, f"{kind} {min(digits // 3, 7)}", f"first {form[:1]}", f"dots {min(form.count('.'), 4)} {kind}",
            f"at {'@' in form} {'x' in form}", f"dash {min(form.count('-'), 3)} {digits > 6}",
            f"colons {min(form.count(':'), 3)} {kind}")


class WordCrf:
    """Labels every word of a chain; label 0 means none.

    The score of a labelling is the sum of the weights of each word's features,
    with those of its neighbours' first facts, and of the label transitions.
    """

    def __init__(self, labels: tuple[str, ...]):
        self.labels = labels
        self.index: dict[str, int] = {}

    def encode(self, chain: list[str], learn: bool = False) -> np.ndarray:
        facts = [shape_features(shape(word)) for word in chain]
        edge = ("", "edge")
        rows = []
        for at, own in enumerate(facts):
            before, after = facts[at - 1] if at else edge, facts[at + 1] if at + 1 < len(facts) else edge
            names = (*own, f"before {before[1]}", f"after {after[1]}")
            if learn:
                for name in names:
                    self.index.setdefault(name, len(self.index) + 1)
            rows.append([self.index.get(name, 0) for name in names])
        return np.array(rows, np.int32)

    def fit(self, chains: list[list[str]], tags: list[list[int]], penalty: float = 0.02, steps: int = 300) -> WordCrf:
        """Maximise the penalised likelihood of the given labels by adaptive gradient steps."""
        x, length = pad([self.encode(chain, learn=True) for chain in chains])
        y, _ = pad([np.array(own)[:, None] for own in tags])
        y, n = y[:, :, 0], len(self.labels)
        on = np.arange(x.shape[1]) < length[:, None]
        self.weights, self.moves = np.zeros((len(self.index) + 1, n)), np.zeros((n, n))
        squares = [np.full_like(self.weights, 1e-8), np.full_like(self.moves, 1e-8)]
        truth = np.eye(n)[y] * on[:, :, None]
        true_moves = np.einsum("bti,btj->ij", truth[:, :-1], truth[:, 1:])
        for _ in range(steps):
            single, pair = self.expected(self.weights[x].sum(2), on)
            error = np.zeros_like(self.weights)
            np.add.at(error, x, np.broadcast_to((truth - single)[:, :, None], (*x.shape, n)))
            for value, gradient, square in ((self.weights, error, squares[0]), (self.moves, true_moves - pair, squares[1])):
                gradient -= penalty * value
                square += gradient ** 2
                value += 0.5 * gradient / np.sqrt(square)
            self.weights[0] = 0
        return self

    def expected(self, emit: np.ndarray, on: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected labels per word and expected label moves, by the forward-backward recursion."""
        steps = emit.shape[1]
        ahead, behind = emit.copy(), np.zeros_like(emit)
        for t in range(1, steps):
            new = emit[:, t] + logsum(ahead[:, t - 1, :, None] + self.moves, 1)
            ahead[:, t] = np.where(on[:, t, None], new, ahead[:, t - 1])
        for t in range(steps - 2, -1, -1):
            new = logsum(self.moves + (emit[:, t + 1] + behind[:, t + 1])[:, None], 2)
            behind[:, t] = np.where(on[:, t + 1, None], new, 0)
        total = logsum(ahead[:, -1], 1)[:, None]
        single = np.exp(ahead + behind - total[:, None]) * on[:, :, None]
        pair = np.zeros_like(self.moves)
        for t in range(steps - 1):
            joint = ahead[:, t, :, None] + self.moves + (emit[:, t + 1] + behind[:, t + 1])[:, None] - total[:, None]
            pair += (np.exp(np.minimum(joint, 0)) * on[:, t + 1, None, None]).sum(0)
        return single, pair

    def decode(self, chains: list[list[str]], area: int = 500_000) -> list[np.ndarray]:
        """The best labels of every chain; chains of similar length run side by side."""
        out: list[np.ndarray] = [np.empty(0, int)] * len(chains)
        order = sorted(range(len(chains)), key=lambda i: len(chains[i]))
        while order:
            longest = len(chains[order[-1]])
            group, order = order[-max(1, area // max(longest, 1)):], order[:-max(1, area // max(longest, 1))]
            x, length = pad([self.encode(chains[i]) for i in group])
            for at, path in zip(group, self.best(self.weights[x].sum(2), length)):
                out[at] = path[:len(chains[at])]
        return out

    def best(self, emit: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Viterbi paths of padded chains."""
        rows, steps, n = emit.shape
        came = np.zeros((rows, steps, n), np.int8)
        score = emit[:, 0]
        for t in range(1, steps):
            ways = score[:, :, None] + self.moves
            came[:, t] = np.where((t < length)[:, None], ways.argmax(1), np.arange(n))
            score = np.where((t < length)[:, None], ways.max(1) + emit[:, t], score)
        path = np.zeros((rows, steps), np.int64)
        path[:, -1] = score.argmax(1)
        for t in range(steps - 1, 0, -1):
            path[:, t - 1] = came[np.arange(rows), t, path[:, t]]
        return path


def logsum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis)) + top.squeeze(axis)


def pad(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Arrays of differing length as one, filled up with zeros, and their lengths."""
    length = np.array([len(row) for row in rows])
    out = np.zeros((len(rows), length.max(initial=1), rows[0].shape[1]), np.int32)
    for at, row in enumerate(rows):
        out[at, :len(row)] = row
    return out, length
