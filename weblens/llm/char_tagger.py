"""A small character tagger in numpy: a bidirectional LSTM under a CRF.

The network reads windows of character classes and scores a begin, an inside
and an outside tag per kind of span; learned transitions tie neighbouring tags
together.  It trains by Adam on labelled windows in a few seconds and is small
enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_OTHER = 128


def character_classes(text: str) -> np.ndarray:
    """One class per code point: ASCII as it is, letters in lower case, all digits as one, the rest as one."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return _CLASSES[np.minimum(codes, _OTHER)]


def _class_table() -> np.ndarray:
    table = np.arange(_OTHER + 1, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    table[ord("0") : ord("9") + 1] = ord("0")
    return table


_CLASSES = _class_table()


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class CharTagger:
    """Tags windows of characters with spans of the given kinds.

    Tag 0 is outside; kind ``k`` has tags ``2k + 1`` (begin) and ``2k + 2`` (inside).
    """

    def __init__(self, kinds: Sequence[str], hidden: int = 16, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.kinds, self.hidden, self.tags = tuple(kinds), hidden, 2 * len(kinds) + 1
        h = hidden
        self.weights = {
            "input": rng.normal(0, 0.3, (2, _OTHER + 1, 4 * h)).astype(np.float32),
            "state": rng.normal(0, h**-0.5, (2, h, 4 * h)).astype(np.float32),
            "output": rng.normal(0, h**-0.5, (2 * h, self.tags)).astype(np.float32),
            "bias": np.zeros(self.tags, np.float32),
            "moves": np.zeros((self.tags, self.tags), np.float32),
        }
        self.weights["input"][:, :, h : 2 * h] += 0.5  # forget gates start open
        self.barred = np.zeros((self.tags, self.tags), np.float32)
        for inside in range(2, self.tags, 2):
            self.barred[:, inside] = -1e4
            self.barred[[inside - 1, inside], inside] = 0

    def _read(self, chars: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """States of both directions, ``(window, time, 2 * hidden)``; with ``keep``, what training needs."""
        n, length = chars.shape
        h, both = self.hidden, np.stack([chars, chars[:, ::-1]])
        cell = state = np.zeros((2, n, h), np.float32)
        states, steps = np.empty((2, length, n, h), np.float32), []
        for t in range(length):
            gates = np.stack([self.weights["input"][d][both[d, :, t]] for d in (0, 1)]) + state @ self.weights["state"]
            opened, new = _sigmoid(gates[:, :, : 3 * h]), np.tanh(gates[:, :, 3 * h :])
            before = (cell, state)
            cell = opened[:, :, h : 2 * h] * cell + opened[:, :, :h] * new
            out = np.tanh(cell)
            state = opened[:, :, 2 * h :] * out
            states[:, t] = state
            if keep:
                steps.append((opened, new, out, *before))
        joined = np.concatenate([states[0], states[1, ::-1]], axis=-1).transpose(1, 0, 2)
        return joined, steps

    def _emit(self, states: np.ndarray) -> np.ndarray:
        return states @ self.weights["output"] + self.weights["bias"]

    def tag(self, chars: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window, by the Viterbi algorithm."""
        scores = self._emit(self._read(chars)[0])
        moves = self.weights["moves"] + self.barred
        best = scores[:, 0].copy()
        best[:, 2::2] -= 1  # a window may start inside a span, at a small cost
        back = np.empty(scores.shape, np.int8)
        for t in range(1, scores.shape[1]):
            ways = best[:, :, None] + moves
            back[:, t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + scores[:, t]
        tags = np.empty(chars.shape, np.int8)
        tags[:, -1] = best.argmax(axis=1)
        rows = np.arange(len(chars))
        for t in range(scores.shape[1] - 1, 0, -1):
            tags[:, t - 1] = back[rows, t, tags[:, t]]
        return tags

    def gradients(self, chars: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags, and its gradient for each weight."""
        n, length = chars.shape
        h, w = self.hidden, self.weights
        states, steps = self._read(chars, keep=True)
        scores, moves = self._emit(states), w["moves"] + self.barred

        forward, backward = np.empty_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0]
        for t in range(1, length):
            forward[:, t] = scores[:, t] + _log_sum(forward[:, t - 1, :, None] + moves, 1)
        for t in range(length - 2, -1, -1):
            backward[:, t] = _log_sum(moves + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
        total = _log_sum(forward[:, -1], 1)
        d_scores = np.exp(forward + backward - total[:, None, None])
        ways = forward[:, :-1, :, None] + moves + (scores[:, 1:] + backward[:, 1:])[:, :, None, :]
        d_moves = np.exp(ways - total[:, None, None, None]).sum(axis=(0, 1))
        rows, times = np.arange(n)[:, None], np.arange(length)
        gold = scores[rows, times, tags].sum() + moves[tags[:, :-1], tags[:, 1:]].sum()
        d_scores[rows, times, tags] -= 1
        np.subtract.at(d_moves, (tags[:, :-1], tags[:, 1:]), 1)

        flat = d_scores.reshape(-1, self.tags)
        grads = {"output": states.reshape(-1, 2 * h).T @ flat, "bias": flat.sum(axis=0), "moves": d_moves}
        d_states = (d_scores @ w["output"].T).transpose(1, 0, 2)
        d_states = np.stack([d_states[:, :, :h], d_states[::-1, :, h:]])
        grads["state"] = np.zeros_like(w["state"])
        all_gates = np.empty((2, length, n, 4 * h), d_states.dtype)
        d_cell = d_next = np.zeros((2, n, h), np.float32)
        for t in range(length - 1, -1, -1):
            opened, new, out, cell, state = steps[t]
            enter, forget, leave = opened[:, :, :h], opened[:, :, h : 2 * h], opened[:, :, 2 * h :]
            d_state = d_states[:, t] + d_next
            d_cell = d_cell + d_state * leave * (1 - out**2)
            d_gates = np.concatenate(
                [
                    d_cell * new * enter * (1 - enter),
                    d_cell * cell * forget * (1 - forget),
                    d_state * out * leave * (1 - leave),
                    d_cell * enter * (1 - new**2),
                ],
                axis=-1,
            )
            all_gates[:, t] = d_gates
            grads["state"] += state.transpose(0, 2, 1) @ d_gates
            d_next = d_gates @ w["state"].transpose(0, 2, 1)
            d_cell = d_cell * forget
        one_hot = np.stack([chars.T, chars.T[::-1]]).reshape(2, -1, 1) == np.arange(_OTHER + 1)
        grads["input"] = one_hot.transpose(0, 2, 1).astype(d_states.dtype) @ all_gates.reshape(2, -1, 4 * h)
        return float((total.sum() - gold) / n), {k: g / n for k, g in grads.items()}

    def fit(self, chars: np.ndarray, tags: np.ndarray, steps: int = 250, batch: int = 48, rate: float = 0.02, seed: int = 7) -> CharTagger:
        """Train by Adam on random batches of labelled windows."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(chars), batch)
            _, grads = self.gradients(chars[rows], tags[rows].astype(np.int64))
            now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in grads.items():
                g = np.clip(g, -5, 5)
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                self.weights[k] -= (now * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        return self
