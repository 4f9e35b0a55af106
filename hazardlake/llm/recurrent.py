"""A small gated recurrent network over word classes in numpy, trained by truncated backpropagation through time.

It reads the class of the word before and predicts the next one's. Texts run
side by side in lanes; the state starts at zero for every text and is carried
from window to window, so each prediction rests on the whole text before it.
"""

from __future__ import annotations

import heapq

import numpy as np

HIDDEN = 16
WINDOW = 16
LANES = 256


def shapes(classes: int) -> dict[str, tuple[int, int]]:
    return {"enter": (classes + 1, 3 * HIDDEN), "carry": (HIDDEN, 3 * HIDDEN), "leave": (HIDDEN + 1, classes)}


def first_weights(classes: int, start: np.ndarray) -> dict[str, np.ndarray]:
    """Seeded weights that begin by predicting every class at its frequency; ``start`` holds the log frequencies."""
    draw = np.random.default_rng(3)
    weights = {k: (draw.standard_normal(s) * 0.2).astype(np.float32) for k, s in shapes(classes).items()}
    weights["leave"][-1] = start
    return weights


def lanes(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int, int]]]:
    """Classes and places of whole texts in lanes of about equal length.

    Step by lane: the class (-1 past a lane's end) and whether a text starts.
    Also each text's (lane, first step, length).
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    n = int(np.clip(sizes.sum() // max(1, sizes.max()), 1, LANES))
    loads, places = [(0, k) for k in range(n)], [(0, 0, 0)] * len(texts)
    for k in np.argsort(-sizes, kind="stable").tolist():
        used, lane = heapq.heappop(loads)
        places[k] = lane, used, int(sizes[k])
        heapq.heappush(loads, (used + int(sizes[k]), lane))
    classes = np.full((max(loads)[0], n), -1, np.int32)
    starts = np.zeros(classes.shape, bool)
    for text, (lane, first, size) in zip(texts, places):
        classes[first:first + size, lane] = text
        starts[first, lane] = True
    return classes, starts, places


def _windows(weights: dict[str, np.ndarray], classes: np.ndarray, starts: np.ndarray):
    """For each window its steps' classes, inputs, gates and states (one more at the start)."""
    count = weights["leave"].shape[1]
    before = np.vstack([np.full((1, classes.shape[1]), count), classes[:-1]])
    before[starts] = count
    state = np.zeros((classes.shape[1], HIDDEN), np.float32)
    for first in range(0, len(classes), WINDOW):
        part = slice(first, first + WINDOW)
        entered = weights["enter"][before[part]]
        keep = 1 - starts[part][:, :, None].astype(np.float32)
        states = np.empty((len(entered) + 1, *state.shape), np.float32)
        gates, new, carried = np.empty((*entered.shape[:2], 2 * HIDDEN), np.float32), np.empty_like(states[1:]), np.empty_like(states[1:])
        states[0] = state
        for t, x in enumerate(entered):
            state = states[t] * keep[t]
            from_state = state @ weights["carry"]
            carried[t] = from_state[:, 2 * HIDDEN:]
            gate = gates[t]
            np.add(x[:, :2 * HIDDEN], from_state[:, :2 * HIDDEN], out=gate)
            np.negative(gate, out=gate)
            np.exp(gate, out=gate)
            gate += 1
            np.reciprocal(gate, out=gate)
            np.tanh(x[:, 2 * HIDDEN:] + gate[:, HIDDEN:] * carried[t], out=new[t])
            states[t + 1] = new[t] + gate[:, :HIDDEN] * (state - new[t])
        state = states[-1]
        yield classes[part], before[part], keep, (gates, new, carried), states


def _leave(weights: dict[str, np.ndarray], states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The states of all steps and lanes as rows, each with a one for the bias, and their class scores."""
    rows = np.ones((states[..., 0].size, HIDDEN + 1), states.dtype)
    rows[:, :-1] = states.reshape(-1, HIDDEN)
    return rows, rows @ weights["leave"]


def _exponentials(scores: np.ndarray) -> np.ndarray:
    """Turn scores into their exponentials and return each row's sum. States lie within -1 and 1, so none can overflow."""
    np.exp(scores, out=scores)
    return scores @ np.ones(scores.shape[1], scores.dtype)


def log_probabilities(weights: dict[str, np.ndarray], texts: list[np.ndarray]) -> np.ndarray:
    """The natural log-probability of every text's class sequence."""
    classes, starts, places = lanes(texts)
    parts = []
    for want, _, _, _, states in _windows(weights, classes, starts):
        scores = _leave(weights, states[1:])[1]
        wanted = scores[np.arange(want.size), np.maximum(want, 0).ravel()]
        parts.append((wanted - np.log(_exponentials(scores))).reshape(want.shape))
    found = np.vstack(parts)
    return np.array([found[first:first + size, lane].sum(dtype=np.float64) for lane, first, size in places])


class Trainer:
    """Adam over windows of the texts given to it."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float = 0.01) -> None:
        self.weights, self.rate, self.step, self.words = {k: v.copy() for k, v in weights.items()}, rate, 0, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def learn(self, texts: list[np.ndarray]) -> None:
        classes, starts, _ = lanes(texts)
        for want, before, keep, gates, states in _windows(self.weights, classes, starts):
            real = want >= 0
            self.words += int(real.sum())
            self._update(self._gradients(want, before, keep, gates, states, real), max(1, real.sum()))

    def _gradients(self, want, before, keep, gates, states, real) -> dict[str, np.ndarray]:
        w, h = self.weights, HIDDEN
        # Chance less one for the wanted class, times the sum of the row; the sum is divided out of the smaller factors.
        rows, wrong = _leave(w, states[1:])
        sums = _exponentials(wrong)
        wrong[np.arange(want.size), np.maximum(want, 0).ravel()] -= sums
        share = (real.ravel() / sums).astype(wrong.dtype)[:, None]
        leave = (wrong.T @ (rows * share)).T
        up = (wrong @ w["leave"][:-1].T * share).reshape(*want.shape, h)
        # How much each gate's input and the carried part move the state, for all steps at once.
        (gate, new, carried), old = gates, states[:-1] * keep
        update, reset = gate[:, :, :h], gate[:, :, h:]
        by_new = (1 - update) * (1 - new * new)
        moves = np.stack([(old - new) * update * (1 - update), by_new * carried * reset * (1 - reset), by_new * reset], axis=2)
        back, carried_back = np.zeros_like(states[0]), np.empty((*want.shape, 3 * h), np.float32)
        for t in range(len(want) - 1, -1, -1):
            up[t] += back
            np.multiply(up[t][:, None], moves[t], out=carried_back[t].reshape(-1, 3, h))
            back = (up[t] * update[t] + carried_back[t] @ w["carry"].T) * keep[t]
        carry = old.reshape(-1, h).T @ carried_back.reshape(-1, 3 * h)
        entered = carried_back
        entered[:, :, 2 * h:] = up * by_new
        enter = np.zeros_like(w["enter"])
        order = np.argsort(before, axis=None, kind="stable")
        sorted_before = before.ravel()[order]
        firsts = np.flatnonzero(np.diff(sorted_before, prepend=-9))
        enter[sorted_before[firsts]] = np.add.reduceat(entered.reshape(-1, 3 * h)[order], firsts)
        return {"enter": enter, "carry": carry, "leave": leave}

    def _update(self, gradients: dict[str, np.ndarray], words: int) -> None:
        self.step += 1
        for k, g in gradients.items():
            g = np.clip(g / words, -1, 1)
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g * g - self.square[k])
            scale = self.rate / (1 + self.step / 1000) ** 0.5
            self.weights[k] -= (scale * self.mean[k] / (1 - 0.9 ** self.step)
                                / (np.sqrt(self.square[k] / (1 - 0.99 ** self.step)) + 1e-8)).astype(np.float32)
