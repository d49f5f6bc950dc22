"""A character tagger: a bidirectional LSTM with a conditional random field on top, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Characters with a class of their own; digits share one, as do other letters and the rest.
PLAIN = "abcdefghijklmnopqrstuvwxyz @.:=_-+()/\"',;#*%$&!|\n"
DIGIT, CAPITAL, OTHER_LETTER, OTHER, OUTSIDE = range(len(PLAIN), len(PLAIN) + 5)
CLASSES = len(PLAIN) + 5

_ASCII = np.full(128, OTHER)
for _code, _char in enumerate(PLAIN):
    _ASCII[ord(_char)] = _code
_ASCII[ord("0"):ord("9") + 1] = DIGIT
_ASCII[ord("A"):ord("Z") + 1] = CAPITAL


def char_classes(text: str) -> np.ndarray:
    """The class of each code point of ``text``."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(points < 128, _ASCII[np.minimum(points, 127)], OTHER_LETTER)


@dataclass
class Tagger:
    """Weights: ``inputs`` and ``states`` of both directions, ``out``, and tag ``moves``."""

    inputs: np.ndarray
    states: np.ndarray
    out: np.ndarray
    bias: np.ndarray
    moves: np.ndarray

    @classmethod
    def random(cls, tags: int, hidden: int, seed: int) -> Tagger:
        draw = np.random.default_rng(seed).normal
        inputs = draw(0, 0.3, (2, CLASSES, 4 * hidden))
        inputs[:, :, hidden:2 * hidden] += 1  # gates start by remembering
        weights = (inputs, draw(0, 0.2, (2, hidden, 4 * hidden)), draw(0, 0.2, (2 * hidden, tags)),
                   np.zeros(tags), np.zeros((tags, tags)))
        return cls(*(w.astype(np.float32) for w in weights))

    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.states, self.out, self.bias, self.moves]

    def _read(self, x: np.ndarray, side: int, trace: list | None = None) -> np.ndarray:
        """States after each character of the windows ``x`` (windows x length), in one direction."""
        hidden = self.states.shape[1]
        h, c = np.zeros((2, len(x), hidden), self.states.dtype)
        states = np.empty((x.shape[1], len(x), hidden), self.states.dtype)
        for t in range(x.shape[1]) if side == 0 else range(x.shape[1] - 1, -1, -1):
            gates = self.inputs[side][x[:, t]] + h @ self.states[side]
            gates[:, :3 * hidden] = 1 / (1 + np.exp(-gates[:, :3 * hidden]))
            i, f, o, g = (gates[:, k * hidden:(k + 1) * hidden] for k in range(4))
            np.tanh(g, out=g)
            before, h_before = c, h
            c = f * before + i * g
            squashed = np.tanh(c)
            h = o * squashed
            states[t] = h
            if trace is not None:
                trace.append((t, gates, before, squashed, h_before))
        return states

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Tag scores, length x windows x tags."""
        return np.concatenate([self._read(x, 0), self._read(x, 1)], axis=2) @ self.out + self.bias

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window."""
        scores = self.scores(x)
        best, back = scores[0], []
        for now in scores[1:]:
            paths = best[:, :, None] + self.moves
            back.append(paths.argmax(1))
            best = paths.max(1) + now
        tags = [best.argmax(1)]
        for step in reversed(back):
            tags.append(step[np.arange(len(x)), tags[-1]])
        return np.stack(tags[::-1], axis=1)

    def gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean negative log likelihood of the tags ``y`` a character, and its gradients."""
        traces: list[list] = [[], []]
        states = np.concatenate([self._read(x, s, traces[s]) for s in (0, 1)], axis=2)
        scores = states @ self.out + self.bias
        length, count, _ = scores.shape
        rows, total = np.arange(count), length * count
        ahead = [scores[0]]
        for now in scores[1:]:
            ahead.append(_log_sum(ahead[-1][:, :, None] + self.moves, 1) + now)
        behind = [np.zeros_like(scores[0])]
        for later in scores[:0:-1]:
            behind.append(_log_sum(self.moves + (later + behind[-1])[:, None, :], 2))
        behind.reverse()
        norm = _log_sum(ahead[-1], 1)
        d_scores = np.exp(np.stack(ahead) + np.stack(behind) - norm[:, None])
        d_moves, likely = np.zeros_like(self.moves), -norm
        for t in range(length):
            likely = likely + scores[t, rows, y[:, t]]
            d_scores[t, rows, y[:, t]] -= 1
            if t:
                pair = ahead[t - 1][:, :, None] + self.moves + (scores[t] + behind[t])[:, None, :]
                d_moves += np.exp(pair - norm[:, None, None]).sum(0)
                np.add.at(d_moves, (y[:, t - 1], y[:, t]), -1)
                likely = likely + self.moves[y[:, t - 1], y[:, t]]
        d_out = np.tensordot(states, d_scores, ([0, 1], [0, 1]))
        d_states = d_scores @ self.out.T
        hidden = self.states.shape[1]
        d_inputs, d_weights = np.zeros_like(self.inputs), np.zeros_like(self.states)
        one_hot = np.eye(CLASSES, dtype=self.inputs.dtype)
        for side in (0, 1):
            dh, dc = np.zeros((2, count, hidden), self.states.dtype)
            for t, gates, before, squashed, h_before in reversed(traces[side]):
                i, f, o, g = (gates[:, k * hidden:(k + 1) * hidden] for k in range(4))
                dh = dh + d_states[t, :, side * hidden:(side + 1) * hidden]
                dc = dc + dh * o * (1 - squashed**2)
                d = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f),
                                    dh * squashed * o * (1 - o), dc * i * (1 - g**2)], axis=1)
                d_inputs[side] += one_hot[x[:, t]].T @ d
                d_weights[side] += h_before.T @ d
                dh, dc = d @ self.states[side].T, dc * f
        grads = [d_inputs, d_weights, d_out, d_scores.sum((0, 1)), d_moves]
        return float(-likely.sum() / total), [g / total for g in grads]


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis)) + top.squeeze(axis)


def fit_tagger(x: np.ndarray, y: np.ndarray, tags: int, hidden: int = 20, batch: int = 64,
               epochs: int = 12, rate: float = 0.02, seed: int = 0) -> Tagger:
    """Fit a tagger to windows of character classes ``x`` and tags ``y`` with Adam."""
    model, draw = Tagger.random(tags, hidden, seed), np.random.default_rng(seed)
    mean, square = ([np.zeros_like(w) for w in model.weights()] for _ in range(2))
    step, steps = 0, epochs * -(-len(x) // batch)
    for _ in range(epochs):
        order = draw.permutation(len(x))
        for first in range(0, len(x), batch):
            rows = order[first:first + batch]
            _, grads = model.gradients(x[rows], y[rows])
            step += 1
            pace = float(rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step))
            for w, g, m, v in zip(model.weights(), grads, mean, square, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= pace * m / (np.sqrt(v) + 1e-8)
    return model
