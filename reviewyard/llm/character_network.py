"""A small convolutional network over characters, in NumPy."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np

WINDOW = 64
_WIDTH, _FILTERS = 5, 24

# Each character becomes its kind and a few bits of its code.
_CODES = np.zeros((129, 12), np.float32)
for _code in range(128):
    _c = chr(_code)
    _CODES[_code] = [1, _c.islower(), _c.isupper(), _c.isdigit(), _c in "aeiouAEIOU", _c in "abcdefABCDEF", _c in "+/_=-",
                     _c in ".,;!?", _c in "\"':=", _c == " ", _c in "@%#&*", _code == 0]
_CODES[128, [0, 1]] = 1  # letters beyond ASCII


def encode(windows: list[tuple[str, str, str]]) -> np.ndarray:
    """Turn text before a candidate, the candidate and text after it into fixed arrays of features."""
    size = WINDOW // 4
    codes = np.zeros((len(windows), WINDOW), np.int64)
    inside = np.zeros((len(windows), WINDOW, 1), np.float32)
    for i, (before, text, after) in enumerate(windows):
        whole = before[-size:].rjust(size, "\0") + (text[:WINDOW - 2 * size] + after).ljust(WINDOW - size, "\0")
        codes[i] = [min(ord(x), 128) for x in whole[:WINDOW]]
        inside[i, size:size + min(len(text), WINDOW - 2 * size)] = 1
    return np.concatenate([_CODES[codes], inside], axis=2)


def _pieces(windows: list[tuple[str, str, str]]) -> Iterator[tuple[int, tuple[str, str, str]]]:
    """Overlapping pieces of each candidate that :func:`encode` takes whole, with the candidate's number.

    Any 16 characters in a row lie within one piece.
    """
    size, step = WINDOW // 2, WINDOW // 4
    for i, (before, text, after) in enumerate(windows):
        for start in range(0, max(len(text) - step, 1), step):
            end = start + size
            yield i, (text[start - step:start] if start else before, text[start:end], text[end:end + WINDOW] + after[:WINDOW])


def _columns(inputs: np.ndarray) -> np.ndarray:
    view = np.lib.stride_tricks.sliding_window_view(inputs, _WIDTH, axis=1)
    return view.reshape(len(inputs), view.shape[1], -1)


class Network:
    """One convolution, the mean and maximum over all places, and a logistic output."""

    def __init__(self, weights: list[np.ndarray], scale: tuple[float, float] = (1.0, 0.0), threshold: float = 0.5):
        self.weights, self.scale, self.threshold = weights, scale, threshold

    def _forward(self, columns: np.ndarray) -> tuple[np.ndarray, ...]:
        kernel, bias, top, offset = self.weights
        hidden = np.maximum(columns @ kernel + bias, 0)
        pooled = np.concatenate([hidden.max(axis=1), hidden.mean(axis=1)], axis=1)
        return hidden, pooled, pooled @ top + offset

    def scores(self, windows: list[tuple[str, str, str]]) -> np.ndarray:
        """Calibrated probabilities: for each candidate, that of its likeliest piece."""
        best = np.zeros(len(windows))
        pieces = _pieces(windows)
        while some := list(islice(pieces, 512)):
            raw = self._forward(_columns(encode([x for _, x in some])))[2]
            np.maximum.at(best, [i for i, _ in some], 1 / (1 + np.exp(-np.clip(self.scale[0] * raw + self.scale[1], -30, 30))))
        return best

    @classmethod
    def train(cls, windows: list[tuple[str, str, str]], labels: np.ndarray, recall: float, epochs: int = 8) -> Network:
        """Fit on the pieces of three quarters of the examples; calibrate on the rest.

        The threshold is the highest that still finds the share ``recall`` of the positives there,
        both of those with digits and of those without, which are harder to tell.
        """
        rng = np.random.default_rng(7)
        owners, pieces = zip(*_pieces(windows), strict=True)
        inputs = _columns(encode(list(pieces))).astype(np.float32)
        is_held = np.isin(owners, rng.permutation(len(windows))[::4])
        used, tested = np.flatnonzero(~is_held), np.flatnonzero(is_held)
        labels = labels[list(owners)]
        shapes = [(inputs.shape[2], _FILTERS), (_FILTERS,), (2 * _FILTERS,), ()]
        net = cls([(rng.normal(size=x) * (2 / max(x[0] if x else 1, 1)) ** 0.5 * (len(x) == 2 or x == shapes[2])).astype(np.float32)
                   if x else np.float32(0) for x in shapes])
        mean, square, step = [0.0] * 4, [0.0] * 4, 0
        for _ in range(epochs):
            rng.shuffle(used)
            for start in range(0, len(used), 64):
                some = used[start:start + 64]
                columns = inputs[some]
                hidden, pooled, raw = net._forward(columns)
                error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[some]).astype(np.float32) / len(some)
                back = error[:, None] * net.weights[2]
                slope = np.repeat(back[:, None, _FILTERS:] / hidden.shape[1], hidden.shape[1], axis=1)
                peak = hidden.argmax(axis=1)
                np.add.at(slope, (np.arange(len(some))[:, None], peak, np.arange(_FILTERS)), back[:, :_FILTERS])
                slope *= hidden > 0
                gradients = [np.einsum("bpc,bpf->cf", columns, slope, optimize=True), slope.sum(axis=(0, 1)),
                             pooled.T @ error, error.sum()]
                step += 1
                for i, gradient in enumerate(gradients):  # Adam
                    mean[i] = 0.9 * mean[i] + 0.1 * gradient
                    square[i] = 0.999 * square[i] + 0.001 * gradient**2
                    change = mean[i] / (1 - 0.9**step) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
                    net.weights[i] = (net.weights[i] - 0.005 * change).astype(np.float32)
        raw, truth = net._forward(inputs[tested])[2].astype(float), labels[tested]
        a, b = 1.0, 0.0
        for _ in range(200):  # logistic calibration of the raw output
            error = 1 / (1 + np.exp(-np.clip(a * raw + b, -30, 30))) - truth
            a, b = a - 0.05 * (error * raw).mean(), b - 0.05 * error.mean()
        net.scale = (a, b)
        secret = sorted({owners[x] for x in tested if labels[x] == 1})
        found, digits = net.scores([windows[i] for i in secret]), np.array([any(map(str.isdigit, windows[i][1])) for i in secret], bool)
        groups = [np.sort(x) for x in (found[digits], found[~digits]) if len(x)]
        if groups:
            net.threshold = min(float(x[int((1 - recall) * len(x))]) for x in groups)
        return net
