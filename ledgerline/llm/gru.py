"""A small bidirectional gated recurrent classifier of word windows, in numpy.

Each word enters as a learned word vector beside one made of the learned vectors
of all its runs of five characters, which related and unknown words share.  Two
gated recurrent layers read the window in either direction, attention weighs the
states of all words, and a logistic unit scores the weighted sum.
"""

from __future__ import annotations

import numpy as np

WORD_DIM, CHAR_DIM, HIDDEN = 8, 8, 8
#: Bytes in a run, and vectors for runs, which are dealt to them by a hash.
GRAM, GRAMS = 5, 1 << 15
UNKNOWN, PADDING = 0, 1


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Spellings:
    """Hashed runs of characters of words: those of word ``n`` are the ``sizes[n]`` numbers from ``starts[n]`` on."""

    def __init__(self, words: list[bytes]) -> None:
        self.sizes = np.array([len(w) for w in words])
        self.starts = np.cumsum(self.sizes) - self.sizes
        text = np.frombuffer(b"".join(b"\1\1%b\2\2" % w for w in words), np.uint8).astype(np.int64)
        first = np.repeat(np.arange(len(words)) * (GRAM - 1), self.sizes) + np.arange(self.sizes.sum())
        codes = np.zeros(len(first), np.int64)
        for n in range(GRAM):
            codes = codes * 263 + text[first + n]
        self.grams = (codes * 2654435761 >> 16) % GRAMS

    def of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of words among the distinct ones, the runs of those, and how many each has."""
        distinct, places = np.unique(words, return_inverse=True)
        sizes = self.sizes[distinct]
        first = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self.starts[distinct] - first, sizes)
        return places.reshape(words.shape), self.grams[at], sizes


def new_weights(words: int, seed: int = 0) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    shapes = {"word": (words, WORD_DIM), "char": (GRAMS, CHAR_DIM), "attend": (2 * HIDDEN,), "out": (2 * HIDDEN,)}
    for way in "fb":  # forward and backward
        shapes |= {f"x{way}": (WORD_DIM + CHAR_DIM, 3 * HIDDEN), f"h{way}": (HIDDEN, 3 * HIDDEN), f"c{way}": (3 * HIDDEN,)}
    weights = {k: rng.normal(0, 0.3, s).astype("f4") for k, s in shapes.items()}
    return weights | {"bias": np.zeros(1, "f4")}


def _read(inputs: np.ndarray, recur: np.ndarray, keep: list | None) -> np.ndarray:
    """States after each step of one direction; ``inputs`` is (steps, windows, 3 * HIDDEN)."""
    state = np.zeros((inputs.shape[1], HIDDEN), "f4")
    states = np.empty((*inputs.shape[:2], HIDDEN), "f4")
    for t, x in enumerate(inputs):
        h = state @ recur
        gates = _sigmoid(x[:, : 2 * HIDDEN] + h[:, : 2 * HIDDEN])
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(x[:, 2 * HIDDEN :] + reset * h[:, 2 * HIDDEN :])
        if keep is not None:
            keep.append((state, h, update, reset, new))
        state = states[t] = new + update * (state - new)
    return states


def _unread(d_states: np.ndarray, recur: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the inputs and of ``recur`` from those of the states."""
    d_inputs = np.empty((*d_states.shape[:2], 3 * HIDDEN), "f4")
    d_recur, d_state = np.zeros_like(recur), np.zeros_like(d_states[0])
    for t in range(len(d_states) - 1, -1, -1):
        state, h, update, reset, new = kept[t]
        d_state = d_state + d_states[t]
        d_new = d_state * (1 - update) * (1 - new**2)
        d_update = d_state * (state - new) * update * (1 - update)
        d_reset = d_new * h[:, 2 * HIDDEN :] * reset * (1 - reset)
        d_inputs[t] = np.concatenate((d_update, d_reset, d_new), axis=1)
        d_h = np.concatenate((d_update, d_reset, d_new * reset), axis=1)
        d_recur += state.T @ d_h
        d_state = d_state * update + d_h @ recur.T
    return d_inputs, d_recur


def window_logits(weights: dict, ids: np.ndarray, spelled: tuple, keep: dict | None = None) -> np.ndarray:
    """Logit per window; ids of words are (steps, windows), and ``spelled`` comes from :meth:`Spellings.of`."""
    places, grams, sizes = spelled
    letters = np.add.reduceat(weights["char"][grams], np.cumsum(sizes) - sizes) / np.sqrt(sizes, dtype="f4")[:, None]
    x = np.concatenate((weights["word"][ids], letters[places]), axis=2)
    kept: dict[str, list | None] = {way: None if keep is None else [] for way in "fb"}
    forward = _read(x @ weights["xf"] + weights["cf"], weights["hf"], kept["f"])
    backward = _read(x[::-1] @ weights["xb"] + weights["cb"], weights["hb"], kept["b"])[::-1]
    states = np.concatenate((forward, backward), axis=2)
    focus = np.where(ids != PADDING, states @ weights["attend"], -1e9)
    focus = np.exp(focus - focus.max(axis=0))
    focus /= focus.sum(axis=0)
    pooled = (focus[..., None] * states).sum(axis=0)
    if keep is not None:
        keep |= {"x": x, "kept": kept, "states": states, "focus": focus, "pooled": pooled}
    return pooled @ weights["out"] + weights["bias"]


def _gathered(rows: np.ndarray, parts: np.ndarray, count: int) -> np.ndarray:
    """Sums of the vectors ``parts`` by row."""
    parts = parts.reshape(rows.size, -1)
    return np.stack([np.bincount(rows.ravel(), column, count) for column in parts.T], axis=1).astype(parts.dtype)


def gradients(weights: dict, ids: np.ndarray, spelled: tuple, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean log loss over windows."""
    keep: dict = {}
    logits = window_logits(weights, ids, spelled, keep)
    d_logit = ((_sigmoid(logits) - labels) / len(labels)).astype("f4")
    x, states, focus, pooled = keep["x"], keep["states"], keep["focus"], keep["pooled"]
    out = {"out": pooled.T @ d_logit, "bias": d_logit.sum(keepdims=True)}
    d_pooled = d_logit[:, None] * weights["out"]
    d_focus = focus * ((states - pooled) * d_pooled).sum(axis=2)
    out["attend"] = (states * d_focus[..., None]).sum(axis=(0, 1))
    d_states = focus[..., None] * d_pooled + d_focus[..., None] * weights["attend"]
    d_x = np.zeros_like(x)
    for way, part in (("f", slice(None)), ("b", slice(None, None, -1))):
        half = d_states[part, :, :HIDDEN] if way == "f" else d_states[part, :, HIDDEN:]
        d_in, out[f"h{way}"] = _unread(half, weights[f"h{way}"], keep["kept"][way])
        out[f"x{way}"] = np.einsum("tbi,tbj->ij", x[part], d_in, optimize=True)
        out[f"c{way}"] = d_in.sum(axis=(0, 1))
        d_x[part] += d_in @ weights[f"x{way}"].T
    places, grams, sizes = spelled
    out["word"] = _gathered(ids, d_x[..., :WORD_DIM], len(weights["word"]))
    letters = _gathered(places, d_x[..., WORD_DIM:], len(sizes)) / np.sqrt(sizes, dtype="f4")[:, None]
    out["char"] = _gathered(grams, np.repeat(letters, sizes, axis=0), GRAMS)
    return out


class Adam:
    """Adam updates of a weight dictionary, in place."""

    def __init__(self, weights: dict, rate: float) -> None:
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, grads: dict[str, np.ndarray]) -> None:
        self.steps += 1
        scale = self.rate * np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        for k, g in grads.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            self.weights[k] -= scale * self.mean[k] / (np.sqrt(self.square[k]) + 1e-8)
