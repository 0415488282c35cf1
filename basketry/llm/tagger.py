"""A character tagger: a bidirectional LSTM whose emissions a CRF turns into one consistent labelling."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

HIDDEN, LETTERS, WINDOW, STRIDE = 16, 129, 64, 32


class Tagger(NamedTuple):
    """Weights. Direction comes first in the LSTM's arrays; gates are in the order input, forget, output, cell."""

    letters: np.ndarray
    recurrent: np.ndarray
    emit: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray


def coded(text: str) -> np.ndarray:
    """Letter numbers: ASCII as it is, all else as one."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32), LETTERS - 1).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _run(model: Tagger, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Hidden states (windows, length, 2 * HIDDEN) of codes (windows, length). keep: gets what the gradient needs."""
    both = np.stack([codes, codes[:, ::-1]])
    hidden = cell = np.zeros((2, len(codes), HIDDEN), dtype=model.letters.dtype)
    states = []
    for t in range(codes.shape[1]):
        gates = hidden @ model.recurrent
        gates += np.stack([model.letters[d][both[d, :, t]] for d in (0, 1)])
        inward, forget, outward = np.split(_sigmoid(gates[..., : 3 * HIDDEN]), 3, axis=-1)
        new = np.tanh(gates[..., 3 * HIDDEN :])
        before, previous = cell, hidden
        cell = forget * cell + inward * new
        squashed = np.tanh(cell)
        hidden = outward * squashed
        states.append(hidden)
        if keep is not None:
            keep.append((both[:, :, t], previous, before, inward, forget, outward, new, squashed))
    states = np.stack(states, axis=2)
    return np.concatenate([states[0], states[1][:, ::-1]], axis=-1)


def emissions(model: Tagger, codes: np.ndarray) -> np.ndarray:
    return _run(model, codes) @ model.emit + model.bias


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    most = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - most).sum(axis=axis)) + most.squeeze(axis)


def _crf_gradient(scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the mean negative log-likelihood by emissions and transitions: expected minus observed counts."""
    windows, length, kinds = scores.shape
    forward, backward = [scores[:, 0]], [np.zeros((windows, kinds))]
    for t in range(1, length):
        forward.append(scores[:, t] + _log_sum(forward[-1][:, :, None] + transitions, 1))
        backward.append(_log_sum(transitions + (scores[:, -t] + backward[-1])[:, None], 2))
    forward, backward = np.stack(forward, 1), np.stack(backward[::-1], 1)
    total = _log_sum(forward[:, -1], 1)
    by_score = np.exp(forward + backward - total[:, None, None])
    np.subtract.at(by_score, (np.arange(windows)[:, None], np.arange(length), tags), 1)
    pairs = np.exp(forward[:, :-1, :, None] + transitions + (scores + backward)[:, 1:, None] - total[:, None, None, None]).sum((0, 1))
    np.subtract.at(pairs, (tags[:, :-1], tags[:, 1:]), 1)
    return by_score / windows, pairs / windows


def _gradient(model: Tagger, codes: np.ndarray, tags: np.ndarray) -> Tagger:
    kept: list = []
    states = _run(model, codes, kept)
    by_score, by_transition = _crf_gradient(states @ model.emit + model.bias, model.transitions, tags)
    by_state = by_score @ model.emit.T
    by_state = np.stack([by_state[..., :HIDDEN], by_state[:, ::-1, HIDDEN:]])
    by_letter, by_recurrent = np.zeros_like(model.letters), np.zeros_like(model.recurrent)
    later_hidden = later_cell = np.zeros_like(by_state[:, :, 0])
    for t in reversed(range(codes.shape[1])):
        letters, previous, before, inward, forget, outward, new, squashed = kept[t]
        by_hidden = by_state[:, :, t] + later_hidden
        by_cell = by_hidden * outward * (1 - squashed**2) + later_cell
        by_gate = np.concatenate(
            [by_cell * new * inward * (1 - inward), by_cell * before * forget * (1 - forget), by_hidden * squashed * outward * (1 - outward), by_cell * inward * (1 - new**2)], axis=-1
        )
        for d in (0, 1):
            np.add.at(by_letter[d], letters[d], by_gate[d])
        by_recurrent += previous.transpose(0, 2, 1) @ by_gate
        later_hidden, later_cell = by_gate @ model.recurrent.transpose(0, 2, 1), by_cell * forget
    flat = by_score.reshape(-1, by_score.shape[-1])
    return Tagger(by_letter, by_recurrent, states.reshape(-1, 2 * HIDDEN).T @ flat, flat.sum(0), by_transition)


def train(codes: np.ndarray, tags: np.ndarray, kinds: int, steps: int = 160, batch: int = 32, rate: float = 0.02, seed: int = 7) -> Tagger:
    """Fit a tagger with Adam on windows (n, WINDOW) of letter numbers and their tags; tag 0 means no span."""
    draw = np.random.default_rng(seed)
    shapes = ((2, LETTERS, 4 * HIDDEN), (2, HIDDEN, 4 * HIDDEN), (2 * HIDDEN, kinds), (kinds,), (kinds, kinds))
    model = Tagger(*(draw.normal(0, 0.2, shape) for shape in shapes))
    mean, square = [[np.zeros(shape) for shape in shapes] for _ in range(2)]
    for step in range(1, steps + 1):
        chosen = draw.integers(0, len(codes), batch)
        updated = []
        for i, (weight, slope) in enumerate(zip(model, _gradient(model, codes[chosen], tags[chosen]), strict=True)):
            slope = np.clip(slope, -1, 1)
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            square[i] = 0.99 * square[i] + 0.01 * slope**2
            pace = rate * min(1, 2 * (1 - step / (steps + 1)))
            updated.append(weight - pace * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-8))
        model = Tagger(*updated)
    return Tagger(*(weight.astype(np.float32) for weight in model))


def _likeliest(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Viterbi paths of (stretches, length, kinds)."""
    best, back = scores[:, 0], []
    for t in range(1, scores.shape[1]):
        options = best[:, :, None] + transitions
        back.append(options.argmax(1))
        best = options.max(1) + scores[:, t]
    path = [best.argmax(1)]
    for step in reversed(back):
        path.append(np.take_along_axis(step, path[-1][:, None], 1)[:, 0])
    return np.stack(path[::-1], 1)


def tag_stretches(model: Tagger, stretches: list[np.ndarray]) -> list[np.ndarray]:
    """One tag per letter of each stretch of letter numbers.

    A stretch is covered by overlapping windows. Where windows overlap, their
    emissions are averaged, letters near a window's middle weighing more, and
    one path is decoded through the whole stretch, so windows cannot disagree.
    """
    weight = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1)).astype(np.float32)[:, None]
    tagged: list[np.ndarray] = [np.zeros(0)] * len(stretches)
    order = sorted(range(len(stretches)), key=lambda i: len(stretches[i]))
    while order:
        # Stretches of like length are padded with spaces to one length; the longest of a group bounds its memory.
        size = -(-max(len(stretches[order[-1]]), WINDOW) // STRIDE) * STRIDE
        group, order = order[-max(1, 100_000 // size) :], order[: -max(1, 100_000 // size)]
        codes = np.full((len(group), size), ord(" "), dtype=np.int64)
        for row, i in enumerate(group):
            codes[row, : len(stretches[i])] = stretches[i]
        scores, weights = np.zeros((len(group), size, len(model.bias)), dtype=np.float32), np.zeros((size, 1), dtype=np.float32)
        starts = np.arange(0, size - WINDOW + 1, STRIDE)
        windows = codes[:, starts[:, None] + np.arange(WINDOW)].reshape(-1, WINDOW)
        emitted = np.concatenate([emissions(model, windows[i : i + 2_000]) for i in range(0, len(windows), 2_000)])
        for start, emission in zip(starts, emitted.reshape(len(group), len(starts), WINDOW, -1).swapaxes(0, 1), strict=True):
            scores[:, start : start + WINDOW] += weight * emission
            weights[start : start + WINDOW] += weight
        paths = _likeliest(scores / weights, model.transitions)
        for row, i in enumerate(group):
            tagged[i] = paths[row, : len(stretches[i])]
    return tagged
