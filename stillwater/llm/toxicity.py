"""Toxicity scores from a small bidirectional recurrent network over windows of words.

Every word enters as how much its spelling as a whole, and its runs of five
characters, lean to toxic documents. Gated recurrent units read each window in both
directions, attention pools their states, and the document's score is that of its
most toxic window. The windows overlap and cover whole texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwater.llm.batches import SLICE_BYTES, add_from_text
from stillwater.llm.words import Words, mixed

WINDOW, STRIDE = 32, 16
HIDDEN = 8
_WORD_SLOTS, _CHAR_SLOTS = 1 << 18, 1 << 18
_INPUTS = 3
# A-Z count as a-z, and ASCII punctuation separates words.
_PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def _read(texts: list[bytes]) -> tuple[Words, np.ndarray, np.ndarray]:
    """The texts' words, each word's slot, and the slot of the five characters that start at each byte."""
    words = Words.of([b" " + x.translate(_PLAIN) for x in texts])
    raw = np.frombuffer(words.body + b"    ", np.uint8).astype(np.uint64)
    runs = raw[:-4].copy()
    for i in range(1, 5):
        runs |= raw[i : len(raw) - 4 + i] << np.uint64(8 * i)
    return words, words.hashes % np.uint64(_WORD_SLOTS), mixed(runs) % np.uint64(_CHAR_SLOTS)


def _leanings(counts: np.ndarray, toxic_share: float, prior: float = 5.0) -> np.ndarray:
    """From the toxic and other texts that hold each slot: the log of how much more often toxic ones do; 0 if neither tell."""
    share = np.clip(toxic_share, 0.01, 0.99)
    odds = (counts[1] + prior * share) / (counts[0] + prior * (1 - share))
    return (np.log(odds) - np.log(share / (1 - share))).astype(np.float32)


def _count_texts(counts: np.ndarray, slots: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> None:
    """Adds to ``counts`` how many other (row 0) and toxic (row 1) texts hold each slot."""
    size = counts.shape[1]
    pairs = np.unique(text * size + slots.astype(np.int64))
    for row in (0, 1):
        counts[row] += np.bincount(pairs[toxic[pairs // size] == row] % size, minlength=size).astype(np.int32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class ToxicityModel:
    """What the words lean to, and the network's weights."""

    word_leaning: np.ndarray
    char_leaning: np.ndarray
    weights: dict[str, np.ndarray]

    def inputs(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """A row of inputs for each word, and the first word of each text."""
        words, slots, runs = _read(texts)
        out = np.zeros((len(slots), _INPUTS), np.float32)
        if len(slots):
            lean = self.char_leaning[runs]
            bounds = np.stack((words.starts - 1, np.maximum(words.starts, words.ends - 3)), 1).ravel()
            out[:, 0] = self.word_leaning[slots]
            out[:, 1] = np.maximum.reduceat(lean, bounds)[::2]
            out[:, 2] = np.add.reduceat(lean, bounds)[::2] / (bounds[1::2] - bounds[::2])
        return out, words.first

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The score of each text's most toxic window; 0 for a text without words."""
        rows, first = self.inputs(texts)
        out = np.zeros(len(texts))
        start, owner, stop = _windows(first)
        if len(start):
            logits = np.concatenate([
                forward(_taken(rows, start[i : i + 4096], stop[i : i + 4096]), self.weights)[0]
                for i in range(0, len(start), 4096)
            ])
            heads = np.flatnonzero(np.diff(owner, prepend=-1))
            out[owner[heads]] = _sigmoid(np.maximum.reduceat(logits, heads).astype(np.float64))
        return out


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, text and text end of all windows; a text has one for every STRIDE words, the last reaching its end."""
    count = np.diff(first)
    number = np.where(count > 0, 1 + np.maximum(0, count - WINDOW + STRIDE - 1) // STRIDE, 0)
    owner = np.repeat(np.arange(len(count)), number)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
    return first[owner] + nth * STRIDE, owner, first[owner + 1]


def _taken(rows: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Inputs by step, window and feature; zeros beyond a text's end."""
    at = start + np.arange(WINDOW)[:, None]
    inside = at < stop
    return rows[np.where(inside, at, 0)] * inside[:, :, None]


def _read_windows(x: np.ndarray, w: dict[str, np.ndarray], way: str) -> tuple[np.ndarray, list]:
    """States of the recurrent units after each step, and what training needs of each."""
    given = x @ w[f"{way}_in"] + w[f"{way}_bias"]
    state, states, kept = np.zeros((x.shape[1], HIDDEN), np.float32), [], []
    for step in given:
        own = state @ w[f"{way}_own"]
        gates = _sigmoid(step[:, : 2 * HIDDEN] + own[:, : 2 * HIDDEN])
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(step[:, 2 * HIDDEN :] + reset * own[:, 2 * HIDDEN :])
        kept.append((state, gates, new, own[:, 2 * HIDDEN :]))
        state = new + update * (state - new)
        states.append(state)
    return np.stack(states), kept


def forward(x: np.ndarray, w: dict[str, np.ndarray]) -> tuple[np.ndarray, tuple]:
    """The logit of each window, and what :func:`backward` needs."""
    ahead, kept_ahead = _read_windows(x, w, "ahead")
    back, kept_back = _read_windows(x[::-1], w, "back")
    states = np.concatenate((ahead, back[::-1]), 2)
    pull = states @ w["attention"]
    pull = np.exp(pull - pull.max(0))
    pull /= pull.sum(0)
    pooled = (pull[:, :, None] * states).sum(0)
    return pooled @ w["out"] + w["out_bias"][0], (x, states, pull, pooled, kept_ahead, kept_back)


def _back_through(x: np.ndarray, grad: np.ndarray, kept: list, w: dict, way: str, out: dict) -> None:
    given, own_grad, later = np.zeros((*x.shape[:2], 3 * HIDDEN), np.float32), np.zeros_like(w[f"{way}_own"]), 0
    for t in reversed(range(len(x))):
        state, gates, new, own = kept[t]
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        now = grad[t] + later
        d_new = now * (1 - update) * (1 - new * new)
        d_gates = np.concatenate((now * (state - new), d_new * own), 1) * gates * (1 - gates)
        given[t] = np.concatenate((d_gates, d_new), 1)
        d_own = np.concatenate((d_gates, d_new * reset), 1)
        own_grad += state.T @ d_own
        later = now * update + d_own @ w[f"{way}_own"].T
    out[f"{way}_own"], out[f"{way}_bias"] = own_grad, given.sum((0, 1))
    out[f"{way}_in"] = np.tensordot(x, given, ((0, 1), (0, 1)))


def backward(grad: np.ndarray, cache: tuple, w: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Gradients of the weights, given that of each window's logit."""
    x, states, pull, pooled, kept_ahead, kept_back = cache
    out = {"out": pooled.T @ grad, "out_bias": grad.sum(keepdims=True)}
    d_pooled = grad[:, None] * w["out"]
    d_pull = (states * d_pooled).sum(2)
    d_pull = pull * (d_pull - (pull * d_pull).sum(0))
    out["attention"] = np.tensordot(d_pull, states, ((0, 1), (0, 1)))
    d_states = pull[:, :, None] * d_pooled + d_pull[:, :, None] * w["attention"]
    _back_through(x, d_states[:, :, :HIDDEN], kept_ahead, w, "ahead", out)
    _back_through(x[::-1], d_states[::-1, :, HIDDEN:], kept_back, w, "back", out)
    return out


def _new_weights(random: np.random.Generator) -> dict[str, np.ndarray]:
    shapes = {"attention": (2 * HIDDEN,), "out": (2 * HIDDEN,), "out_bias": (1,)}
    for way in ("ahead", "back"):
        shapes |= {f"{way}_in": (_INPUTS, 3 * HIDDEN), f"{way}_own": (HIDDEN, 3 * HIDDEN), f"{way}_bias": (3 * HIDDEN,)}
    return {k: (random.normal(0, 0.3, s) * (not k.endswith("bias"))).astype(np.float32) for k, s in shapes.items()}


def _sliced(texts: list[bytes], limit: int = SLICE_BYTES):
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > limit:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def train(texts: list[bytes], toxic: np.ndarray, passes: int = 12, seed: int = 3) -> ToxicityModel:
    """A model of labelled texts.

    One half of the texts tells what words lean to. On the other half, whose words
    the leanings have not seen, the network learns from the two windows of each
    text that lean most, and a threshold is set that parts the texts best.
    """
    toxic = np.asarray(toxic, bool)
    random = np.random.default_rng(seed)
    half = np.arange(len(texts)) % 2 == 0
    counts = np.zeros((2, _WORD_SLOTS), np.int32), np.zeros((2, _CHAR_SLOTS), np.int32)
    at = 0
    for part in _sliced([x for x, h in zip(texts, half, strict=True) if h]):
        words, slots, runs = _read(part)
        label = toxic[half][at : at + len(part)].astype(np.int64)
        ends = np.cumsum([len(x) + 2 for x in part])  # with the space before and the line break after each text
        _count_texts(counts[0], slots, words.text_of(), label)
        _count_texts(counts[1], runs, np.repeat(np.arange(len(part)), np.diff(ends, prepend=0)), label)
        at += len(part)
    share = toxic[half].mean() if at else 0.5
    model = ToxicityModel(_leanings(counts[0], share), _leanings(counts[1], share), _new_weights(random))

    windows, owners, at = [np.empty((WINDOW, 0, _INPUTS), np.float32)], [np.empty(0, np.int64)], 0
    rest, rest_toxic = [x for x, h in zip(texts, half, strict=True) if not h], toxic[~half]
    for part in _sliced(rest):
        rows, first = model.inputs(part)
        start, owner, stop = _windows(first)
        strength = np.concatenate(([0], np.cumsum(np.maximum(rows, 0).sum(1), dtype=np.float64)))
        strength = strength[np.minimum(start + WINDOW, stop)] - strength[start]
        order = np.lexsort((-strength, owner))
        place = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
        chosen = order[(place < 1) | ((place < 2) & ~rest_toxic[owner[order] + at])]
        windows.append(_taken(rows, start[chosen], stop[chosen]))
        owners.append(owner[chosen] + at)
        at += len(part)
    x, y = np.concatenate(windows, 1), rest_toxic[np.concatenate(owners)].astype(np.float32)
    if len(y):
        _fit(model.weights, x, y, passes, random)
        scores = np.concatenate([model.scores(part) for part in _sliced(rest)])
        model.weights["out_bias"] -= np.float32(_parting_logit(scores, rest_toxic))
    return model


def _fit(w: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray, passes: int, random: np.random.Generator) -> None:
    """Adam on the cross-entropy of the windows; toxic ones weigh as much as the others together."""
    weight = np.where(y == 1, 0.5 / max(y.mean(), 0.01), 0.5 / max(1 - y.mean(), 0.01)).astype(np.float32)
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    step = 0
    for turn in range(passes):
        order = random.permutation(len(y))
        for i in range(0, len(y), 128):
            batch = order[i : i + 128]
            logits, cache = forward(x[:, batch], w)
            grads = backward((_sigmoid(logits) - y[batch]) * weight[batch] / len(batch), cache, w)
            step += 1
            for k, g in grads.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                rate = 0.02 / (1 + turn / 4)
                w[k] -= (rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)


def _parting_logit(scores: np.ndarray, toxic: np.ndarray) -> float:
    """The logit between two neighbouring scores that gives the best F1; 0 if there is only one class."""
    if toxic.all() or not toxic.any():
        return 0.0
    order = np.argsort(-scores)
    hits = np.cumsum(toxic[order])
    best = int(np.argmax(2 * hits / (np.arange(len(hits)) + 1 + toxic.sum())))
    logit = np.log(np.clip(scores, 1e-9, 1 - 1e-9) / (1 - np.clip(scores, 1e-9, 1 - 1e-9)))[order]
    return float((logit[best] + logit[min(best + 1, len(logit) - 1)]) / 2)


def train_on(docs: DataFrame, labels: DataFrame, rows: int = 6_000, doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """A model of at most ``rows`` labelled documents, chosen by a hash of their id and held on the driver."""
    chosen = labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull()).select(doc_id, label)
    chosen = chosen.orderBy(F.xxhash64(doc_id), doc_id, label).limit(rows)
    found = docs.select(doc_id, F.encode(text, "UTF-8").alias("body")).join(F.broadcast(chosen), doc_id)
    read = found.select(F.xxhash64(doc_id, "body").alias("key"), "body", label).toArrow().sort_by([("key", "ascending"), (label, "ascending")])
    return train([x or b"" for x in read["body"].to_pylist()], read[label].to_numpy() == 1)


def add_scores(docs: DataFrame, model: ToxicityModel, into: str = "score", text: str = "text") -> DataFrame:
    """``docs`` with the toxicity of each whole text from 0 to 1; a text without words scores 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_from_text(docs, lambda: lambda texts: pa.array(shared.value.scores(texts)), "double", into, text)
