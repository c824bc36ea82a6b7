"""Language identification by a small convolutional network over raw bytes, trained and run in numpy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsframe.llm.tables import over_batches, text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
#: Texts that the network is fitted on, for each language, and the longest of them in characters.
TRAIN_TEXTS = 1500
TRAIN_CHARS = 20_000
#: Windows convolved at once, so the activations stay in a core's cache.
CHUNK = 128


class Network(NamedTuple):
    """Filter weights by width, position and byte; softmax weights and bias; the language names."""

    filters: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray
    languages: list[str]


def text_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Whole texts cut into windows of fixed length (the last padded with zeros), and the text of each window."""
    counts = np.array([max(1, -(-len(t) // WINDOW)) for t in texts])
    data = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts))
    return np.frombuffer(data, np.uint8).reshape(-1, WINDOW), np.repeat(np.arange(len(texts)), counts)


def _pooled(net: Network, part: np.ndarray, where: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Strongest response of every filter in each window, and (with ``where``) its position."""
    best, at = [], []
    for table in net.filters:
        n = WINDOW - len(table) + 1
        response = table[0][part[:, :n]]
        for k in range(1, len(table)):
            response += table[k][part[:, k:n + k]]
        best.append(response.max(1))
        if where:
            at.append(response.argmax(1))
    return np.maximum(np.concatenate(best, 1) + net.bias, 0), np.concatenate(at, 1) if where else None


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def window_chances(net: Network, windows: np.ndarray) -> np.ndarray:
    """Chance of each language for every window."""
    pooled = [_pooled(net, windows[i:i + CHUNK])[0] for i in range(0, len(windows), CHUNK)]
    return _softmax(np.concatenate(pooled) @ net.weights + net.offset)


def fit(texts: list[bytes], labels: list[str], epochs: int = 6, rate: float = 0.01, seed: int = 7) -> Network:
    """Train the network on labelled texts with Adam; the same input gives the same network."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    windows, owner = text_windows(texts)
    target = np.array([languages.index(x) for x in labels])[owner]
    pick = rng.permutation(len(windows))[:4 * TRAIN_TEXTS * max(1, len(languages))]
    windows, target = windows[pick], target[pick]
    filters = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    units = FILTERS * len(WIDTHS)
    params = [*filters, np.zeros(units, np.float32), rng.normal(0, 0.3, (units, len(languages))).astype(np.float32),
              np.zeros(len(languages), np.float32)]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for i in range(0, len(order), CHUNK):
            part, y = windows[order[i:i + CHUNK]], target[order[i:i + CHUNK]]
            net, n = Network(params[:-3], *params[-3:], languages), len(y)
            hidden, at = _pooled(net, part, where=True)
            error = _softmax(hidden @ net.weights + net.offset)
            error[np.arange(n), y] -= 1
            error /= n
            back = (error @ net.weights.T) * (hidden > 0)
            grads = []
            for k, table in enumerate(net.filters):  # only the strongest position of a filter learns
                own, grad = slice(k * FILTERS, (k + 1) * FILTERS), np.zeros_like(table)
                for j in range(len(table)):
                    byte = part[np.arange(n)[:, None], at[:, own] + j]
                    np.add.at(grad[j], (byte, np.arange(FILTERS)), back[:, own])
                grads.append(grad)
            grads += [back.sum(0), hidden.T @ error, error.sum(0)]
            step += 1
            for p, g, m, v in zip(params, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return Network(params[:-3], *params[-3:], languages)


def training_texts(docs: DataFrame, per_language: int = TRAIN_TEXTS, max_chars: int = TRAIN_CHARS) -> DataFrame:
    """A bounded sample of labelled texts: per language the ``per_language`` with the smallest id hash, each id once."""
    labelled = docs.where(F.col("lang").isNotNull() & F.length("text").between(1, max_chars)).select(
        "doc_id", "lang", (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)).alias("draw"))
    # Only rows drawn low enough to be chosen are ranked, so a task never orders a whole language.  The sizes, one row for
    # each class of the network, are sent to every task: joined by a shuffle, all rows of a language would meet in one.
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    low = labelled.join(F.broadcast(sizes), "lang").where(F.col("draw") * F.col("n") <= 1.5 * per_language + 100)
    order = Window.partitionBy("lang").orderBy("draw", "doc_id")
    chosen = low.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language).select("doc_id", "lang")
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen.dropDuplicates(["doc_id"])), "doc_id")
    return texts.dropDuplicates(["doc_id"]).select("text", "lang")


def identify(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Predict the language of every whole text.

    Input: ``doc_id``, ``text``; ``training`` has ``text`` and ``lang``, is fitted on this machine and must be a
    bounded sample (see ``training_texts``).  Output per row: ``doc_id``, ``lang_pred`` and ``score`` (the mean
    chance of that language over the text's windows).  A null text, or one without a letter, gives ``und`` and 0.
    Very long texts are read window by window; repeated rows get equal results.  Without labelled texts
    every prediction is ``und``.
    """
    rows = training.orderBy("lang", "text").collect()
    net = fit([r.text.encode() for r in rows], [r.lang for r in rows]) if rows else None

    def run(batch: pa.RecordBatch) -> dict:
        texts = batch.column("text").to_pylist()
        known = [i for i, t in enumerate(texts) if net and t and any(map(str.isalpha, t))]
        names, scores = ["und"] * len(texts), np.zeros(len(texts))
        raw = text_bytes(batch.column("text"))
        at = 0
        while at < len(known):  # a few megabytes of text at a time
            to, size = at, 0
            while to < len(known) and (to == at or size < 1 << 22):
                size += len(raw[known[to]])
                to += 1
            windows, owner = text_windows([raw[i] for i in known[at:to]])
            chance = np.add.reduceat(window_chances(net, windows), np.searchsorted(owner, np.arange(to - at)))
            chance /= np.bincount(owner)[:, None]
            for i, row in zip(known[at:to], chance):
                names[i], scores[i] = net.languages[int(row.argmax())], min(1.0, float(row.max()))
            at = to
        return {"doc_id": batch.column("doc_id"), "lang_pred": names, "score": scores}

    return over_batches(docs.select("doc_id", "text"), "doc_id long, lang_pred string, score double", run)
