"""Toxicity by compression distance: which of two zstandard dictionaries makes a text shorter."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsframe.llm.tables import over_batches, text_bytes

#: Bytes whose compressed lengths are compared at a time.
WINDOW = 256
#: Labelled texts that the classifier is fitted on, of each class, and the longest of them in characters.
FIT_TEXTS = {1: 4000, 0: 12_000}
FIT_CHARS = 20_000
GRAM, GRAM_BITS = 5, 22
#: Runs of five bytes count as typical of a class when they are this many times as frequent in its texts.
LIFT, LEAST_SHARE = 20, 0.01
TYPICAL_BYTES, SHARED_BYTES = 3000, 6000


class Classifier(NamedTuple):
    """The two dictionaries, and the mean, spread, weights and bias of the calibrated score."""

    toxic: bytes
    ordinary: bytes
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    bias: float


def normal(text: bytes | None) -> bytes:
    """Lower-case ASCII letters and single blanks, so layout doesn't change compressed lengths."""
    return b" " + b" ".join((text or b"").lower().split()) + b" "


def _grams(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, np.uint8).astype(np.uint64)
    n = max(0, len(data) - GRAM + 1)
    code = np.zeros(n, np.uint64)
    for k in range(GRAM):
        code = code * np.uint64(257) + data[k:n + k]
    return ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - GRAM_BITS)).astype(np.int64)


def _counts(texts: list[bytes]) -> np.ndarray:
    """Number of the texts that each run of bytes occurs in."""
    counts = np.zeros(1 << GRAM_BITS, np.uint32)
    for text in texts:
        counts[np.unique(_grams(text))] += 1
    return counts


def _typical_runs(toxic: list[bytes], ordinary: list[bytes]) -> np.ndarray:
    """For every run of bytes, whether it is typical of the toxic texts."""
    typical = np.zeros(1 << GRAM_BITS, bool)
    if toxic:
        counts = _counts(toxic), _counts(ordinary)
        # In parts, as shares take more memory than counts.
        for part in (slice(i, i + (1 << 16)) for i in range(0, len(typical), 1 << 16)):
            one, other = ((c[part] + 0.5) / max(1, len(texts)) for c, texts in zip(counts, (toxic, ordinary)))
            typical[part] = (one > LIFT * other) & (one >= LEAST_SHARE)
    return typical


def _typical(texts: list[bytes], typical: np.ndarray) -> list[bytes]:
    """From each text, only the stretches made of typical runs."""
    out = []
    for text in texts:
        marked = np.zeros(len(text) + 1, bool)
        blank = np.frombuffer(text, np.uint8) == 32
        hits = np.flatnonzero(typical[_grams(text)])
        # A run may begin or end at a blank but not cross it, so neighbouring words stay out.
        hits = hits[~np.logical_or.reduce([blank[hits + k] for k in range(1, GRAM - 1)])]
        for k in range(GRAM):
            marked[hits + k] = True
        edges = np.flatnonzero(np.diff(marked.astype(np.int8), prepend=0))
        out.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
    return [x for x in out if x]


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """Content of a zstandard dictionary trained on the samples; their own text if there is too little of it."""
    try:
        data = zstd.train_dictionary(size + 2048, samples).as_bytes()
    except zstd.ZstdError:
        data = b"".join(dict.fromkeys(samples))
    return data[-size:].rjust(size, b" ")


def _compressors(toxic: bytes, ordinary: bytes) -> tuple[zstd.ZstdCompressor, zstd.ZstdCompressor]:
    # This strategy with a target length leaves literals as they are, so lengths differ by matches only.
    params = zstd.ZstdCompressionParameters.from_level(
        3, min_match=GRAM + 1, strategy=zstd.STRATEGY_FAST, target_length=1, write_content_size=0, write_checksum=0,
        write_dict_id=0)
    return tuple(zstd.ZstdCompressor(dict_data=zstd.ZstdCompressionDict(d, dict_type=zstd.DICT_TYPE_RAWCONTENT),
                                     compression_params=params) for d in (toxic, ordinary))


def distances(text: bytes | None, toxic: zstd.ZstdCompressor, ordinary: zstd.ZstdCompressor) -> list[float]:
    """How much shorter the toxic dictionary makes the text's windows: per byte, at most, in how many, and in all."""
    text = normal(text)
    gains = [len(ordinary.compress(w)) - len(toxic.compress(w))
             for w in (text[i:i + WINDOW] for i in range(0, len(text), WINDOW))]
    size = len(text) + 300
    return [1000 * sum(gains) / size, max(gains), sum(g > 1 for g in gains) / len(gains), np.arcsinh(sum(gains))]


def fit(texts: list[bytes], labels: list[int]) -> Classifier:
    """Train both dictionaries on half of the texts and calibrate the score on the other half."""
    return _fit_normal([normal(t) for t in texts], labels)


def _fit_normal(texts: list[bytes], labels: list[int]) -> Classifier:
    half = [[t for t, y in list(zip(texts, labels))[::2] if y == k] for k in (0, 1)]
    typical = _typical_runs(half[1], half[0])
    # Both dictionaries end alike, so only class-typical text can make a difference.
    shared = _dictionary([t[i:i + 250] for t in half[0][:3000] for i in range(0, len(t), 250)] or [b" "], SHARED_BYTES)
    own = _dictionary(_typical(half[1], typical) or [b" "], TYPICAL_BYTES)
    toxic_dict, ordinary_dict = own + shared, b" " * TYPICAL_BYTES + shared
    pair = _compressors(toxic_dict, ordinary_dict)
    rest = range(1, len(texts), 2)
    x, y = np.array([distances(texts[i], *pair) for i in rest]).reshape(-1, 4), np.array([labels[i] for i in rest], float)
    centre, spread = x.mean(0) if len(x) else np.zeros(4), x.std(0) + 1e-9 if len(x) else np.ones(4)
    z = np.column_stack([(x - centre) / spread, np.ones(len(x))])
    w = np.zeros(5)
    for _ in range(25):  # Newton steps of a lightly penalised logistic regression
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        w += np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + 0.1 * np.eye(5), z.T @ (y - p) - 0.1 * w)
    return Classifier(toxic_dict, ordinary_dict, centre, spread, w[:4], float(w[4]))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A bounded sample of labelled texts, the smallest id hashes of each class, each id once (see FIT_TEXTS, FIT_CHARS)."""
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").alias("label")).distinct()
    fitting = docs.where(F.length("text") <= FIT_CHARS).select("doc_id").join(known, "doc_id").distinct()
    one, other = (fitting.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
                  for k, n in FIT_TEXTS.items())
    # Only ids are shuffled; the few chosen ones are then looked up.
    return docs.select("doc_id", "text").join(F.broadcast(one.union(other)), "doc_id").dropDuplicates(["doc_id"])


def train(labelled: DataFrame) -> Classifier:
    """Fit on this machine; ``labelled`` (``doc_id``, ``text``, ``label``) must be a bounded sample."""
    rows = labelled.select("doc_id", F.col("text").cast("binary").alias("text"), "label").toLocalIterator()
    # Of each text only the normal form is kept, so the sample is in memory once.
    known = sorted((r.doc_id, normal(r.text), r.label) for r in rows)
    return _fit_normal([text for _, text, _ in known], [label for *_, label in known])


def score(docs: DataFrame, model: Classifier) -> DataFrame:
    """Chance of toxicity for every whole text.

    Input: ``doc_id``, ``text``; other columns are ignored.  Output per row: ``doc_id``, ``score`` (0 to 1).
    Null and empty texts are scored as empty; repeated rows get equal scores.
    """

    def run(batch: pa.RecordBatch) -> dict:
        pair = _compressors(model.toxic, model.ordinary)
        x = np.array([distances(t, *pair) for t in text_bytes(batch.column("text"))])
        z = (x - model.centre) / model.spread @ model.weights + model.bias
        return {"doc_id": batch.column("doc_id"), "score": 1 / (1 + np.exp(-np.clip(z, -30, 30)))}

    return over_batches(docs.select("doc_id", "text"), "doc_id long, score double", run)
