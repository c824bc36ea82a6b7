"""Hidden Markov language model: latent states over words, trained by Baum-Welch across partitions."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsframe.llm.tables import over_batches, stored, summed_vector, text_bytes, vector_slices
from oddsframe.llm.words import word_blocks

STATES = 8
#: Words with a symbol of their own; all others share SHARED symbols by hash.  Bounds the model, not the vocabulary:
#: within a shared symbol every word keeps its own probability from the corpus counts.
FREQUENT, SHARED = 16_384, 256
#: Baum-Welch passes over all training texts.
PASSES = 4
#: Words per training segment; the states at its start are drawn from their overall shares.
SEGMENT = 64


class Vocabulary(NamedTuple):
    """Hashes of the frequent words (sorted) with their counts; words and tokens in all; shared-symbol statistics."""

    hashes: np.ndarray
    counts: np.ndarray
    words: int
    tokens: int
    texts: int
    shared: np.ndarray  # by shared symbol: tokens, and words seen once

    @property
    def symbols(self) -> int:
        return len(self.hashes) + SHARED + 1  # the last one ends a text


class Model(NamedTuple):
    """Start, transition and emission probabilities of the latent states."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # states x symbols


def _lowered(column: pa.Array) -> list[bytes]:
    return [(t or b"").lower() for t in text_bytes(column)]  # bytes.lower changes A-Z only


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs: ``word`` (hash) and ``n``; counted within each task before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(_lowered(batch.column(0)), 16 << 20):
                words, counts = np.unique(block.hashes.view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts, pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _shared_symbol(word: Column) -> Column:
    return F.pmod(word, F.lit(SHARED)).cast("int")


def vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    """The bounded part of stored word counts that every task needs."""
    top = sorted((r.word, r.n) for r in counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect())
    hashes, own = (np.array([t[k] for t in top], np.int64) for k in (0, 1))
    shared = np.zeros((2, SHARED))
    words = tokens = 0
    for r in counts.groupBy(_shared_symbol(F.col("word")).alias("k")).agg(
            F.count("*").alias("words"), F.sum("n").alias("n"), F.sum((F.col("n") == 1).cast("long")).alias("once")).collect():
        shared[:, r.k] = r.n, r.once
        words, tokens = words + r.words, tokens + r.n
    np.subtract.at(shared[0], hashes % SHARED, own)
    np.subtract.at(shared[1], hashes % SHARED, own == 1)
    return Vocabulary(hashes, own, words + (texts > 0), tokens + texts, texts, shared)


def _symbols(words: np.ndarray, vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The symbol of each word, and whether it is one of the frequent words."""
    words = words.view(np.int64)
    if not len(vocab.hashes):
        return words % SHARED, np.zeros(len(words), bool)
    at = np.minimum(np.searchsorted(vocab.hashes, words), len(vocab.hashes) - 1)
    known = vocab.hashes[at] == words
    return np.where(known, at, len(vocab.hashes) + words % SHARED), known


def symbol_sequences(docs: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Per text its ``symbols`` (16 bits each), and the base score and count of its frequent words."""
    scale = np.log10(vocab.tokens + vocab.words + 1)
    logs = np.log10(vocab.counts + 1) - scale

    def run(batch: pa.RecordBatch) -> dict:
        rows, base, known_words = [], [], []
        for block in word_blocks(_lowered(batch.column("text"))):
            symbols, known = _symbols(block.hashes, vocab)
            ends = np.cumsum(block.counts)
            total = np.concatenate(([0], np.cumsum(np.where(known, logs[np.where(known, symbols, 0)] if len(logs) else 0, 0))))
            seen = np.concatenate(([0], np.cumsum(known)))
            base += (total[ends] - total[ends - block.counts]).tolist()
            known_words += (seen[ends] - seen[ends - block.counts]).tolist()
            rows += [s.tobytes() for s in np.split(symbols.astype("<u2"), ends[:-1])]
        return {"doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"), "symbols": rows,
                "frequent_base": base, "frequent": known_words}

    return over_batches(docs.select("doc_id", "held_out", "text"), "doc_id long, held_out boolean, symbols binary, "
                        "frequent_base double, frequent long", run)


def _start(vocab: Vocabulary, seed: int = 5) -> Model:
    rng = np.random.default_rng(seed)
    share = np.concatenate((vocab.counts, vocab.shared[0] + 1, [vocab.texts + 1]))
    emit = share * rng.uniform(0.5, 1.5, (STATES, vocab.symbols))
    move = np.full((STATES, STATES), 0.3 / STATES) + 0.7 * np.eye(STATES)
    return Model(np.full(STATES, 1 / STATES), move, emit / emit.sum(1, keepdims=True))


def expected_counts(segments: np.ndarray, lengths: np.ndarray, first: np.ndarray, model: Model, shares: np.ndarray,
                    n_symbols: int) -> np.ndarray:
    """Baum-Welch counts of equally long (padded) segments: starts, transitions and emissions, in one vector."""
    n, width = segments.shape
    emit = model.emit.T.astype(np.float32)
    move = model.move.astype(np.float32)
    ahead, seen = np.empty((width, n, STATES), np.float32), np.arange(width)[:, None] < lengths
    state = np.where(first[:, None], model.start, shares).astype(np.float32)
    for t in range(width):
        state = (state if t == 0 else state @ move) * emit[segments[:, t]]
        state /= state.sum(1, keepdims=True) + 1e-30
        ahead[t] = state
    moves, back, emitted = np.zeros((STATES, STATES)), np.ones((n, STATES), np.float32), np.zeros((STATES, n_symbols))
    for t in range(width - 1, -1, -1):
        chance = ahead[t] * back
        chance /= chance.sum(1, keepdims=True) + 1e-30
        chance *= seen[t][:, None]
        ahead[t], later = chance, ahead[t]
        if t:
            message = emit[segments[:, t]] * back
            joint = (ahead[t - 1] @ move * message).sum(1, keepdims=True) + 1e-30
            moves += model.move * (ahead[t - 1].T @ (message / joint * seen[t][:, None]))
            message = message @ move.T
            # Past a segment's end nothing is known, so all states are alike.
            back = np.where(seen[t][:, None], message / (message.sum(1, keepdims=True) + 1e-30), 1)
    flat = segments.T.ravel()
    for s in range(STATES):
        emitted[s] = np.bincount(flat, ahead[:, :, s].ravel(), n_symbols)
    return np.concatenate((ahead[0][first].sum(0), moves.ravel(), emitted.ravel()))


def train(sequences: DataFrame, vocab: Vocabulary, passes: int = PASSES) -> Model:
    """Baum-Welch over all stored training sequences; each pass adds up the counts of all partitions."""
    model, n_symbols = _start(vocab), vocab.symbols
    shares = np.full(STATES, 1 / STATES)
    size = STATES + STATES * STATES + STATES * n_symbols
    for _ in range(passes):

        def count(batches: Iterator[pa.RecordBatch], model=model, shares=shares) -> Iterator[pa.RecordBatch]:
            total, held, weight = np.zeros(size), [], 0

            def flush() -> None:
                lengths = np.array([len(s) for s, _ in held])
                table = np.zeros((len(held), SEGMENT), np.int64)
                for row, (s, _) in zip(table, held):
                    row[:len(s)] = s
                total[:] += expected_counts(table, lengths, np.array([f for _, f in held]), model, shares, n_symbols)

            for batch in batches:
                for data in batch.column(0).to_pylist():
                    symbols = np.append(np.frombuffer(data, "<u2"), n_symbols - 1)
                    for i in range(0, len(symbols), SEGMENT):
                        held.append((symbols[i:i + SEGMENT], i == 0))
                        if len(held) == 4096:
                            flush()
                            held.clear()
            if held:
                flush()
            if total.any():
                yield vector_slices(total)

        found = summed_vector(sequences.where(~F.col("held_out")).select("symbols")
                              .mapInArrow(count, "slice int, data binary"), size)
        start, move, emit = np.split(found, [STATES, STATES + STATES * STATES])
        move, emit = move.reshape(STATES, STATES) + 0.1, emit.reshape(STATES, -1)
        shares = (emit.sum(1) + 1) / (emit.sum() + STATES)
        # A little of each symbol's overall share keeps every probability above zero.
        overall = (emit.sum(0) + 0.5) / (emit.sum() + 0.5 * n_symbols)
        emit = emit + 50 * overall
        model = Model((start + 1) / (start.sum() + STATES), move / move.sum(1, keepdims=True), emit / emit.sum(1, keepdims=True))
    return model


def log_likelihoods(sequences: list[np.ndarray], model: Model) -> np.ndarray:
    """Exact log10 probability of each symbol sequence, by the forward recursion scaled at every step."""
    order = sorted(range(len(sequences)), key=lambda i: -len(sequences[i]))
    out, emit = np.zeros(len(sequences)), np.ascontiguousarray(model.emit.T)
    lengths = np.array([len(sequences[i]) for i in order])
    starts = np.concatenate(([0], np.cumsum(lengths)))[:-1]
    flat = np.concatenate([sequences[i] for i in order]) if order else np.empty(0, int)
    state, total = np.tile(model.start, (len(order), 1)), np.zeros(len(order))
    for t in range(lengths.max(initial=0)):
        n = int(np.searchsorted(-lengths, -t, "left"))  # the sequences longer than t
        state = (state[:n] if t == 0 else state[:n] @ model.move) * emit[flat[starts[:n] + t]]
        scale = state.sum(1)
        state /= scale[:, None]
        total[:n] += np.log10(scale)
    out[order] = total
    return out


def _rare_words(docs: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Every word of every text that is not frequent: ``word``, ``doc_id`` and how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column("doc_id"))
            for block in word_blocks(_lowered(batch.column("text"))):
                rare = ~_symbols(block.hashes, vocab)[1]
                words, owners = block.hashes[rare].view(np.int64), ids[block.first + block.docs[rare]]
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(owners, pa.int64())], ["word", "doc_id"])

    return docs.select("doc_id", "text").mapInArrow(run, "word long, doc_id long")


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probability of every whole text under a model learnt from the texts that aren't held out.

    Input: ``doc_id`` (rows that repeat one are copies), ``text`` (null counts as empty), ``held_out``; other columns are ignored.  Words are
    read with A-Z lower-cased, and an end token follows the last.  Output per row: ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, ``base_score`` (add-one unigrams) and ``score``.

    The hidden Markov model emits a symbol for each token.  A frequent word is its own symbol; any other word
    follows from its shared symbol with its share of that symbol's training tokens, words never seen with the
    share that words seen once have.  Its counts stay distributed: rare words are joined to them, never broadcast.
    """
    training = docs.where(~F.col("held_out"))
    counts = stored(word_counts(training), "word-counts")
    vocab = vocabulary(counts, training.count())
    sequences = stored(symbol_sequences(docs, vocab), "symbol-sequences")
    model = train(sequences, vocab)
    spark, scale = docs.sparkSession, float(np.log10(vocab.tokens + vocab.words + 1))
    tokens, once = np.maximum(vocab.shared, 0)
    unseen = (once + 0.5) / (tokens + 1)
    shared = F.broadcast(spark.createDataFrame(
        [(k, float(np.log10(1 - unseen[k]) - np.log10(max(tokens[k], 1))), float(np.log10(unseen[k]))) for k in range(SHARED)],
        "symbol int, seen_log double, unseen_log double"))
    rare = _rare_words(docs, vocab).join(counts, "word", "left").join(
        shared, _shared_symbol(F.col("word")) == F.col("symbol"))
    rare = rare.groupBy("doc_id").agg(
        F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1) - scale).alias("rare_base"),
        F.sum(F.when(F.col("n").isNull(), F.col("unseen_log")).otherwise(F.col("seen_log") + F.log10("n"))).alias("rare_score"))
    # Rows that repeat an id are copies, so each has an equal share of what all of them hold.
    copies = docs.groupBy("doc_id").agg(F.count("*").alias("copies"))
    rare = rare.join(copies, "doc_id").select("doc_id", (F.col("rare_known") / F.col("copies")).cast("long").alias("rare_known"), *[
        (F.col(c) / F.col("copies")).alias(c) for c in ("rare_base", "rare_score")])
    end_base = float(np.log10(vocab.texts + 1)) - scale

    def run(batch: pa.RecordBatch) -> dict:
        found = [np.append(np.frombuffer(s, "<u2"), vocab.symbols - 1) for s in batch.column("symbols").to_pylist()]
        return {**{c: batch.column(c) for c in ("doc_id", "held_out", "frequent_base", "frequent")},
                "n_tokens": [len(s) for s in found], "symbol_score": log_likelihoods(found, model)}

    scored = over_batches(sequences, "doc_id long, held_out boolean, frequent_base double, frequent long, n_tokens long, "
                          "symbol_score double", run)
    nothing = F.lit(0)
    return scored.join(rare, "doc_id", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("frequent") + F.coalesce("rare_known", nothing) + int(vocab.texts > 0)).alias("n_known"),
        F.lit(vocab.tokens).cast("long").alias("train_tokens"),
        (F.col("frequent_base") + F.coalesce("rare_base", nothing) + end_base).alias("base_score"),
        (F.col("symbol_score") + F.coalesce("rare_score", nothing)).alias("score"))
