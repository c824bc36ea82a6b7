"""Sequence packing as a cutting-stock problem: patterns of piece lengths found by column generation."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddsframe.llm.tables import stored, text_parts

SEQUENCE_TOKENS = 1024
#: Id written after each document's last token.
END_ID = 0
#: The vocabulary's own mark, which is a single token where a text holds it.
END_OF_TEXT = "<|endoftext|>"
#: Column generation stops once the sequences are within this share of the lower bound.
GAP = 0.0005
#: About how many encoded words one Python worker remembers.
CACHED_WORDS = 300_000
#: How the vocabulary splits a text before merging bytes; no part that was matched is given back, which is fast.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: A blank before other white space, or at the end, joins it in one token; such texts are encoded whole.
UNSAFE_BLANK = re.compile(r" (?=\s|$)")


class Encoder:
    """Byte-level BPE ids of whole texts, worked out anew or with the ids of each word looked up after its first use.

    Looking words up only pays where few of them are new or where encoding them is slow.  Words live in two halves: once the newer half is full it becomes the older one, from which words still in use are taken
    over, so rare words are forgotten and frequent ones are not encoded again.

    The vocabulary's split pattern never joins a word with what stands before its single leading
    blank, so a text can be encoded word by word with the same result.  The string ``end``, if given,
    is one token with the first free id; otherwise strings of special tokens are ordinary text.
    """

    cached_words = CACHED_WORDS

    def __init__(self, ranks: str, end: str | None = None):
        with open(ranks, "rb") as lines:
            tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=tokens,
                                          special_tokens={end: len(tokens)} if end else {})
        self.end = end
        self.lengths = np.zeros(self.encoding.n_vocab, np.int64)
        self.lengths[list(tokens.values())] = list(map(len, tokens))
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        if self.end and self.end in text:
            return self.encoding.encode_to_numpy(text, allowed_special="all").tobytes()
        return self.encoding.encode_to_numpy(text, disallowed_special=()).tobytes()

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of each word behind its blank."""
        return [self._ids(" " + word) for word in words]

    def encode_anew(self, texts: list[str]) -> list[bytes]:
        """What ``encode`` gives, without looking words up."""
        return list(map(self._ids, texts))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        split = [None if UNSAFE_BLANK.search(t) else t.split(" ") for t in texts]
        if len(self.words) > self.cached_words // 2:
            self.words, self.older = {}, self.words
        new = set().union(*(p[1:] for p in split if p)).difference(self.words)
        self.words.update((word, self.older[word]) for word in new.intersection(self.older))
        unknown = list(new.difference(self.older))
        self.words.update(zip(unknown, self._word_ids(unknown)))
        known = self.words.__getitem__
        return [self._ids(t) if p is None else self._ids(p[0]) + b"".join(map(known, p[1:])) for t, p in zip(texts, split)]


@lru_cache(maxsize=1)
def encoder(ranks: str) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    return Encoder(ranks, END_OF_TEXT)


def document_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise whole documents and cut them into pieces of ``size`` tokens and one shorter rest.

    ``tokenizer`` is the path of a byte-level BPE vocabulary as ranks, one base64 token and its id a line.
    Input: ``doc_id``, ``text`` (null counts as empty); other columns are ignored.  Each document ends with
    ``END_ID``, so an empty one is one piece of one token.  Output per piece: ``doc_id``, ``start``, ``length``,
    ``doc_tokens``, ``ids`` (little-endian unsigned 32-bit), and ``part`` and ``local_rank``, which number the
    pieces of equal length.  Repeated rows are packed as often as they occur.
    """
    schema = "doc_id long, start long, length int, doc_tokens long, part int, local_rank long, ids binary"
    names = [f.split()[0] for f in schema.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, ranks = encoder(tokenizer), TaskContext.get().partitionId(), [0] * (size + 1)
        for batch in batches:
            for texts in text_parts(batch):
                rows = []
                for doc_id, ids in zip(texts.column("doc_id").to_pylist(), words.encode_anew([t or "" for t in texts.column("text").to_pylist()])):
                    ids += end
                    total = len(ids) // 4
                    for start in range(0, total, size):
                        n = min(size, total - start)
                        rows.append((doc_id, start, n, total, part, ranks[n], ids[4 * start:4 * (start + n)]))
                        ranks[n] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return stored(docs.select("doc_id", "text").mapInArrow(run, schema), "pieces")


def _filled(left: np.ndarray, size: int) -> np.ndarray:
    """A pattern that takes the longest piece left and fills up with the longest that still fit."""
    pattern, room = np.zeros(size + 1, int), size
    while room > 0 and (fits := np.flatnonzero(left[:room + 1] > pattern[:room + 1])).size:
        n = fits[-1]
        pattern[n] += (count := int(min(room // n, np.ceil(left[n] - pattern[n]))))
        room -= count * n
    return pattern


def _best_pattern(price: np.ndarray, size: int) -> tuple[float, np.ndarray]:
    """The pattern of highest total price that fits a sequence: an unbounded knapsack by dynamic programming."""
    value, choice = np.zeros(size + 1), np.zeros(size + 1, int)
    for room in range(1, size + 1):
        totals = value[room - 1::-1] + price[1:room + 1]
        k = int(totals.argmax())
        value[room], choice[room] = (totals[k], k + 1) if totals[k] > value[room - 1] else (value[room - 1], 0)
    pattern, room = np.zeros(size + 1, int), size
    while room > 0:
        pattern[choice[room]] += choice[room] > 0
        room -= max(1, choice[room])
    return value[size], pattern


def cutting_patterns(demand: np.ndarray, size: int = SEQUENCE_TOKENS, gap: float = GAP,
                     most_steps: int = 3000) -> list[tuple[np.ndarray, int]]:
    """Patterns (pieces of each length in one sequence) and how many sequences use each, covering ``demand`` exactly.

    ``demand[n]`` is the number of pieces of length n.  The linear program starts from patterns filled
    greedily, each of which uses up one length, and takes in the pattern with the best price until none
    helps or the bound is near.  Whole parts of its solution are kept; the few pieces left over are filled in.
    """
    left, columns, amounts, lengths = demand.astype(float), [], [], []
    while left.max(initial=0) > 1e-9:
        pattern = _filled(left, size)
        used = np.flatnonzero(pattern)
        ratio = left[used] / pattern[used]
        columns.append(pattern)
        amounts.append(ratio.min())
        lengths.append(used[ratio.argmin()])
        left[used] -= ratio.min() * pattern[used]
        left[lengths[-1]] = 0
        left[left < 1e-9] = 0
        # Lengths used up in the same step get a pattern of their own, so that every length has one in the basis.
        for n in used[(left[used] == 0) & (used != lengths[-1])]:
            columns.append(np.where(np.arange(size + 1) == n, size // n, 0))
            amounts.append(0.0)
            lengths.append(n)
    if not columns:
        return []
    rows = np.sort(lengths)
    inverse = np.linalg.inv(np.array(columns, float)[:, rows].T)
    amounts = np.maximum(inverse @ demand[rows], 0)
    for _ in range(most_steps):
        price = np.zeros(size + 1)
        price[rows] = inverse.sum(0)
        value, pattern = _best_pattern(price, size)
        bound = max(demand @ np.arange(size + 1) / size, price @ demand / max(value, 1))
        if value < 1 + 1e-7 or amounts.sum() <= (1 + gap) * bound:
            break
        change = inverse @ pattern[rows]
        ratio = np.where(change > 1e-9, amounts / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        step, pivot = ratio[out], inverse[out] / change[out]
        amounts = np.maximum(amounts - step * change, 0)
        amounts[out], columns[out] = step, pattern
        inverse -= np.outer(change, pivot)
        inverse[out] = pivot
    plan, rest = [], demand.astype(int).copy()
    for pattern, amount in zip(columns, np.floor(np.asarray(amounts) + 1e-6).astype(int)):
        used = np.flatnonzero(pattern)
        amount = int(min(amount, (rest[used] // pattern[used]).min()))
        if amount > 0:
            plan.append((pattern, amount))
            rest -= amount * pattern
    while rest.any():
        pattern = _filled(rest, size)
        used = np.flatnonzero(pattern)
        amount = int((rest[used] // pattern[used]).min())
        plan.append((pattern, amount))
        rest -= amount * pattern
    return plan


def solved_patterns(spark: SparkSession, demand: np.ndarray, size: int = SEQUENCE_TOKENS) -> list[tuple[np.ndarray, int]]:
    """``cutting_patterns`` worked out by a task, from nothing but the counts by length.

    Tasks run with one linear-algebra thread a core; in the driver's process, whose library starts threads of its own,
    inverting a matrix after the JVM was launched may never end.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plan = cutting_patterns(demand, size) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([pa.array([p.astype("<i4").tobytes() for p, _ in plan], pa.binary()),
                                              pa.array([int(n) for _, n in plan], pa.int64())], ["pattern", "n"])

    rows = spark.range(0, 1, 1, 1).mapInArrow(run, "pattern binary, n long").collect()
    return [(np.frombuffer(r.pattern, "<i4").astype(int), r.n) for r in rows]


def assign_sequences(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece its ``sequence_id`` and its ``offset`` there; all other columns stay.

    ``pieces`` has ``length``, ``part`` and ``local_rank`` as ``document_pieces`` makes them and must be a stored
    table.  Only counts by length reach the driver.
    """
    spark = pieces.sparkSession
    counts = stored(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-counts")
    demand = np.zeros(size + 1, int)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        demand[row.length] = row.n
    spans, taken, sequence = [], [0] * (size + 1), 0
    for pattern, amount in solved_patterns(spark, demand, size):
        at = 0
        for n in map(int, np.flatnonzero(pattern)):
            each = int(pattern[n])
            spans.append((n, taken[n], taken[n] + each * amount, sequence, each, at))
            taken[n] += each * amount
            at += each * n
        sequence += amount
    spans = F.broadcast(spark.createDataFrame(
        spans, "length int, low long, high long, first_sequence long, each long, first_offset long"))
    order = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "part"]).withColumn("rank", F.col("before") + F.col("local_rank"))
    placed = ranked.join(spans, (ranked.length == spans.length) & (ranked["rank"] >= spans.low)
                         & (ranked["rank"] < spans.high)).drop(spans.length)
    nth = F.col("rank") - F.col("low")
    return placed.select(
        *[ranked[c] for c in pieces.columns if c not in ("part", "local_rank")],
        (F.col("first_sequence") + F.floor(nth / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("each") * ranked.length).cast("long").alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Whole documents as pieces of packed sequences, with their token ids (see ``document_pieces``)."""
    return assign_sequences(document_pieces(docs, tokenizer, size), size)
