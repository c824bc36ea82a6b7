"""Ranked lexical search of many queries at once, pruned by bounds between two trees."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsframe.llm.tables import summed_vector, text_bytes, text_parts, vector_slices

TOP = 20
#: Length correction: this many hundredths of a document's relative length count.
LENGTH_SHARE = 25
#: Items searched in one pass over the documents; more are taken in turn.
ITEMS = 256
#: Children of a tree node.
FAN = 8
#: Documents in the smallest node of their tree, and levels of both trees.
LEAF, LEVELS = 8, 4
#: About how many documents give the first lower bounds, and how many times more each further pass takes.
FIRST, GROWTH = 20_000, 1000
#: Ids of rows without one, so that they come last among equal scores.
NO_ID = (1 << 63) - 1

_LETTERS = bytes(range(65, 91))
#: ASCII letters in lower case; all other ASCII characters but digits become blanks.
_TERMS = bytes(c + 32 if c in _LETTERS else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A to Z in lower case."""
    return (text or b"").translate(_TERMS).split()


def postings(texts: list[bytes | None], columns: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms per text, and for each known term of a text: the text, the term's column and how often it occurs."""
    split = [terms(t) for t in texts]
    n = np.array([len(s) for s in split], np.int64)
    found = np.fromiter(map(columns.get, chain.from_iterable(split), repeat(-1)), np.int64, int(n.sum()))
    keys = np.sort((np.repeat(np.arange(len(texts)), n) * len(columns) + found)[found >= 0])
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return n, keys[first] // max(len(columns), 1), keys[first] % max(len(columns), 1), np.diff(np.append(first, len(keys)))


def corpus_counts(docs: DataFrame, columns: dict[bytes, int]) -> tuple[np.ndarray, int, int]:
    """In how many texts each known term occurs, the number of texts with terms, and of all their terms."""
    size = len(columns)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size + 2)
        for part in chain.from_iterable(map(text_parts, batches)):
            n, _, column, _ = postings(text_bytes(part.column("text")), columns)
            sums[:size] += np.bincount(column, minlength=size)
            sums[size:] += np.count_nonzero(n), n.sum()
        yield vector_slices(sums)

    sums = summed_vector(docs.select("text").mapInArrow(count, "slice int, data binary"), size + 2).astype(np.int64)
    return sums[:size], int(sums[size]), int(sums[size + 1])


def term_scores(n: np.ndarray, doc: np.ndarray, tf: np.ndarray, weight: np.ndarray, docs: int, length: int) -> np.ndarray:
    """What one occurrence of a term in an item adds to the score of a text that holds it ``tf`` times."""
    # Python's integers, as the product of a long text and a large corpus may pass 64 bits.
    m = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * k * docs // max(length, 1) for k in n.tolist()], np.int64)
    return weight * (1_000_000_000 * tf // (1000 * tf + 12 * m[doc]))


def tree(leaves: np.ndarray) -> list[np.ndarray]:
    """The rows and, level by level, the largest value of each column among every FAN rows of the level below."""
    levels = [leaves]
    for _ in range(LEVELS - 1):
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), FAN)))
    return levels


def _by_heaviest(values: np.ndarray) -> np.ndarray:
    """An order that puts rows with the same largest column side by side, so that their common bounds are tight."""
    return np.lexsort((-values.max(1), values.argmax(1))) if values.size else np.arange(len(values))


class Best:
    """The highest scores of each item so far, and the least score that can still join them."""

    def __init__(self, floor: np.ndarray, top: int):
        self.floor, self.top = floor.copy(), top
        self.item, self.score, self.doc = (np.empty(0, np.int64) for _ in range(3))

    def add(self, item: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        item, score, doc = (np.concatenate(p) for p in ((self.item, item), (self.score, score), (self.doc, doc)))
        order = np.lexsort((doc, -score, item))
        first = np.searchsorted(item[order], np.arange(len(self.floor)))
        order = order[np.arange(len(order)) - first[item[order]] < self.top]
        self.item, self.score, self.doc = item[order], score[order], doc[order]
        full = np.flatnonzero(np.bincount(self.item, minlength=len(self.floor)) == self.top)
        last = np.searchsorted(self.item, full, "right") - 1
        self.floor[full] = np.maximum(self.floor[full], self.score[last])


def search_block(items: list[np.ndarray], values: np.ndarray, doc_ids: np.ndarray, best: Best) -> int:
    """Add a block of documents to the best of each item, and return how many pairs were scored.

    ``items`` is the tree over the items' term counts and ``values`` holds what each term adds to each document.  The
    largest counts below an item node and the largest values below a document node bound every score between them.  A pair
    of nodes whose bound lies under the weakest score that each of its items still has to beat is left out with all below it.
    """
    order = _by_heaviest(values)
    values, doc_ids = values[order], doc_ids[order]
    docs = tree(np.maximum.reduceat(values, np.arange(0, len(values), LEAF)))
    floors = [best.floor]
    for level in items[1:]:
        floors.append(np.minimum.reduceat(floors[-1], np.arange(0, len(floors[-1]), FAN)))
    alive = np.ones((len(items[-1]), len(docs[-1])), bool)
    for level in range(LEVELS - 1, -1, -1):
        rows, cols = np.flatnonzero(alive.any(1)), np.flatnonzero(alive.any(0))
        bounds = items[level][rows] @ docs[level][cols].T
        alive[np.ix_(rows, cols)] &= (bounds >= floors[level][rows, None]) & (bounds > 0)
        if level:
            alive = alive.repeat(FAN, 0)[:len(items[level - 1])].repeat(FAN, 1)[:, :len(docs[level - 1])]
    scored = 0
    for node in np.flatnonzero(alive.any(0)):
        rows, own = np.flatnonzero(alive[:, node]), slice(node * LEAF, (node + 1) * LEAF)
        scores = items[0][rows] @ values[own].T
        item, doc = np.nonzero((scores >= best.floor[rows, None]) & (scores > 0))
        best.add(rows[item], scores[item, doc].astype(np.int64), doc_ids[own][doc])
        scored += scores.size
    return scored


def _search(docs: DataFrame, items: list[list[bytes]], top: int) -> DataFrame:
    """The best documents of a bounded list of items, as ``item`` (position in the list), ``doc_id`` and ``score``."""
    columns = {t: k for k, t in enumerate(sorted(set().union(*items)))}
    holding, n_docs, length = corpus_counts(docs, columns)
    weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1))).astype(np.int64)
    counts = [np.unique([columns[t] for t in item], return_counts=True) if item else ((), ()) for item in items]

    def run(floor: np.ndarray):
        def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            wanted = np.zeros((len(items), len(columns)))
            for row, (column, n) in zip(wanted, counts):
                row[list(column)] = n
            order = _by_heaviest(wanted * weight)
            levels, found = tree(wanted[order]), Best(floor[order], top)
            for part in chain.from_iterable(map(text_parts, batches)):
                n, doc, column, tf = postings(text_bytes(part.column("text")), columns)
                value = term_scores(n, doc, tf, weight[column], n_docs, length)
                ids = part.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
                size = LEAF * FAN ** (LEVELS - 2)
                for at in range(0, len(ids), size):
                    own = slice(*np.searchsorted(doc, (at, at + size)))
                    # Sums of whole numbers below 2 ** 53 are exact in doubles, and matrix products of doubles are fast.
                    values = np.zeros((min(size, len(ids) - at), len(columns)))
                    values[doc[own] - at, column[own]] = value[own]
                    search_block(levels, values, ids[at:at + size], found)
            yield pa.RecordBatch.from_arrays([pa.array(order[found.item], pa.int32()), pa.array(found.doc, pa.int64()),
                                              pa.array(found.score, pa.int64())], ["item", "doc_id", "score"])

        return best

    schema, floor, taken = "item int, doc_id long, score long", np.zeros(len(items)), FIRST
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    while taken < n_docs:  # a bound that some of the documents reach holds for all of them
        part = docs.where(place < int((1 << 40) * taken / n_docs)).select("doc_id", "text")
        weakest = _ranked(part.mapInArrow(run(floor), schema)).where(f"rank = {top}").select("item", "score").collect()
        floor[[r["item"] for r in weakest]] = [r["score"] for r in weakest]
        taken *= GROWTH
    return _ranked(docs.select("doc_id", "text").mapInArrow(run(floor), schema)).where(f"rank <= {top}")


def _ranked(found: DataFrame) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(order))


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of highest lexical score for every item, exactly.

    Input: ``docs`` with ``doc_id`` and ``text``, ``items`` with ``item_id`` and ``text``; other columns are ignored.  A term that
    few documents hold counts more, its repetitions in a document ever less, and both less in a longer document.  Output per
    item and document: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.  Equal scores rank by id, null ids last.

    Null texts have no terms; documents without a common term, and items without terms, don't appear.  Repeated rows
    are documents and items of their own.  Whole texts are read.  Items are searched ITEMS at a time; each task keeps only
    their best documents, and scores found among some of the documents spare most tasks from returning any.
    """
    results, block = [], []

    def flush() -> None:
        found = _search(docs, [terms((r["text"] or "").encode()) for r in block], top)
        names = docs.sparkSession.createDataFrame([(k, r["item_id"]) for k, r in enumerate(block)],
                                                  f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        results.append(found.join(F.broadcast(names), "item").select(
            "item_id", "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score"))
        block.clear()

    for row in items.select("item_id", "text").toLocalIterator():
        block.append(row)
        if len(block) == ITEMS:
            flush()
    if block or not results:
        flush()
    return reduce(DataFrame.union, results)
