"""Alignment of two tokenizers: groups of tokens between shared cuts, and how often tokens are linked across a corpus."""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsframe.llm.packing import Encoder
from oddsframe.llm.tables import over_batches, stored

#: Ids of both vocabularies are below two to this power, so a pair of them fits one number.
ID_BITS = 20
#: Most id pairs that are sent to every executor; rarer pairs are joined by a shuffle.
SENT_PAIRS = 500_000
#: Encoded words that a Python worker remembers for the vocabulary of pieces.
CACHED_WORDS = 250_000
#: New words encoded in one call.
NEW_WORDS = 200
#: Stands for a stretch of text that the pieces can't give back.
LOST = 0xFFFFFFFF
#: Groups with more links than this are reduced to different ids before they are paired.
LARGE_GROUP = 256

SCHEMA = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
          "links array<struct<pair: long, times: long>>")


class PieceEncoder(Encoder):
    """Ids of a vocabulary of pieces; a text starts with the blank that the pieces mark."""

    def __init__(self, model: str):
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=model)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("pieces that hold a blank after other characters can't be looked up word by word")
        self.bytes = [bytes([int(n[3:5], 16)]) if self.pieces.is_byte(i) else n.replace("▁", " ").encode()
                      for i, n in enumerate(names)]
        self.lengths = np.array(list(map(len, self.bytes)))
        self.words, self.older = {}, {}

    def _ids(self, text: str) -> bytes:
        ids = self.pieces.encode(text[1:], num_threads=1) if text else []
        if b"".join(map(self.bytes.__getitem__, ids)) != text.encode():
            ids = [LOST]
        return array("I", ids).tobytes()

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of each word behind its blank.  One call encodes many words, whose pieces are dealt out by their bytes."""
        out = []
        for at in range(0, len(words), NEW_WORDS):
            part = words[at:at + NEW_WORDS]
            data = self._ids(text := " " + " ".join(part))
            ids = np.frombuffer(data, "<u4")
            if ids[0] == LOST:  # only the words that can't be given back are lost
                out += super()._word_ids(part)
                continue
            blanks = np.flatnonzero(np.frombuffer(text.encode(), np.uint8) == ord(" "))
            ends = [*(4 * np.searchsorted(np.cumsum(self.lengths[ids]), blanks, "right")).tolist(), len(data)]
            out += [data[a:b] for a, b in zip(ends, ends[1:])]
        return out


class _Pair:
    """Both vocabularies."""

    def __init__(self, ranks: str, model: str):
        self.a, self.b = Encoder(ranks), PieceEncoder(model)
        self.b.cached_words = CACHED_WORDS


@lru_cache(maxsize=1)
def _vocabularies(ranks: str, model: str) -> _Pair:
    """One pair of vocabularies for all tasks of a Python worker."""
    return _Pair(ranks, model)


def _below(values: np.ndarray, top: int) -> np.ndarray:
    """For each number up to ``top + 1``, how many of the values are less: where a bisection of the sorted values would end."""
    return np.concatenate(([0], np.cumsum(np.bincount(values, minlength=top + 1)))).astype(np.int32)


def _near_middle(a: np.ndarray, b: np.ndarray, below_a: np.ndarray, below_b: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """For each range ``lo`` to ``hi - 1`` of ``a``, an element that ``b`` has too, near the middle; -1 if there is none.

    Bisecting one list for the next value of the other, in turn, leaps over all that only one of them has.
    """
    middle, found = (lo + hi) // 2, np.full(len(lo), -1)
    for start, back in ((middle, 0), (middle - 1, 1)):
        which = np.flatnonzero(found < 0)
        at = start[which]
        while True:
            inside = (at >= lo[which]) & (at < hi[which])
            which, at = which[inside], at[inside]
            if not len(which):
                break
            other = b[below_b[a[at] + back] - back]
            same = other == a[at]
            found[which[same]] = at[same]
            which, at = which[~same], below_a[other[~same] + back] - back
    return found


def shared_cuts(a: np.ndarray, b: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """Positions in ``a`` of all values that ``b`` has too, by divide and conquer in many ranges at once.

    Both lists rise.  ``hi`` holds the last position of each range, whose value both lists have, and ``lo`` the first.
    A shared value near the middle of a range cuts it, and both halves are searched in turn, until no range has a cut.
    """
    cuts, top = [hi], int(max(a[-1], b[-1]))
    below_a, below_b = _below(a, top), _below(b, top)
    while len(lo):
        at = _near_middle(a, b, below_a, below_b, lo, hi)
        cut = at >= 0
        cuts.append(at[cut])
        lo, hi = np.concatenate((lo[cut], at[cut] + 1)), np.concatenate((at[cut], hi[cut]))
    return np.sort(np.concatenate(cuts))


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def group_links(ids_a: np.ndarray, ids_b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All links within groups of ``n_a`` and ``n_b`` tokens: the group, the id pair and how often it occurs there."""
    n, from_a, from_b = n_a * n_b, _starts(n_a), _starts(n_b)
    small = np.flatnonzero(n <= LARGE_GROUP)
    group = np.repeat(small, n[small])
    k = np.arange(len(group)) - np.repeat(_starts(n[small]), n[small])
    pairs = (ids_a[from_a[group] + k // n_b[group]] << ID_BITS) | ids_b[from_b[group] + k % n_b[group]]
    groups, pairs, times = [group], [pairs], [np.ones(len(group), np.int64)]
    for g in np.flatnonzero(n > LARGE_GROUP):
        a, many_a = np.unique(ids_a[from_a[g]:from_a[g] + n_a[g]], return_counts=True)
        b, many_b = np.unique(ids_b[from_b[g]:from_b[g] + n_b[g]], return_counts=True)
        pairs.append(((a[:, None] << ID_BITS) | b).ravel())
        times.append((many_a[:, None] * many_b).ravel())
        groups.append(np.full(len(a) * len(b), g))
    return np.concatenate(groups), np.concatenate(pairs), np.concatenate(times)


@lru_cache(maxsize=1)
def _digits() -> np.ndarray:
    """The decimal digits of every possible id of 16 bits or less, filled up with zeros; longer ids are written when met."""
    return np.arange(1 << 16).astype("S7").view(np.uint8).reshape(-1, 7)


def _decimal(ids: np.ndarray) -> np.ndarray:
    return _digits()[ids] if ids.max() < 1 << 16 else ids.astype("S7").view(np.uint8).reshape(-1, 7)


def _written(ids_a: np.ndarray, ids_b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, groups: np.ndarray) -> Iterator[bytes]:
    """The groups of each document as ``a1,a2|b1;a3|b2,b3``; ``groups`` holds how many it has."""
    text = np.zeros((len(ids_a) + len(ids_b), 8), np.uint8)
    end_a, end_b = np.cumsum(n_a), np.cumsum(n_b)
    at_a = np.arange(len(ids_a)) + np.repeat(end_b - n_b, n_a)
    at_b = np.arange(len(ids_b)) + np.repeat(end_a, n_b)
    for at, ids in ((at_a, ids_a), (at_b, ids_b)):
        text[at, :7] = _decimal(ids)
        text[at, 7] = ord(",")
    text[at_a[end_a - 1], 7], text[at_b[end_b - 1], 7] = ord("|"), ord(";")
    rows = np.concatenate(([0], (end_a + end_b)[np.cumsum(groups) - 1]))
    for lo, hi in zip(rows[:-1], rows[1:]):
        part = text[lo:hi]
        yield part[part != 0][:-1].tobytes()


def aligned_texts(docs: DataFrame, ranks: str, model: str) -> DataFrame:
    """Per text: its tokens in both vocabularies, the groups they form and the links between their ids (see SCHEMA)."""

    def run(batch: pa.RecordBatch) -> dict:
        both = _vocabularies(ranks, model)
        texts = [" " + t if t else "" for t in batch.column("text").to_pylist()]
        a, b = ([np.frombuffer(ids, "<u4").astype(np.int64) for ids in encode(texts)]
                for encode in (both.a.encode_anew, both.b.encode))
        full = [k for k, t in enumerate(texts) if t and b[k].max() != LOST]
        sizes = {name: np.zeros(len(texts), np.int64) for name in ("n_a", "n_b", "n_groups", "n_links")}
        digests, counts, pairs, times = [""] * len(texts), np.zeros(len(texts), np.int64), [], []
        if full:
            n_a, n_b = np.array([len(a[k]) for k in full]), np.array([len(b[k]) for k in full])
            ids_a, ids_b = np.concatenate([a[k] for k in full]), np.concatenate([b[k] for k in full])
            ends_a, ends_b = np.cumsum(both.a.lengths[ids_a]), np.cumsum(both.b.lengths[ids_b])
            last = np.cumsum(n_a) - 1
            cuts = shared_cuts(ends_a, ends_b, last - n_a + 1, last)
            in_a = np.diff(cuts, prepend=-1)
            in_b = np.diff(np.searchsorted(ends_b, ends_a[cuts]), prepend=-1)
            groups = np.diff(np.searchsorted(cuts, last, "right"), prepend=0)
            owner = np.repeat(np.arange(len(full)), groups)
            for name, found in (("n_a", n_a), ("n_b", n_b), ("n_groups", groups),
                                ("n_links", np.add.reduceat(in_a * in_b, _starts(groups)))):
                sizes[name][full] = found
            for k, line in zip(full, _written(ids_a, ids_b, in_a, in_b, groups)):
                digests[k] = hashlib.sha256(line).hexdigest()
            group, pair, often = group_links(ids_a, ids_b, in_a, in_b)
            keys = (owner[group] << 2 * ID_BITS) | pair
            order = np.argsort(keys)
            keys = keys[order]
            first = np.flatnonzero(np.diff(keys, prepend=-1))
            pairs, times = keys[first] & ((1 << 2 * ID_BITS) - 1), np.add.reduceat(often[order], first)
            counts[full] = np.bincount(keys[first] >> 2 * ID_BITS, minlength=len(full))
        links = pa.StructArray.from_arrays([pa.array(pairs, pa.int64()), pa.array(times, pa.int64())], ["pair", "times"])
        offsets = pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32())
        return {"row": batch.column("row"), "doc_id": batch.column("doc_id"), **sizes, "groups_sha256": digests,
                "links": pa.ListArray.from_arrays(offsets, links)}

    return over_batches(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), SCHEMA, run)


def pair_counts(links: DataFrame) -> DataFrame:
    """In how many texts each id pair is linked (``texts``), and whether its first id has no more frequent partner (``best``)."""
    counts = stored(links.groupBy("pair").agg(F.count("*").alias("texts")), "pair-counts")
    first = F.shiftright("pair", ID_BITS).alias("a")
    highest = counts.groupBy(first).agg(F.max("texts").alias("highest"))
    # One row for each id of a vocabulary, so it is small whatever the corpus.
    return counts.withColumn("a", F.shiftright("pair", ID_BITS)).join(F.broadcast(highest), "a").select(
        "pair", "texts", (F.col("texts") == F.col("highest")).alias("best"))


def align_tokens(docs: DataFrame, ranks: str, model: str) -> DataFrame:
    """Align the tokens of every text in two vocabularies, and weigh its links by the whole corpus.

    ``ranks`` is the path of a byte-level BPE vocabulary (one base64 token and its id a line), ``model`` that of a
    piece vocabulary.  Input: ``doc_id``, ``text``; other columns are ignored.  Each text is encoded behind one blank.  Where
    tokens of both end at the same byte, they are cut into groups; all tokens of a group are linked with each other.
    Output per row: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups_sha256``, ``n_best`` (links whose pair no other pair
    of the same first id exceeds) and ``count_sum`` (over links, in how many texts of the corpus their pair is linked).

    Null and empty texts, and texts that the pieces can't give back byte for byte, have no tokens: zeros and an
    empty digest.  Repeated rows count as texts of their own.  Frequent pairs are looked up where they stand: of
    all links, at most SENT_PAIRS pairs can hold more than that share each.  Only links of rarer pairs are shuffled.
    """
    texts = stored(aligned_texts(docs, ranks, model), "aligned")
    links = texts.select("row", F.inline("links"))
    known = stored(pair_counts(links), "pairs")
    least = (known.agg(F.sum("texts").alias("n")).first()["n"] or 0) / SENT_PAIRS
    frequent = F.broadcast(known.where(F.col("texts") > least))
    rare = links.join(frequent, "pair", "left_anti").join(known.where(F.col("texts") <= least), "pair")
    columns = ["row", "times", "texts", "best"]
    sums = links.join(frequent, "pair").select(columns).union(rare.select(columns)).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("texts")).alias("count_sum"))
    zero = F.lit(0).cast("long")
    return texts.drop("links").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256")
