"""Near duplicates by consistent weighted sampling of TF-IDF word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsframe.llm.tables import connected_classes, over_batches, stored, summed_vector, text_bytes, vector_slices
from oddsframe.llm.words import mix, windows, word_blocks

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 12, 4
#: Shingles share document frequencies by hash; the table's size is fixed, and so is the noise relative to the corpus.
DF_BITS = 20
#: How much more a unique shingle weighs than one found in every document.  Kept small: the wording that
#: thousands of near copies share must not become so cheap that their few changes outweigh it.
IDF_RANGE = 0.25
#: Documents that a task compares with each other at once; larger buckets are dealt to several tasks.
BUCKET = 512
#: Rows of 64 bits in the table of ids that is sent to every task.
ID_WORDS = 1 << 18
#: Columns of the word matrix held at once while comparing.
COLUMNS = 4096

_DRAW_BITS = 14
_rng = np.random.default_rng(20)
_SAMPLES = BANDS * ROWS
_R = _rng.gamma(2, 1, (_SAMPLES, 1 << _DRAW_BITS)).astype(np.float32)
_LOG_C = np.log(_rng.gamma(2, 1, (_SAMPLES, 1 << _DRAW_BITS))).astype(np.float32)
_BETA = _rng.random((_SAMPLES, 1 << _DRAW_BITS)).astype(np.float32)
_TIMES = _rng.integers(1, 1 << 62, _SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[bytes | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """By block of documents: first document, shingles per document, their hashes (sorted within each) and counts.

    A text of fewer than five words is one shingle; a text without words has none.
    """
    for block in word_blocks(texts):
        runs, at = windows(block, SHINGLE_WORDS)
        docs = block.docs[at]
        short = np.flatnonzero((block.counts > 0) & (block.counts < SHINGLE_WORDS))
        if len(short):
            ends = np.cumsum(block.counts)
            whole = np.array([np.bitwise_xor.reduce(mix(block.hashes[e - n:e] + np.arange(n, dtype=np.uint64)))
                              for e, n in zip(ends[short], block.counts[short])], np.uint64)
            runs, docs = np.concatenate((runs, whole)), np.concatenate((docs, short))
        # The document in the upper half, so that one sort groups and orders everything.
        keys = np.sort((docs.astype(np.uint64) << np.uint64(32)) | (runs >> np.uint64(32)))
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))[:len(keys)])
        counts = np.diff(np.append(first, len(keys)))
        owner = (keys[first] >> np.uint64(32)).astype(np.int64)
        yield block.first, np.bincount(owner, minlength=len(block.counts)), keys[first] & np.uint64(0xFFFFFFFF), counts


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts the shingles of each hash occur, and the number of texts."""
    size = 1 << DF_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size + 1)
        for batch in batches:
            for _, _, hashes, _ in shingle_sets(text_bytes(batch.column(0))):
                found[:size] += np.bincount((hashes & np.uint64(size - 1)).astype(np.int64), minlength=size)
            found[size] += batch.num_rows
        if found[size]:
            yield vector_slices(found)

    found = summed_vector(docs.select("text").mapInArrow(count, "slice int, data binary"), size + 1)
    return found[:size], int(found[size])


def shingle_weights(found: np.ndarray, n_docs: int) -> np.ndarray:
    """Weight of one occurrence of a shingle, by hash: from 1 (in every text) to 1 + IDF_RANGE (in one)."""
    rarity = np.log(np.maximum(n_docs, 2) / np.clip(found, 1, max(n_docs, 2))) / np.log(max(n_docs, 2))
    return (1 + IDF_RANGE * rarity).astype(np.float32)


def _weights(hashes: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return counts * idf[(hashes & np.uint64(len(idf) - 1)).astype(np.int64)]


def sample(sizes: np.ndarray, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Consistent weighted samples: texts of weighted similarity s agree in each with a chance of s.

    ``sizes`` holds the number of shingles of each text; texts without any get zeros.
    """
    full = np.flatnonzero(sizes)
    starts = (np.cumsum(sizes) - sizes)[full]
    out = np.zeros((len(sizes), _SAMPLES), np.uint32)
    if not len(full):
        return out
    log_w, spread = np.log(weights).astype(np.float32), mix(hashes)
    for k in range(_SAMPLES):
        own = spread * _TIMES[k]
        at = (own >> np.uint64(64 - _DRAW_BITS)).astype(np.int64)
        r, beta = _R[k][at], _BETA[k][at]
        t = np.floor(log_w / r + beta)
        rank = _LOG_C[k][at] - r * (t - beta) - r + np.float32(256)  # positive, so its bits sort like numbers
        name = (own + t.astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(8)
        key = (np.maximum(rank, 0).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (name & np.uint64(0xFFFFFFFF))
        out[full, k] = np.minimum.reduceat(key, starts) & np.uint64(0xFFFFFFFF)
    return out


def signatures(docs: DataFrame, idf: np.ndarray) -> DataFrame:
    """Per text: ``doc_id``, ``text_hash``, ``shingles`` (how many different ones) and ``bands`` (a key for each band)."""

    def run(batch: pa.RecordBatch) -> dict:
        samples, found = np.zeros((batch.num_rows, _SAMPLES), np.uint32), np.zeros(batch.num_rows, np.int64)
        for first, sizes, hashes, counts in shingle_sets(text_bytes(batch.column("text"))):
            samples[first:first + len(sizes)] = sample(sizes, hashes, _weights(hashes, counts, idf))
            found[first:first + len(sizes)] = sizes
        bands = np.zeros((batch.num_rows, BANDS), np.uint64)
        for k in range(ROWS):
            bands = mix(bands + samples[:, k::ROWS] + np.arange(BANDS, dtype=np.uint64))
        return {"doc_id": batch.column("doc_id"), "text_hash": batch.column("text_hash"), "shingles": found,
                "bands": pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), BANDS)}

    rows = docs.select("doc_id", "text", F.md5(F.col("text").cast("binary")).alias("text_hash"))
    return over_batches(rows, "doc_id long, text_hash string, shingles long, bands array<long>", run)


def likely_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``doc_id`` is in ``ids``, and few others: each id sets a bit, by hash, in a table of fixed size.

    Every task gets that table, so no row moves.  An exact join afterwards only has to shuffle what is left.
    """
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(64 * ID_WORDS))
    bits = ids.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, int(place % 64)))").alias("bits"))
    found = rows.withColumn("place", place).join(F.broadcast(bits), F.shiftright("place", 6) == F.col("word"))
    return found.where(F.getbit("bits", (F.col("place") % 64).cast("int")) == 1).select(*rows.columns)


def shingle_rows(docs: DataFrame) -> DataFrame:
    """Per text, ``doc_id`` and ``words``: its sorted shingle hashes of four bytes, each as often as it occurs."""

    def run(batch: pa.RecordBatch) -> dict:
        words = []
        for _, sizes, hashes, counts in shingle_sets(text_bytes(batch.column("text"))):
            ends = np.cumsum(np.add.reduceat(np.append(counts, 0), np.cumsum(sizes) - sizes) * (sizes > 0))
            every = np.repeat(hashes, counts).astype("<u4")
            words += [every[a:b].tobytes() for a, b in zip(np.append(0, ends[:-1]), ends)]
        return {"doc_id": batch.column("doc_id"), "words": words}

    return over_batches(docs.select("doc_id", "text"), "doc_id long, words binary", run)


def similarities(words: list[bytes], idf: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of every two texts of a bounded list, given their shingle hashes."""
    sizes = np.array([len(w) // 4 for w in words])
    flat, owner = np.frombuffer(b"".join(words), "<u4").astype(np.uint64), np.repeat(np.arange(len(words)), sizes)
    weights = idf[(flat & np.uint64(len(idf) - 1)).astype(np.int64)]
    totals = np.bincount(owner, weights, len(words))
    # The second occurrence of a shingle only meets second occurrences, and so on.
    new = np.concatenate(([True], (flat[1:] != flat[:-1]) | (owner[1:] != owner[:-1])))
    at = np.arange(len(flat))
    nth = at - np.maximum.accumulate(np.where(new, at, 0))
    _, column, shared = np.unique((flat << np.uint64(32)) | nth.astype(np.uint64), return_inverse=True, return_counts=True)
    useful = np.flatnonzero(shared[column] > 1)
    useful = useful[np.argsort(column[useful], kind="stable")]
    column = np.unique(column[useful], return_inverse=True)[1]
    both, width = np.zeros((len(words), len(words)), np.float32), int(column[-1]) + 1 if len(column) else 0
    for lo in range(0, width, COLUMNS):
        a, b = np.searchsorted(column, (lo, lo + COLUMNS))
        part = np.zeros((len(words), min(COLUMNS, width - lo)), np.float32)
        part[owner[useful[a:b]], column[a:b] - lo] = np.sqrt(weights[useful[a:b]])
        both += part @ part.T
    np.fill_diagonal(both, totals)  # a text also shares with itself what no other has
    return both / np.maximum(totals[:, None] + totals - both, 1e-9)


def representatives(alike: np.ndarray) -> np.ndarray:
    """For every text, the one that stands for its class: of all it is linked to by a chain, that with most links."""
    order = np.argsort(-alike.sum(1), kind="stable")
    alike = alike[order][:, order]
    classes = np.arange(len(order))
    while True:
        least = np.where(alike, classes, len(order)).min(1)
        least = np.minimum(least, classes)[np.minimum(least, classes)]
        if (least == classes).all():
            break
        classes = least
    out = np.empty(len(order), np.int64)
    out[order] = order[classes]
    return out


def _compared(rows: DataFrame, idf: np.ndarray, similarity: float) -> DataFrame:
    """Compare the texts of each part (``key``, ``salt``) with each other: every one with its representative."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(key: int, docs: list[int], words: list[bytes]) -> pa.RecordBatch:
            chosen = representatives(similarities(words, idf) >= similarity) if len(docs) > 1 else [0]
            return pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array([docs[i] for i in chosen], pa.int64()),
                                               pa.array([key] * len(docs), pa.int64())], ["doc_id", "chosen", "key"])

        part, docs, words = None, [], []
        for batch in batches:
            for key, salt, doc, own in zip(*(batch.column(c).to_pylist() for c in ("key", "salt", "doc_id", "words"))):
                if (key, salt) != part:
                    if docs:
                        yield links(part[0], docs, words)
                    part, docs, words = (key, salt), [], []
                docs.append(doc)
                words.append(own)
        if docs:
            yield links(part[0], docs, words)

    dealt = rows.select("key", "salt", "doc_id", "words").repartition("key", "salt").sortWithinPartitions("key", "salt", "doc_id")
    return dealt.mapInArrow(run, "doc_id long, chosen long, key long")


def _remaining_links(members: DataFrame, found: DataFrame, words: DataFrame, idf: np.ndarray, similarity: float) -> DataFrame:
    """``found`` as links to the smallest id, and the links between its classes within each bucket of ``members``.

    The largest class of a bucket is not compared with itself again.  It and the other documents are cut into blocks,
    and every block of the others meets every other block, so no two documents of different classes are left out.
    """
    classes = connected_classes(found, "found-classes")
    members = stored(members.join(classes, members.doc_id == classes.id, "left").select(
        "key", "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")), "large-buckets")
    counts = members.groupBy("key", "class_id").agg(F.count("*").alias("n"))
    split = counts.groupBy("key").agg(F.max(F.struct("n", "class_id")).alias("most"), F.sum("n").alias("n")).where("n > most.n")
    split = split.select("key", F.col("most.class_id").alias("largest"), F.ceil(F.col("most.n") / BUCKET).alias("own"),
                         F.ceil((F.col("n") - F.col("most.n")) / BUCKET).alias("others"))
    inside, spread = F.col("class_id") == F.col("largest"), F.xxhash64("doc_id", "key")
    blocks = members.join(split, "key").select(
        "key", "doc_id", "own", "others", inside.alias("inside"),
        F.when(inside, F.pmod(spread, "own")).otherwise(F.col("own") + F.pmod(spread, "others")).alias("block"))
    meets = F.sequence(F.when(F.col("inside"), F.col("own")).otherwise(F.lit(0)), F.col("own") + F.col("others") - 1)
    pairs = blocks.select("key", "doc_id", "block", F.explode(meets).alias("other")).where("block <> other").select(
        F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("key"), F.lit(0).alias("salt"), "doc_id")
    links = stored(_compared(pairs.join(words, "doc_id"), idf, similarity).where("doc_id <> chosen"), "remaining-links")
    return classes.select(F.col("id").alias("a"), F.col("class_id").alias("b")).union(links.select("doc_id", "chosen")).distinct()


def similar_links(signed: DataFrame, docs: DataFrame, idf: np.ndarray, similarity: float = SIMILARITY) -> DataFrame:
    """Links (``a``, ``b``) that join all documents which share a band and reach ``similarity``, directly or by a chain.

    The documents of a bucket are compared exactly where they meet, so a group of copies gives one link a document
    and not one a pair.  A bucket above BUCKET documents is dealt to several tasks.  The documents that
    stand for the classes found there then meet again in finer buckets, one for each later band that they share as well.
    That joins most of a large group cheaply; ``_remaining_links`` then compares all that is still apart.
    """
    level = signed.select("doc_id", F.posexplode("bands").alias("band", "key"))
    words, found, large = None, None, None
    while True:
        sizes = level.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
        parts = F.ceil(F.col("n") / BUCKET)
        members = stored(level.join(sizes, "key").select(
            "key", "band", "doc_id", F.pmod(F.xxhash64("doc_id", "key"), parts).alias("salt"), (parts > 1).alias("large")), "buckets")
        if words is None:
            ids = members.select("doc_id").distinct()
            # Not a semi join: Spark would run that first and shuffle all texts.
            near = likely_among(docs.select("doc_id", "text"), ids).join(ids, "doc_id")
            words = stored(shingle_rows(near.dropDuplicates(["doc_id"])), "shingles")
            large = members.where("large").select("key", "doc_id")
        links = stored(_compared(members.join(words, "doc_id"), idf, similarity), "bucket-links")
        pairs = links.where("doc_id <> chosen").select(F.col("doc_id").alias("a"), F.col("chosen").alias("b"))
        found = pairs if found is None else found.union(pairs)
        again = members.where("large").join(links.where("doc_id = chosen").select("doc_id", "key"), ["doc_id", "key"])
        if again.isEmpty():
            return found.distinct() if large.isEmpty() else _remaining_links(large, found, words, idf, similarity)
        level = again.select("doc_id", "band", "key").join(signed.select("doc_id", "bands"), "doc_id").select(
            "doc_id", F.col("key").alias("outer"), F.col("band").alias("after"), F.posexplode("bands").alias("band", "inner")
        ).where("band > after").select("doc_id", "band", F.xxhash64("outer", "inner").alias("key"))


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """The class of every document: documents in one class are linked by a chain of near copies.

    Input: ``doc_id`` (unique), ``text``; other columns are ignored.  Output per row: ``doc_id`` and ``class_id``, the
    smallest id of its class.  Equal texts, empty ones included, are copies; a null text is alone in its class.
    Repeated rows of one id share its class.  Only one text of each group of exact copies is compared further.
    """
    idf = shingle_weights(*document_frequencies(docs))
    signed = stored(signatures(docs, idf), "signatures")
    copies = signed.where("text_hash is not null").groupBy("text_hash").agg(F.min("doc_id").alias("first"))
    copies = stored(signed.select("doc_id", "text_hash").join(copies, "text_hash", "left")
                    .select("doc_id", F.coalesce("first", "doc_id").alias("first")).distinct(), "exact-copies")
    firsts = signed.join(copies.where("doc_id = first").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    firsts = stored(firsts.where("text_hash is not null and shingles > 0").select("doc_id", "bands"), "firsts")
    classes = connected_classes(similar_links(firsts, docs, idf), "classes")
    return copies.join(classes, copies["first"] == classes.id, "left").select(
        "doc_id", F.coalesce("class_id", "first").alias("class_id"))
