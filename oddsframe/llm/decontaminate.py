"""Benchmark decontamination by spaced seeds: hashes of word patterns that ignore some positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsframe.llm.tables import stored

#: Fixed masks over runs of words: 1 must match, 0 may differ.  Each sees past substitutions that the other doesn't.
MASKS = ("1101110101", "1110010111")
#: An overlap counts when its matching words, less two for each differing one, come to at least this.
LEAST_OVERLAP = 10
MISMATCH = -2
#: Rows up to which a side is sent to every task; anything larger is joined by a shuffle.
SMALL_ROWS = 500_000


def word_codes(text: Column) -> Column:
    """Hashes of a text's words, in order, letter case ignored."""
    words = F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.coalesce(F.transform(words, lambda w: F.xxhash64(w)), F.array().cast("array<bigint>"))


def seeds(table: DataFrame, *ids: str) -> DataFrame:
    """A row for each mask and word position of ``codes``: the ids, ``at`` and the ``seed`` hash."""
    span = len(MASKS[0])
    starts = F.when(F.size("codes") >= span, F.sequence(F.lit(0), F.size("codes") - span)).otherwise(F.array().cast("array<int>"))

    def hashed(i: Column) -> Column:
        return F.struct(i.alias("at"), *[F.xxhash64(F.lit(k), *[F.get("codes", i + j) for j in range(span) if mask[j] == "1"])
                                         .alias(f"s{k}") for k, mask in enumerate(MASKS)])

    rows = table.select(*ids, F.explode(F.transform(starts, hashed)).alias("w"))
    return rows.select(*ids, "w.at", F.explode(F.array(*[f"w.s{k}" for k in range(len(MASKS))])).alias("seed"))


def small(df: DataFrame) -> DataFrame:
    """A stored table, marked to be sent to every task if it has at most SMALL_ROWS rows."""
    return F.broadcast(df) if df.count() <= SMALL_ROWS else df


def _overlap(codes: Column, other: Column, shift: Column) -> Column:
    """Best stretch of two texts laid over each other: score, matching words, and where it ends in ``other``."""
    first, last = F.greatest(F.lit(0), -shift), F.least(F.size(other), F.size(codes) - shift) - 1
    none = F.struct(*[F.lit(0).alias(n) for n in ("run", "run_same", "score", "same", "end")])

    def step(s: Column, i: Column) -> Column:
        equal = F.get(codes, i + shift) == F.get(other, i)
        run = F.greatest(F.lit(0), s.run + F.when(equal, 1).otherwise(MISMATCH))
        same = F.when(run > 0, s.run_same + equal.cast("int")).otherwise(0)
        better = run > s.score
        return F.struct(run.alias("run"), same.alias("run_same"), F.greatest(run, s.score).alias("score"),
                        F.when(better, same).otherwise(s.same).alias("same"), F.when(better, i).otherwise(s.end).alias("end"))

    return F.aggregate(F.sequence(first, last), none, step)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a passage of a benchmark item, a few substituted words allowed.

    Input: ``doc_id``, ``text`` and ``item_id``, ``text``; other columns are ignored.  Output: one row per document
    and item with ``matching_words``, ``item_words`` and ``overlap_score`` of their best common stretch (see
    LEAST_OVERLAP).  Null and empty texts, and texts shorter than a mask, match nothing; repeated rows and ids
    give one row.  An empty table on either side gives none.
    """
    items = stored(benchmark.select("item_id", word_codes(F.col("text")).alias("codes")).where(F.size("codes") > 0)
                   .distinct(), "benchmark-words")
    wanted = stored(seeds(items, "item_id").select("seed", "item_id", F.col("at").alias("item_at")).distinct(),
                    "benchmark-seeds")
    coded = docs.select("doc_id", word_codes(F.col("text")).alias("codes"))
    hits = seeds(coded, "doc_id").join(small(wanted), "seed").select(
        "doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
    hits = stored(hits.distinct(), "benchmark-hits")
    texts = docs.select("doc_id", "text").join(small(hits.select("doc_id").distinct()), "doc_id", "left_semi")
    texts = stored(texts.select("doc_id", word_codes(F.col("text")).alias("codes")), "hit-words")
    pairs = texts.join(hits, "doc_id").join(small(items.withColumnRenamed("codes", "item_codes")), "item_id")
    found = pairs.select("doc_id", "item_id", F.size("item_codes").alias("item_words"),
                         _overlap(F.col("codes"), F.col("item_codes"), F.col("shift")).alias("o"))
    return found.where(F.col("o.score") >= LEAST_OVERLAP).groupBy("doc_id", "item_id").agg(
        F.max("o.same").cast("long").alias("matching_words"), F.max("item_words").cast("long").alias("item_words"),
        F.max("o.score").cast("long").alias("overlap_score"))


def decontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without those that hold a benchmark passage; all columns and repeated rows stay."""
    found = stored(benchmark_overlaps(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return docs.join(small(found), "doc_id", "left_anti").select(*docs.columns)
