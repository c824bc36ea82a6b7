"""Sharding by sampled splitters: range-partition records into shards of equal total size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from oddsframe.llm.tables import stored

#: Ranges the records are first cut into, for each shard.
RANGES_PER_SHARD = 16
#: Sampled keys behind each range boundary.
SAMPLES_PER_RANGE = 8
#: A range is subdivided while it holds more than this many times the mean range's size.
OVERFULL = 3.0


def _range_of(keys: np.ndarray, ids: np.ndarray, split_keys: np.ndarray, split_ids: np.ndarray) -> np.ndarray:
    """Index of the range that each (key, id) lies in: the number of splitters at or below it."""
    at = np.searchsorted(split_keys, keys, "left")
    tied = np.flatnonzero((at < len(split_keys)) & (split_keys[np.minimum(at, len(split_keys) - 1)] == keys)) \
        if len(split_keys) else np.empty(0, int)
    if len(tied):  # a frequent key has several splitters of its own, told apart by id
        lo = np.searchsorted(split_keys, keys[tied], "left")
        hi = np.searchsorted(split_keys, keys[tied], "right")
        for a in np.unique(lo):
            own = tied[lo == a]
            at[own] = a + np.searchsorted(split_ids[a:hi[lo == a][0]], ids[own], "right")
    return at


def _with_range(rows: DataFrame, splitters: list[tuple[int, int]]) -> DataFrame:
    split_keys, split_ids = (np.array([s[k] for s in splitters], np.int64) for k in (0, 1))
    schema = StructType([*rows.schema.fields, StructField("range_id", LongType())])

    def run(batches):
        for batch in batches:
            keys, ids = (np.asarray(batch.column(c).fill_null(0)) for c in ("range_key", "range_tie"))
            ranges = _range_of(keys, ids, split_keys, split_ids)
            yield batch.append_column("range_id", pa.array(ranges, pa.int64()))

    return rows.mapInArrow(run, schema)


def _sample(rows: DataFrame, n: int) -> list[tuple[int, int]]:
    """About ``n`` keys, each record drawn with a chance that grows with its size."""
    chance = F.xxhash64("range_key", "range_tie", F.lit(n)).bitwiseAND((1 << 52) - 1) / float(1 << 52)
    rank = -F.log(chance + 1e-300) / F.col("size")  # the n smallest are a weighted sample without replacement
    drawn = rows.select("range_key", "range_tie", rank.alias("rank")).orderBy("rank").limit(n).collect()
    return sorted((r.range_key, r.range_tie) for r in drawn)


def shard_by_size(records: DataFrame, n_shards: int = 16, key: str = "key", tie: str = "doc_id",
                  size: str = "size") -> DataFrame:
    """Put every record into one of ``n_shards`` key ranges whose total sizes differ by one record at most.

    Adds ``shard`` (0 to ``n_shards - 1``) and ``slot`` (0, 1, ... within the shard, in key order) to the
    input's columns; columns of these names are replaced.  ``key`` and ``tie`` are 64-bit integers (null: 0),
    ``size`` a positive number (null: 1).  Records with equal keys lie side by side, and part only where a
    shard ends.  An empty table stays empty.

    A size-weighted sample of keys gives the splitters; ranges that turn out overfull get splitters of their
    own, so a key with very many records spans several ranges and each range fits one task.  Range totals
    then place every record exactly.
    """
    base = [c for c in records.columns if c not in ("shard", "slot", "range_key", "range_tie", "range_id", "range_upto", "range_row", "range_before", "range_shift")]
    rows = records.select(*base, F.coalesce(F.col(key).cast("long"), F.lit(0)).alias("range_key"),
                          F.coalesce(F.col(tie).cast("long"), F.lit(0)).alias("range_tie"))
    rows = stored(rows.withColumn(size, F.coalesce(F.col(size), F.lit(1))).withColumnRenamed(size, "size"), "sharding")
    n_ranges = n_shards * RANGES_PER_SHARD
    sampled = _sample(rows, n_ranges * SAMPLES_PER_RANGE)
    splitters = sorted(set(sampled[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]))
    while True:
        placed = _with_range(rows, splitters)
        totals = {r.range_id: r for r in placed.groupBy("range_id").agg(
            F.sum("size").alias("size"), F.count("*").alias("n"),
            F.countDistinct("range_key", "range_tie").alias("keys")).collect()}
        most = OVERFULL * sum(r.size for r in totals.values()) / n_ranges
        over = [r for r in totals.values() if r.size > most and r.keys > 1]
        finer = set(splitters)
        if over:
            inside = placed.where(F.col("range_id").isin([r.range_id for r in over]))
            finer |= set(_sample(inside, 4 * SAMPLES_PER_RANGE * len(over) + int(sum(r.size for r in over) / most) * SAMPLES_PER_RANGE)[::SAMPLES_PER_RANGE])
        if len(finer) == len(splitters):
            break
        splitters = sorted(finer)
    # What lies before each range: at most a few thousand rows, by construction.
    before, starts = 0, []
    for i in sorted(totals):
        starts.append((i, before))
        before += totals[i].size
    spark = records.sparkSession
    offsets = F.broadcast(spark.createDataFrame(starts, "range_id long, range_before long"))
    order = Window.partitionBy("range_id").orderBy("range_key", "range_tie")
    running = placed.withColumn("range_upto", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)))
    running = running.withColumn("range_row", F.row_number().over(order)).join(offsets, "range_id")
    at = F.col("range_before") + F.coalesce("range_upto", F.lit(0)) + F.col("size") / 2
    sharded = stored(running.withColumn("shard", F.least(F.floor(at * n_shards / F.lit(max(before, 1))),
                                                         F.lit(n_shards - 1)).cast("int")), "sharding-ranges")
    # Slots count on from range to range within a shard.
    held = sorted((r.shard, r.range_id, r.n, r.first) for r in sharded.groupBy("shard", "range_id").agg(
        F.count("*").alias("n"), F.min("range_row").alias("first")).collect())
    shifts, filled = [], {}
    for shard, range_id, n, first in held:
        shifts.append((shard, range_id, filled.get(shard, 0) - first))
        filled[shard] = filled.get(shard, 0) + n
    shifts = F.broadcast(spark.createDataFrame(shifts, "shard int, range_id long, range_shift long"))
    return (sharded.join(shifts, ["shard", "range_id"]).withColumn("slot", (F.col("range_row") + F.col("range_shift")).cast("long"))
            .withColumnRenamed("size", size).select(*base, "shard", "slot"))


def write_shards(records: DataFrame, path: str, **options) -> None:
    """Write the records below ``path`` in one folder per shard, each sorted by slot; the path must not exist."""
    sharded = shard_by_size(records, **options)
    (sharded.repartition("shard", F.floor(F.col("slot") / 100_000)).sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
