"""Ordered operations that stay balanced when one key holds a large share of rows.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one
task, so a heavily traded game or a house portfolio would run on a single core
and may not fit its memory.  The helpers here instead range-partition on
``(key, order)``: Spark samples the data and cuts it into balanced, ordered
chunks, so a hot key spans many chunks.  Work inside a chunk is a normal window
(bounded by the chunk size); the few facts that cross a chunk boundary are
carried by a small table with at most one row per boundary, which is safe to
broadcast because its size is bounded by the number of chunks.

The chunk count is fixed explicitly, so adaptive execution never coalesces the
range shuffle, and the chunked rows are checkpointed to the cluster's shared
checkpoint folder, so every consumer - including a task recomputed after an
executor loss - sees the same chunk numbering.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsframe.session import checkpoint_root

CHUNK = "_chunk"

#: Session setting: keys with at most this many rows are never split, because one
#: task orders such a group quickly and the window buffer spills what exceeds memory.
#: Splitting still starts at the fair-share limit on large tables.
HOT_KEY_MIN_ROWS_CONF = "spark.oddsframe.hotKeyMinRows"
DEFAULT_HOT_KEY_MIN_ROWS = 1_000_000

#: Rows in each partition that a table ordered by one task is dealt to.
DEALT_ROWS = 20_000

#: Rows that a task orders on average at most; larger tables take more tasks than the session's shuffle partitions.
TASK_ROWS = 4_000_000


def _as_cols(items) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def hot_key_min_rows(df: DataFrame) -> int:
    """The session's floor below which a key is never split (``spark.oddsframe.hotKeyMinRows``)."""
    return int(df.sparkSession.conf.get(HOT_KEY_MIN_ROWS_CONF, str(DEFAULT_HOT_KEY_MIN_ROWS)))


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return int(partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _tasks(df: DataFrame, partitions: int | None, rows: int) -> int:
    """Partitions for so many rows: as many as asked for, else the session's number or what :data:`TASK_ROWS` needs."""
    return int(partitions) if partitions else max(_partitions(df, None), math.ceil(rows / TASK_ROWS))


def range_chunks(df: DataFrame, keys: Sequence[str], order: Sequence, partitions: int | None = None) -> DataFrame:
    """Range-partition on (keys, order), tag each row with its chunk number, and checkpoint the result.

    The range partitioner picks its bounds from a sample taken in row-arrival
    order, which after a shuffle differs between evaluations.  The chunked rows
    are therefore written once to the shared checkpoint folder, so every later
    step (and any retried task after an executor loss) sees the same chunks.
    """
    checkpoint_root(df.sparkSession)
    n = partitions or _tasks(df, None, df.count())
    ranged = df.repartitionByRange(n, *_as_cols(keys), *_as_cols(order)).withColumn(CHUNK, F.spark_partition_id())
    return ranged.checkpoint(eager=True)


def _join_offsets(local: DataFrame, offsets: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Left-join the small offsets table on (keys, chunk), null-safe; both sides share lineage, so rename first."""
    renamed = offsets.select(*[F.col(c).alias(f"_j{i}") for i, c in enumerate(cols)],
                             *[c for c in offsets.columns if c not in cols])
    cond = None
    for i, c in enumerate(cols):
        term = local[c].eqNullSafe(renamed[f"_j{i}"])
        cond = term if cond is None else cond & term
    joined = local.join(F.broadcast(renamed), on=cond, how="left")
    return joined.drop(*[f"_j{i}" for i in range(len(cols))])


def _chunked_running_sum(df: DataFrame, keys: Sequence[str], order: Sequence, sums: dict[str, Column],
                         partitions: int | None = None) -> DataFrame:
    """Running sums through range chunks (any key size).

    ``sums`` maps each output column to the expression being accumulated.  The
    order must be total within a key, or ties must be exact copies, because tied
    rows are summed in an unspecified order.
    """
    keys = list(keys)
    ranged = range_chunks(df, keys, order, partitions)
    local_w = Window.partitionBy(*keys, CHUNK).orderBy(*_as_cols(order)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = ranged.select("*", *[F.sum(expr).over(local_w).alias(f"_loc_{name}") for name, expr in sums.items()])

    totals = ranged.groupBy(*keys, CHUNK).agg(*[F.sum(expr).alias(f"_tot_{name}") for name, expr in sums.items()])
    before_w = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    first_w = Window.partitionBy(*keys).orderBy(CHUNK)
    offsets = (totals
               .select(*keys, CHUNK, F.row_number().over(first_w).alias("_pos"),
                       *[F.sum(f"_tot_{name}").over(before_w).alias(f"_off_{name}") for name in sums])
               # Only chunks that continue a key started earlier carry an offset:
               # at most one per chunk boundary, so the table is bounded by the chunk count.
               .where(F.col("_pos") > 1)
               .drop("_pos"))
    out = _join_offsets(local, offsets, [*keys, CHUNK])
    out = out.select("*", *[(F.coalesce(F.col(f"_off_{name}"), F.lit(0)) + F.col(f"_loc_{name}")).alias(name)
                            for name in sums])
    drop = [CHUNK] + [f"_loc_{n}" for n in sums] + [f"_off_{n}" for n in sums]
    return out.drop(*drop)


def _chunked_neighbors(df: DataFrame, keys: Sequence[str], order: Sequence, cols: Sequence[str], lags: int = 2,
                       leads: int = 0, partitions: int | None = None) -> DataFrame:
    """Neighbours through range chunks (any key size).

    Adds ``prev{i}_{c}`` / ``next{i}_{c}`` for each column and boolean
    ``_has_prev{i}`` / ``_has_next{i}`` flags telling whether that neighbour
    exists (a neighbour's value may itself be null).
    """
    keys = list(keys)
    base_cols = df.columns
    ranged = range_chunks(df, keys, order, partitions)
    order_cols = _as_cols(order)

    def neighbor_exprs(w, tag):
        exprs = []
        for i in range(1, lags + 1):
            exprs += [F.lag(c, i).over(w).alias(f"{tag}prev{i}_{c}") for c in cols]
            exprs.append(F.coalesce(F.lag(F.lit(True), i).over(w), F.lit(False)).alias(f"{tag}_has_prev{i}"))
        for i in range(1, leads + 1):
            exprs += [F.lead(c, i).over(w).alias(f"{tag}next{i}_{c}") for c in cols]
            exprs.append(F.coalesce(F.lead(F.lit(True), i).over(w), F.lit(False)).alias(f"{tag}_has_next{i}"))
        return exprs

    def local_only():
        names = [n for i in range(1, lags + 1) for n in [f"prev{i}_{c}" for c in cols] + [f"_has_prev{i}"]]
        names += [n for i in range(1, leads + 1) for n in [f"next{i}_{c}" for c in cols] + [f"_has_next{i}"]]
        return [F.col(f"L_{n}").alias(n) for n in names]

    def pick():
        """Final neighbour columns: the local value unless that neighbour lies in another chunk."""
        out = []
        for i in range(1, lags + 1):
            edge = F.col("_rn") <= i
            out += [F.when(edge, F.col(f"E_prev{i}_{c}")).otherwise(F.col(f"L_prev{i}_{c}")).alias(f"prev{i}_{c}")
                    for c in cols]
            out.append(F.when(edge, F.col(f"E__has_prev{i}")).otherwise(F.col(f"L__has_prev{i}"))
                       .alias(f"_has_prev{i}"))
        for i in range(1, leads + 1):
            edge = F.col("_rn") > F.col("_cnt") - i
            out += [F.when(edge, F.col(f"E_next{i}_{c}")).otherwise(F.col(f"L_next{i}_{c}")).alias(f"next{i}_{c}")
                    for c in cols]
            out.append(F.when(edge, F.col(f"E__has_next{i}")).otherwise(F.col(f"L__has_next{i}"))
                       .alias(f"_has_next{i}"))
        return out

    local_w = Window.partitionBy(*keys, CHUNK).orderBy(*order_cols)
    count_w = Window.partitionBy(*keys, CHUNK)
    local = ranged.select("*", F.row_number().over(local_w).alias("_rn"), F.count(F.lit(1)).over(count_w).alias("_cnt"))
    local = local.select("*", *neighbor_exprs(local_w, "L_"))
    needs_fix = (F.col("_rn") <= lags) | (F.col("_rn") > F.col("_cnt") - leads)
    reach = max(lags, leads, 1)

    inner = local.where(~needs_fix).select(*base_cols, *local_only())
    # Rows near a chunk edge take the neighbours that lie in other chunks from the edge
    # rows of all chunks, ordered globally within the key; at most 2 * reach per chunk.
    edges = local.where((F.col("_rn") <= reach) | (F.col("_rn") > F.col("_cnt") - reach))
    edge_w = Window.partitionBy(*keys).orderBy(F.col(CHUNK), *order_cols)
    fixed = (edges.select("*", *neighbor_exprs(edge_w, "E_")).where(needs_fix)
             .select(*base_cols, *pick()))
    return inner.unionByName(fixed)


def split_hot_keys(df: DataFrame, keys: Sequence[str], partitions: int | None = None,
                   share: float | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into (ordinary keys, hot keys or None).

    A key is hot when it holds more than ``share`` of all rows (default: half a
    partition's fair share, 1 / (2 * partitions)) and more than the session's
    floor (:func:`hot_key_min_rows`).  At most 1 / share keys can be hot, so the
    hot-key list is bounded by the partition count and is broadcast.  Ordinary
    keys then hold at most that share or the floor each, so a plain per-key
    window over them never overloads a task.  If the session's shuffle partitions
    are too few for the rows, ordinary keys are dealt to more.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_key_rows"))
    sizes = counts.agg(F.sum("_key_rows").alias("total"), F.max("_key_rows").alias("largest")).first()
    total = sizes["total"] or 0
    n_part = _tasks(df, partitions, total)
    frac = share if share is not None else 1.0 / (2.0 * n_part)
    limit = max(frac * total, float(hot_key_min_rows(df)))

    def dealt(rows: DataFrame) -> DataFrame:
        return rows.repartition(n_part, *keys) if not partitions and n_part > _partitions(df, None) else rows

    if (sizes["largest"] or 0) <= limit:
        return dealt(df), None
    hot = counts.where(F.col("_key_rows") > F.lit(limit)).drop("_key_rows")
    hot_df = df.sparkSession.createDataFrame(hot.collect(), hot.schema)
    cond = None
    for i, k in enumerate(keys):
        term = df[k].eqNullSafe(F.col(f"_h{i}"))
        cond = term if cond is None else cond & term
    marked = F.broadcast(hot_df.select(*[F.col(k).alias(f"_h{i}") for i, k in enumerate(keys)]))
    cold = df.join(marked, on=cond, how="left_anti")
    hot_part = df.join(marked, on=cond, how="left_semi")
    return dealt(cold), hot_part


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence, sums: dict[str, Column],
                partitions: int | None = None) -> DataFrame:
    """Add inclusive running sums per key in the given order (keys may be empty for a global order).

    Keys holding a large share of the rows go through range chunks; all other
    keys use a plain window, each of their groups being bounded in size.  The
    order must be total within a key, or ties must be exact copies.
    """
    keys = list(keys)
    if not keys:
        n = df.count()
        if n <= hot_key_min_rows(df):
            # A table below the floor is ordered in one task, like any ordinary key.
            w = Window.orderBy(*_as_cols(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ordered = df.select("*", *[F.sum(expr).over(w).alias(name) for name, expr in sums.items()])
            # Every later step would run in that one task too, and on the one file it writes.
            return ordered if n <= DEALT_ROWS else ordered.repartition(math.ceil(n / DEALT_ROWS))
        return _chunked_running_sum(df, keys, order, sums, partitions)
    cold, hot = split_hot_keys(df, keys, partitions)
    w = Window.partitionBy(*keys).orderBy(*_as_cols(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    plain = cold.select("*", *[F.sum(expr).over(w).alias(name) for name, expr in sums.items()])
    if hot is None:
        return plain
    return plain.unionByName(_chunked_running_sum(hot, keys, order, sums, partitions))


def ordered_neighbors(df: DataFrame, keys: Sequence[str], order: Sequence, cols: Sequence[str], lags: int = 2,
                      leads: int = 0, partitions: int | None = None, then=None) -> DataFrame:
    """Add the values of the previous ``lags`` and next ``leads`` rows of each key's ordered sequence.

    Adds ``prev{i}_{c}`` / ``next{i}_{c}`` for each column and boolean
    ``_has_prev{i}`` / ``_has_next{i}`` flags telling whether that neighbour
    exists.  Hot keys go through range chunks, all other keys a plain window.
    ``then`` (a DataFrame -> DataFrame function, e.g. a per-key aggregate) is
    applied to each branch before the two are combined; the branches hold
    disjoint keys, and the plain branch is already partitioned by key, so a
    per-key aggregate there needs no further shuffle.
    """
    step = then or (lambda x: x)
    keys = list(keys)
    cold, hot = split_hot_keys(df, keys, partitions)
    w = Window.partitionBy(*keys).orderBy(*_as_cols(order))
    exprs = []
    for i in range(1, lags + 1):
        exprs += [F.lag(c, i).over(w).alias(f"prev{i}_{c}") for c in cols]
        exprs.append(F.coalesce(F.lag(F.lit(True), i).over(w), F.lit(False)).alias(f"_has_prev{i}"))
    for i in range(1, leads + 1):
        exprs += [F.lead(c, i).over(w).alias(f"next{i}_{c}") for c in cols]
        exprs.append(F.coalesce(F.lead(F.lit(True), i).over(w), F.lit(False)).alias(f"_has_next{i}"))
    plain = step(cold.select("*", *exprs))
    if hot is None:
        return plain
    return plain.unionByName(step(_chunked_neighbors(hot, keys, order, cols, lags, leads, partitions)))


def row_index(df: DataFrame, order: Sequence, name: str = "row_index", keys: Sequence[str] = (),
              partitions: int | None = None) -> DataFrame:
    """Exact 0-based position of each row in ``order`` (within ``keys`` if given), computed in parallel."""
    out = running_sum(df, keys, order, {name: F.lit(1).cast("long")}, partitions)
    return out.withColumn(name, F.col(name) - 1)
