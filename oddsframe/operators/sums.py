"""Sums of small vectors over all rows: the one distributed step behind medians, scaling and logistic fits."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matrix(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """The columns as doubles, a row each; nulls are NaN."""
    return np.column_stack([batch.column(c).cast(pa.float64()).to_numpy(zero_copy_only=False) for c in columns])


def summed(df: DataFrame, function: Callable[[pa.RecordBatch], np.ndarray], length: int) -> np.ndarray:
    """The sum of the vectors that ``function`` gives for batches of rows.

    Each task adds up its batches first, so only vectors of fixed length are shuffled, and one reaches the driver.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length)
        for batch in batches:
            if batch.num_rows:
                total += function(batch)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(total[at])], ["at", "value"])

    sums = df.mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros(length)
    total[sums["at"].to_numpy(np.int64)] = sums["value"].to_numpy(float)
    return total


#: Bits of a value that one pass over the rows settles.
DIGIT_BITS = 11


def _sortable(values: np.ndarray) -> np.ndarray:
    """Doubles as whole numbers in the same order."""
    bits = (values + 0.0).view(np.int64)
    return np.where(bits < 0, ~bits, bits | np.int64(-1 << 63)).view(np.uint64)


def _unsorted(numbers: np.ndarray) -> np.ndarray:
    top = np.uint64(1 << 63)
    return np.where(numbers >= top, numbers ^ top, ~numbers).view(np.float64)


def upto_medians(df: DataFrame, features: Sequence[str], block: str | None = None, cuts: Sequence[int] = (1,)) -> np.ndarray:
    """Exact medians of every feature over the rows whose ``block`` is below each cut; NaN where there is no value.

    Values are settled from their highest bits down.  Each pass counts, for all features and cuts at once, the next
    bits of the values that agree so far with the one or two in the middle.  So no row is copied, sorted or shuffled,
    and six passes settle any number of rows.  Without ``block``, all rows count.
    """
    columns = [*features] + ([block] if block else [])
    width, size = len(features), 1 << DIGIT_BITS
    shape = (len(cuts), width, 2)
    known, ranks, shift = np.zeros(shape, np.uint64), None, 64

    def digits(known: np.ndarray, shift: int, bits: int):
        def count(batch: pa.RecordBatch) -> np.ndarray:
            rows = matrix(batch, columns)
            counts = np.zeros((*shape, size))
            for f in range(width):
                there = ~np.isnan(rows[:, f])
                numbers = _sortable(rows[there, f])
                blocks = rows[there, -1] if block else np.zeros(len(numbers))
                next_bits = ((numbers >> np.uint64(shift)) & np.uint64((1 << bits) - 1)).astype(np.int64)
                above = numbers >> np.uint64(shift + bits) if shift + bits < 64 else np.zeros(len(numbers), np.uint64)
                for c, cut in enumerate(cuts):
                    for side in (0, 1):
                        agree = (above == known[c, f, side]) & (blocks < cut)
                        counts[c, f, side] = np.bincount(next_bits[agree], minlength=size)
            return counts.ravel()

        return count

    while shift:
        bits = min(DIGIT_BITS, shift)
        shift -= bits
        upto = summed(df.select(columns), digits(known, shift, bits), len(cuts) * width * 2 * size).reshape(*shape, size).cumsum(-1)
        if ranks is None:
            n = upto[..., 0, -1]
            ranks = np.stack(((n - 1) // 2, n // 2), -1)
        digit = np.minimum((upto <= ranks[..., None]).sum(-1), size - 1)
        before = np.take_along_axis(upto, np.maximum(digit - 1, 0)[..., None], -1)[..., 0]
        ranks = ranks - np.where(digit > 0, before, 0)
        known = (known << np.uint64(bits)) | digit.astype(np.uint64)
    return np.where(n > 0, _unsorted(known).sum(-1) / 2, np.nan)
