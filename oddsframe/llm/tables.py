"""Shared steps of the text operators: durable intermediate tables, Arrow batches and connected classes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oddsframe.session import work_dir


#: Setting and value: rows are sent to Python in batches of at most so many bytes, since texts may be very long.
BATCH_LIMIT = ("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the cluster's shared checkpoint folder and return it read back.

    Later steps then read the same rows however often a task is retried, and a lost
    executor costs no recomputation.
    """
    df.sparkSession.conf.set(*BATCH_LIMIT)
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a string column, null where the text is null."""
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()


def as_arrow(values, kind: pa.DataType) -> pa.Array:
    """A column of the given Arrow type from a list, numpy array or Arrow array."""
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, type=kind)


#: Bytes of text that a task works on at once.
BATCH_BYTES = 2 << 20


def text_parts(batch: pa.RecordBatch, size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """A batch in parts of at most ``size`` bytes of its column ``text``, if it has one; a longer text is a part of its own.

    Memory then depends neither on the rows of a batch nor on how long its texts are together.
    """
    if "text" not in batch.schema.names:
        yield batch
        return
    lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends, at = np.cumsum(lengths + 1), 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right")))
        yield batch.slice(at, to - at)
        at = to


def over_batches(df: DataFrame, schema: str, function: Callable[[pa.RecordBatch], dict | None]) -> DataFrame:
    """Apply ``function`` to Arrow batches of bounded text; it returns the output columns by name, or None for no rows."""
    df.sparkSession.conf.set(*BATCH_LIMIT)
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(batch):
                out = function(part)
                if out is not None:
                    yield pa.RecordBatch.from_arrays([as_arrow(out[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def fold(column: str, n: int):
    """crc32 of an id written as text, modulo ``n``: a stable way to hold rows out."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % n


#: Entries of a vector that travel in one row.
SLICE = 1 << 14


def vector_slices(vector: np.ndarray) -> pa.RecordBatch:
    """A vector cut into rows, to be added up with those of other tasks by ``summed_vector``."""
    parts = [vector[i:i + SLICE].astype("<f8") for i in range(0, len(vector), SLICE)]
    return pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()),
                                       pa.array([p.tobytes() for p in parts], pa.binary())], ["slice", "data"])


def summed_vector(slices: DataFrame, length: int) -> np.ndarray:
    """Add up the vectors of all tasks, slice by slice; only one vector of fixed length reaches the driver."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                part = np.frombuffer(data, "<f8")
                sums[k] = sums[k] + part if k in sums else part
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()),
                                              pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["slice", "data"])

    total = np.zeros(length)
    schema = "slice int, data binary"
    # Each task first adds up some of the vectors, then one task per slice what is left.
    halfway = slices.repartition(F.col("slice"), F.pmod(F.spark_partition_id(), F.lit(16))).mapInArrow(add, schema)
    for row in halfway.repartition("slice").mapInArrow(add, schema).collect():
        total[row.slice * SLICE:(row.slice + 1) * SLICE] += np.frombuffer(row.data, "<f8")
    return total


def connected_classes(links: DataFrame, name: str) -> DataFrame:
    """The smallest id that each linked id is connected to: columns ``id`` and ``class_id``, without the smallest itself.

    ``links`` has integer columns ``a`` and ``b``.  Rounds link ids to the smallest id among their neighbours, first
    for larger and then for smaller ones, so chains shrink to stars in few rounds.  An id with very many neighbours
    is only ever reduced to a minimum and joined back, never gathered in one place.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(edges.distinct(), name)
    seen = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = stored(small.select("e.*").where("a <> b").distinct(), name)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if now == seen:  # stars stay as they are
            return edges.select(F.col("a").alias("id"), F.col("b").alias("class_id"))
        seen = now
