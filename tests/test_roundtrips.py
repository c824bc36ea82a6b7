"""Exact round trips: CSV export and scan, incremental collection, and streams against batch jobs."""

import uuid

from pyspark.sql import functions as F
from oddsframe.operators.movement import movement_features
from oddsframe.session import checkpoint_root
from oddsframe.sources.tables import load
from oddsframe.streaming import movement_stream
from tests.frames import assert_same_rows


def fresh(spark, name):
    return f"{checkpoint_root(spark)}/tests/{name}-{uuid.uuid4().hex[:8]}"


def _stage(df, path, n=5):
    df.repartition(n, F.xxhash64(*df.columns)).write.parquet(path)
    return path


def test_movement_stream_equals_batch(spark, sf001):
    base = fresh(spark, "mstream")
    ticks = load(spark, sf001, "line_ticks")
    src = _stage(ticks, f"{base}/src")
    q = movement_stream.maintain_movement_features(spark, src, f"{base}/out", f"{base}/ckpt", max_files_per_trigger=2)
    q.awaitTermination()
    # A restart over the same checkpoint must neither lose nor double count.
    q = movement_stream.maintain_movement_features(spark, src, f"{base}/out", f"{base}/ckpt", max_files_per_trigger=2)
    q.awaitTermination()
    assert_same_rows(movement_stream.read_features(spark, f"{base}/out"), movement_features(ticks).toPandas())
