"""Keep per-game line-movement features current as ticks arrive on a stream.

Each micro-batch is appended to a durable tick store under its batch id, then
the movement features of every game in the batch's hash buckets are recomputed
from the store and those bucket partitions of the result table are replaced.
Late and out-of-order ticks simply land in the store, so no watermark drops
data, and replaying a batch after a restart rewrites the same files: the
stream checkpoint plus idempotent writes give exactly-once results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsframe import schemas
from oddsframe.operators.movement import movement_features
from oddsframe.streaming.common import DEFAULT_BUCKETS, bucket_of, overwrite_buckets


def movement_batch_writer(spark: SparkSession, out_dir: str, buckets: int = DEFAULT_BUCKETS):
    """The foreachBatch function maintaining ``{out_dir}/features`` from ``{out_dir}/ticks``."""
    store = f"{out_dir}/ticks"
    result = f"{out_dir}/features"

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("bucket", bucket_of("game_id", buckets))
        rows.write.mode("overwrite").parquet(f"{store}/batch_id={batch_id}")
        touched = [r["bucket"] for r in rows.select("bucket").distinct().collect()]
        if not touched:
            return
        ticks = (spark.read.parquet(store)
                 .where((F.col("batch_id") <= batch_id) & F.col("bucket").isin(touched)))
        feats = movement_features(ticks.select(*schemas.LINE_TICKS.names))
        overwrite_buckets(feats.withColumn("bucket", bucket_of("game_id", buckets)), result)

    return process


def maintain_movement_features(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                               max_files_per_trigger: int | None = None, buckets: int = DEFAULT_BUCKETS,
                               available_now: bool = True):
    """Start (or resume) the stream from Parquet files in ``source_dir``; returns the StreamingQuery."""
    reader = spark.readStream.schema(schemas.LINE_TICKS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(source_dir)
    writer = (stream.writeStream.foreachBatch(movement_batch_writer(spark, out_dir, buckets))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_features(spark: SparkSession, out_dir: str) -> DataFrame:
    """The maintained feature table."""
    return spark.read.parquet(f"{out_dir}/features").drop("bucket")
