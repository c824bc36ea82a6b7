"""Keep each portfolio's quarter-Kelly ledger current as picks stream in.

Picks of each micro-batch are stored durably under the batch id.  A late pick
can fall before bets already settled, which changes every later stake of its
portfolio, so the ledgers of all portfolios in the batch's hash buckets are
replayed from the stored picks (de-duplicated by pick id) and those bucket
partitions of the ledger table are replaced.  Replays are idempotent, so a
restart from the stream checkpoint neither loses nor repeats picks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsframe import schemas
from oddsframe.operators import ledger as lg
from oddsframe.operators import strategy as st
from oddsframe.streaming.common import DEFAULT_BUCKETS, bucket_of, overwrite_buckets


def ledger_batch_writer(spark: SparkSession, team_games: DataFrame, out_dir: str, fraction: float = 0.25,
                        threshold: float = 0.5, buckets: int = DEFAULT_BUCKETS):
    """The foreachBatch function maintaining ``{out_dir}/ledger`` from ``{out_dir}/picks``."""
    store = f"{out_dir}/picks"
    result = f"{out_dir}/ledger"

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("bucket", bucket_of("portfolio", buckets))
        rows.write.mode("overwrite").parquet(f"{store}/batch_id={batch_id}")
        touched = [r["bucket"] for r in rows.select("bucket").distinct().collect()]
        if not touched:
            return
        picks = (spark.read.parquet(store)
                 .where((F.col("batch_id") <= batch_id) & F.col("bucket").isin(touched))
                 .select(*schemas.PICKS.names))
        strategy = st.strategy_table(picks, team_games)
        ledger = lg.kelly_ledger(lg.ledger_bets(strategy, threshold), fraction)
        overwrite_buckets(ledger.withColumn("bucket", bucket_of("portfolio", buckets)), result)

    return process


def maintain_kelly_ledger(spark: SparkSession, source_dir: str, team_games: DataFrame, out_dir: str,
                          checkpoint_dir: str, max_files_per_trigger: int | None = None,
                          buckets: int = DEFAULT_BUCKETS, available_now: bool = True):
    """Start (or resume) the ledger stream over Parquet pick files in ``source_dir``."""
    reader = spark.readStream.schema(schemas.PICKS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(source_dir)
    writer = (stream.writeStream.foreachBatch(ledger_batch_writer(spark, team_games, out_dir, buckets=buckets))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    """The maintained ledger table."""
    return spark.read.parquet(f"{out_dir}/ledger").select(
        "portfolio", "pick_id", "bet_number", "bankroll_before", "bet_size", "outcome", "profit", "bankroll_after")
