"""Version history of what repeated crawls list: runs of equal values, merged into what is already stored."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddsframe.session import exists
from oddsframe.sources.landed import DEFAULT_PROVIDER, odds_page_items

KEYS = ["team_id", "game_url"]
VALUES = ["spread", "overOdds", "underOdds", "totalLine", "moneyLineOdds", "spreadOdds", "final_lineDate", "totalResult",
          "moneylineWinner", "spreadWinner"]
SCHEMA = ("team_id string, game_url string, version int, first_crawl string, last_crawl string, spread double, overOdds double, "
          "underOdds double, totalLine double, moneyLineOdds double, spreadOdds double, final_lineDate timestamp, "
          "totalResult string, moneylineWinner boolean, spreadWinner boolean")


def listings(docs: DataFrame, crawls: list[str], provider_id: str = DEFAULT_PROVIDER) -> DataFrame:
    """What each of the crawls says last about every team's game; ``place`` is the crawl's place in the given order."""
    items = odds_page_items(docs.where(F.col("crawl_id").isin(crawls)), provider_id, limit=None).where("game_url is not null")
    place = F.array_position(F.array(*map(F.lit, crawls)), F.col("crawl_id")).cast("int")
    last = items.groupBy(*KEYS, "crawl_id").agg(F.max_by(F.struct(*VALUES), F.struct("page_no", "item_pos")).alias("values"))
    return last.select(*KEYS, place.alias("place"), F.col("crawl_id").alias("first_crawl"), F.col("crawl_id").alias("last_crawl"), "values")


def merged_versions(current: DataFrame, listed: DataFrame) -> DataFrame:
    """Current versions followed by later listings, as runs of equal values; ``is_current`` marks the last run of each game."""
    known = current.select(*KEYS, F.lit(0).alias("place"), "first_crawl", "last_crawl", F.struct(*VALUES).alias("values"), "version")
    rows = known.unionByName(listed.withColumn("version", F.lit(None).cast("int")))
    ordered = Window.partitionBy(*KEYS).orderBy("place")
    starts = F.lag(F.lit(1)).over(ordered).isNull() | ~F.lag("values").over(ordered).eqNullSafe(F.col("values"))
    rows = rows.withColumn("starts", starts.cast("int"))
    rows = rows.withColumn("run", F.sum("starts").over(ordered)).withColumn(
        "base", F.coalesce(F.first("version").over(ordered), F.lit(1)) - 1)
    runs = rows.groupBy(*KEYS, "run").agg(
        F.first("base").alias("base"), F.min_by("first_crawl", "place").alias("first_crawl"), F.max_by("last_crawl", "place").alias("last_crawl"),
        F.first("values").alias("values"))
    latest = F.max("run").over(Window.partitionBy(*KEYS))
    return runs.select(*KEYS, (F.col("base") + F.col("run")).cast("int").alias("version"), "first_crawl", "last_crawl", "values.*",
                       (F.col("run") == latest).alias("is_current"))


class CrawlHistory:
    """Versions stored below one folder: ended ones in parts that are never written again, current ones as a table of their own.

    A part counts once the log names it.  A run that stops earlier leaves files that nothing reads, and the next run takes
    in the same crawls again, so no version is lost or repeated.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _log(self) -> list:
        path = f"{self.folder}/log"
        return sorted(self.spark.read.parquet(path).collect(), key=lambda r: r["step"]) if exists(self.spark, path) else []

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], SCHEMA)

    def current(self) -> DataFrame:
        """The version that holds now, for each team's game."""
        return self._read([r["current"] for r in self._log()][-1:])

    def versions(self) -> DataFrame:
        """All versions; ``is_current`` marks the last one of each team's game."""
        ended = self._read([r["ended"] for r in self._log()]).withColumn("is_current", F.lit(False))
        return ended.unionByName(self.current().withColumn("is_current", F.lit(True)))

    def take_in(self, docs: DataFrame, provider_id: str = DEFAULT_PROVIDER, most: int | None = None) -> list[str]:
        """Add the crawls not yet taken in, oldest first and at most ``most`` of them, and return their ids.

        Crawls are ordered by their first fetch.  Only the pages of new crawls are read.
        """
        log = self._log()
        done = {c for r in log for c in r["crawls"]}
        # One row a crawl.
        found = docs.groupBy("crawl_id").agg(F.min("fetched_at").alias("since")).collect()
        new = [r["crawl_id"] for r in sorted(found, key=lambda r: (r["since"], r["crawl_id"])) if r["crawl_id"] not in done][:most]
        if not new:
            return []
        part = f"{self.folder}/parts/{uuid.uuid4().hex}"
        merged = merged_versions(self.current(), listings(docs, new, provider_id))
        merged.write.partitionBy("is_current").parquet(part)
        paths = [f"{part}/is_current={flag}" for flag in ("false", "true")]
        for path in paths:
            if not exists(self.spark, path):  # no version of this kind
                self._read([]).write.parquet(path)
        self.spark.createDataFrame([(len(log), new, *paths)], "step int, crawls array<string>, ended string, current string").write.mode(
            "append").parquet(f"{self.folder}/log")
        return new
