"""As-of lookups: what was last known about a key at a given time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Seconds that one task orders at once for a key; what was known before is carried over.
STRETCH = 3600


def last_known(asked: DataFrame, known: DataFrame, key: str, asked_at: str, known_at: str, states: dict[str, Column],
               stretch: int = STRETCH) -> DataFrame:
    """For every different (``key``, ``asked_at``): the greatest value each state had taken by then.

    ``states`` are expressions over ``known``: structs that start with its time, so the greatest is the last, or null.
    Time is cut into stretches, and both tables are dealt by key and stretch once.  A stretch is ordered on its own, and
    starts with the last state of the stretches before it.  So a key with most of the rows is dealt to many tasks.  Rows
    of ``asked`` without a time get no state.
    """
    names = list(states)

    def timed(df: DataFrame, at: str, values: list[Column], question: int) -> DataFrame:
        rows = df.select(F.col(key).alias("key"), F.floor(F.unix_timestamp(at) / stretch).alias("stretch"), F.col(at).alias("at"),
                         F.lit(question).alias("asked"), *values)
        return rows.where("key is not null and stretch is not null and at is not null")

    moments = timed(known, known_at, [e.alias(n) for n, e in states.items()], 0)
    empty = [F.lit(None).cast(moments.schema[n].dataType).alias(n) for n in names]
    both = moments.unionByName(timed(asked, asked_at, empty, 1)).repartition("key", "stretch")
    before = Window.partitionBy("key").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    # Both uses of the dealt rows take the same columns and rows, so that Spark deals them only once.
    last_asked = F.max(F.when(F.col("asked") == 1, F.col("at"))).alias("used")
    carried = both.groupBy("key", "stretch").agg(last_asked, *[F.max(n).alias(n) for n in names]).select(
        "key", "stretch", "used", *[F.max(n).over(before).alias(f"before_{n}") for n in names]).where("used is not null")
    upto = Window.partitionBy("key", "stretch").orderBy("at", "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = both.join(carried.drop("used"), ["key", "stretch"]).select(
        "key", "stretch", "at", "asked", *[F.greatest(F.max(n).over(upto), f"before_{n}").alias(n) for n in names])
    return within.where("asked = 1").dropDuplicates(["key", "stretch", "at"]).select(F.col("key").alias(key), F.col("at").alias(asked_at), *names)
