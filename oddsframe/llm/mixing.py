"""Mixing sources to target weights: weighted sampling without replacement up to a word budget for each source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsframe.llm.tables import stored
from oddsframe.operators.joins import broadcast_if_small
from oddsframe.operators.segmented import row_index, running_sum

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: How often a document may be repeated.
MOST_REPEATS = 3
#: A source's documents are dealt to this many ranges of their random keys; only one range is ever put in order.
RANGES = 1 << 12
#: Documents of less weight, or none, are drawn as if they had this one.
LEAST_WEIGHT = 0.001


def word_count(text: Column) -> Column:
    """Number of words, separated by white space, in a whole text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to the rows of ``source`` and ``source_size``: how many words each source gives to the mix.

    The targets add up to all sizes.  Sources take ``weights`` in order of their names (null last).  No target exceeds
    ``most`` times its source; what that frees goes to the other sources by weight.  So a target is either that limit
    or the weight times one common level.  With the sources in order of limit per weight, the level is the highest
    that is reached when the limits of all sources before one are taken off.
    """
    ranked = row_index(sources, [F.col("source").asc_nulls_last()], name="place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    limits = stored(ranked.select(*sources.columns, weight.alias("weight"), (F.col("source_size") * most).alias("limit")), "source-limits")
    total = limits.agg(F.sum("source_size").alias("size"), F.sum("weight").alias("weight")).first()
    upto = running_sum(limits, [], [F.col("limit") / F.col("weight"), F.col("source")],
                       {"limits": F.col("limit"), "weights": F.col("weight")})
    freed = (total["size"] or 0) - (F.col("limits") - F.col("limit"))
    level = upto.agg(F.max(freed / (F.lit(total["weight"]) - F.col("weights") + F.col("weight"))).alias("level")).first()["level"] or 0.0
    return limits.select(*sources.columns, F.least(F.col("limit").cast("double"), F.lit(float(level)) * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, quality: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS,
                seed: int = 17) -> DataFrame:
    """How many words of every document a mix of all sources takes.

    Input: ``docs`` with ``doc_id``, ``source`` and ``text``, and ``quality`` with ``weight`` for some ids, each once; documents
    without a weight have weight 1, and other columns are ignored.  A source
    first gives complete passes over its documents.  The rest of its target is drawn without replacement: a document's
    key is an exponential variable divided by its weight, and documents join in order of their keys until the words are
    enough; the last one is cut there.  Output per row: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and
    ``taken``, repeats counted.

    Keys depend on ``seed``, id and text alone, so runs agree.  Repeated rows count as documents of their own.  Empty and
    null texts have size 0 and give nothing; a null source is a source; an empty table gives an empty mix.  Sizes are summed
    by range of keys before anything is put in order, so a source may hold any share of the documents.
    """
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / float(1 << 53)
    weight = F.greatest(F.coalesce(F.col("weight"), F.lit(1.0)).cast("double"), F.lit(LEAST_WEIGHT))
    # Written before the join, so that no text is shuffled.
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), (-F.log(chance)).alias("drawn")), "mix-sizes")
    rows = stored(sizes.join(quality.select("doc_id", "weight"), "doc_id", "left").select(
        "doc_id", "source", "size", weight.alias("weight"), (F.col("drawn") / weight).alias("key")), "mix-keys")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg(1 / F.col("weight")).alias("mean_key"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = source_targets(sources, weights, most).withColumn("passes", passes).withColumn(
        "rest", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long"))
    targets = stored(targets.withColumnRenamed("source", "name"), "source-targets")

    def of_source(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(broadcast_if_small(right), F.col("source").eqNullSafe(F.col("name")), "left").drop("name")

    place = F.least(F.floor((1 - F.exp(-F.col("key") / F.col("mean_key"))) * RANGES), F.lit(RANGES - 1))
    dealt = of_source(rows, targets).withColumn("range", place)
    held = dealt.groupBy("source", "range", "rest").agg(F.sum("size").alias("held")).withColumn(
        "before", F.sum("held").over(Window.partitionBy("source").orderBy("range")) - F.col("held"))
    edges = held.where("before < rest and rest <= before + held").select(
        F.col("source").alias("name"), F.col("range").alias("edge"), (F.col("rest") - F.col("before")).alias("room"))
    placed = of_source(dealt, stored(edges, "mix-edges"))
    ordered = Window.partitionBy("source").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = placed.where("range = edge").withColumn("left", F.col("room") - (F.sum("size").over(ordered) - F.col("size")))
    part = F.greatest(F.least("left", "size"), F.lit(0))
    others = placed.where("edge is null or range <> edge").withColumn("left", F.lit(None).cast("long"))
    whole = F.when(F.col("range") < F.col("edge"), F.col("size")).otherwise(0)

    def taken(df: DataFrame, more: Column) -> DataFrame:
        return df.select("doc_id", "source", "size", "source_size", "target",
                         (F.col("passes") * F.col("size") + more).cast("long").alias("taken"))

    return taken(others, whole).union(taken(last, part))
