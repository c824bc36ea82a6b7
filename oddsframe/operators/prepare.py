"""Model preparation: calendar parts, sparse-row filter, exact medians, splits, folds and scaling.

Positions in a time order (chronological split, expanding folds) come from
:func:`row_index`, which ranks range chunks in parallel, and exact medians from
counts over the rows as they lie, so no step funnels a table or a feature
column into a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsframe import schemas
from oddsframe.functions.timefmt import calendar_parts
from oddsframe.operators.segmented import row_index
from oddsframe.operators.sums import upto_medians


def default_order() -> list[Column]:
    """Kickoff order of team-game rows: date (nulls last), then game and team ids."""
    return [F.col("game_date").asc_nulls_last(), F.col("game_id").asc(), F.col("api_team_id").asc()]


def with_model_features(features: DataFrame) -> DataFrame:
    """Feature-table rows plus the four calendar parts and the numeric team id."""
    parts = calendar_parts("game_date")
    return features.withColumns({**parts, "api_team_id_num": F.col("api_team_id").try_cast("double")})


def missing_count(cols: Sequence[str]) -> Column:
    """Number of null values among the given columns."""
    expr = F.lit(0)
    for c in cols:
        expr = expr + F.col(c).isNull().cast("int")
    return expr


def drop_sparse_rows(df: DataFrame, features: Sequence[str] = schemas.MODEL_FEATURES,
                     max_missing: float = 0.3) -> DataFrame:
    """Keep rows whose count of missing features is at most ``max_missing`` of the feature count."""
    limit = math.floor(max_missing * len(features) + 1e-9)
    return df.withColumn("n_missing", missing_count(features).cast("int")).where(F.col("n_missing") <= limit)


def impute_median(df: DataFrame, features: Sequence[str], fit_on: DataFrame | None = None
                  ) -> tuple[DataFrame, DataFrame]:
    """Fill nulls with each feature's exact median over ``fit_on`` (default: the rows themselves).

    Returns the filled rows and the (feature, median, n_filled) table.  The
    medians are a fixed, feature-sized list, so they are applied as literals.
    """
    source = fit_on if fit_on is not None else df
    values = {f: None if math.isnan(m) else float(m) for f, m in zip(features, upto_medians(source, features)[0])}
    filled = df.withColumns({f: F.coalesce(F.col(f).cast("double"), F.lit(values.get(f)).cast("double"))
                             for f in features})
    nulls = df.agg(*[F.count_if(F.col(f).isNull()).alias(f) for f in features]).first().asDict()
    report = df.sparkSession.createDataFrame(
        [(f, values.get(f), int(nulls[f])) for f in features], "feature string, median double, n_filled bigint")
    return filled, report


def chronological_split(df: DataFrame, order: Sequence | None = None, test_size: float = 0.2,
                        index_col: str = "row_index") -> DataFrame:
    """Positions 0..n-1 in ``order``; the first floor(n * (1 - test_size)) rows are 'train', the rest 'test'."""
    indexed = row_index(df, list(order) if order is not None else default_order(), name=index_col)
    n = df.count()
    cut = math.floor(n * (1 - test_size) + 1e-9)
    return indexed.withColumn("split", F.when(F.col(index_col) < cut, F.lit("train")).otherwise(F.lit("test")))


def random_split(df: DataFrame, key: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Exactly ceil(n * test_size) rows are 'test': those with the smallest seeded hash of the key.

    Membership depends only on the seed and the key, so adding rows moves an
    existing row only when the test count requires it.
    """
    n = df.count()
    n_test = math.ceil(n * test_size - 1e-9)
    h = F.xxhash64(F.lit(int(seed)), F.col(key))
    indexed = row_index(df.withColumn("_h", h), [F.col("_h").asc(), F.col(key).asc()], name="_pos")
    return indexed.withColumn("split", F.when(F.col("_pos") < n_test, F.lit("test")).otherwise(F.lit("train"))
                              ).drop("_h", "_pos")


def fold_bounds(n: int, k: int = 5) -> list[tuple[int, int, int]]:
    """Expanding folds over n ordered rows: (fold, validation start, validation end exclusive)."""
    t = n // (k + 1)
    return [(i, n - (k - i) * t, n - (k - i - 1) * t) for i in range(k)]


def expanding_folds(indexed: DataFrame, n: int, k: int = 5, index_col: str = "row_index") -> DataFrame:
    """One row per (fold, row) in a fold's training block (all earlier rows) or validation block.

    Each row is fanned out only to the folds it belongs to, by ``explode`` over
    the k fold numbers, never by joining rows to rows.
    """
    bounds = fold_bounds(n, k)
    starts = F.array(*[F.lit(s) for _, s, _ in bounds])
    ends = F.array(*[F.lit(e) for _, _, e in bounds])
    pos = F.col(index_col)
    fanned = indexed.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    start = F.element_at(starts, F.col("fold") + 1)
    end = F.element_at(ends, F.col("fold") + 1)
    role = F.when(pos < start, F.lit("train")).when(pos < end, F.lit("valid"))
    return fanned.withColumn("role", role).where(F.col("role").isNotNull())


def standardize_params(train: DataFrame, features: Sequence[str]) -> DataFrame:
    """Mean and population deviation per feature over training rows; a zero deviation scales by 1."""
    aggs = []
    for f in features:
        aggs += [F.avg(F.col(f)).alias(f"m_{f}"), F.stddev_pop(F.col(f)).alias(f"s_{f}")]
    row = train.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"m_{f}").alias("mean"),
                               F.when(F.coalesce(F.col(f"s_{f}"), F.lit(0.0)) == 0, F.lit(1.0))
                               .otherwise(F.col(f"s_{f}")).alias("scale")) for f in features])
    return row.select(F.explode(pairs).alias("p")).select("p.feature", "p.mean", "p.scale")


def class_balance(df: DataFrame, target: str = "target", split: str = "split") -> DataFrame:
    """Share of each non-null target value overall ('all') and per split."""
    rows = df.where(F.col(target).isNotNull())
    scoped = rows.select(F.col(target).cast("int").alias("value"),
                         F.explode(F.array(F.lit("all"), F.col(split))).alias("scope"))
    counts = scoped.groupBy("scope", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = scoped.groupBy("scope").agg(F.count(F.lit(1)).alias("_tot"))
    return (counts.join(totals, on="scope")
            .select("scope", "value", F.col("n").cast("long"), (F.col("n") / F.col("_tot")).alias("share")))
