"""Profiling of the team-game and feature tables: overview, missing values, rates and correlations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oddsframe.operators.games import outcome_label_columns

#: Post-game columns kept out of correlations, along with any column whose name contains 'score'.
CORRELATION_EXCLUDE = [
    "home_score", "away_score", "api_team_score", "opponent_score", "home_winner", "away_winner", "moneylineWinner",
    "spreadWinner", "totalResult", "home_team_won", "away_team_won", "over_hit", "under_hit", "home_covered_spread",
]
_NUMERIC = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType)


def dataset_overview(team_games: DataFrame) -> DataFrame:
    """One row: rows, columns, first and last kickoff, distinct games and teams."""
    n_cols = len(team_games.columns)
    return team_games.agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"), F.lit(n_cols).cast("int").alias("n_columns"),
        F.min("game_date").alias("first_game_date"), F.max("game_date").alias("last_game_date"),
        F.count_distinct("game_id").cast("long").alias("n_games"),
        F.count_distinct("api_team_id").cast("long").alias("n_teams"))


def column_profile(df: DataFrame, only_missing: bool = True) -> DataFrame:
    """Null count and share per column with its type and how many columns share that type; one scan."""
    fields = df.schema.fields
    type_counts: dict[str, int] = {}
    for f in fields:
        type_counts[f.dataType.simpleString()] = type_counts.get(f.dataType.simpleString(), 0) + 1
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(f.name).isNull()).alias(f"_n{i}")
                                                      for i, f in enumerate(fields)])
    cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                               F.col(f"_n{i}").cast("long").alias("null_count"),
                               F.lit(type_counts[f.dataType.simpleString()]).alias("type_count"))
                      for i, f in enumerate(fields)])
    out = agg.select("_rows", F.explode(cells).alias("c")).select(
        "c.column_name", "c.data_type", "c.null_count",
        (100.0 * F.col("c.null_count") / F.col("_rows")).alias("null_pct"), F.col("c.type_count").cast("int").alias("type_count"))
    if only_missing:
        out = out.where(F.col("null_count") > 0)
    return out.orderBy(F.col("null_count").desc(), F.col("column_name"))


def outcome_rates(team_games: DataFrame) -> DataFrame:
    """Mean of each outcome label over team-game rows."""
    labels = outcome_label_columns()
    agg = team_games.agg(*[F.avg(e.cast("double")).alias(n) for n, e in labels.items()])
    return agg.select(F.explode(F.array(*[F.struct(F.lit(n).alias("label"), F.col(n).alias("rate"))
                                          for n in labels])).alias("r")).select("r.label", "r.rate")


MOVEMENT_MEAN_COLUMNS = ["home_odds_change", "away_odds_change", "home_odds_pct_change", "away_odds_pct_change",
                         "movement_count"]


def movement_means(features: DataFrame, columns: Sequence[str] = MOVEMENT_MEAN_COLUMNS) -> DataFrame:
    """Null-skipping mean and count of movement columns over feature-table rows."""
    agg = features.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in columns],
                       *[F.count(F.col(c)).alias(f"n_{c}") for c in columns])
    cells = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(f"m_{c}").alias("mean"),
                               F.col(f"n_{c}").cast("long").alias("n")) for c in columns])
    return agg.select(F.explode(cells).alias("r")).select("r.metric", "r.mean", "r.n")


def rate_by_year(team_games: DataFrame, label: str = "this_team_covered") -> DataFrame:
    """Mean of a label per calendar year of kickoff (UTC), rows with a date only."""
    expr = outcome_label_columns()[label]
    rows = team_games.where(F.col("game_date").isNotNull())
    return (rows.groupBy(F.year("game_date").alias("year"))
            .agg(F.avg(expr.cast("double")).alias("rate"), F.count(F.lit(1)).cast("long").alias("n")))


def correlation_columns(df: DataFrame, exclude: Sequence[str] = CORRELATION_EXCLUDE) -> list[str]:
    """Numeric columns used for correlations: all ints and doubles except excluded and '*score*' names."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)
            and f.name not in exclude and "score" not in f.name]


def _corr(a: str, b: str) -> tuple[Column, Column]:
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    x = F.when(both, F.col(a).cast("double"))
    y = F.when(both, F.col(b).cast("double"))
    n = F.count_if(both)
    sxy, sxx, syy = F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x)
    corr = F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
    return corr, n


def _pair_sums(p: int):
    """Per partition and pair of columns: rows with both values, their means, and sums of products around those means."""
    import numpy as np
    import pandas as pd

    def run(batches):
        shift, acc, low, high = np.full(p, np.nan), np.zeros((6, p, p)), np.full((p, p), np.inf), np.full((p, p), -np.inf)
        for pdf in batches:
            x = pdf.to_numpy(dtype="float64", na_value=np.nan)
            m = ~np.isnan(x)
            # Each column is shifted by its first value, so that large values with little spread keep their digits.
            first = np.where(m.any(0), x[m.argmax(0), np.arange(p)], np.nan) if len(x) else shift
            shift = np.where(np.isnan(shift), first, shift)
            z, mf = np.where(m, x - shift, 0.0), m.astype("float64")
            acc += np.stack([mf.T @ mf, z.T @ mf, mf.T @ z, (z * z).T @ mf, mf.T @ (z * z), z.T @ z])
            for j in range(p):  # range of every column over the rows where column j is present
                both = m & m[:, j:j + 1]
                low[:, j] = np.minimum(low[:, j], np.where(both, x, np.inf).min(0, initial=np.inf))
                high[:, j] = np.maximum(high[:, j], np.where(both, x, -np.inf).max(0, initial=-np.inf))
        n, sx, sy, sxx, syy, sxy = acc
        i, j = np.nonzero(n)
        n, sx, sy = n[i, j], sx[i, j], sy[i, j]
        yield pd.DataFrame({"i": i, "j": j, "n": n, "mx": shift[i] + sx / n, "my": shift[j] + sy / n, "sxx": sxx[i, j] - sx * sx / n,
                            "syy": syy[i, j] - sy * sy / n, "sxy": sxy[i, j] - sx * sy / n, "lx": low[i, j], "hx": high[i, j],
                            "ly": low[j, i], "hy": high[j, i]})
    return run


def correlation_matrix(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered column pair on pairwise-complete rows.

    One read: each partition reduces its rows with numpy to means and centred sums of every pair, which are then merged; only
    these are shuffled, at most p^2 rows from a partition.  A column that is constant over a pair's rows has no correlation
    there, which its range shows exactly.
    """
    cols = list(columns) if columns is not None else correlation_columns(df)
    values = df.select(*[F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate(cols)])
    numbers = ["n", "mx", "my", "sxx", "syy", "sxy"]
    parts = values.mapInPandas(_pair_sums(len(cols)), "i int, j int, " + ", ".join(f"{c} double" for c in [*numbers, "lx", "hx", "ly", "hy"]))
    merged = parts.groupBy("i", "j").agg(
        F.sum("n").alias("n"), (F.sum(F.col("n") * F.col("mx")) / F.sum("n")).alias("x"), (F.sum(F.col("n") * F.col("my")) / F.sum("n")).alias("y"),
        F.collect_list(F.struct(*numbers)).alias("parts"), *[F.min(c).alias(c) for c in ("lx", "ly")], *[F.max(c).alias(c) for c in ("hx", "hy")])

    def total(within: str, a: str, b: str) -> Column:
        """Sum of products around the overall means: what each part has within, and how far its own means lie off."""
        return F.aggregate("parts", F.lit(0.0), lambda s, q: s + q[within] + q["n"] * (q[f"m{a}"] - F.col(a)) * (q[f"m{b}"] - F.col(b)))

    sums = merged.select("i", "j", "n", "lx", "hx", "ly", "hy", total("sxx", "x", "x").alias("vx"), total("syy", "y", "y").alias("vy"),
                         total("sxy", "x", "y").alias("cov"))
    # Rounding can push |corr| a hair past 1; clamp defined values only (greatest/least skip nulls).
    defined = (F.col("n") >= 2) & (F.col("hx") > F.col("lx")) & (F.col("hy") > F.col("ly")) & (F.col("vx") > 0) & (F.col("vy") > 0)
    corr = F.when(defined, F.least(F.greatest(F.col("cov") / F.sqrt("vx") / F.sqrt("vy"), F.lit(-1.0)), F.lit(1.0)))
    names = df.sparkSession.createDataFrame([(i, j, a, b) for i, a in enumerate(cols) for j, b in enumerate(cols)],
                                            "i int, j int, col_a string, col_b string")
    return names.join(sums, ["i", "j"], "left").select("col_a", "col_b", corr.alias("corr"), F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def target_correlation(df: DataFrame, target: str = "this_team_covered", columns: Sequence[str] | None = None) -> DataFrame:
    """Correlation of each used column with the target, strongest positive first (nulls last)."""
    cols = list(columns) if columns is not None else correlation_columns(df)
    row = df.agg(*[_corr(c, target)[0].alias(f"c{i}") for i, c in enumerate(cols)])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("corr")) for i, c in enumerate(cols)])
    out = row.select(F.explode(cells).alias("r")).select("r.column_name", "r.corr")
    return out.orderBy(F.col("corr").desc_nulls_last(), F.col("column_name"))
