"""Classification metrics over scored rows: confusion counts, report, ROC and PR curves.

Inputs are long tables of ``(group, label, score)``.  Curves and the exact AUC
need prefix sums over each group's distinct scores in order; those come from
:func:`running_sum` (range-chunked), after a partially aggregated reduction to
one row per distinct score, so a model that scores most rows is still handled
in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsframe.operators.segmented import ordered_neighbors, running_sum


def scored_rows(df: DataFrame, group: str, label: str, score: str) -> DataFrame:
    """Rows with a known label and score, renamed to (group, y, s)."""
    return (df.where(F.col(label).isNotNull() & F.col(score).isNotNull())
            .select(F.col(group).alias(group), F.col(label).cast("int").alias("_y"), F.col(score).cast("double").alias("_s")))


def _cells(df: DataFrame, group: str, label: str, score: str, cutoff: float) -> DataFrame:
    rows = scored_rows(df, group, label, score).withColumn("_p", (F.col("_s") > F.lit(cutoff)).cast("int"))
    return rows.groupBy(group).agg(
        F.count_if((F.col("_y") == 0) & (F.col("_p") == 0)).alias("n00"),
        F.count_if((F.col("_y") == 0) & (F.col("_p") == 1)).alias("n01"),
        F.count_if((F.col("_y") == 1) & (F.col("_p") == 0)).alias("n10"),
        F.count_if((F.col("_y") == 1) & (F.col("_p") == 1)).alias("n11"))


def confusion_matrix(df: DataFrame, group: str = "model", label: str = "actual_outcome",
                     score: str = "predicted_prob", cutoff: float = 0.5) -> DataFrame:
    """Counts for all four (actual, predicted) cells per group, with accuracy; predicted = score > cutoff."""
    c = _cells(df, group, label, score, cutoff)
    total = F.col("n00") + F.col("n01") + F.col("n10") + F.col("n11")
    acc = F.try_divide((F.col("n00") + F.col("n11")).cast("double"), total.cast("double"))
    cells = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"n{a}{p}").alias("n"))
                      for a in (0, 1) for p in (0, 1)])
    out = c.select(group, acc.alias("accuracy"), F.explode(cells).alias("c"))
    return out.select(group, F.col("c.actual").alias("actual"), F.col("c.predicted").alias("predicted"),
                      F.col("c.n").cast("long").alias("n"), "accuracy")


def classification_report(df: DataFrame, group: str = "model", label: str = "actual_outcome",
                          score: str = "predicted_prob", cutoff: float = 0.5) -> DataFrame:
    """Precision, recall, F1 and support per class with macro and weighted means; 0/0 is 0."""
    c = _cells(df, group, label, score, cutoff)

    def ratio(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_divide(a.cast("double"), F.when(b != 0, b.cast("double"))), F.lit(0.0))

    tp0, tp1 = F.col("n00"), F.col("n11")
    pred0, pred1 = F.col("n00") + F.col("n10"), F.col("n01") + F.col("n11")
    sup0, sup1 = F.col("n00") + F.col("n01"), F.col("n10") + F.col("n11")
    p0, r0, p1, r1 = ratio(tp0, pred0), ratio(tp0, sup0), ratio(tp1, pred1), ratio(tp1, sup1)
    base = c.select(group, p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
                    sup0.cast("long").alias("s0"), sup1.cast("long").alias("s1"))
    f0 = ratio(2 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0"))
    f1 = ratio(2 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1"))
    base = base.withColumns({"f0": f0, "f1": f1})
    tot = F.col("s0") + F.col("s1")

    def wmean(a: str, b: str) -> Column:
        return ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), tot)

    rows = F.array(
        _report_row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        _report_row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        _report_row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
                    (F.col("f0") + F.col("f1")) / 2, tot),
        _report_row("weighted avg", wmean("p0", "p1"), wmean("r0", "r1"), wmean("f0", "f1"), tot))
    out = base.select(group, F.explode(rows).alias("r"))
    return out.select(group, "r.class_name", "r.precision", "r.recall", "r.f1", "r.support")


def _report_row(name: str, p: Column, r: Column, f: Column, support: Column) -> Column:
    return F.struct(F.lit(name).alias("class_name"), p.cast("double").alias("precision"),
                    r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                    support.cast("long").alias("support"))


def score_counts(df: DataFrame, group: str, label: str, score: str) -> DataFrame:
    """Positives and negatives per (group, distinct score)."""
    rows = scored_rows(df, group, label, score)
    return rows.groupBy(group, "_s").agg(F.sum(F.col("_y")).cast("long").alias("_pos"),
                                         F.sum(1 - F.col("_y")).cast("long").alias("_neg"))


def roc_auc(df: DataFrame, group: str = "model", label: str = "actual_outcome", score: str = "predicted_prob") -> DataFrame:
    """Exact AUC per group (ties count one half), null with a single class; also n_pos and n_neg."""
    counts = score_counts(df, group, label, score)
    cum = running_sum(counts, [group], [F.col("_s").asc()], {"_neg_upto": F.col("_neg")})
    agg = cum.groupBy(group).agg(
        F.sum(F.col("_pos") * (F.col("_neg_upto") - F.col("_neg") + 0.5 * F.col("_neg"))).alias("_u"),
        F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_u") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")))
    return agg.select(group, auc.alias("auc"), F.col("n_pos").cast("long"), F.col("n_neg").cast("long"))


def _descending_curve(df: DataFrame, group: str, label: str, score: str) -> DataFrame:
    counts = score_counts(df, group, label, score)
    cum = running_sum(counts, [group], [F.col("_s").desc()], {"_tp": F.col("_pos"), "_fp": F.col("_neg")})
    totals = counts.groupBy(group).agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    return cum.join(totals, on=group, how="inner")


def roc_curve(df: DataFrame, group: str = "model", label: str = "actual_outcome", score: str = "predicted_prob",
              drop_intermediate: bool = True) -> DataFrame:
    """ROC points per group: (0, 0) at +infinity, then one per distinct score, collinear interior points dropped."""
    curve = _descending_curve(df, group, label, score)
    if drop_intermediate:
        nb = ordered_neighbors(curve, [group], [F.col("_s").desc()], ["_tp", "_fp"], lags=1, leads=1)
        interior = F.col("_has_prev1") & F.col("_has_next1")
        second_fp = F.col("prev1__fp") - 2 * F.col("_fp") + F.col("next1__fp")
        second_tp = F.col("prev1__tp") - 2 * F.col("_tp") + F.col("next1__tp")
        curve = nb.where(~interior | (second_fp != 0) | (second_tp != 0)).select(*curve.columns)
    origin = curve.select(group, "_P", "_N").distinct().select(
        group, F.lit(float("inf")).alias("_s"), F.lit(0).cast("long").alias("_tp"), F.lit(0).cast("long").alias("_fp"),
        "_P", "_N")
    pts = origin.unionByName(curve.select(group, "_s", "_tp", "_fp", "_P", "_N"))
    numbered = running_sum(pts, [group], [F.col("_s").desc()], {"_pt": F.lit(1).cast("long")})
    return numbered.select(
        group, (F.col("_pt") - 1).cast("int").alias("point"), F.col("_s").alias("threshold"),
        F.try_divide(F.col("_fp").cast("double"), F.when(F.col("_N") > 0, F.col("_N").cast("double"))).alias("fpr"),
        F.try_divide(F.col("_tp").cast("double"), F.when(F.col("_P") > 0, F.col("_P").cast("double"))).alias("tpr"))


def pr_curve(df: DataFrame, group: str = "model", label: str = "actual_outcome", score: str = "predicted_prob") -> DataFrame:
    """Precision and recall at each distinct score down to the first reaching full recall, plus (recall 0, precision 1)."""
    curve = _descending_curve(df, group, label, score)
    full = curve.where(F.col("_tp") >= F.col("_P")).groupBy(group).agg(F.max("_s").alias("_cut"))
    kept = curve.join(full, on=group, how="inner").where(F.col("_s") >= F.col("_cut"))
    pts = kept.select(group, F.col("_s").alias("threshold"),
                      (F.col("_tp") / (F.col("_tp") + F.col("_fp"))).cast("double").alias("precision"),
                      F.try_divide(F.col("_tp").cast("double"),
                                   F.when(F.col("_P") > 0, F.col("_P").cast("double"))).alias("recall"))
    ends = curve.select(group).distinct().select(group, F.lit(None).cast("double").alias("threshold"),
                                                 F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return pts.unionByName(ends)


def model_leaderboard(df: DataFrame, group: str = "model", label: str = "actual_outcome",
                      score: str = "predicted_prob", cutoff: float = 0.5, order_hint: list[str] | None = None) -> DataFrame:
    """Accuracy and AUC per group in long form, ranked by AUC (nulls last, ties by name or hint order)."""
    wide = per_model_scores(df, group, label, score, cutoff, order_hint)
    metrics = F.array(F.struct(F.lit("accuracy").alias("metric"), F.col("accuracy").alias("score")),
                      F.struct(F.lit("auc").alias("metric"), F.col("auc").alias("score")))
    out = wide.select(group, "rank", "is_best", F.explode(metrics).alias("m"))
    return out.select(group, "m.metric", "m.score", "rank", "is_best")


def per_model_scores(df: DataFrame, group: str = "model", label: str = "actual_outcome",
                     score: str = "predicted_prob", cutoff: float = 0.5, order_hint: list[str] | None = None) -> DataFrame:
    """One row per group: accuracy, AUC, rank by AUC and the best flag."""
    from pyspark.sql import Window
    cells = _cells(df, group, label, score, cutoff)
    acc = cells.select(group, F.try_divide((F.col("n00") + F.col("n11")).cast("double"),
                                           (F.col("n00") + F.col("n01") + F.col("n10") + F.col("n11")).cast("double"))
                       .alias("accuracy"))
    auc = roc_auc(df, group, label, score).select(group, "auc")
    wide = acc.join(auc, on=group, how="full")
    if order_hint:
        tie = F.array_position(F.array(*[F.lit(m) for m in order_hint]), F.col(group))
    else:
        tie = F.lit(0)
    # One row per model: the ranking window holds as many rows as there are models.
    w = Window.orderBy(F.col("auc").desc_nulls_last(), tie, F.col(group))
    ranked = wide.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.withColumn("is_best", F.col("rank") == 1)
