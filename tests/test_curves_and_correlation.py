"""ROC and PR curves and the correlation matrix against direct single-machine computations."""

import math

import numpy as np
import pandas as pd
import pytest

from oddsframe.operators import metrics as om
from oddsframe.operators.profile import correlation_matrix


def _curve_points(y, s):
    """Cumulative (fp, tp) per distinct score, highest score first."""
    order = sorted(set(s), reverse=True)
    pts = []
    for t in order:
        tp = sum(1 for yi, si in zip(y, s) if si >= t and yi == 1)
        fp = sum(1 for yi, si in zip(y, s) if si >= t and yi == 0)
        pts.append((t, fp, tp))
    return pts


def _roc_expected(y, s):
    pts = _curve_points(y, s)
    keep = [0] + [i for i in range(1, len(pts) - 1)
                  if (pts[i - 1][1] - 2 * pts[i][1] + pts[i + 1][1]) != 0
                  or (pts[i - 1][2] - 2 * pts[i][2] + pts[i + 1][2]) != 0] + ([len(pts) - 1] if len(pts) > 1 else [])
    P, N = sum(y), len(y) - sum(y)
    out = [(0, math.inf, 0.0, 0.0)]
    for k, i in enumerate(keep, start=1):
        t, fp, tp = pts[i]
        out.append((k, t, fp / N, tp / P))
    return out


@pytest.fixture(scope="module")
def scored(spark):
    rng = np.random.default_rng(3)
    y = rng.integers(0, 2, 300).tolist()
    s = (np.round(rng.random(300) * 0.4 + np.array(y) * 0.3, 2)).tolist()  # rounded, so scores tie
    df = spark.createDataFrame(pd.DataFrame({"model": "m", "actual_outcome": y, "predicted_prob": s}))
    return y, s, df


def test_roc_curve(scored):
    y, s, df = scored
    got = sorted((r["point"], r["threshold"], r["fpr"], r["tpr"]) for r in om.roc_curve(df).collect())
    exp = _roc_expected(y, s)
    assert len(got) == len(exp)
    for a, b in zip(got, exp):
        assert a[0] == b[0] and a[1] == b[1] and a[2] == pytest.approx(b[2]) and a[3] == pytest.approx(b[3])


def test_pr_curve(scored):
    y, s, df = scored
    pts = _curve_points(y, s)
    P = sum(y)
    cut = max(t for t, fp, tp in pts if tp >= P)
    exp = {t: (tp / (tp + fp), tp / P) for t, fp, tp in pts if t >= cut}
    rows = om.pr_curve(df).collect()
    ends = [r for r in rows if r["threshold"] is None]
    assert len(ends) == 1 and ends[0]["precision"] == 1.0 and ends[0]["recall"] == 0.0
    got = {r["threshold"]: (r["precision"], r["recall"]) for r in rows if r["threshold"] is not None}
    assert set(got) == set(exp)
    for t in exp:
        assert got[t] == pytest.approx(exp[t])


def test_auc_matches_pair_count(scored):
    y, s, df = scored
    pos = [si for yi, si in zip(y, s) if yi == 1]
    neg = [si for yi, si in zip(y, s) if yi == 0]
    u = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert om.roc_auc(df).first()["auc"] == pytest.approx(u / (len(pos) * len(neg)))


def test_correlation_matrix_pairwise_complete(spark):
    rng = np.random.default_rng(5)
    a = rng.normal(size=400)
    pdf = pd.DataFrame({"a": a, "b": 2 * a + rng.normal(size=400), "c": np.full(400, 3.0), "d": rng.normal(size=400)})
    pdf.loc[rng.choice(400, 40, replace=False), "b"] = np.nan
    pdf.loc[rng.choice(400, 60, replace=False), "d"] = np.nan
    df = spark.createDataFrame(pdf).replace(float("nan"), None)
    got = {(r["col_a"], r["col_b"]): (r["corr"], r["n"]) for r in correlation_matrix(df, ["a", "b", "c", "d"]).collect()}
    for x in "abcd":
        for z in "abcd":
            both = pdf[list(dict.fromkeys([x, z]))].dropna()
            corr, n = got[(x, z)]
            assert n == len(both)
            if x == "c" or z == "c":
                assert corr is None
            else:
                assert corr == pytest.approx(both[x].corr(both[z]), abs=1e-9)


def test_no_correlation_where_a_column_is_constant_for_the_pair(spark):
    from oddsframe.operators.profile import correlation_matrix

    rows = [(0.1, 1.0), (0.1, 2.5), (0.1, 3.7), (9.0, None)]
    got = correlation_matrix(spark.createDataFrame(rows, "a double, b double"), ["a", "b"]).collect()
    assert {(r.col_a, r.col_b): r["corr"] for r in got}["a", "b"] is None
