"""Moneyline arithmetic as native Column expressions (whole-stage codegen, no UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Right-closed moneyline bands: (lower edge, upper edge, label).  An odds value
#: x falls in the band with lower < x <= upper; outside -10000..10000 it has none.
ODDS_BANDS = [
    (-10000.0, -300.0, "Heavy Fav (-300+)"),
    (-300.0, -200.0, "Strong Fav (-300 to -200)"),
    (-200.0, -150.0, "Moderate Fav (-200 to -150)"),
    (-150.0, -110.0, "Slight Fav (-150 to -110)"),
    (-110.0, 0.0, "Pick'em"),
    (0.0, 110.0, "Slight Dog (+100 to +110)"),
    (110.0, 150.0, "Moderate Dog (+110 to +150)"),
    (150.0, 200.0, "Strong Dog (+150 to +200)"),
    (200.0, 300.0, "Heavy Dog (+200 to +300)"),
    (300.0, 10000.0, "Extreme Dog (+300+)"),
]

#: Coarse, left-closed grouping: below -200, below 0, below 200, otherwise.
COARSE_BANDS = [(-200.0, "Heavy Favorite"), (0.0, "Favorite"), (200.0, "Underdog")]
COARSE_TOP = "Heavy Underdog"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payout_multiplier(odds) -> Column:
    """Profit per unit staked: odds/100 for positive odds, 100/|odds| for negative, null for 0 or null."""
    o = _col(odds)
    return (F.when(o > 0, o / F.lit(100.0))
            .when(o < 0, F.lit(100.0) / F.abs(o))
            .otherwise(F.lit(None).cast("double")))


def is_favorite(odds) -> Column:
    """True for negative odds, false for positive or zero, null for null."""
    return _col(odds) < 0


def favorite_side(odds) -> Column:
    """'Favorite' for negative odds, otherwise 'Underdog'."""
    return F.when(_col(odds) < 0, F.lit("Favorite")).otherwise(F.lit("Underdog"))


def odds_band(odds) -> Column:
    """Ordinal 1..10 of the right-closed band holding the odds, null outside them."""
    o = _col(odds)
    expr = F.lit(None).cast("int")
    for i, (lo, hi, _) in reversed(list(enumerate(ODDS_BANDS, start=1))):
        expr = F.when((o > lo) & (o <= hi), F.lit(i)).otherwise(expr)
    return expr


def odds_band_label(band) -> Column:
    """Label of a band ordinal (null for null or an unknown ordinal)."""
    b = _col(band)
    expr = F.lit(None).cast("string")
    for i, (_, _, label) in reversed(list(enumerate(ODDS_BANDS, start=1))):
        expr = F.when(b == i, F.lit(label)).otherwise(expr)
    return expr


def odds_band_coarse(odds) -> Column:
    """Four-way left-closed grouping; -200 is a Favorite and 200 a Heavy Underdog."""
    o = _col(odds)
    expr = F.when(o.isNotNull(), F.lit(COARSE_TOP))
    for edge, label in reversed(COARSE_BANDS):
        expr = F.when(o < edge, F.lit(label)).otherwise(expr)
    return expr


def unit_profit(outcome, payout) -> Column:
    """Profit of a one-unit bet: the payout on a win, -1 otherwise (no pushes)."""
    return F.when(_col(outcome) == 1, _col(payout)).otherwise(F.lit(-1.0))


def kelly_fraction(p, b) -> Column:
    """Kelly criterion (b*p - (1 - p)) / b; may be negative, null when b is 0 or null."""
    pc, bc = _col(p), _col(b)
    return F.try_divide(bc * pc - (F.lit(1.0) - pc), bc)


def implied_probability(odds) -> Column:
    """Win probability implied by American odds: |o| / (|o| + 100) for favourites, 100 / (o + 100) for underdogs.

    Null for 0 or null odds.  The bookmaker's margin is left in.
    """
    o = _col(odds)
    return (F.when(o < 0, F.abs(o) / (F.abs(o) + F.lit(100.0)))
            .when(o > 0, F.lit(100.0) / (o + F.lit(100.0)))
            .otherwise(F.lit(None).cast("double")))
