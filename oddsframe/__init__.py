"""oddsframe: Spark-native analytics for betting markets.

The package turns landed sports-API documents into game, odds and tick tables,
derives line-movement features and outcome labels, prepares and models the data
with MLlib, and backtests probability thresholds and staking plans across many
portfolios.  Every operator is a ``DataFrame -> DataFrame`` (or ``Column ->
Column``) function; whole jobs live in :mod:`oddsframe.plans`.
"""

__version__ = "0.1.0"
