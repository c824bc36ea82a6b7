"""Modelling jobs: prepared inputs, splits, model fits, validation, search, selection and importance."""

from __future__ import annotations

import math
import random
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddsframe import schemas
from oddsframe.functions import odds as fo
from oddsframe.operators import games as og
from oddsframe.operators import ledger as lg
from oddsframe.operators import models as md
from oddsframe.operators import prepare as pp
from oddsframe.operators import strategy as st
from oddsframe.operators.form import team_form
from oddsframe.operators.logistic import Fit, LogisticFits
from oddsframe.operators.metrics import per_model_scores, roc_auc
from oddsframe.operators.segmented import row_index
from oddsframe.plans import output_dir, write_table
from oddsframe.sources import landed
from oddsframe.sources.tables import load

FEATURES = schemas.MODEL_FEATURES
INDEX = "row_index"

#: Shuffled values that one task moves when features are tested by shuffling them.
MOVED_ROWS = 500_000


# --------------------------------------------------------------------------- preparation

def _kept_rows(team_games: DataFrame, ticks: DataFrame, teams: DataFrame, max_missing: float = 0.3) -> DataFrame:
    return pp.drop_sparse_rows(pp.with_model_features(og.feature_table(team_games, ticks, teams)), FEATURES, max_missing)


def _kept(spark: SparkSession, tables_dir: str, max_missing: float = 0.3) -> DataFrame:
    return _kept_rows(*(load(spark, tables_dir, name) for name in ("team_games", "line_ticks", "teams")), max_missing)


def drop_sparse_rows(spark: SparkSession, tables_dir: str, max_missing: float = 0.3) -> DataFrame:
    """Feature rows with at most 30% of the 26 model features missing."""
    return _kept(spark, tables_dir, max_missing).select("game_id", "api_team_id", "game_date", "n_missing")


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median of each model feature over the retained rows, and how many rows it fills."""
    _, report = pp.impute_median(_stored_features(spark, tables_dir), FEATURES)
    return report


def _stored_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys, outcome and features of the kept rows, written once: medians take several passes, each of which would join all ticks again."""
    kept = _kept(spark, tables_dir).select("game_id", "api_team_id", "game_date", "api_team_won", *FEATURES)
    return write_table(kept, f"{output_dir(spark, None, 'kept_rows')}/features")


def build_model_input(spark: SparkSession, tables_dir: str, test_size: float = 0.2) -> DataFrame:
    """Prepared set with positions: keys, game_date, 26 imputed features, target, split and row_index."""
    filled, _ = pp.impute_median(_stored_features(spark, tables_dir), FEATURES)
    base = filled.select("game_id", "api_team_id", "game_date", *[F.col(f).cast("double").alias(f) for f in FEATURES],
                         F.col("api_team_won").cast("int").alias("target"))
    return pp.chronological_split(base, pp.default_order(), test_size, INDEX)


def _prepared(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The prepared set written once and read back, so repeated fits start from files."""
    base = output_dir(spark, out_dir, "model_input")
    return write_table(build_model_input(spark, tables_dir), f"{base}/model_input")


def model_input(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prepared modelling set: 26 imputed features, the win target and a chronological split; written."""
    return _prepared(spark, tables_dir, out_dir).select("game_id", "api_team_id", "game_date", *FEATURES,
                                                        "target", "split")


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each target value overall and per split."""
    return pp.class_balance(_prepared(spark, tables_dir))


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and scale of each feature over the training rows."""
    prepared = _prepared(spark, tables_dir)
    return pp.standardize_params(prepared.where(F.col("split") == "train"), FEATURES)


def _distinct_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "picks").dropDuplicates(["pick_id"])


def pick_order() -> list:
    """Placement order of picks."""
    return [F.col("placed_at").asc(), F.col("pick_id").asc()]


def chronological_split(spark: SparkSession, tables_dir: str, test_size: float = 0.2) -> DataFrame:
    """Distinct picks in (placed_at, pick_id) order, cut into earlier train and later test rows."""
    out = pp.chronological_split(_distinct_picks(spark, tables_dir), pick_order(), test_size, INDEX)
    return out.select("pick_id", F.col(INDEX).cast("long").alias("row_index"), "split")


def random_split(spark: SparkSession, tables_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded split of distinct picks with exactly ceil(n * test_size) test rows."""
    return pp.random_split(_distinct_picks(spark, tables_dir), "pick_id", test_size, seed).select("pick_id", "split")


def expanding_folds(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Time-ordered folds over distinct picks: each fold trains on every earlier row."""
    picks = _distinct_picks(spark, tables_dir)
    indexed = row_index(picks, pick_order(), name=INDEX)
    n = picks.count()
    return pp.expanding_folds(indexed, n, k, INDEX).select(F.col("fold").cast("int"), "pick_id", "role")


# --------------------------------------------------------------------------- models

def _split(prepared: DataFrame, name: str) -> DataFrame:
    return prepared.where(F.col("split") == name)


def _fit_and_score(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    prepared = _prepared(spark, tables_dir)
    model = md.fit(kind, _split(prepared, "train"), FEATURES)
    return model.score(_split(prepared, "test"))


def fit_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """L2 logistic regression (C = 0.1) on standardised features; scored test rows."""
    return _fit_and_score(spark, tables_dir, "logistic")


def fit_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random forest (100 trees, depth 5, sqrt features, seed 42); scored test rows."""
    return _fit_and_score(spark, tables_dir, "forest")


def fit_boosting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradient-boosted trees (100 rounds, depth 3, rate 0.05, seed 42); scored test rows."""
    return _fit_and_score(spark, tables_dir, "boosting")


def _train_positions(prepared: DataFrame) -> tuple[DataFrame, int]:
    train = _split(prepared, "train")
    return train, train.count()


def cross_validate(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Expanding five-fold validation AUC of the three model types, with mean and deviation rows."""
    train, n = _train_positions(_prepared(spark, tables_dir))
    rows = md.cross_validate(train, n, k)
    return spark.createDataFrame(rows, "model string, fold int, auc double, auc_std double")


def _tuning(spark: SparkSession, tables_dir: str, n_iter: int, k: int) -> DataFrame:
    train, n = _train_positions(_prepared(spark, tables_dir))
    return _tuning_table(spark, md.tune(train, n, n_iter=n_iter, k=k))


def _tuning_table(spark: SparkSession, tried: list[tuple[str, dict, float | None, float | None]]) -> DataFrame:
    rows = [(kind, md.params_text(params), mean, std) for kind, params, mean, std in tried]
    return spark.createDataFrame(rows, "model string, params string, mean_auc double, std_auc double")


def _best_sets(tuned: DataFrame, top: int = 5) -> DataFrame:
    # One row per tried parameter set: the window holds n_iter rows per model.
    w = Window.partitionBy("model").orderBy(F.col("mean_auc").desc_nulls_last(), F.col("params"))
    return tuned.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)


def tune_models(spark: SparkSession, tables_dir: str, n_iter: int = 20, k: int = 5) -> DataFrame:
    """Random search over each model's grid by mean expanding-fold AUC, best first per model."""
    return _tuning(spark, tables_dir, n_iter, k)


def top_configs(spark: SparkSession, tables_dir: str, n_iter: int = 20, k: int = 5, top: int = 5) -> DataFrame:
    """The five best parameter sets per model from a tuning run, best first."""
    return _best_sets(_tuning(spark, tables_dir, n_iter, k), top)


def _all_models(prepared: DataFrame, params: dict[str, dict] | None = None) -> dict[str, md.FittedModel]:
    """The three model kinds fitted on the training rows as concurrent Spark jobs."""
    train = _split(prepared, "train")
    with ThreadPoolExecutor(max_workers=len(md.MODEL_ORDER)) as pool:
        fitted = list(pool.map(lambda kind: md.fit(kind, train, FEATURES, (params or {}).get(kind)), md.MODEL_ORDER))
    return dict(zip(md.MODEL_ORDER, fitted))


def _leaderboard(models: dict[str, md.FittedModel], test: DataFrame) -> tuple[DataFrame, DataFrame]:
    scored = None
    for kind, m in models.items():
        s = m.score(test).withColumn("model", F.lit(kind))
        scored = s if scored is None else scored.unionByName(s)
    board = per_model_scores(scored, group="model", label="target", score="probability",
                             order_hint=list(md.MODEL_ORDER))
    return board.select("model", "accuracy", "auc", "rank", "is_best"), scored


def select_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the three models, score the test rows and flag the one with the highest test AUC.

    The scored test rows of the best model are written for the backtests.
    """
    base = output_dir(spark, out_dir, "select_model")
    prepared = _prepared(spark, tables_dir, base)
    models = _all_models(prepared)
    board, scored = _leaderboard(models, _split(prepared, "test"))
    board = write_table(board, f"{base}/leaderboard")
    best = board.where(F.col("is_best")).first()["model"]
    write_table(scored.where(F.col("model") == best), f"{base}/best_scored")
    return board


def coefficient_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the fitted logistic model on z-scored features, ranked by magnitude."""
    prepared = _prepared(spark, tables_dir)
    model = md.fit("logistic", _split(prepared, "train"), FEATURES)
    rows = md.coefficient_table(model)
    df = spark.createDataFrame(rows, "feature string, coefficient double")
    # One row per model feature (26): the ranking window is feature-sized.
    w = Window.orderBy(F.col("abs_coef").desc(), F.col("feature"))
    return (df.withColumn("abs_coef", F.abs("coefficient"))
            .withColumn("sign", F.when(F.col("coefficient") >= 0, F.lit("positive")).otherwise(F.lit("negative")))
            .withColumn("rank", F.row_number().over(w).cast("int")))


def tree_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impurity importance of the fitted forest and boosting models, normalised per model."""
    prepared = _prepared(spark, tables_dir)
    train = _split(prepared, "train")
    rows = []
    for kind in ("forest", "boosting"):
        rows += [(kind, f, v) for f, v in md.importance_table(md.fit(kind, train, FEATURES))]
    df = spark.createDataFrame(rows, "model string, feature string, importance double")
    # Feature-sized window per model (26 rows).
    w = Window.partitionBy("model").orderBy(F.col("importance").desc(), F.col("feature"))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def permutation_importance(spark: SparkSession, tables_dir: str, repeats: int = 10, seed: int = 42) -> DataFrame:
    """Mean and deviation of the accuracy lost when one feature is shuffled across test rows.

    Every (feature, repeat) shuffle is scored in one pass.  A row's value goes to the row whose number a formula gives, which
    reaches each row once, so no copy of the rows is sorted and only single values are moved.
    """
    prepared = _prepared(spark, tables_dir)
    models = _all_models(prepared)
    test = _split(prepared, "test").where(F.col("target").isNotNull())
    board, _ = _leaderboard(models, test)
    best = models[board.where(F.col("is_best")).first()["model"]]
    z = best.scaler.z_array(test)
    base = row_index(test.select("game_id", "api_team_id", "target", z.alias("_z")),
                     [F.col("game_id"), F.col("api_team_id"), F.col("target"), F.col("_z")], name="_i")
    base = write_table(base, f"{output_dir(spark, None, 'permutation_importance')}/rows")
    base_scored = best.model.transform(base.withColumn("features", array_to_vector("_z")))
    first = base_scored.agg(F.avg((F.col("prediction") == F.col("target")).cast("double")).alias("b"), F.count("*").alias("n")).first()

    shuffles = shuffle_steps(first["n"], len(FEATURES) * repeats, seed)
    moves = F.array(*[F.struct(F.lit(k // repeats).alias("fi"), F.lit(k % repeats).alias("rep"), F.lit(step).cast("long").alias("step"),
                               F.lit(start).cast("long").alias("start")) for k, (step, start) in enumerate(shuffles)])
    # Each row becomes one for every shuffle, so the rows are dealt to as many tasks as those need.
    tasks = max(1, math.ceil(first["n"] * len(shuffles) / MOVED_ROWS))
    moved = base.select("_i", "_z").repartition(tasks, "_i").select("_i", "_z", F.explode(moves).alias("m")).select(
        ((F.col("_i") * F.col("m.step") + F.col("m.start")) % max(first["n"], 1)).alias("_i"), "m.fi", "m.rep",
        F.get("_z", F.col("m.fi")).alias("_value"))
    swapped = moved.join(base.select("_i", "target", "_z"), "_i").withColumn("features", array_to_vector(
        F.transform("_z", lambda x, j: F.when(j == F.col("fi"), F.col("_value")).otherwise(x))))
    per_rep = (best.model.transform(swapped)
               .groupBy("fi", "rep").agg(F.avg((F.col("prediction") == F.col("target")).cast("double")).alias("acc")))
    drop = per_rep.withColumn("loss", F.lit(first["b"]) - F.col("acc"))
    agg = drop.groupBy("fi").agg(F.avg("loss").alias("importance_mean"), F.stddev_pop("loss").alias("importance_std"))
    names = spark.createDataFrame(list(enumerate(FEATURES)), "fi int, feature string")
    return names.join(agg, on="fi", how="left").select("feature", "importance_mean", "importance_std")


def shuffle_steps(n: int, count: int, seed: int) -> list[tuple[int, int]]:
    """``count`` ways (step, start) to send row i of n to row (i * step + start) % n so that every row is reached once."""
    draw, found = random.Random(seed), []
    while len(found) < count:
        step = draw.randrange(1, max(2, min(n, 1 << 31)))
        if math.gcd(step, n) == 1:  # else some rows would be reached twice
            found.append((step, draw.randrange(max(n, 1))))
    return found


def training_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole modelling job: features, preparation, three fits, selection, then strategy analysis of the best
    model's scored test rows joined back to their market prices: threshold sweep, Kelly sizing, the bets at the
    best threshold and their ledgers under the standard staking plans.  Returns the model leaderboard."""
    base = output_dir(spark, out_dir, "training_run")
    board = select_model(spark, tables_dir, base)
    scored = spark.read.parquet(f"{base}/best_scored")
    games = load(spark, tables_dir, "team_games")
    picks_like = scored.select(F.monotonically_increasing_id().alias("pick_id"), F.col("model").alias("portfolio"),
                               "model", "game_id", F.col("api_team_id").alias("team_id"),
                               F.lit(None).cast("timestamp").alias("placed_at"),
                               F.col("probability").alias("predicted_prob"))
    strategy = write_table(st.strategy_table(picks_like, games), f"{base}/strategy")
    sweep = write_table(st.threshold_sweep(strategy), f"{base}/threshold_sweep")
    write_table(st.kelly_recommendation(strategy), f"{base}/kelly_recommendation")
    write_table(st.bet_sheet(strategy), f"{base}/bet_sheet")
    bets = st.bets_at(strategy, st.best_threshold(sweep))
    ledgers = write_table(lg.run_ledgers(bets, lg.STANDARD_PLANS), f"{base}/ledgers", partition_by=["plan"])
    write_table(lg.ledger_summary(ledgers), f"{base}/ledger_summary")
    return board



def yearly_walk_forward(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """AUC and return of a logistic model in every year, when it has only seen earlier years.

    The models of all years are fitted together.  A year is left out while the years before it lack one of the outcomes.
    """
    rows = _kept(spark, tables_dir).where("api_team_won is not null and game_date is not null").select(
        *[F.col(f).cast("double").alias(f) for f in FEATURES], F.col("api_team_won").cast("int").alias("target"),
        F.year("game_date").alias("year"))
    rows = write_table(rows, f"{output_dir(spark, out_dir, 'yearly_walk_forward')}/rows")
    fits, seen, won = {}, 0, 0
    # One row for each calendar year.
    for r in sorted(rows.groupBy("year").agg(F.count("*").alias("n"), F.sum("target").alias("won")).collect()):
        if 0 < won < seen:
            fits[r["year"]] = seen
        seen, won = seen + r["n"], won + r["won"]
    schema = "year int, train_rows bigint"
    years = spark.createDataFrame(list(fits.items()), schema)
    if not fits:
        return years.selectExpr("*", "0L as test_rows", "null::double as auc", "0L as bets", "null::double as win_rate_pct",
                                "null::double as profit_units", "null::double as roi_pct")
    model = LogisticFits(rows, [Fit(year) for year in fits], FEATURES, "target", "year")
    scored = model.score(rows, ["year", "target", "moneyLineOdds"])
    payout = fo.payout_multiplier(F.col("moneyLineOdds"))
    bet = (F.col("probability") >= 0.5) & payout.isNotNull()
    totals = scored.groupBy("year").agg(
        F.count("*").alias("test_rows"), F.count_if(bet).alias("bets"), F.avg(F.when(bet, F.col("target"))).alias("win_rate"),
        F.sum(F.when(bet, fo.unit_profit(F.col("target"), payout))).alias("profit_units"))
    return years.join(totals, "year").join(roc_auc(scored, "year", "target", "probability"), "year").select(
        "year", "train_rows", "test_rows", "auc", "bets", (100 * F.col("win_rate")).alias("win_rate_pct"), "profit_units",
        F.when(F.col("bets") > 0, 100 * F.col("profit_units") / F.col("bets")).alias("roi_pct"))


def _open_game_bets(kept: DataFrame, team_games: DataFrame, path: str) -> DataFrame | None:
    """Bets on the open games among ``kept`` feature rows, which are stored at ``path``; None if the settled ones lack an outcome."""
    kept = kept.withColumn("quoted", F.col("moneyLineOdds").cast("double"))
    kept = write_table(kept.select("game_id", "api_team_id", "game_date", "quoted", "api_team_won", *FEATURES), path)
    seen = kept.select("api_team_won").distinct().collect()
    if not {0, 1} <= {r["api_team_won"] for r in seen}:
        return None
    filled, _ = pp.impute_median(kept, FEATURES)
    rows = filled.withColumns({"target": F.col("api_team_won").cast("int"), "open": F.col("api_team_won").isNull().cast("int")})
    model = LogisticFits(rows.where("open = 0"), [Fit(1)], FEATURES, "target", "open")
    single = st.matched_results(team_games).where("actual_outcome is null").select("game_id", F.col("team_id").alias("api_team_id"))
    waiting = rows.where("open = 1").join(single, ["game_id", "api_team_id"], "left_semi").dropDuplicates(["game_id", "api_team_id"])
    payout, p = fo.payout_multiplier(F.col("quoted")), F.col("probability")
    stake = 0.25 * F.greatest(F.lit(0.0), fo.kelly_fraction(p, F.col("payout_mult")))
    scored = model.score(waiting, ["game_id", "api_team_id", "game_date", "quoted"]).withColumn("payout_mult", payout)
    return scored.where("payout_mult is not null").select(
        "game_id", "api_team_id", "game_date", F.col("quoted").alias("moneyline_odds"), "payout_mult", "probability",
        stake.alias("stake_fraction"), (stake > 0).alias("recommended"))


BET_SCHEMA = ("game_id string, api_team_id string, game_date timestamp, moneyline_odds double, payout_mult double, probability double, "
              "stake_fraction double, recommended boolean")


def next_bets(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Win probability and quarter-Kelly stake of every team in a game without a result, learnt from all settled games.

    A team whose rows for a game contradict each other is left out, as is one without a quoted price.  There are no bets until
    games were both won and lost.
    """
    bets = _open_game_bets(_kept(spark, tables_dir), load(spark, tables_dir, "team_games"),
                           f"{output_dir(spark, out_dir, 'next_bets')}/rows")
    return spark.createDataFrame([], BET_SCHEMA) if bets is None else bets


def paper_trading(spark: SparkSession, tables_dir: str, out_dir: str | None = None, parallel: int = 3) -> DataFrame:
    """Replay the crawls as they came: after each, learn from the games known by then, bet on open ones, and settle with later results.

    A crawl sees its own odds pages and all other documents fetched until then.  Written below ``out_dir``: each crawl's tables,
    ``recommended`` bets by crawl, and ``totals`` with their number, wins and return.  More crawls in ``parallel`` take less time
    and more of the driver's memory.
    """
    base = output_dir(spark, out_dir, "paper_trading")
    docs = load(spark, tables_dir, "recrawls")
    # One row for each crawl.
    found = docs.groupBy("crawl_id").agg(F.min("fetched_at").alias("since"), F.max("fetched_at").alias("until")).collect()
    crawls = sorted(found, key=lambda r: (r["since"], r["crawl_id"]))
    # Team names are no features, so no team list is needed.
    nameless = spark.createDataFrame([], schemas.TEAMS)

    def replay(place: int) -> DataFrame | None:
        crawl, folder = crawls[place], f"{base}/tables/{place}"
        known = docs.where(F.col("crawl_id").isin([r["crawl_id"] for r in crawls[:place + 1]])).where(
            (F.col("kind") != "odds_page") | (F.col("crawl_id") == crawl["crawl_id"]))
        team_games = write_table(landed.build_team_games(known, limit=None).where("game_id is not null"), f"{folder}/team_games")
        ticks = write_table(landed.ingest_line_ticks(known, limit=None).where("game_id is not null"), f"{folder}/line_ticks")
        bets = _open_game_bets(_kept_rows(team_games, ticks, nameless), team_games, f"{folder}/rows")
        if bets is None:
            return None
        return write_table(bets.where(F.col("game_date") > F.lit(crawl["until"])).select(F.lit(crawl["crawl_id"]).alias("crawl_id"), "*"),
                           f"{folder}/bets")

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        replayed = list(pool.map(replay, range(len(crawls))))
    bets = spark.createDataFrame([], f"crawl_id string, {BET_SCHEMA}")
    results = spark.createDataFrame([], "game_id string, api_team_id string, api_team_won boolean, place int")
    for place, made in enumerate(replayed):
        bets = bets if made is None else bets.unionByName(made)
        told = spark.read.parquet(f"{base}/tables/{place}/team_games").where("api_team_won is not null")
        results = results.unionByName(told.select("game_id", "api_team_id", "api_team_won", F.lit(place).alias("place")))
    latest = results.groupBy("game_id", "api_team_id").agg(F.max_by("api_team_won", F.struct("place", "api_team_won")).alias("won"))
    settled = write_table(bets.join(latest, ["game_id", "api_team_id"], "left").select(
        *bets.columns, "won", F.when(F.col("won"), F.col("payout_mult")).when(~F.col("won"), F.lit(-1.0)).alias("unit_profit")), f"{base}/bets")
    chosen = write_table(settled.where("recommended"), f"{base}/recommended", partition_by=["crawl_id"])
    write_table(chosen.groupBy("crawl_id").agg(F.count("*").alias("bets"), F.count("won").alias("settled"), F.count_if("won").alias("wins"),
                                               (100 * F.avg("unit_profit")).alias("roi_pct")), f"{base}/totals")
    return settled


FORM_FEATURES = ["prior_games", "win_rate", "avg_margin", "cover_rate", "days_rest"]
FEATURE_GROUPS = {"market": schemas.MARKET_FEATURES, "movement": schemas.MOVEMENT_COLUMNS, "calendar": schemas.CALENDAR_FEATURES,
                  "form": FORM_FEATURES}


def feature_groups(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """What each kind of features earns: test AUC and squared error of a logistic model with all of them, and without each kind.

    The five models are fitted together, in the same passes over the training rows.
    """
    base = output_dir(spark, out_dir, "feature_groups")
    form = team_form(load(spark, tables_dir, "team_games")).select("game_id", "api_team_id", *FORM_FEATURES)
    features = [name for group in FEATURE_GROUPS.values() for name in group]
    rows = _prepared(spark, tables_dir, base).where("target is not null").join(form, ["game_id", "api_team_id"], "left")
    rows = write_table(rows.select(*features, "target", (F.col("split") == "test").cast("int").alias("later")), f"{base}/rows")
    groups = {"none": [], **FEATURE_GROUPS}
    model = LogisticFits(rows, [Fit(1, without=tuple(names)) for names in groups.values()], features, "target", "later")
    scored = model.score(rows, ["target"])
    aucs = {r["fit"]: r["auc"] for r in roc_auc(scored, "fit", "target", "probability").collect()}
    errors = {r["fit"]: r["brier"] for r in scored.groupBy("fit").agg(_squared_error("probability")).collect()}
    full = aucs.get(0)
    return spark.createDataFrame(
        [(name, len(features) - len(names), aucs.get(i), errors.get(i), None if full is None else full - aucs[i])
         for i, (name, names) in enumerate(groups.items())],
        "left_out string, n_features int, auc double, brier double, auc_loss double")


def _squared_error(probability: str) -> Column:
    return F.avg((F.col(probability) - F.col("target")) ** 2).alias("brier")


def _with_probabilities(rows: DataFrame, models: dict[str, md.FittedModel]) -> DataFrame:
    """The rows with one column for each model's probability."""
    for kind, model in models.items():
        rows = model.score(rows, rows.columns).withColumnRenamed("probability", kind).drop("prediction")
    return rows


def stack_models(spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = 5, parallel: int = 8) -> DataFrame:
    """Whether the three model types together predict better than each alone: their mean, and a model of their probabilities.

    The combining model learns from time-ordered folds, whose rows are scored by models that have only seen earlier ones.  The
    five probabilities of every test row are written as ``probabilities``.
    """
    base = output_dir(spark, out_dir, "stack_models")
    prepared = _prepared(spark, tables_dir, base).where("target is not null")
    train = write_table(row_index(_split(prepared, "train").withColumnRenamed(INDEX, "place"), ["place"], name=INDEX), f"{base}/train")
    n = train.count()
    bounds = [*pp.fold_bounds(n, k), (k, n, n)]  # the last models learn from all training rows
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        fitted = {(fold, kind): pool.submit(md.fit, kind, train.where(F.col(INDEX) < start), FEATURES)
                  for fold, start, _ in bounds for kind in reversed(md.MODEL_ORDER)}
    models = [{kind: fitted[fold, kind].result() for kind in md.MODEL_ORDER} for fold, _, _ in bounds]
    parts = [_with_probabilities(train.where(F.col(INDEX).between(start, end - 1)), models[fold]) for fold, start, end in bounds[:-1]]
    parts.append(_with_probabilities(_split(prepared, "test"), models[-1]))
    keep = ["game_id", "api_team_id", "game_date", "target", *md.MODEL_ORDER]
    scored = parts[-1].select(*keep, F.lit(1).alias("later"))
    for part in parts[:-1]:
        scored = scored.unionByName(part.select(*keep, F.lit(0).alias("later")))
    scored = write_table(scored, f"{base}/scored")
    stack = LogisticFits(scored, [Fit(1)], md.MODEL_ORDER, "target", "later")
    mean = sum((F.col(kind) for kind in md.MODEL_ORDER), F.lit(0.0)) / len(md.MODEL_ORDER)
    tested = write_table(stack.score(scored, keep).withColumnRenamed("probability", "stack").withColumn("average", mean).drop("fit"),
                         f"{base}/probabilities")
    each = tested.select("target", F.explode(F.array(*[F.struct(F.lit(name).alias("predictor"), F.col(name).alias("probability"))
                                                       for name in (*md.MODEL_ORDER, "average", "stack")])).alias("p")).select("target", "p.*")
    measured = each.groupBy("predictor").agg(
        F.count("*").alias("n"), F.avg(((F.col("probability") > 0.5).cast("int") == F.col("target")).cast("double")).alias("accuracy"),
        _squared_error("probability"))
    return measured.join(roc_auc(each, "predictor", "target", "probability"), "predictor").select("predictor", "n", "accuracy", "auc", "brier")


def tuned_betting_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None, n_iter: int = 20, k: int = 5) -> DataFrame:
    """Tune the three models, keep the one with the highest test AUC, and replay its bets at its best threshold.

    Each model takes the best of ``n_iter`` parameter sets by mean fold AUC and is fitted again on all training rows.  Returns
    one row per staking plan.  Written below ``out_dir``: ``top_configs``, ``leaderboard``, ``threshold_sweep``, ``bets`` (most confident
    first), ``bet_odds`` (the bets of every threshold by rising odds) and ``ledgers``.
    """
    base = output_dir(spark, out_dir, "tuned_betting_run")
    prepared = _prepared(spark, tables_dir, base).where("target is not null")
    # Positions count rows with a known result only.
    train = row_index(_split(prepared, "train").drop(INDEX), [*pp.default_order(), *FEATURES, "target"], name=INDEX)
    train = write_table(train, f"{base}/train")
    tried = md.tune(train, train.count(), n_iter=n_iter, k=k)
    write_table(_best_sets(_tuning_table(spark, tried)), f"{base}/top_configs")
    best_sets = {kind: min((-(mean or 0.0), md.params_text(p), i) for i, (m, p, mean, _) in enumerate(tried) if m == kind)[2]
                 for kind in md.MODEL_ORDER}
    models = _all_models(prepared, {kind: tried[i][1] for kind, i in best_sets.items()})
    test = _split(prepared, "test")
    keep = ("game_id", "api_team_id", "target", "game_date", "moneyLineOdds", INDEX)
    parts = [m.score(test, keep).withColumn("model", F.lit(kind)) for kind, m in models.items()]
    scored = write_table(parts[0].union(parts[1]).union(parts[2]), f"{base}/scored")
    board = write_table(per_model_scores(scored, group="model", label="target", score="probability",
                                         order_hint=list(md.MODEL_ORDER)), f"{base}/leaderboard")
    best = board.where("is_best").first()
    # The position follows kickoff, game and team, so it orders the ledgers too.
    bets = st.priced(scored.where(F.col("model") == best["model"]).select(
        F.col(INDEX).alias("pick_id"), F.col("model").alias("portfolio"), "model", "game_id", F.col("api_team_id").alias("team_id"),
        F.lit(None).cast("timestamp").alias("placed_at"), "game_date", F.col("probability").alias("predicted_prob"),
        F.col("moneyLineOdds").alias("moneyline_odds"), F.col("target").alias("actual_outcome")))
    bets = write_table(bets, f"{base}/strategy")
    sweep = write_table(st.threshold_sweep(bets), f"{base}/threshold_sweep")
    chosen = st.best_threshold(sweep)
    write_table(st.bet_sheet(bets).orderBy("rank"), f"{base}/bets")
    write_table(st.bet_odds(bets), f"{base}/bet_odds")
    ledgers = write_table(lg.run_ledgers(st.bets_at(bets, chosen), lg.STANDARD_PLANS), f"{base}/ledgers", partition_by=["plan"])
    threshold = chosen.select("threshold").first()
    return lg.ledger_summary(ledgers, ["plan"]).select(
        F.col("plan").cast("string").alias("plan"), F.lit(best["model"]).alias("model"), F.lit(best["auc"]).cast("double").alias("test_auc"),
        F.lit(threshold["threshold"] if threshold else None).cast("double").alias("threshold"), "bets", "wins", "losses", "win_rate",
        "final_bankroll", "profit", "bankroll_roi_pct")
