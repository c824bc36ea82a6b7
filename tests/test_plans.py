"""Physical-plan properties: pruned, filtered scans and no Python evaluation in the columnar jobs."""

import pytest

from oddsframe.plans import betting, games, profiling


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [betting.threshold_sweep, betting.roc_auc, games.unique_games,
                                 profiling.outcome_rates, games.team_names])
def test_no_python_in_columnar_jobs(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_scans_are_pruned_and_filtered(spark, sf001):
    text = plan_text(betting.threshold_sweep(spark, sf001))
    picks_scan = [line for line in text.splitlines() if "picks.parquet" in line]
    assert picks_scan, text
    assert all("placed_at" not in line and "portfolio" not in line for line in picks_scan)
    assert "PushedFilters: [IsNotNull(game_id)" in text


def test_team_dimension_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan_text(games.team_names(spark, sf001))


def test_only_a_small_side_is_broadcast(spark):
    from oddsframe.operators.joins import broadcast_if_small

    big = spark.range(1000).withColumnRenamed("id", "k")
    side = spark.range(5).withColumnRenamed("id", "k")
    small = broadcast_if_small(side, max_rows=5)
    assert "BroadcastHashJoin" in plan_text(big.join(small, "k"))
    assert sorted(r.k for r in big.join(small, "k").collect()) == [0, 1, 2, 3, 4]
    assert broadcast_if_small(side, max_rows=4) is side


def test_ticks_are_reduced_per_minute_before_meeting_kickoff_times(spark, sf001):
    text = plan_text(games.late_tick_share(spark, sf001))
    tick_scans = [line for line in text.splitlines() if "line_ticks.parquet" in line]
    assert tick_scans and all("ReadSchema: struct<game_id:string,lineDate" in line for line in tick_scans), text
    assert "partial_max_by" in text and "partial_count" in text
    assert "SortMergeJoin" not in text and "FlatMapGroupsInPandas" not in text


def test_small_team_side_of_game_ticks_is_broadcast(spark, sf001):
    text = plan_text(games.games_with_ticks(spark, sf001))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
