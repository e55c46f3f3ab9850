"""Tests that approximate results stay within their stated error bounds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorebook.plans import estimates, queries
from scorebook.sources.tables import DataFolder
from tests.support.compare import collect_sorted_rows, sql_to_pandas
from tests.support.datasets import make_delivery, create_df

parametrize_data_dirs = pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])


@parametrize_data_dirs
def test_participation_is_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    balls = sql_to_pandas(
        "SELECT * FROM ball_by_ball WHERE season IS NOT NULL", data_dir
    )
    actual = queries.approx_season_participation(spark, data_dir).collect()
    assert {row.season for row in actual} == {None, *balls.season}
    for row in actual:
        season_balls = (
            balls if row.season is None else balls[balls.season == row.season]
        )
        player_count = (
            season_balls[["striker", "non_striker", "bowler"]].melt().value.nunique()
        )
        pairing_count = len(
            season_balls[["striker", "bowler"]].dropna().drop_duplicates()
        )
        assert row.deliveries == len(season_balls)
        assert row.players == pytest.approx(player_count, rel=0.05, abs=2)
        assert row.pairings == pytest.approx(pairing_count, rel=0.05, abs=2)


def test_sketches_from_separate_loads_are_mergeable(spark):
    def build_sketches(*strikers):
        balls = [
            make_delivery(season=2020, striker=striker, bowler=9)
            for striker in strikers
        ]
        return estimates.participation_sketches(create_df(spark, "ball_by_ball", balls))

    first = build_sketches(1, 2)
    second = build_sketches(2, 3, None)
    combined = estimates.season_participation(first.union(second))
    assert collect_sorted_rows(combined) == [(None, 5, 4, 3), (2020, 5, 4, 3)]


@parametrize_data_dirs
def test_quantiles_are_observed_scores_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scores = sql_to_pandas(
        """SELECT season, innings_no,
                  sum(coalesce(runs_scored, 0)::BIGINT + coalesce(extra_runs, 0)) AS score
           FROM ball_by_ball
           WHERE season IS NOT NULL AND match_id IS NOT NULL AND innings_no IN (1, 2)
           GROUP BY season, innings_no, match_id""",
        data_dir,
    ).groupby(["season", "innings_no"])
    actual = queries.approx_innings_score_quantiles(spark, data_dir).collect()
    assert len(actual) == scores.ngroups
    for row in actual:
        sorted_scores = np.sort(scores.get_group((row.season, row.innings_no)).score)
        assert row.innings_count == len(sorted_scores)
        for name, quantile in estimates.QUANTILES.items():
            ranks = np.flatnonzero(sorted_scores == row[name]) + 1
            assert (
                np.abs(ranks - quantile * len(sorted_scores)).min()
                <= 0.01 * len(sorted_scores) + 1
            )


@parametrize_data_dirs
def test_busiest_batters_include_all_heavy_hitters(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = sql_to_pandas(
        """SELECT season, striker, count(*) AS n, sum(count(*)) OVER (PARTITION BY season) AS total
           FROM ball_by_ball WHERE season IS NOT NULL AND striker IS NOT NULL
           GROUP BY season, striker""",
        data_dir,
    )
    actual = queries.approx_busiest_batters(spark, data_dir).toPandas()
    joined = exact.merge(actual, how="left", on=["season", "striker"])
    reported = joined.dropna()
    assert len(reported) == len(actual)
    assert joined[joined.n >= 0.005 * joined.total].estimated_rows.notna().all()
    assert (reported.n >= 0.0025 * reported.total).all()
    assert (reported.season_rows == reported.total).all()
    assert (
        (reported.estimated_rows - reported.n).abs() <= 0.0025 * reported.total
    ).all()


def test_finds_frequent_batters_with_more_ids_than_counters(spark):
    row_id = F.col("id")
    striker = F.when(row_id % 190 == 0, -1).when(row_id % 3 == 0, -2).otherwise(row_id)
    balls = spark.range(0, 380_000, 1, 8).withColumns(
        {"season": F.lit(2020), "striker": striker}
    )
    actual = {
        row.striker: row.estimated_rows
        for row in estimates.find_frequent_batters(balls).collect()
    }
    assert actual == pytest.approx({-1: 2000, -2: 126_000}, abs=0.0025 * 380_000)


@parametrize_data_dirs
def test_samples_ten_percent_of_matches_per_season_with_all_deliveries(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    matches = sql_to_pandas(
        """SELECT match_id, coalesce(max(season), -1) AS season, count(*) AS deliveries,
                  coalesce(sum(runs_scored), 0) AS total_runs
           FROM ball_by_ball WHERE match_id IS NOT NULL GROUP BY match_id""",
        data_dir,
    )
    actual = (
        queries.stratified_match_sample(spark, data_dir)
        .toPandas()
        .fillna({"season": -1})
    )
    assert len(actual.merge(matches)) == len(actual) == actual.match_id.nunique()
    expected_counts = matches.season.value_counts().map(
        lambda size: math.ceil(size / 10)
    )
    assert actual.season.value_counts().to_dict() == expected_counts.to_dict()


def test_sample_depends_on_seed_not_row_order(spark, medium_dir):
    balls = DataFolder(spark, medium_dir).balls

    def sample_match_ids(df, seed):
        return collect_sorted_rows(
            estimates.sample_matches(df, seed=seed).select("match_id").distinct()
        )

    assert (
        sample_match_ids(balls, 42)
        == sample_match_ids(balls.repartition(5, "bowler"), 42)
        != sample_match_ids(balls, 43)
    )


@parametrize_data_dirs
def test_rate_intervals_match_normal_approximation(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = sql_to_pandas(
        """WITH outings AS (
               SELECT striker, count(*) AS b, coalesce(sum(runs_scored), 0) AS r FROM ball_by_ball
               WHERE wides = 0 AND noballs = 0 AND striker IS NOT NULL AND match_id IS NOT NULL
               GROUP BY striker, match_id),
           rated AS (SELECT *, sum(r) OVER w / sum(b) OVER w AS rate FROM outings
                     WINDOW w AS (PARTITION BY striker))
           SELECT striker, count(*) AS match_count, rate,
                  sqrt(sum((r - rate * b) ^ 2)) / sum(b) AS s
           FROM rated GROUP BY striker, rate HAVING count(*) >= 10""",
        data_dir,
    )
    actual = queries.batter_rate_intervals(spark, data_dir).toPandas()
    joined = actual.merge(expected, on=["striker", "match_count"])
    assert len(joined) == len(actual) == len(expected) > 0
    assert np.allclose(joined.runs_per_ball, joined.rate)
    assert (joined.rate_low <= joined.rate_high).all()
    lower_error = (joined.rate_low - (joined.rate - 1.645 * joined.s)).abs()
    upper_error = (joined.rate_high - (joined.rate + 1.645 * joined.s)).abs()
    assert (np.maximum(lower_error, upper_error) > 0.75 * joined.s).sum() <= len(
        joined
    ) / 10 + 2


def test_rate_intervals_are_independent_of_partitioning(spark, medium_dir):
    balls = DataFolder(spark, medium_dir).balls
    first, second = (
        collect_sorted_rows(estimates.batter_rate_intervals(df))
        for df in (balls, balls.repartition(7, "bowler"))
    )
    assert first == second
