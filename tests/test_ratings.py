"""Test iterative and similarity search queries against single-machine reference implementations."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from scorebook.operators import joins
from scorebook.plans import networks, queries
from scorebook.statements import sql_statement
from tests.support.compare import (
    assert_tables_equal,
    collect_sorted_rows,
    sql_to_pandas,
)
from tests.support.datasets import create_df

parametrize_data_dirs = pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
FROM_LEGAL_DELIVERIES = "FROM ball_by_ball WHERE wides = 0 AND noballs = 0"


@parametrize_data_dirs
def test_dismissal_network_rank_matches_pagerank(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    edges = sql_to_pandas(
        "SELECT player_out, bowler FROM ball_by_ball WHERE bowler_wicket AND player_out <> bowler",
        data_dir,
    )
    ids, endpoint_indices = np.unique(edges.to_numpy("int64"), return_inverse=True)
    weights = np.zeros((len(ids), len(ids)))
    np.add.at(weights, tuple(endpoint_indices.reshape(-1, 2).T), 1)
    transition_matrix = np.where(weights.sum(axis=1, keepdims=True) > 0, weights, 1.0)
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    scores = np.full(len(ids), 1 / len(ids))
    for _ in range(20):
        scores = 0.15 / len(ids) + 0.85 * scores @ transition_matrix

    actual = (
        queries.dismissal_network_rank(spark, data_dir)
        .toPandas()
        .sort_values("player_id")
    )
    assert actual.player_id.tolist() == ids.tolist()
    assert actual.wickets.tolist() == weights.sum(axis=0).tolist()
    np.testing.assert_allclose(actual.score, scores, rtol=1e-10)


@parametrize_data_dirs
def test_adjusted_ratings_match_alternating_shrinkage_estimates(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    balls = sql_to_pandas(
        f"SELECT striker AS batter, bowler, runs_scored AS runs {FROM_LEGAL_DELIVERIES}",
        data_dir,
    )
    balls = balls.dropna().astype("int64")
    global_mean = balls.runs.mean()
    opponent_effect = 0.0
    effects = {}
    for role in ("batter", "bowler") * 10:
        residuals = (balls.runs - global_mean - opponent_effect).groupby(balls[role])
        effects[role] = residuals.sum() / (residuals.size() + 60)
        opponent_effect = balls[role].map(effects[role])

    actual = queries.opponent_adjusted_ratings(spark, data_dir).toPandas()
    assert set(actual.role) == set(effects)
    for role, effect in effects.items():
        ratings = actual[actual.role == role].sort_values("player_id")
        runs = balls.groupby(role).runs
        assert ratings.player_id.tolist() == effect.index.tolist()
        assert ratings.balls.tolist() == runs.size().tolist()
        np.testing.assert_allclose(ratings.raw_rate, runs.mean())
        np.testing.assert_allclose(
            ratings.adjusted_rate, global_mean + effect, rtol=1e-8
        )


@pytest.mark.parametrize(
    "query", [queries.dismissal_network_rank, queries.opponent_adjusted_ratings]
)
def test_iterative_queries_return_same_result_without_broadcast(
    spark, settings, odd_dir, monkeypatch, query
):
    expected = query(spark, odd_dir).toArrow()
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert_tables_equal(query(spark, odd_dir).toArrow(), expected)


@parametrize_data_dirs
def test_team_elo_by_season_matches_sequential_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    team_results = sql_to_pandas(
        f"""SELECT season_year, team, opponent, match_winner = team AS won
            FROM ({sql_statement("match_sides")})
            WHERE season_year IS NOT NULL AND match_winner IN (team, opponent)""",
        data_dir,
    )
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for year, season in team_results.groupby("season_year"):
        prev_ratings = ratings.copy()
        for team, matches in season.groupby("team"):
            expected_wins = sum(
                1 / (1 + 10 ** ((prev_ratings[o] - prev_ratings[team]) / 400))
                for o in matches.opponent
            )
            ratings[team] = prev_ratings[team] + 16 * (
                matches.won.sum() - expected_wins
            )
            expected.append(
                (
                    year,
                    team,
                    len(matches),
                    matches.won.sum(),
                    prev_ratings[team],
                    ratings[team],
                )
            )

    actual = collect_sorted_rows(queries.team_elo_by_season(spark, data_dir))
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    np.testing.assert_allclose(
        [row[4:] for row in actual], [row[4:] for row in expected]
    )


@pytest.mark.parametrize("folder", ["large_dir", "odd_dir"])
def test_similar_batters_matches_brute_force_nearest_neighbours(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    profiles = sql_to_pandas(
        f"""SELECT striker, avg((runs_scored = 0)::INT), avg((runs_scored BETWEEN 1 AND 3)::INT),
                   avg((runs_scored = 4)::INT), avg((runs_scored = 6)::INT)
            {FROM_LEGAL_DELIVERIES} AND striker IS NOT NULL GROUP BY striker HAVING count(runs_scored) >= 60""",
        data_dir,
    ).set_index("striker")
    points = profiles.sort_index().to_numpy()
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    np.fill_diagonal(distances, np.inf)

    actual = (
        queries.similar_batters(spark, data_dir)
        .toPandas()
        .sort_values(["striker", "position"])
    )
    np.testing.assert_allclose(
        actual.distance, np.sort(distances)[:, :5].ravel(), atol=1e-12
    )
    feature_diffs = (
        profiles.loc[actual.striker].to_numpy()
        - profiles.loc[actual.similar_striker].to_numpy()
    )
    np.testing.assert_allclose(
        actual.distance, np.linalg.norm(feature_diffs, axis=1), atol=1e-12
    )
    assert (actual.striker != actual.similar_striker).all()
    assert not actual.duplicated(["striker", "similar_striker"]).any()


def test_playing_circuits_detects_synthetic_leagues(spark):
    leagues = [[f"{league}{club}" for club in range(6)] for league in "abc"]
    matchups = [pair for clubs in leagues for pair in combinations(clubs, 2)] * 2
    matchups += [
        ("a0", "b0"),
        ("b1", "C1 "),
        ("a2", "c2"),
        ("x", "y"),
        ("z", "z"),
        ("a1", None),
    ]
    matches = [
        {"match_sk": match_id, "match_id": match_id, "team1": home, "team2": away}
        for match_id, (home, away) in enumerate(matchups)
    ]
    actual = networks.playing_circuits(create_df(spark, "match_info", matches))
    expected = [
        (club, clubs[0], len(clubs))
        for clubs in [*leagues, ["x", "y"]]
        for club in clubs
    ]
    assert collect_sorted_rows(actual, "team", "circuit", "circuit_teams") == expected
    assert actual.where("team = 'c1'").first()[3:] == (11, 10, 10 / 11)


def test_playing_circuits_are_small_and_cover_most_matches(spark, large_dir):
    actual: pd.DataFrame = queries.playing_circuits(spark, large_dir).toPandas()
    assert actual.team.is_unique
    assert actual.played_inside.sum() / actual.played.sum() > 0.85
    assert actual.circuit_teams.max() < len(actual) / 10
