"""Tests that models beat simple baselines on the holdout season without leaking future data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorebook.models import (
    contributions,
    innings,
    queries,
    resources,
    wickets,
    winners,
)
from scorebook.models.evaluation import compute_calibration
from scorebook.models.linear import LinearModel, fit
from scorebook.models.situations import build_ball_states
from scorebook.plans.ratings import PROFILE_FEATURES
from scorebook.sources.tables import DataFolder
from scorebook.statements import sql_statement
from tests.support.compare import collect_sorted_rows, sql_to_pandas
from tests.support.datasets import make_delivery, create_df

LATEST_SEASON_FILTER = "season = (SELECT max(season) FROM ball_by_ball)"
CHASE_STATES_SQL = sql_statement("chase_states")
HALFWAY_STATES_SQL = sql_statement("halfway_states")


def assert_covers_latest_season(predictions, states):
    latest = states[states.latest].drop(columns="latest")
    assert len(predictions.merge(latest)) == len(predictions) == len(latest) > 0


@pytest.mark.parametrize("folder", ["medium_dir", "large_dir", "odd_dir"])
def test_chase_probability(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    states = sql_to_pandas(CHASE_STATES_SQL, data_dir)
    predictions = queries.chase_win_probability(spark, data_dir).toPandas()
    assert_covers_latest_season(predictions, states)
    assert predictions.win_probability.between(0, 1).all()
    if folder != "odd_dir":
        baseline_brier = (
            (predictions.chase_won - states[~states.latest].chase_won.mean()) ** 2
        ).mean()
        assert (
            (predictions.chase_won - predictions.win_probability) ** 2
        ).mean() <= 0.85 * baseline_brier


@pytest.mark.parametrize("folder", ["medium_dir", "large_dir", "odd_dir"])
def test_first_innings_projection(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    states = sql_to_pandas(HALFWAY_STATES_SQL, data_dir)
    predictions = queries.first_innings_projection(spark, data_dir).toPandas()
    assert_covers_latest_season(predictions, states)
    assert predictions.projected_score.notna().all()
    if folder != "odd_dir":
        baseline_mae = (
            (predictions.final_score - states[~states.latest].final_score.mean())
            .abs()
            .mean()
        )
        assert (
            predictions.final_score - predictions.projected_score
        ).abs().mean() <= 0.8 * baseline_mae


@pytest.mark.parametrize("folder", ["medium_dir", "large_dir", "odd_dir"])
def test_wicket_probability(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = sql_to_pandas(
        f"""SELECT over_id, striker, bowler, bowler_wicket FROM ball_by_ball
            WHERE wides = 0 AND noballs = 0 AND {LATEST_SEASON_FILTER}""",
        data_dir,
    ).dropna()
    predictions = queries.wicket_probability(spark, data_dir).toPandas()
    assert len(predictions) == len(expected)
    assert predictions.wicket_chance.between(0, 1, inclusive="neither").all()
    if folder != "odd_dir":
        num_wickets = predictions.bowler_wicket.sum()
        rank_sum = predictions.wicket_chance.rank()[predictions.bowler_wicket].sum()
        roc_auc = (rank_sum - num_wickets * (num_wickets + 1) / 2) / (
            num_wickets * (len(predictions) - num_wickets)
        )
        assert roc_auc >= 0.54
        assert predictions.wicket_chance.mean() == pytest.approx(
            predictions.bowler_wicket.mean(), rel=0.3
        )


@pytest.mark.parametrize("folder", ["large_dir", "odd_dir"])
def test_winner_forecast(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    matches = sql_to_pandas(
        f"""SELECT match_id, team1, team2, match_winner = team1 AS team1_won,
                   season_year = max(season_year) OVER () AS latest
            FROM ({sql_statement("latest_matches")})
            WHERE team1 <> team2 AND match_winner IN (team1, team2) AND season_year IS NOT NULL""",
        data_dir,
    )
    predictions = queries.match_winner_forecast(spark, data_dir).toPandas()
    assert_covers_latest_season(predictions, matches)
    assert predictions.win_probability.between(0, 1).all()
    if folder != "odd_dir":
        assert (
            (predictions.team1_won - predictions.win_probability) ** 2
        ).mean() < 0.25


def test_models_do_not_leak_future_data(spark, medium_dir, tmp_path):
    data = DataFolder(spark, medium_dir)
    latest_season = data.balls.agg(F.max("season")).first()[0]

    def perturb_outcomes(is_future):
        is_future = (F.col("season") == latest_season) & is_future
        return data.balls.withColumns(
            {
                "runs_scored": F.when(is_future, 6).otherwise(F.col("runs_scored")),
                "bowler_wicket": F.col("bowler_wicket")
                != F.coalesce(is_future, F.lit(False)),
            }
        )

    def assert_same_predictions(predict, is_future):
        before, after = (
            collect_sorted_rows(predict(balls))
            for balls in (data.balls, perturb_outcomes(is_future))
        )
        np.testing.assert_allclose(
            np.array(before, float), np.array(after, float), rtol=1e-6
        )

    model_dir = str(tmp_path)
    assert_same_predictions(
        lambda balls: innings.first_innings_projection(balls, model_dir).drop(
            "final_score"
        ),
        F.col("over_id") > 10,
    )
    assert_same_predictions(
        lambda balls: innings.chase_win_probability(balls, model_dir)
        .where("over_id <= 5")
        .drop("chase_won"),
        (F.col("innings_no") == 2) & (F.col("over_id") > 5),
    )
    assert_same_predictions(
        lambda balls: wickets.wicket_probability(balls, model_dir).drop(
            "bowler_wicket"
        ),
        F.lit(True),
    )
    assert_same_predictions(
        lambda balls: winners.match_winner_forecast(
            data.matches, data.sheets, balls, model_dir
        ).select("match_id", "win_probability"),
        F.lit(True),
    )


@pytest.mark.parametrize("folder", ["medium_dir", "large_dir"])
def test_archetypes_have_low_within_cluster_variance(spark, request, folder):
    batters = queries.batter_archetypes(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    points = batters[PROFILE_FEATURES].to_numpy()
    centroids = batters.groupby("archetype")[PROFILE_FEATURES].mean()
    squared_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == batters.archetype).mean() >= 0.9
    inertia = squared_distances[np.arange(len(batters)), batters.archetype].sum()
    assert inertia <= 0.4 * ((points - points.mean(axis=0)) ** 2).sum()


def test_calibration_assigns_probability_one_to_last_bin(spark):
    rows = [(0.0, False), (0.25, True), (0.5, True), (1.0, False)]
    actual = compute_calibration(
        spark.createDataFrame(rows, "p double, won boolean"), "p", "won", bands=2
    )
    assert collect_sorted_rows(actual) == [
        (0, 2, 0.125, 0.5, 0.28125),
        (1, 2, 0.75, 0.5, 0.625),
    ]


def test_chase_probabilities_are_calibrated(spark, large_dir):
    bins = queries.chase_calibration(spark, large_dir).toPandas()
    assert sorted(bins.band) == list(range(10))
    errors = (bins.predicted - bins.observed).abs()
    assert np.average(errors, weights=bins.predictions) < 0.045 and errors.max() < 0.125


def test_archetypes_handle_edge_case_data_with_few_batters(spark, odd_dir):
    batters = queries.batter_archetypes(spark, odd_dir).toPandas()
    assert batters.striker.is_unique and batters.archetype.between(0, 4).all()
    assert (batters.balls >= 60).all()


def test_par_scores_predict_match_winner(spark, large_dir):
    targets = queries.rain_adjusted_targets(spark, large_dir).toPandas()
    assert not targets.duplicated(["match_id", "over_id"]).any()
    assert targets.resources_left.between(0, 1).all()
    targets = targets.sort_values(["match_id", "over_id"])
    assert (targets.groupby("match_id").resources_left.diff().dropna() <= 0).all()

    final_states = targets.groupby("match_id").last()
    halfway = targets[targets.over_id == 10].set_index("match_id")
    chase_won = (final_states.score > final_states.first_total)[halfway.index]
    par_accuracy = ((halfway.runs_ahead > 0) == chase_won).mean()
    run_rate_accuracy = ((2 * halfway.score > halfway.first_total) == chase_won).mean()
    assert par_accuracy > 0.75 and par_accuracy >= run_rate_accuracy

    no_result_matches = sql_to_pandas(
        f"""SELECT match_id FROM ({sql_statement("latest_matches")})
            WHERE outcome_type = 'No Result'""",
        large_dir,
    )
    assert set(targets[targets.rain_stopped].match_id) == set(
        no_result_matches.match_id
    ) & set(final_states.index)


def test_resource_curve_boundary_values(spark):
    share = (
        resources.ResourceCurve()
        .share_left(F.col("balls"), F.col("wickets"))
        .alias("share")
    )
    states = spark.createDataFrame(
        [(120, 0), (0, 3), (60, 10)], "balls int, wickets int"
    )
    assert [row.share for row in states.select(share).collect()] == pytest.approx(
        [1, 0, 0]
    )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_win_probability_changes_sum_to_outcome_minus_prior(
    spark, request, folder, tmp_path
):
    data = DataFolder(spark, request.getfixturevalue(folder))
    changes_df = contributions.win_probability_changes(
        data.balls, data.matches, str(tmp_path)
    )
    chasing_team_change = F.when(F.col("innings_no") == 2, F.col("swing")).otherwise(
        -F.col("swing")
    )
    totals = (
        changes_df.groupBy("match_id")
        .agg(F.sum(chasing_team_change).alias("swing"))
        .toPandas()
        .swing
    )
    prior = -totals.min()
    assert 0 < prior < 1
    assert (np.isclose(totals, -prior) | np.isclose(totals, 1 - prior)).all()


def test_conflicting_duplicate_deliveries_resolve_to_one_source_row(spark):
    duplicates = [
        make_delivery(striker=1, bowler=8, runs_scored=6),
        make_delivery(striker=2, bowler=9, runs_scored=1),
    ]
    actual = build_ball_states(create_df(spark, "ball_by_ball", duplicates))
    assert collect_sorted_rows(actual, "striker", "bowler", "runs") == [(1, 8, 6)]


def test_contributions_exclude_matches_with_inconsistent_results(spark):
    balls = [
        make_delivery(
            match_id=match_id,
            innings_no=innings_no,
            team_batting=team,
            runs_scored=innings_no,
        )
        for match_id in (1, 2)
        for innings_no, team in ((1, "Owls"), (2, "WRENS "))
    ]
    match_fields = {"team1": "Owls", "team2": "Wrens", "season_year": 2020}
    match_winners = {1: "Wrens", 2: "Owls"}
    matches = [
        dict(match_sk=n, match_id=n, match_winner=match_winners[n], **match_fields)
        for n in match_winners
    ]
    tables = create_df(spark, "ball_by_ball", balls), create_df(
        spark, "match_info", matches
    )
    assert collect_sorted_rows(
        contributions.get_decided_ball_states(*tables), "match_id"
    ) == [(1,), (1,)]


def test_wins_added_sums_components_and_correlates_with_net_runs(spark, medium_dir):
    actual = queries.player_win_contribution(spark, medium_dir).toPandas()
    assert not actual.duplicated(["season_year", "player_id"]).any()
    np.testing.assert_allclose(
        actual.wins_added,
        actual.batting_wins_added + actual.bowling_wins_added,
        atol=1e-9,
    )
    batting = sql_to_pandas(
        """SELECT season AS season_year, striker AS player_id,
                  sum(runs_scored) - 1.2 * count(*) - 6 * count(player_out) AS net_runs
           FROM ball_by_ball GROUP BY ALL""",
        medium_dir,
    ).merge(actual)
    assert batting.net_runs.corr(batting.batting_wins_added) > 0.6


def test_linear_model_round_trips_and_handles_single_class_labels(spark, tmp_path):
    train_df = spark.range(50).withColumn("x", F.col("id") % 5)
    features = {"x": F.col("x"), "constant": F.lit(1)}
    model = fit(train_df, features, 3 * F.col("x") + 2, "gaussian")
    model.save(spark, str(tmp_path))
    loaded_model = LinearModel.load(spark, str(tmp_path))
    assert loaded_model == model
    scores = train_df.where("id < 3").select(loaded_model.score(features)).collect()
    assert [row[0] for row in scores] == pytest.approx([2, 5, 8], abs=1e-3)

    single_class_model = fit(train_df, features, F.lit(True), "binomial", penalty=1e-4)
    assert (
        0.9
        < train_df.select(F.min(single_class_model.probability(features))).first()[0]
        < 1
    )


def test_fit_is_accurate_with_millions_of_rows_per_feature_value(spark):
    train_df = spark.range(30_000_000).selectExpr(
        "id % 3 AS x", "id DIV 3 % 100 AS draw"
    )
    features = {"x": F.col("x")}
    positive_pct = F.get(F.lit([10, 25, 50]), F.col("x").cast("int"))
    model = fit(train_df, features, F.col("draw") < positive_pct, "binomial")
    assert [model.intercept, model.weights["x"]] == pytest.approx(
        np.log([1 / 9, 3]), abs=1e-3
    )
