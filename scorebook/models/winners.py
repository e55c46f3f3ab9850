"""Forecast the match winner from pre-match features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions import cricket
from scorebook.functions.numbers import ratio
from scorebook.functions.text import normalize_text
from scorebook.models.history import (
    get_latest_season,
    sum_prior_seasons,
    split_train_test,
)
from scorebook.models.linear import Features, LinearModel, fit
from scorebook.operators.joins import lookup_join
from scorebook.operators.rows import filter_not_null
from scorebook.plans.players import match_contributions
from scorebook.plans.registers import (
    APPEARANCE_KEY,
    unpivot_match_teams,
    get_latest_appearances,
)
from scorebook.plans.teams import get_valid_fixtures
from scorebook.plans.transforms import filter_legal_deliveries
from scorebook.workspace import materialize

# Priors of this many average matches shrink small-sample statistics towards the mean.
PRIOR_PLAYER_MATCHES = 10
PRIOR_TEAM_MATCHES = 20
_CONTRIBUTION_COLUMNS = ["balls_faced", "runs", "balls_bowled", "conceded", "wickets"]


def _sign(condition: Column) -> Column:
    return F.when(condition, 1).when(~condition, -1).otherwise(0)


def _compute_lineup_strengths(
    matches: DataFrame,
    team_sheets: DataFrame,
    balls: DataFrame,
    test_season: int | None,
) -> DataFrame:
    """Return home minus away lineup strength for each match.

    Strength is the sum of the players' per-match contributions above baseline in prior seasons.
    """
    team = F.col("team")
    team_sign = F.when(team == normalize_text("team1"), 1).when(
        team == normalize_text("team2"), -1
    )
    lineups = get_latest_appearances(
        team_sheets, normalize_text("player_team").alias("team")
    ).join(match_contributions(filter_legal_deliveries(balls)), APPEARANCE_KEY, "left")
    appearances = materialize(
        lookup_join(lineups, matches, "match_id", "inner")
        .withColumns({"side": team_sign, "matches": F.lit(1)})
        .select(*APPEARANCE_KEY, "season", "side", "matches", *_CONTRIBUTION_COLUMNS)
    )
    baseline_rates = (
        ratio(F.sum("runs"), F.sum("balls_faced")),
        ratio(F.sum("wickets"), F.sum("balls_bowled")),
    )
    train_df, _ = split_train_test(appearances, test_season)
    run_rate, wicket_rate = train_df.select(*baseline_rates).fillna(0.0).first()
    value_added = {
        "batting": F.col("runs") - run_rate * F.col("balls_faced"),
        "economy": run_rate * F.col("balls_bowled") - F.col("conceded"),
        "striking": F.col("wickets") - wicket_rate * F.col("balls_bowled"),
    }
    prior_totals = sum_prior_seasons(
        appearances, "player_id", ["matches", *_CONTRIBUTION_COLUMNS]
    )
    enriched = lookup_join(
        appearances.drop("matches", *_CONTRIBUTION_COLUMNS),
        prior_totals,
        ["player_id", "season"],
    )
    weight = F.col("side") / (F.col("matches") + PRIOR_PLAYER_MATCHES)
    return enriched.groupBy("match_id").agg(
        *(F.sum(weight * value).alias(name) for name, value in value_added.items())
    )


def _with_prior_net_win_rate(
    matches: DataFrame, results: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: smoothed wins minus losses per match for ``key`` in prior seasons."""
    counted = results.withColumn("matches", F.lit(1))
    prior_totals = sum_prior_seasons(counted, key, ["balance", "matches"])
    net_win_rate = F.col("balance") / (F.col("matches") + PRIOR_TEAM_MATCHES)
    return lookup_join(
        matches,
        prior_totals.select(key, "season", net_win_rate.alias(output_col)),
        [key, "season"],
    )


def winner_features() -> Features:
    """Build features from the home team's perspective. The intercept captures home advantage."""
    features = {name: F.col(name) for name in ("batting", "economy", "striking")}
    features["results"] = F.col("team1_record") - F.col("team2_record")
    features["toss"] = F.col("toss")
    features["bats_first"] = F.col("bats_first")
    features["venue"] = F.col("bats_first") * F.col("venue_record")
    return {name: F.coalesce(feature, F.lit(0.0)) for name, feature in features.items()}


def get_decided_matches(matches: DataFrame) -> DataFrame:
    """Return decided matches, encoding ``toss`` and ``bats_first`` as 1 for home, -1 for away."""
    fixtures = get_valid_fixtures(
        matches, "season_year", "venue_name", "toss_winner", "toss_name"
    )
    toss_sign = _sign(
        F.when(
            cricket.is_playing("toss_winner"), F.col("toss_winner") == F.col("team1")
        )
    )
    decision_sign = F.when(normalize_text("toss_name") == "bat", 1).when(
        normalize_text("toss_name") == "field", -1
    )
    return filter_not_null(fixtures.filter(cricket.is_decided()), "season_year").select(
        "match_id",
        "team1",
        "team2",
        cricket.is_won_by("team1").alias("team1_won"),
        F.col("season_year").alias("season"),
        normalize_text("venue_name").alias("venue"),
        toss_sign.alias("toss"),
        (toss_sign * decision_sign).alias("bats_first"),
    )


def build_winner_examples(
    matches: DataFrame,
    team_sheets: DataFrame,
    balls: DataFrame,
    test_season: int | None,
) -> DataFrame:
    """Enrich each match with lineup, team and venue statistics from the seasons before its own.

    Players are compared with baseline rates from the seasons before ``test_season``.
    """
    home_result = _sign(F.col("team1_won"))
    team_results = unpivot_match_teams(matches).select(
        "team",
        "season",
        (home_result * _sign(F.col("team") == F.col("team1"))).alias("balance"),
    )
    venue_results = matches.select(
        "venue", "season", (home_result * F.col("bats_first")).alias("balance")
    )
    examples = matches.join(
        _compute_lineup_strengths(matches, team_sheets, balls, test_season),
        "match_id",
        "left",
    )
    examples = _with_prior_net_win_rate(
        examples, venue_results, "venue", "venue_record"
    )
    for team_col in ("team1", "team2"):
        results = team_results.withColumnRenamed("team", team_col)
        examples = _with_prior_net_win_rate(
            examples, results, team_col, f"{team_col}_record"
        )
    return examples


def train_winner_model(examples: DataFrame, model_dir: str) -> None:
    """Train a home win probability model on :func:`build_winner_examples` output and save it."""
    model = fit(
        examples, winner_features(), F.col("team1_won"), "binomial", penalty=0.05
    )
    model.save(examples.sparkSession, model_dir)


def predict_winners(examples: DataFrame, model_dir: str) -> DataFrame:
    """Add the home team's ``win_probability`` to the output of :func:`build_winner_examples`."""
    model = LinearModel.load(examples.sparkSession, model_dir)
    return examples.withColumn("win_probability", model.probability(winner_features()))


def match_winner_forecast(
    matches: DataFrame, team_sheets: DataFrame, balls: DataFrame, model_dir: str
) -> DataFrame:
    """Train on earlier seasons and forecast match winners for the latest season."""
    decided_df = materialize(get_decided_matches(matches))
    season = get_latest_season(decided_df)
    train_df, test_df = split_train_test(
        materialize(build_winner_examples(decided_df, team_sheets, balls, season)),
        season,
    )
    train_winner_model(train_df, model_dir)
    return predict_winners(test_df, model_dir).select(
        "match_id", "team1", "team2", "team1_won", "win_probability"
    )
