"""Named analytics queries, each taking a SparkSession and a data directory."""

from pyspark.sql import DataFrame, SparkSession

from scorebook.plans import (
    conditions,
    corrected,
    estimates,
    innings,
    networks,
    players,
    ratings,
    reports,
    teams,
)
from scorebook.plans.transforms import filter_legal_deliveries, transform_players
from scorebook.sinks.folders import overwrite_folder
from scorebook.sources.tables import DataFolder
from scorebook.workspace import new_temp_path

# Reference year for player experience, fixed to keep query results reproducible.
AS_OF_YEAR = 2026


def innings_run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and average runs off the bat for each innings."""
    return reports.innings_run_totals(
        filter_legal_deliveries(DataFolder(spark, data_dir).balls)
    )


def match_runs_by_batting_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum runs by match, team and player name, using batting position as the player join key."""
    data = DataFolder(spark, data_dir)
    return reports.match_player_runs(
        filter_legal_deliveries(data.balls),
        data.matches,
        data.teams,
        transform_players(data.players),
    )


def season_runs_by_batting_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum runs by player name and season, using batting position as the player join key."""
    data = DataFolder(spark, data_dir)
    deliveries = filter_legal_deliveries(data.balls)
    cleaned_players = transform_players(data.players)
    return reports.player_runs_per_season(
        deliveries,
        data.matches,
        data.sheets,
        cleaned_players,
        batter_key="striker_batting_position",
    )


def season_runs_by_batter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum runs by batter and season, with each season's highest scorers first."""
    data = DataFolder(spark, data_dir)
    return reports.player_runs_per_season(
        filter_legal_deliveries(data.balls),
        data.matches,
        data.sheets,
        transform_players(data.players),
    )


def powerplay_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs conceded per ball by each bowler in the first six overs."""
    data = DataFolder(spark, data_dir)
    return reports.powerplay_economy(
        filter_legal_deliveries(data.balls),
        data.sheets,
        transform_players(data.players),
    )


def powerplay_wickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the powerplay report with corrected wicket counts."""
    data = DataFolder(spark, data_dir)
    return corrected.powerplay_wickets(
        filter_legal_deliveries(data.balls),
        data.sheets,
        transform_players(data.players),
    )


def toss_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toss winner's result for each match."""
    return reports.toss_outcomes(DataFolder(spark, data_dir).matches)


def runs_in_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's runs per ball in matches their team won."""
    data = DataFolder(spark, data_dir)
    return reports.runs_in_wins(
        filter_legal_deliveries(data.balls),
        data.sheets,
        transform_players(data.players),
        data.matches,
    )


def scores_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average and highest match score at each venue."""
    data = DataFolder(spark, data_dir)
    return reports.scores_by_venue(filter_legal_deliveries(data.balls), data.matches)


def dismissal_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dismissals by type."""
    return reports.dismissal_frequency(
        filter_legal_deliveries(DataFolder(spark, data_dir).balls)
    )


def toss_win_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches each home team won after winning the toss."""
    return reports.toss_win_record(DataFolder(spark, data_dir).matches)


def most_economical_bowlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for the 20 bowlers who concede the fewest runs per powerplay ball."""
    return reports.most_economical_bowlers(powerplay_economy(spark, data_dir))


def toss_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for each team's wins and losses after winning the toss."""
    return reports.toss_outcome_counts(toss_outcomes(spark, data_dir))


def top_scorers_in_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for the 20 batters with the most runs per ball in wins."""
    return reports.top_scorers_in_wins(runs_in_wins(spark, data_dir))


def match_runs_by_batter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum runs by match, team and the batter on strike."""
    data = DataFolder(spark, data_dir)
    return corrected.match_runs_by_batter(
        filter_legal_deliveries(data.balls), data.matches, data.teams, data.players
    )


def batting_position_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs, scoring rate and dismissals by batting position and season."""
    return corrected.batting_position_profile(DataFolder(spark, data_dir).balls)


def top_scorer_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single top run scorer for each season."""
    data = DataFolder(spark, data_dir)
    return corrected.top_scorer_per_season(
        filter_legal_deliveries(data.balls), data.matches, data.players
    )


def bowler_phase_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrected wickets and economy per bowler in the powerplay, middle and death overs."""
    return corrected.bowler_phase_economy(DataFolder(spark, data_dir).balls)


def runs_per_innings_in_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's corrected innings count and runs per innings in wins."""
    data = DataFolder(spark, data_dir)
    return corrected.runs_per_innings_in_wins(
        filter_legal_deliveries(data.balls), data.sheets, data.matches
    )


def innings_scores_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full first- and second-innings scores by venue."""
    data = DataFolder(spark, data_dir)
    return corrected.innings_scores_by_venue(data.balls, data.matches)


def years_since_first_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return years since the player's actual debut season for each appearance."""
    return corrected.years_since_first_season(
        DataFolder(spark, data_dir).sheets, AS_OF_YEAR
    )


def batting_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batting scorecard for each innings."""
    return innings.batting_scorecard(DataFolder(spark, data_dir).balls)


def bowling_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bowling scorecard for each innings."""
    return innings.bowling_scorecard(DataFolder(spark, data_dir).balls)


def over_by_over_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs and wickets per over, with the cumulative score and run rate."""
    return innings.over_by_over_progress(DataFolder(spark, data_dir).balls)


def partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batting partnership and its fall-of-wicket score."""
    return innings.partnerships(DataFolder(spark, data_dir).balls)


def chase_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of the run chase after each second-innings ball."""
    return innings.chase_progress(DataFolder(spark, data_dir).balls)


def batting_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fifties and hundreds, ranked by how quickly they were reached."""
    return innings.batting_milestones(DataFolder(spark, data_dir).balls)


def bowler_wicket_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hat-tricks and other streaks of wickets on consecutive balls."""
    return innings.bowler_wicket_streaks(
        filter_legal_deliveries(DataFolder(spark, data_dir).balls)
    )


def career_batting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career batting records."""
    return players.career_batting(DataFolder(spark, data_dir).balls)


def career_bowling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return career bowling statistics."""
    return players.career_bowling(DataFolder(spark, data_dir).balls)


def fielding_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten fielders for each season."""
    return players.fielding_leaders(DataFolder(spark, data_dir).balls)


def batter_bowler_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's performance against each bowler and against all other bowlers."""
    return players.batter_bowler_matchups(
        filter_legal_deliveries(DataFolder(spark, data_dir).balls)
    )


def batter_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's pre-match form over a rolling window of their previous five matches."""
    data = DataFolder(spark, data_dir)
    return players.batter_recent_form(filter_legal_deliveries(data.balls), data.matches)


def bowler_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count balls bowled over rolling one-week and four-week windows for each playing day."""
    return players.bowler_workload(DataFolder(spark, data_dir).balls)


def batting_style_vs_bowling_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the performance of left- and right-handed batters against each bowling style."""
    data = DataFolder(spark, data_dir)
    return players.batting_style_vs_bowling_skill(
        filter_legal_deliveries(data.balls), data.players
    )


def veteran_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the performance of veterans and younger players by season."""
    data = DataFolder(spark, data_dir)
    return players.veteran_performance(data.sheets, filter_legal_deliveries(data.balls))


def player_team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each player's team history with effective date ranges."""
    data = DataFolder(spark, data_dir)
    history = players.player_team_history(data.sheets, data.matches)
    return overwrite_folder(history, new_temp_path(spark, "team-history"))


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points table for each season, with net run rates."""
    data = DataFolder(spark, data_dir)
    return teams.season_standings(data.matches, data.balls)


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time record for each pair of teams that have played each other."""
    return teams.head_to_head(DataFolder(spark, data_dir).matches)


def team_win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest and current win streaks."""
    return teams.team_win_streaks(DataFolder(spark, data_dir).matches)


def lineup_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players added to and removed from each lineup since the team's previous match."""
    data = DataFolder(spark, data_dir)
    return teams.lineup_changes(data.sheets, data.matches)


def captain_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match results and toss statistics for each captain."""
    data = DataFolder(spark, data_dir)
    return teams.captain_records(data.sheets, data.matches)


def extras_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return extras conceded by bowling team and season."""
    data = DataFolder(spark, data_dir)
    return teams.extras_by_team(data.balls, data.matches, data.teams)


def venue_par_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each first-innings score with the venue's par score from earlier dates."""
    data = DataFolder(spark, data_dir)
    return conditions.venue_par_score(data.balls, data.matches)


def toss_decision_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the results of batting first and fielding first at each venue."""
    return conditions.toss_decision_by_venue(DataFolder(spark, data_dir).matches)


def home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's home and away win rates."""
    return conditions.home_advantage(DataFolder(spark, data_dir).matches)


def win_margin_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches by calendar month and win margin category."""
    return conditions.win_margin_calendar(DataFolder(spark, data_dir).matches)


def high_impact_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scoring and high-impact balls by venue, with city and country subtotals."""
    data = DataFolder(spark, data_dir)
    return conditions.high_impact_rollup(
        filter_legal_deliveries(data.balls), data.matches
    )


def approx_season_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-season sketches and use them to estimate distinct player and pairing counts."""
    sketches = estimates.participation_sketches(DataFolder(spark, data_dir).balls)
    return estimates.season_participation(
        overwrite_folder(sketches, new_temp_path(spark, "sketches"))
    )


def approx_innings_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate innings score quantiles for each season."""
    return estimates.innings_score_quantiles(DataFolder(spark, data_dir).balls)


def approx_busiest_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find striker IDs that account for a disproportionate share of a season's deliveries."""
    return estimates.find_frequent_batters(DataFolder(spark, data_dir).balls)


def stratified_match_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 10% sample of each season's matches and return their summaries."""
    sample = estimates.sample_matches(DataFolder(spark, data_dir).balls)
    return estimates.match_summaries(
        overwrite_folder(sample, new_temp_path(spark, "sample"))
    )


def batter_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a confidence interval for each batter's scoring rate."""
    return estimates.batter_rate_intervals(
        filter_legal_deliveries(DataFolder(spark, data_dir).balls)
    )


def similar_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each batter's five nearest neighbours by scoring profile."""
    return ratings.similar_batters(
        filter_legal_deliveries(DataFolder(spark, data_dir).balls)
    )


def opponent_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs per ball for batters and bowlers, adjusted for opponent strength."""
    return ratings.opponent_adjusted_ratings(
        filter_legal_deliveries(DataFolder(spark, data_dir).balls)
    )


def team_elo_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team Elo ratings, carried forward between seasons."""
    return ratings.team_elo_by_season(DataFolder(spark, data_dir).matches)


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the teammate graph."""
    return networks.teammate_components(DataFolder(spark, data_dir).sheets)


def dismissal_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players by centrality in the dismissal graph."""
    return networks.dismissal_network_rank(DataFolder(spark, data_dir).balls)


def playing_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer leagues by detecting communities of teams that mostly play each other."""
    return networks.playing_circuits(DataFolder(spark, data_dir).matches)
