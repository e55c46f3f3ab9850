"""Player career, form, workload and comparison statistics.

Guest professionals share one player id, so the data can be heavily skewed on that key.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions import cricket
from scorebook.functions.numbers import ratio, total
from scorebook.functions.text import normalize_text
from scorebook.operators.joins import lookup_join
from scorebook.operators.ranking import with_rank
from scorebook.operators.rows import fill_defaults, filter_not_null
from scorebook.operators.sequences import collapse_consecutive_runs, with_previous_rows
from scorebook.operators.totals import sum_by
from scorebook.plans.innings import batter_innings, bowling_scorecard
from scorebook.plans.registers import (
    APPEARANCE_KEY,
    MATCH_ORDER,
    get_latest_appearances,
    get_latest_players,
    with_match_date,
)
from scorebook.plans.transforms import PLAYER_DEFAULTS
from scorebook.workspace import materialize


def career_batting(balls: DataFrame) -> DataFrame:
    """Career batting records over the regular innings; tie-breaks do not count."""
    score = F.col("runs")
    return (
        batter_innings(balls.filter(cricket.is_main_innings()))
        .groupBy("player_id")
        .agg(
            F.count("*").alias("innings"),
            total(score).alias("runs"),
            F.max(score).alias("high_score"),
            F.count_if(score.between(50, 99)).alias("fifties"),
            F.count_if(score >= 100).alias("hundreds"),
            F.count_if("dismissed").alias("dismissals"),
            total("balls").alias("balls"),
        )
        .withColumns(
            {
                "batting_average": ratio("runs", "dismissals"),
                "strike_rate": ratio("runs", "balls", 100),
            }
        )
    )


def career_bowling(balls: DataFrame) -> DataFrame:
    """Aggregate career bowling statistics over the regular innings.

    Best figures are the most wickets in an innings, with ties broken by fewest runs conceded.
    """
    measures = ("legal_balls", "runs_conceded", "wickets", "maidens")
    best_figures = F.min(F.struct(-F.col("wickets"), "runs_conceded"))
    return (
        bowling_scorecard(balls.filter(cricket.is_main_innings()))
        .groupBy("bowler")
        .agg(
            F.count("*").alias("innings"),
            *(total(name).alias(name) for name in measures),
            F.count_if(F.col("wickets") >= 5).alias("five_wicket_hauls"),
            F.max("wickets").alias("best_wickets"),
            best_figures["runs_conceded"].alias("best_runs"),
        )
        .withColumns(
            {
                "bowling_average": ratio("runs_conceded", "wickets"),
                "economy": ratio(
                    "runs_conceded", "legal_balls", cricket.BALLS_PER_OVER
                ),
                "balls_per_wicket": ratio("legal_balls", "wickets"),
            }
        )
    )


def fielding_leaders(balls: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each season's top fielders by total catches, stumpings and run-outs, with ties."""
    dismissal_type = (
        F.when(F.col("caught_and_bowled") | F.col("caught"), "catches")
        .when(F.col("stumped"), "stumpings")
        .when(F.col("run_out"), "run_outs")
    )
    fielder = F.when(F.col("caught_and_bowled"), F.col("bowler")).otherwise(
        F.col("fielders")
    )
    dismissals = balls.select(
        "season", fielder.alias("player_id"), dismissal_type.alias("credit")
    )
    measures = ("catches", "stumpings", "run_outs")
    fielder_totals = (
        filter_not_null(dismissals, "season", "player_id", "credit")
        .groupBy("season", "player_id")
        .agg(*(F.count_if(F.col("credit") == name).alias(name) for name in measures))
        .withColumn("dismissals", sum(F.col(name) for name in measures))
    )
    ranked = with_rank(
        materialize(fielder_totals),
        ["season"],
        "dismissals",
        "season_rank",
        highest_first=True,
    )
    return ranked.filter(F.col("season_rank") <= top_n)


def batter_bowler_matchups(deliveries: DataFrame) -> DataFrame:
    """Aggregate each batter-bowler pair, with the batter's strike rate against other bowlers."""
    pair_key = ["striker", "bowler"]
    deliveries = filter_not_null(deliveries, *pair_key)
    is_dismissal = F.col("bowler_wicket") & (F.col("player_out") == F.col("striker"))
    match_totals = deliveries.groupBy(*pair_key, "match_id").agg(
        F.count("*").alias("balls"),
        total("runs_scored").alias("runs"),
        F.count_if(is_dismissal).alias("dismissals"),
    )
    matchups = materialize(
        match_totals.groupBy(*pair_key).agg(
            F.count("match_id").alias("meetings"),
            *(total(name).alias(name) for name in ("balls", "runs", "dismissals")),
        )
    )
    career_totals = matchups.groupBy("striker").agg(
        total("balls").alias("all_balls"), total("runs").alias("all_runs")
    )
    rate_vs_others = ratio(
        F.col("all_runs") - F.col("runs"), F.col("all_balls") - F.col("balls"), 100
    )
    return lookup_join(matchups, career_totals, "striker").select(
        *matchups.columns,
        ratio("runs", "balls", 100).alias("strike_rate"),
        rate_vs_others.alias("strike_rate_vs_others"),
    )


def batter_recent_form(
    deliveries: DataFrame, matches: DataFrame, lookback_matches: int = 5
) -> DataFrame:
    """Compute each batter's rolling mean runs over prior matches and days since the last one."""
    scores = (
        filter_not_null(deliveries, "striker", "match_id")
        .groupBy("striker", "match_id")
        .agg(total("runs_scored").alias("runs"))
    )
    history = with_previous_rows(
        with_match_date(scores, matches),
        ["striker"],
        MATCH_ORDER,
        ["runs", "match_date"],
        depth=lookback_matches,
    )
    recent_runs = F.aggregate(
        "previous.runs", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return history.select(
        "striker",
        "match_id",
        "match_date",
        "runs",
        F.size("previous").alias("prior_matches"),
        ratio(recent_runs, F.size("previous")).alias("form_average"),
        F.datediff("match_date", F.get("previous.match_date", 0)).alias(
            "days_since_last"
        ),
    )


def bowler_workload(balls: DataFrame) -> DataFrame:
    """Count balls bowled per bowler and match date, with rolling 7-day and 28-day totals.

    A ``load_ratio`` well above 1 indicates a week much heavier than the four-week average.
    Each window partition has at most one row per day, so the date range bounds its size.
    """
    window = Window.partitionBy("bowler").orderBy(F.unix_date("match_date"))

    def sum_trailing(days: int) -> Column:
        return F.sum("balls").over(window.rangeBetween(1 - days, 0))

    return (
        filter_not_null(balls, "bowler", "match_date")
        .groupBy("bowler", "match_date")
        .agg(F.count("*").alias("balls"))
        .withColumns({"balls_7d": sum_trailing(7), "balls_28d": sum_trailing(28)})
        .withColumn("load_ratio", ratio("balls_7d", "balls_28d", 4))
    )


def batting_style_vs_bowling_skill(
    deliveries: DataFrame, players: DataFrame
) -> DataFrame:
    """Compute scoring and dismissal rates by batting hand and bowling skill."""
    latest_players = get_latest_players(
        fill_defaults(players, PLAYER_DEFAULTS),
        cricket.batting_style().alias("batting_style"),
        "bowling_skill",
    )
    styles = latest_players.select(F.col("player_id").alias("striker"), "batting_style")
    skills = latest_players.select(F.col("player_id").alias("bowler"), "bowling_skill")
    measures = ["balls", "runs", "wickets"]
    pairs = deliveries.groupBy("striker", "bowler").agg(
        F.count("*").alias("balls"),
        total("runs_scored").alias("runs"),
        F.count_if("bowler_wicket").alias("wickets"),
    )
    pairs_with_style = lookup_join(pairs, styles, "striker", "inner")
    per_bowler = sum_by(pairs_with_style, ["batting_style", "bowler"], measures).join(
        skills, "bowler"
    )
    return sum_by(per_bowler, ["batting_style", "bowling_skill"], measures).withColumns(
        {
            "runs_per_ball": ratio("runs", "balls"),
            "balls_per_wicket": ratio("balls", "wickets"),
        }
    )


def match_contributions(deliveries: DataFrame) -> DataFrame:
    """Aggregate balls faced, runs, balls bowled, runs conceded and wickets by match and player."""
    roles = F.posexplode(F.array("striker", "bowler")).alias("role", "player_id")
    is_batting = F.col("role") == 0
    is_bowling = F.col("role") == 1
    return (
        deliveries.select("match_id", "runs_scored", "bowler_wicket", roles)
        .groupBy(*APPEARANCE_KEY)
        .agg(
            F.count_if(is_batting).alias("balls_faced"),
            total(F.when(is_batting, F.col("runs_scored"))).alias("runs"),
            F.count_if(is_bowling).alias("balls_bowled"),
            total(F.when(is_bowling, F.col("runs_scored"))).alias("conceded"),
            F.count_if(is_bowling & F.col("bowler_wicket")).alias("wickets"),
        )
    )


def veteran_performance(team_sheets: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Aggregate batting and bowling contributions by season and veteran status."""
    appearances = get_latest_appearances(team_sheets, "season_year", "age_as_on_match")
    measures = ("balls_faced", "runs", "balls_bowled", "wickets")
    return (
        appearances.join(match_contributions(deliveries), APPEARANCE_KEY, "left")
        .groupBy("season_year", cricket.veteran_status().alias("veteran_status"))
        .agg(
            F.count("*").alias("appearances"),
            F.count_distinct("player_id").alias("players"),
            *(total(name).alias(name) for name in measures),
            F.count_if(F.col("balls_faced").isNull()).alias("idle_appearances"),
        )
    )


def player_team_history(team_sheets: DataFrame, matches: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each player's spells with a team.

    A spell is valid until the next one starts; the latest has a null ``valid_to``.
    """
    appearances = get_latest_appearances(
        team_sheets, normalize_text("player_team").alias("team")
    )
    dated_appearances = with_match_date(filter_not_null(appearances, "team"), matches)
    spells = collapse_consecutive_runs(
        dated_appearances, ["player_id"], MATCH_ORDER, "team"
    )

    # Each spell's start date is both its own valid_from and the previous spell's valid_to.
    is_same_spell = F.col("spell_no") == F.col("run_no")
    start_date = F.col("first.match_date")
    return (
        spells.withColumn("spell_no", F.explode(F.array("run_no", F.col("run_no") - 1)))
        .filter(F.col("spell_no") > 0)
        .groupBy("player_id", "spell_no")
        .agg(
            F.max(F.when(is_same_spell, F.col("team"))).alias("team"),
            F.max(F.when(is_same_spell, start_date)).alias("valid_from"),
            F.max(F.when(~is_same_spell, start_date)).alias("valid_to"),
            F.max(F.when(is_same_spell, F.col("length"))).alias("appearances"),
        )
    )
