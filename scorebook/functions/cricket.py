"""Shared cricket scoring rules, defined as column expressions over the cricket tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorebook.functions.labels import all_zero, bucketize, flag_when, label_contains
from scorebook.functions.numbers import or_zero

BALLS_PER_OVER = 6
OVERS_PER_INNINGS = 20
BALLS_PER_INNINGS = BALLS_PER_OVER * OVERS_PER_INNINGS
PLAYERS_PER_SIDE = 11
WICKETS_PER_INNINGS = 10
MAIN_INNINGS = (1, 2)
TIE_BREAK_INNINGS = (3, 4)
LAST_POWERPLAY_OVER = 6
LAST_MIDDLE_OVER = 15
EXTRA_KINDS = ("wides", "legbyes", "byes", "noballs", "penalty")

# Thresholds and labels for the derived warehouse columns.
HIGH_IMPACT_RUNS = 6
MARGIN_CATEGORIES = ((100, "high"), (50, "medium"))
VETERAN_AGE = 35


def is_legal() -> Column:
    """True if the delivery counts towards the over, i.e. is neither a wide nor a no-ball."""
    return all_zero("wides", "noballs")


def is_ball_faced() -> Column:
    """True if the delivery is not a wide. No-balls count as balls faced."""
    return all_zero("wides")


def is_main_innings() -> Column:
    """True for the two regular innings, excluding tie-breaks."""
    return F.col("innings_no").isin(*MAIN_INNINGS)


def is_dismissal() -> Column:
    """True for any dismissal, whether or not it is credited to the bowler."""
    return F.col("player_out").isNotNull()


def is_high_impact(runs_threshold: int = HIGH_IMPACT_RUNS) -> Column:
    """True for a bowler's wicket or runs plus extras over the threshold (by default, over six)."""
    runs = F.col("runs_scored").cast("long") + F.col("extra_runs")
    return flag_when(runs > runs_threshold, F.col("bowler_wicket"))


def bat_runs() -> Column:
    """Return the runs credited to the striker."""
    return or_zero("runs_scored")


def team_runs() -> Column:
    """Return the runs added to the team's score, including extras."""
    return bat_runs() + or_zero("extra_runs")


def runs_conceded() -> Column:
    """Return the runs charged to the bowler, excluding byes, leg byes and penalties."""
    return bat_runs() + or_zero("wides") + or_zero("noballs")


def innings_phase() -> Column:
    """Classify the over as ``powerplay``, ``middle`` or ``death``."""
    thresholds = ((LAST_POWERPLAY_OVER + 1, "middle"), (LAST_MIDDLE_OVER + 1, "death"))
    return bucketize("over_id", thresholds, default="powerplay")


def win_margin_category() -> Column:
    """Classify the win margin as ``high``, ``medium`` or ``low``, whether in runs or wickets."""
    return bucketize("win_margin", MARGIN_CATEGORIES, default="low")


def batting_style() -> Column:
    """``Left-Handed`` where the register says so, else ``Right-Handed``."""
    return label_contains("batting_hand", "Left", "Left-Handed", "Right-Handed")


def veteran_status() -> Column:
    """Classify the player as ``Veteran`` or ``Non-Veteran`` by age on the match date."""
    return bucketize(
        "age_as_on_match", ((VETERAN_AGE, "Veteran"),), default="Non-Veteran"
    )


def has_two_teams() -> Column:
    """True if the match has two distinct teams."""
    return F.col("team1") != F.col("team2")


def is_playing(team_col: str) -> Column:
    """True if the team in ``team_col`` exactly matches ``team1`` or ``team2``."""
    return (F.col(team_col) == F.col("team1")) | (F.col(team_col) == F.col("team2"))


def is_won_by(team_col: str) -> Column:
    """True if the team in ``team_col`` won the match."""
    return F.col("match_winner") == F.col(team_col)


def is_decided() -> Column:
    """True if the match has two distinct teams and one of them won."""
    return has_two_teams() & is_playing("match_winner")
