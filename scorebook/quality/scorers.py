"""Quality checks on scorer-submitted data: team sheets and live feed messages."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.cricket import PLAYERS_PER_SIDE
from scorebook.functions.numbers import or_zero, total
from scorebook.functions.text import normalize_text
from scorebook.operators.entries import count_by
from scorebook.operators.rows import filter_not_null
from scorebook.plans.registers import APPEARANCE_KEY, get_latest_appearances

TEAMS_PER_MATCH = 2


def team_sheet_audit(sheets: DataFrame, balls: DataFrame) -> DataFrame:
    """Return matches that do not list two teams of eleven, each with one captain and one keeper.

    Matches with ``unlisted_players`` are also returned. These players batted or bowled without
    being on a team sheet, so the standard reports drop their deliveries.
    """
    role = F.col("role_desc")
    appearances = get_latest_appearances(
        sheets, normalize_text("player_team").alias("team"), "role_desc"
    )
    team_checks = (
        filter_not_null(appearances, "team")
        .groupBy("match_id", "team")
        .agg(
            (F.count("*") != PLAYERS_PER_SIDE).alias("wrong_size"),
            (F.count_if(role.contains("Captain")) != 1).alias("wrong_captains"),
            (F.count_if(role.contains("Keeper")) != 1).alias("wrong_keepers"),
        )
    )
    team_error_columns = team_checks.columns[2:]
    match_checks = team_checks.groupBy("match_id").agg(
        F.count("*").alias("sides"),
        *(F.count_if(name).alias(name) for name in team_error_columns),
    )

    player_id = F.explode(F.array("striker", "non_striker", "bowler")).alias(
        "player_id"
    )
    participants = filter_not_null(
        balls.select("match_id", player_id), *APPEARANCE_KEY
    ).distinct()
    entry_counts = count_by(sheets, APPEARANCE_KEY, "entries")
    unlisted = participants.join(entry_counts, APPEARANCE_KEY, "left").filter(
        F.col("entries").isNull()
    )

    error_columns = [*team_error_columns, "unlisted_players"]
    return (
        match_checks.join(
            count_by(unlisted, ["match_id"], "unlisted_players"), "match_id", "full"
        )
        .select(
            "match_id",
            *(or_zero(name).alias(name) for name in ("sides", *error_columns)),
        )
        .filter((F.col("sides") != TEAMS_PER_MATCH) | (F.greatest(*error_columns) > 0))
    )


def feed_health(
    messages: DataFrame, late_threshold: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Return duplicate, correction and late message counts, and the maximum delay, per match.

    A message received before its event time indicates clock skew: the scorer's clock is ahead.
    """
    delay_micros = F.unix_micros("received_at") - F.unix_micros("event_time")
    deduplicated = count_by(
        messages,
        ["match_id", "event_id", "revision", "voided", delay_micros.alias("delay")],
        "arrivals",
    )
    delay_seconds = F.col("delay") / 1_000_000
    return deduplicated.groupBy("match_id").agg(
        F.count("*").alias("messages"),
        total(F.col("arrivals") - 1).alias("copies"),
        F.count_if(F.col("revision") > 0).alias("corrections"),
        F.count_if("voided").alias("withdrawals"),
        F.count_if(delay_seconds.isNull()).alias("untimed"),
        F.count_if(delay_seconds < 0).alias("clock_ahead"),
        F.count_if(delay_seconds > late_threshold.total_seconds()).alias("late"),
        F.max(delay_seconds).alias("longest_delay_seconds"),
    )
