"""Reconciliation of recorded match results with results derived from deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions import cricket
from scorebook.functions.labels import flag_when
from scorebook.functions.numbers import or_zero, total
from scorebook.functions.text import normalize_text
from scorebook.operators.rows import filter_not_null
from scorebook.plans.registers import latest_matches
from scorebook.schemas import INNINGS_KEY

_DERIVED_RESULT_COLUMNS = ["match_id", "first_total", "second_total", "derived_winner"]


def _run_difference() -> Column:
    return F.col("first_total") - F.col("second_total")


def _is_mismatch(derived: Column, recorded: str) -> Column:
    return ~flag_when(derived == F.col(recorded))


def derive_match_results(balls: DataFrame, innings: tuple[int, int]) -> DataFrame:
    """Compute each match's ``first_total``, ``second_total`` and winner from the two given innings.

    ``derived_winner`` is the most frequent batting team in the higher-scoring innings, and
    ``fallen`` is the number of distinct players dismissed in the second innings.
    """
    dimensions = ["team_batting", "player_out"]
    runs = F.when(F.grouping("team_batting") == 0, total(cricket.team_runs()))
    batting = (
        filter_not_null(balls, "match_id")
        .filter(F.col("innings_no").isin(*innings))
        .groupingSets(
            [[*INNINGS_KEY, column] for column in dimensions], *INNINGS_KEY, *dimensions
        )
        .agg(F.count("*").alias("rows"), runs.alias("runs"))
    )
    second_innings_player_out = F.when(
        F.col("innings_no") == innings[1], F.col("player_out")
    )
    aggregations = [F.count(second_innings_player_out).alias("fallen")]
    for innings_no, prefix in zip(innings, ("first", "second")):
        in_innings = F.col("innings_no") == innings_no
        has_team = in_innings & F.col("team_batting").isNotNull()
        most_frequent_team = F.min(
            F.when(has_team, F.struct(-F.col("rows"), "team_batting"))
        )
        aggregations += [
            F.sum(F.when(in_innings, F.col("runs"))).alias(f"{prefix}_total"),
            most_frequent_team["team_batting"].alias(f"{prefix}_team"),
        ]
    winner = F.when(_run_difference() > 0, F.col("first_team")).when(
        _run_difference() < 0, F.col("second_team")
    )
    totals = batting.groupBy("match_id").agg(*aggregations)
    return totals.withColumn("derived_winner", winner).select(
        *_DERIVED_RESULT_COLUMNS, "fallen"
    )


def result_reconciliation(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Reconcile each recorded win by runs or wickets with the derived winner and margin.

    ``status`` is the first of ``incomplete``, ``winner_differs`` and ``margin_differs`` that
    applies, else ``ok``.
    """
    totals = derive_match_results(balls, cricket.MAIN_INNINGS)
    wickets_in_hand = cricket.WICKETS_PER_INNINGS - or_zero("fallen")
    margin = F.when(_run_difference() > 0, _run_difference()).when(
        _run_difference() < 0, wickets_in_hand
    )
    status = (
        F.when(_run_difference().isNull(), "incomplete")
        .when(_is_mismatch(F.col("derived_winner"), "match_winner"), "winner_differs")
        .when(_is_mismatch(margin, "win_margin"), "margin_differs")
        .otherwise("ok")
    )
    return (
        latest_matches(matches, "win_type", "match_winner", "win_margin")
        .filter(F.col("win_type").isin("runs", "wickets"))
        .join(totals, "match_id", "left")
        .select(
            *_DERIVED_RESULT_COLUMNS,
            margin.alias("derived_margin"),
            status.alias("status"),
        )
    )


def tie_break_reconciliation(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Reconcile the derived result with the recorded winner for matches with tie-break deliveries.

    ``status`` is the first that applies of ``not_a_tie`` (no match record, or not recorded as a
    tie), ``incomplete``, ``tied_again`` and ``winner_differs``, else ``ok``.
    """
    totals = derive_match_results(balls, cricket.TIE_BREAK_INNINGS)
    recorded = latest_matches(
        matches, normalize_text("win_type").alias("win_type"), "match_winner"
    )
    status = (
        F.when(_is_mismatch(F.lit("tie"), "win_type"), "not_a_tie")
        .when(_run_difference().isNull(), "incomplete")
        .when(_run_difference() == 0, "tied_again")
        .when(_is_mismatch(F.col("derived_winner"), "match_winner"), "winner_differs")
        .otherwise("ok")
    )
    joined = totals.join(recorded, "match_id", "left")
    return joined.select(
        *_DERIVED_RESULT_COLUMNS, "match_winner", status.alias("status")
    )
