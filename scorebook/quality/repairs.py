"""Normalization and backfilling of the delivery history from reference data.

Legacy exports lack flags and dates, use the string ``NULL`` for no dismissal and have team ids in
place of names. The standard reports silently drop or miscount such rows. A value is repaired only
if a reference table or another column determines it, and runs are never modified.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions import cricket
from scorebook.functions.text import normalize_text
from scorebook.operators.joins import lookup_join
from scorebook.plans.registers import latest_matches, with_team_names
from scorebook.workspace import materialize

TEAM_COLUMNS = ["team_batting", "team_bowling"]

# Values of out_type that mean no dismissal.
NOT_OUT_VALUES = ["", "null", "not out"]

# Dismissal type -> the flag columns it sets.
DISMISSAL_FLAGS = {
    "bowled": {"bowled", "bowler_wicket"},
    "caught": {"caught", "bowler_wicket"},
    "caught and bowled": {"caught_and_bowled", "bowler_wicket"},
    "hit wicket": {"hit_wicket", "bowler_wicket"},
    "keeper catch": {"caught", "keeper_catch", "bowler_wicket"},
    "lbw": {"lbw", "bowler_wicket"},
    "obstructing the field": {"obstructingfeild"},
    "retired hurt": {"retired_hurt"},
    "run out": {"run_out"},
    "stumped": {"stumped", "bowler_wicket"},
}


def _join_reference_data(
    balls: DataFrame, matches: DataFrame, teams: DataFrame
) -> DataFrame:
    """Look up the date, season and team names once per innings, then add them in a single join."""
    join_keys = ["match_id", *TEAM_COLUMNS]
    match_dates = latest_matches(
        matches, F.col("match_date").alias("registered_date"), "season_year"
    )
    innings = lookup_join(balls.select(*join_keys).distinct(), match_dates, "match_id")
    name_columns = {team: f"registered_{team}" for team in TEAM_COLUMNS}
    innings = with_team_names(innings, matches, teams, name_columns)
    return lookup_join(balls, materialize(innings), join_keys, match_nulls=True)


def normalize_dismissal_type() -> Column:
    """Return the normalized ``out_type``, or null if it indicates no dismissal."""
    return F.when(
        ~normalize_text("out_type").isin(NOT_OUT_VALUES), normalize_text("out_type")
    )


def infer_dismissal_flags(out_type: Column) -> dict[str, Column]:
    """Return each dismissal flag, filling nulls where they can be inferred from ``out_type``."""
    can_infer = out_type.isin(*DISMISSAL_FLAGS) | (
        out_type.isNull() & ~cricket.is_dismissal()
    )
    flags = {}
    for flag in sorted(set().union(*DISMISSAL_FLAGS.values())):
        matching_types = [
            name for name, type_flags in DISMISSAL_FLAGS.items() if flag in type_flags
        ]
        flags[flag] = F.coalesce(
            flag, F.when(out_type.isin(matching_types), True).when(can_infer, False)
        )
    return flags


def repair_deliveries(
    balls: DataFrame, matches: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return one repaired row per input row. ``repairs`` lists the categories changed, if any."""
    enriched = _join_reference_data(balls, matches, teams).withColumn(
        "kind", normalize_dismissal_type()
    )
    fixes = {
        "teams": {team: F.col(f"registered_{team}") for team in TEAM_COLUMNS},
        "out_type": {"out_type": F.col("kind")},
        "flags": infer_dismissal_flags(F.col("kind")),
        "dates": {
            "match_date": F.coalesce("match_date", "matchdatesk", "registered_date"),
            "matchdatesk": F.coalesce("matchdatesk", "match_date", "registered_date"),
            "season": F.coalesce("season", "season_year"),
        },
    }
    replacements = {
        name: value for fix in fixes.values() for name, value in fix.items()
    }
    applied_fixes = (
        F.when(
            reduce(
                or_, (~value.eqNullSafe(F.col(name)) for name, value in fix.items())
            ),
            label,
        )
        for label, fix in fixes.items()
    )
    return enriched.select(
        *(
            replacements[name].alias(name) if name in replacements else name
            for name in balls.columns
        ),
        F.concat_ws(",", *applied_fixes).alias("repairs"),
    )
