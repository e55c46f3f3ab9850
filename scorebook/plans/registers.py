"""Dimension table lookups, deduplicated to the highest surrogate key per natural key."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.text import clean_text, normalize_text
from scorebook.operators.entries import get_latest_records
from scorebook.operators.joins import lookup_join
from scorebook.operators.rows import filter_not_null

APPEARANCE_KEY = ["match_id", "player_id"]
MATCH_ORDER = ["match_date", "match_id"]


def latest_matches(matches: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest record per ``match_id`` with the given columns."""
    return get_latest_records(matches, ["match_id"], ["match_sk"], columns)


def get_latest_players(players: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest record per ``player_id`` with the given columns."""
    return get_latest_records(players, ["player_id"], ["player_sk"], columns)


def get_latest_appearances(sheets: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest record per ``match_id`` and ``player_id`` with the given columns."""
    return get_latest_records(sheets, APPEARANCE_KEY, ["player_match_sk"], columns)


def with_match_date(df: DataFrame, matches: DataFrame) -> DataFrame:
    """Add ``match_date``, dropping rows whose match is missing or has no date."""
    dates = filter_not_null(latest_matches(matches, "match_date"), "match_date")
    return lookup_join(df, dates, "match_id", "inner")


def get_player_names(players: DataFrame) -> DataFrame:
    """Return the latest cleaned ``player_name`` for each ``player_id``."""
    names = get_latest_players(players, "player_name")
    return names.withColumn("player_name", clean_text("player_name"))


def with_player_name(
    df: DataFrame,
    players: DataFrame,
    id_col: str = "player_id",
    output_col: str = "player_name",
    how: str = "left",
) -> DataFrame:
    """Add the cleaned name of the player in ``id_col`` without duplicating rows."""
    return lookup_join(
        df, get_player_names(players).toDF(id_col, output_col), id_col, how
    )


def get_team_aliases(teams: DataFrame) -> DataFrame:
    """Map each ``alias`` (an ID string or normalized name) to its ``team_id`` and ``team_name``."""
    alias = F.explode(
        F.array(F.col("team_id").cast("string"), normalize_text("team_name"))
    )
    aliases = filter_not_null(teams, "team_name").withColumn("alias", alias)
    return get_latest_records(aliases, ["alias"], ["team_sk"], ["team_id", "team_name"])


def with_team_names(
    df: DataFrame,
    matches: DataFrame,
    teams: DataFrame,
    column_mapping: Mapping[str, str],
) -> DataFrame:
    """Add a resolved team name for each input-to-output column pair in ``column_mapping``.

    Renamed teams resolve to the name used in the row's match. If the match does not list the team,
    names resolve to their canonical spelling and IDs to the latest name. Unknown teams pass through.
    """
    aliases = get_team_aliases(teams)
    match_teams = unpivot_match_teams(latest_matches(matches, "team1", "team2"))
    names_by_match = (
        lookup_join(
            match_teams.withColumn("alias", normalize_text("team")),
            aliases,
            "alias",
            "inner",
        )
        .groupBy("match_id", "team_id")
        .agg(F.min("team_name").alias("played_as"))
    )
    for input_col, output_col in column_mapping.items():
        joined = lookup_join(
            df.withColumn("alias", normalize_text(input_col)), aliases, "alias"
        )
        resolved_name = F.coalesce("played_as", "team_name", input_col).alias(
            output_col
        )
        df = lookup_join(joined, names_by_match, ["match_id", "team_id"]).select(
            *df.columns, resolved_name
        )
    return df


def unpivot_match_teams(matches: DataFrame) -> DataFrame:
    """Unpivot each match into one row per team, adding ``team`` and ``opponent``."""
    team_pairs = F.array(
        F.struct(F.col("team1").alias("team"), F.col("team2").alias("opponent")),
        F.struct(F.col("team2").alias("team"), F.col("team1").alias("opponent")),
    )
    return matches.select("*", F.inline(team_pairs))
