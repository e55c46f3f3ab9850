"""Graph analysis of teammate, fixture and dismissal networks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.numbers import or_zero, ratio, total
from scorebook.functions.text import normalize_text
from scorebook.operators import graph
from scorebook.operators.entries import count_by
from scorebook.operators.joins import lookup_join
from scorebook.operators.rows import filter_not_null
from scorebook.plans.teams import get_valid_fixtures
from scorebook.workspace import materialize


def teammate_components(team_sheets: DataFrame) -> DataFrame:
    """Find the connected components of the teammate graph, labeled by their lowest player id.

    Linking each player to one member of the lineup gives the same components as linking all pairs.
    """
    lineup_key = ["match_id", "team"]
    members = filter_not_null(
        team_sheets, "match_id", "player_id", "player_team"
    ).select(
        "match_id",
        normalize_text("player_team").alias("team"),
        F.col("player_id").alias("source"),
    )
    representatives = members.groupBy(*lineup_key).agg(F.min("source").alias("target"))
    components = graph.label_components(
        lookup_join(members, representatives, lineup_key)
    )
    return components.toDF("player_id", "component_id", "component_size")


def dismissal_network_rank(
    balls: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on the dismissal graph, with edges from each dismissed batter to the bowler."""
    wickets = balls.filter(
        F.col("bowler_wicket") & (F.col("player_out") != F.col("bowler"))
    )
    endpoints = [F.col("player_out").alias("source"), F.col("bowler").alias("target")]
    edges = materialize(count_by(wickets, endpoints, "weight"))
    wicket_counts = edges.groupBy(F.col("target").alias("node")).agg(
        total("weight").alias("wickets")
    )
    return (
        graph.page_rank(edges, iterations, damping)
        .join(wicket_counts, "node", "left")
        .select(
            F.col("node").alias("player_id"),
            or_zero("wickets").alias("wickets"),
            "score",
        )
    )


def playing_circuits(matches: DataFrame, min_share: float = 0.2) -> DataFrame:
    """Infer leagues by detecting communities of teams that mostly play each other.

    Communities are merged while one plays at least ``min_share`` of its matches against another.
    Returns one row per normalized team name. A ``circuit`` is named after its first team in
    alphabetical order, and ``inside_share`` is the fraction of a team's matches played within it.
    """
    normalized = matches.withColumns(
        {team: normalize_text(team) for team in ("team1", "team2")}
    )
    endpoints = [
        F.least("team1", "team2").alias("source"),
        F.greatest("team1", "team2").alias("target"),
    ]
    edges = materialize(count_by(get_valid_fixtures(normalized), endpoints, "weight"))
    labels = materialize(graph.detect_communities(edges, min_share))

    labeled_edges = lookup_join(
        graph.add_reverse_edges(edges), labels.toDF("source", "group"), "source"
    )
    labeled_edges = lookup_join(labeled_edges, labels.toDF("target", "other"), "target")
    internal_weight = F.when(F.col("group") == F.col("other"), F.col("weight"))
    team_totals = labeled_edges.groupBy(F.col("source").alias("team"), "group").agg(
        total("weight").alias("played"), total(internal_weight).alias("played_inside")
    )
    circuits = labels.groupBy("group").agg(
        F.min("node").alias("circuit"), F.count("*").alias("circuit_teams")
    )
    return lookup_join(team_totals, circuits, "group").select(
        "team",
        "circuit",
        "circuit_teams",
        "played",
        "played_inside",
        ratio("played_inside", "played").alias("inside_share"),
    )
