"""Data marts: precomputed delivery tables shared by downstream consumers."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.joins import BROADCAST_BYTES, estimate_size_bytes, lookup_join
from scorebook.plans.registers import (
    APPEARANCE_KEY,
    get_latest_appearances,
    latest_matches,
    get_player_names,
)
from scorebook.plans.transforms import transform_deliveries
from scorebook.session import run_concurrently
from scorebook.sinks.folders import overwrite_folder
from scorebook.workspace import materialize, materialize_and_measure

# Columns that the wide table adds to each delivery.
DETAILS = [
    "venue_name",
    "match_winner",
    "striker_name",
    "bowler_name",
    "striker_team",
    "striker_age",
]

# A match_id (including null) with more rows than this is split across multiple salt buckets.
ROWS_PER_SALT_BUCKET = 1000
_SALTED_JOIN_KEY = ["match_id", "_slice"]


def publish_enriched_deliveries(balls: DataFrame, location: str) -> DataFrame:
    """Write the transformed deliveries partitioned by season, and return the written table."""
    return overwrite_folder(
        transform_deliveries(balls), location, partition_by=["season"]
    )


def _salt_skewed_matches(balls: DataFrame) -> DataFrame:
    """Add the salt column ``_slice``, splitting skewed matches into buckets with few players each.

    The skewed keys are materialized first so that Spark sees their small size and broadcasts them.
    """
    bucket_counts = balls.groupBy("match_id").agg(
        F.ceil(F.count("*") / ROWS_PER_SALT_BUCKET).alias("_slices")
    )
    skewed_keys = materialize(bucket_counts.filter("_slices > 1"))
    salt = F.pmod(F.xxhash64("striker", "bowler"), F.coalesce("_slices", F.lit(1)))
    with_bucket_counts = lookup_join(balls, skewed_keys, "match_id", match_nulls=True)
    return with_bucket_counts.withColumn("_slice", salt).drop("_slices")


def with_details(
    balls: DataFrame, matches: DataFrame, players: DataFrame, appearances: DataFrame
) -> DataFrame:
    """Enrich deliveries with the latest match, striker and bowler details, preserving row count.

    Appearances grow with the deliveries and soon become too large to broadcast. All details are
    therefore aggregated into one lookup row per match and salt bucket, then attached with a shuffle
    hash join. The wide rows are never sorted and are shuffled only once, with each match's rows
    co-located so they compress well.
    """
    dimensions = {
        "games": latest_matches(matches, "venue_name", "match_winner"),
        "names": get_player_names(players),
    }
    tasks = {
        name: partial(materialize_and_measure, df, estimate_size_bytes(df))
        for name, df in dimensions.items()
    }
    (match_dim, player_dim), sizes = zip(
        *run_concurrently(balls.sparkSession, tasks).values()
    )
    if sum(sizes) <= BROADCAST_BYTES:
        match_dim = F.broadcast(match_dim)
        player_dim = F.broadcast(player_dim)
    latest_appearances = get_latest_appearances(
        appearances, "player_team", "age_as_on_match"
    )

    salted = _salt_skewed_matches(balls)
    player_id = F.explode(F.array("striker", "bowler")).alias("player_id")
    match_players = lookup_join(
        salted.select(*_SALTED_JOIN_KEY, player_id).distinct(), player_dim, "player_id"
    )
    entry = F.struct(
        "player_id", F.struct("player_name", "player_team", "age_as_on_match")
    )
    entries = F.collect_list(F.when(F.col("player_id").isNotNull(), entry))
    match_lookup = (
        lookup_join(match_players, latest_appearances, APPEARANCE_KEY)
        .groupBy(*_SALTED_JOIN_KEY)
        .agg(F.map_from_entries(entries).alias("_players"))
    )
    match_lookup = lookup_join(match_lookup, match_dim, "match_id").hint("shuffle_hash")

    striker, bowler = (
        F.try_element_at("_players", role) for role in ("striker", "bowler")
    )
    details = {
        "striker_name": striker["player_name"],
        "bowler_name": bowler["player_name"],
        "striker_team": striker["player_team"],
        "striker_age": striker["age_as_on_match"],
    }
    enriched = lookup_join(salted, match_lookup, _SALTED_JOIN_KEY, match_nulls=True)
    return enriched.withColumns(details).drop("_slice", "_players")


def publish_wide_table(
    balls: DataFrame,
    matches: DataFrame,
    players: DataFrame,
    appearances: DataFrame,
    location: str,
) -> DataFrame:
    """Write the output of :func:`with_details`, and raise if the row count has changed."""
    written = overwrite_folder(
        with_details(balls, matches, players, appearances), location
    )
    expected, actual = balls.count(), written.count()
    if actual != expected:
        raise RuntimeError(
            f"The wide table at {location} has {actual} rows instead of {expected}"
        )
    return written
