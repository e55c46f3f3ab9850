"""Sketch, sample and bootstrap estimates for metrics that are too expensive to compute exactly."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions import cricket
from scorebook.functions.labels import all_present
from scorebook.functions.numbers import or_zero, total
from scorebook.operators.bootstrap import bootstrap_ratio_interval
from scorebook.operators.joins import lookup_join
from scorebook.operators.rows import filter_not_null
from scorebook.operators.sampling import stratified_sample
from scorebook.schemas import INNINGS_KEY
from scorebook.workspace import materialize

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def participation_sketches(balls: DataFrame) -> DataFrame:
    """Build per-season row counts and HyperLogLog sketches of players and striker-bowler pairs."""

    def build_sketch(column: Column | str) -> Column:
        return F.hll_sketch_agg(column, SKETCH_BITS)

    batter_sketch = F.hll_union(build_sketch("striker"), build_sketch("non_striker"))
    pair_hash = F.when(
        all_present("striker", "bowler"), F.xxhash64("striker", "bowler")
    )
    return (
        filter_not_null(balls, "season")
        .groupBy("season")
        .agg(
            F.count("*").alias("deliveries"),
            F.hll_union(batter_sketch, build_sketch("bowler")).alias("players"),
            build_sketch(pair_hash).alias("pairings"),
        )
    )


def season_participation(sketches: DataFrame) -> DataFrame:
    """Estimate distinct players and pairings per season, plus a grand total with a null season.

    Only the sketches are read. Multiple sketches for a season, from different loads, are merged.
    """
    measures = [
        total("deliveries").alias("deliveries"),
        *(
            or_zero(F.hll_sketch_estimate(F.hll_union_agg(name))).alias(name)
            for name in ("players", "pairings")
        ),
    ]
    grand_total = sketches.select(F.lit(None).cast("int").alias("season"), *measures)
    return sketches.groupBy("season").agg(*measures).unionByName(grand_total)


def innings_score_quantiles(balls: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate score quantiles by season and innings, with rank error at most ``n / accuracy``."""
    scores = (
        filter_not_null(balls, "season", "match_id")
        .filter(cricket.is_main_innings())
        .groupBy("season", *INNINGS_KEY)
        .agg(total(cricket.team_runs()).alias("score"))
    )
    quantiles = F.percentile_approx("score", list(QUANTILES.values()), accuracy)
    return scores.groupBy("season", "innings_no").agg(
        F.count("*").alias("innings_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def find_frequent_batters(balls: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find striker ids with at least ``min_share`` of a season's rows, e.g. shared placeholders.

    Each task emits one frequent-items sketch per season. With ``40 / min_share`` counters the
    error is below ``min_share / 10``, so a threshold of ``0.75 * min_share`` keeps every id that
    reaches ``min_share`` and none below half of it.
    """
    threshold = 0.75 * min_share
    top_k = F.expr(
        f"approx_top_k(striker, {math.ceil(2 / min_share)}, {math.ceil(40 / min_share)})"
    )
    return (
        filter_not_null(balls, "season", "striker")
        .groupBy("season")
        .agg(F.count("*").alias("season_rows"), top_k.alias("frequent"))
        .select(
            "season",
            "season_rows",
            F.inline("frequent").alias("striker", "estimated_rows"),
        )
        .filter(F.col("estimated_rows") >= threshold * F.col("season_rows"))
        .select("season", "striker", "season_rows", "estimated_rows")
    )


def sample_matches(balls: DataFrame, one_in_n: int = 10, seed: int = 42) -> DataFrame:
    """Return all deliveries for a reproducible ``1 / one_in_n`` sample of each season's matches."""
    match_seasons = filter_not_null(match_summaries(balls), "match_id").select(
        "match_id", "season"
    )
    sampled = stratified_sample(match_seasons, "match_id", ["season"], one_in_n, seed)
    return lookup_join(
        balls, materialize(sampled.select("match_id")), "match_id", "left_semi"
    )


def match_summaries(balls: DataFrame) -> DataFrame:
    """Return the season, row count and runs off the bat for each match."""
    return balls.groupBy("match_id").agg(
        F.max("season").alias("season"),
        F.count("*").alias("deliveries"),
        total("runs_scored").alias("total_runs"),
    )


def batter_rate_intervals(
    deliveries: DataFrame,
    min_matches: int = 10,
    num_resamples: int = 400,
    seed: int = 42,
) -> DataFrame:
    """Estimate each batter's runs per ball with a 90% bootstrap confidence interval.

    Resampling is by match. Batters with fewer than ``min_matches`` matches are excluded.
    """
    match_totals = (
        filter_not_null(deliveries, "striker", "match_id")
        .groupBy("striker", "match_id")
        .agg(total("runs_scored").alias("runs"), F.count("*").alias("balls"))
    )
    intervals = bootstrap_ratio_interval(
        match_totals, "striker", "runs", "balls", 0.9, min_matches, num_resamples, seed
    )
    return intervals.toDF(
        "striker", "match_count", "runs_per_ball", "rate_low", "rate_high"
    )
