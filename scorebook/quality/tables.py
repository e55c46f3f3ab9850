"""Cross-table checks: null profiling, referential integrity and surrogate key consistency."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.labels import all_present
from scorebook.functions.numbers import or_zero, total
from scorebook.operators.entries import count_by
from scorebook.operators.joins import lookup_join
from scorebook.operators.profiling import profile_nulls
from scorebook.operators.rows import union_with_label, filter_not_null
from scorebook.operators.totals import sum_by
from scorebook.plans.registers import APPEARANCE_KEY
from scorebook.workspace import materialize

# Joins used by the reports, as (child table, child key, parent table, parent key).
FOREIGN_KEYS = {
    "ball_match": ("ball_by_ball", ["match_id"], "match_info", ["match_id"]),
    "ball_team": ("ball_by_ball", ["team_batting"], "team", ["team_name"]),
    "ball_striker": (
        "ball_by_ball",
        ["match_id", "striker"],
        "player_match",
        APPEARANCE_KEY,
    ),
    "ball_bowler": (
        "ball_by_ball",
        ["match_id", "bowler"],
        "player_match",
        APPEARANCE_KEY,
    ),
    "sheet_player": ("player_match", ["player_id"], "player", ["player_id"]),
    "sheet_match": ("player_match", ["match_id"], "match_info", ["match_id"]),
}

# Player id column on a delivery -> the column holding the same player's player_sk.
PLAYER_SURROGATE_KEYS = {
    "striker": "strikersk",
    "non_striker": "nonstriker_sk",
    "bowler": "bowler_sk",
    "fielders": "fielder_sk",
    "player_out": "player_out_sk",
}


def schema_null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile the data type, nulls and placeholder strings of every column in every table."""
    return union_with_label(
        {name: profile_nulls(df) for name, df in tables.items()}, "table_name"
    )


def audit_foreign_key(
    child: DataFrame, child_keys: list[str], parent: DataFrame, parent_keys: list[str]
) -> DataFrame:
    """Summarize in one row what an inner join of ``child`` to ``parent`` would drop or duplicate.

    ``child`` is pre-aggregated, with its row counts in ``children``. Both sides are counted per key
    first, so the row-level join being audited is never executed.
    """
    counts = sum_by(child, child_keys, ["children"]).join(
        count_by(parent, parent_keys, "parents").toDF(*child_keys, "parents"),
        child_keys,
        "left",
    )
    has_complete_key = all_present(*child_keys)
    parent_count = F.col("parents")

    def count_child_rows(condition: Column) -> Column:
        return total(F.when(condition, F.col("children")))

    return counts.agg(
        total("children").alias("child_rows"),
        count_child_rows(~has_complete_key).alias("null_key_rows"),
        count_child_rows(has_complete_key & parent_count.isNull()).alias("orphan_rows"),
        count_child_rows(parent_count > 1).alias("ambiguous_rows"),
        total(F.col("children") * parent_count).alias("joined_rows"),
    )


def key_integrity_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows each report join loses to null or orphan keys, or gains from duplicate keys.

    Each child table is scanned once and pre-aggregated by all of its foreign key columns.
    """
    key_columns = defaultdict(set)
    for child, keys, _, _ in FOREIGN_KEYS.values():
        key_columns[child].update(keys)
    child_counts = {
        child: materialize(count_by(tables[child], sorted(keys), "children"))
        for child, keys in key_columns.items()
    }
    audits = {
        name: audit_foreign_key(child_counts[child], keys, tables[parent], parent_keys)
        for name, (child, keys, parent, parent_keys) in FOREIGN_KEYS.items()
    }
    return union_with_label(audits, "link")


def report_distortion(
    deliveries: DataFrame, matches: DataFrame, sheets: DataFrame, players: DataFrame
) -> DataFrame:
    """Reconcile each batter's scored runs with their total in the standard season report.

    The report drops runs whose match, team sheet or player record is missing, and overcounts them
    where one is duplicated. Use this to explain discrepancies between reports.
    """
    runs = (
        filter_not_null(deliveries, "striker")
        .groupBy("match_id", F.col("striker").alias("player_id"))
        .agg(total("runs_scored").alias("runs"))
        .join(count_by(sheets, APPEARANCE_KEY, "on_sheets"), APPEARANCE_KEY, "left")
    )
    runs = lookup_join(runs, count_by(matches, ["match_id"], "of_match"), "match_id")
    runs = lookup_join(runs, count_by(players, ["player_id"], "of_player"), "player_id")
    fanout = or_zero(F.col("on_sheets") * F.col("of_match") * F.col("of_player"))
    return runs.groupBy("player_id").agg(
        total("runs").alias("scored_runs"),
        total(F.when(fanout == 0, F.col("runs"))).alias("lost_runs"),
        total(F.when(fanout > 1, F.col("runs") * (fanout - 1))).alias("surplus_runs"),
        total(F.col("runs") * fanout).alias("reported_runs"),
    )


def surrogate_key_audit(balls: DataFrame, players: DataFrame) -> DataFrame:
    """Check player ids against their surrogate keys, counting deliveries by role and status.

    ``status`` is ``agrees`` or ``conflicts`` if the key resolves to an id that can be compared,
    ``recoverable`` if it supplies a missing id, and otherwise ``no_key`` or ``unknown_key``.
    Rows where both are null, such as the fielder of a ball without a dismissal, are excluded.
    """
    roles = (
        F.struct(
            F.lit(role).alias("role"),
            F.col(role).alias("id"),
            F.col(key).alias("player_sk"),
        )
        for role, key in PLAYER_SURROGATE_KEYS.items()
    )
    recorded_id = F.col("id")
    key = F.col("player_sk")
    resolved_id = F.col("player_id")
    player_refs = balls.select(F.inline(F.array(*roles))).filter(
        recorded_id.isNotNull() | key.isNotNull()
    )
    ref_counts = count_by(player_refs, player_refs.columns, "row_count")
    status = (
        F.when(key.isNull(), "no_key")
        .when(resolved_id.isNull(), "unknown_key")
        .when(recorded_id.isNull(), "recoverable")
        .when(recorded_id == resolved_id, "agrees")
        .otherwise("conflicts")
    )
    joined = lookup_join(
        ref_counts, players.select("player_sk", "player_id"), "player_sk"
    )
    return sum_by(
        joined.withColumn("status", status), ["role", "status"], ["row_count"]
    )
