"""Test data quality repairs and audits on hand-computed cases. The invalid rows are synthetic."""

from collections import Counter
from datetime import date
from itertools import combinations

from pyspark.sql import functions as F

from scorebook.quality import (
    changes,
    deliveries,
    identities,
    repairs,
    results,
    scorers,
    tables,
)
from scorebook.schemas import BALL_BY_BALL, DELIVERY_KEY
from scorebook.sources.tables import DataFolder
from tests.support.compare import get_final_plan, collect_sorted_rows
from tests.support.datasets import make_delivery, create_df

MAY_DAY = date(2020, 5, 1)


def test_repair_deliveries_fills_only_unambiguous_values(spark):
    teams = [
        {"team_sk": 1, "team_id": 7, "team_name": "Owlets"},
        {"team_sk": 2, "team_id": 7, "team_name": "Owls"},
    ]
    matches = [
        {"match_sk": 1, "match_id": 1, "match_date": MAY_DAY, "season_year": 2020}
    ]
    matches[0]["team1"] = "Owlets"
    balls = [
        make_delivery(ball_id=1, team_batting="7", out_type="NULL", bowler_wicket=None),
        make_delivery(
            ball_id=2,
            team_batting="OWLETS ",
            out_type="Keeper Catch",
            bowler_wicket=None,
        ),
        make_delivery(
            ball_id=3, team_batting="Owls", out_type="bowled", bowler_wicket=False
        ),
        make_delivery(
            ball_id=4,
            team_batting="Larks",
            match_id=2,
            player_out=5,
            bowler_wicket=None,
        ),
        make_delivery(ball_id=5, team_batting="7", match_id=2, player_out=5),
    ]
    dimension_dfs = create_df(spark, "match_info", matches), create_df(
        spark, "team", teams
    )
    repaired = repairs.repair_deliveries(
        create_df(spark, "ball_by_ball", balls), *dimension_dfs
    )
    columns = (
        "ball_id",
        "team_batting",
        "out_type",
        "bowler_wicket",
        "caught",
        "match_date",
    )
    assert collect_sorted_rows(repaired, *columns, "repairs") == [
        (1, "Owlets", None, False, False, MAY_DAY, "teams,out_type,flags,dates"),
        (
            2,
            "Owlets",
            "keeper catch",
            True,
            True,
            MAY_DAY,
            "teams,out_type,flags,dates",
        ),
        (3, "Owlets", "bowled", False, False, MAY_DAY, "teams,flags,dates"),
        (4, "Larks", None, None, None, None, ""),
        (5, "Owls", None, False, None, None, "teams"),
    ]
    repaired_twice = repairs.repair_deliveries(repaired.drop("repairs"), *dimension_dfs)
    assert collect_sorted_rows(repaired_twice, "repairs") == [("",)] * 5


def test_revised_values_compares_consecutive_versions(spark):
    records = [
        (1, 7, "Owls"),
        (2, 7, None),
        (3, 7, "Owls"),
        (4, 8, "Wrens"),
        (5, 8, "Wrens"),
    ]
    records += [(6, None, "Larks"), (7, None, "Rooks")]
    teams = spark.createDataFrame(records, "sk long, id long, name string")
    assert collect_sorted_rows(changes.revised_values(teams, ["id"], "sk")) == [
        ("7", 1, 2, "name", "Owls", None),
        ("7", 2, 3, "name", None, "Owls"),
    ]


def test_change_preview_distinguishes_changes_in_any_column_from_reformatting(spark):
    values_by_type = {
        "string": ("a", "b"),
        "boolean": (False, True),
        "date": (MAY_DAY, date(2021, 1, 1)),
    }
    value_pairs = {
        field.name: values_by_type.get(field.dataType.simpleString(), (0, 1))
        for field in BALL_BY_BALL
        if field.name not in DELIVERY_KEY
    }
    old_values = {name: pair[0] for name, pair in value_pairs.items()}
    stored = [make_delivery(ball_id=i, **old_values) for i in range(len(value_pairs))]
    incoming = [
        make_delivery(ball_id=i, **{**old_values, name: value_pairs[name][1]})
        for i, name in enumerate(value_pairs)
    ]
    stored += [
        make_delivery(
            match_id=2, team_batting="OWLS ", out_type="not out", bowler_wicket=None
        )
    ]
    incoming += [
        make_delivery(match_id=2, team_batting="Owls", caught=False, match_date=MAY_DAY)
    ]
    input_dfs = (create_df(spark, "ball_by_ball", rows) for rows in (stored, incoming))
    actual = collect_sorted_rows(
        changes.export_change_preview(*input_dfs), "match_id", "changed", "reformatted"
    )
    assert actual == [(1, 44, 0), (2, 0, 1)]


def test_change_preview_reports_rows_removed_by_reexport(spark):
    stored = [
        make_delivery(ball_id=ball_id, runs_scored=1) for ball_id in (1, 1, 2, 3)
    ] + [make_delivery(match_id=9)]
    incoming = [
        make_delivery(runs_scored=1),
        make_delivery(ball_id=2, runs_scored=6),
        make_delivery(ball_id=4),
    ]
    incoming += [make_delivery(match_id=2, runs_scored=4), make_delivery(match_id=None)]
    input_dfs = (create_df(spark, "ball_by_ball", rows) for rows in (stored, incoming))
    assert collect_sorted_rows(changes.export_change_preview(*input_dfs)) == [
        (1, True, 1, 1, 1, 0, 1, 3),
        (2, False, 1, 0, 0, 0, 0, 4),
    ]


def test_team_sheet_audit_reports_only_invalid_sheets(spark):
    roles = ["CaptainKeeper", *["Player"] * 10, "Captain", "Keeper", *["Player"] * 9]
    sheets = [
        dict(match_id=match, player_id=n, role_desc=role, player_team="AB"[n // 11])
        for match in (1, 2)
        for n, role in enumerate(roles)
        if (match, n) != (2, 12)
    ]
    balls = [make_delivery(match_id=match, striker=0, bowler=12) for match in (1, 2, 3)]
    audit = scorers.team_sheet_audit(
        create_df(spark, "player_match", sheets),
        create_df(spark, "ball_by_ball", balls),
    )
    assert collect_sorted_rows(audit) == [(2, 2, 1, 0, 1, 1), (3, 0, 0, 0, 0, 2)]


def test_report_distortion_reconciles_dropped_and_duplicated_runs(spark):
    balls = [
        make_delivery(match_id=match, striker=1, runs_scored=match)
        for match in (1, 2, 4)
    ]
    actual = tables.report_distortion(
        create_df(spark, "ball_by_ball", balls),
        create_df(spark, "match_info", [{"match_id": match} for match in (1, 2, 2, 4)]),
        create_df(
            spark, "player_match", [{"match_id": m, "player_id": 1} for m in (1, 2, 2)]
        ),
        create_df(spark, "player", [{"player_id": 1}]),
    )
    assert collect_sorted_rows(actual) == [(1, 7, 4, 6, 9)]


def test_irregular_overs_handles_out_of_range_ball_ids(spark):
    ball_ids_by_over = {
        1: range(1, 7),
        2: [1, 2, 3, 4, 5, 65],
        3: [-64, -1, 0, 1, 63, 63],
        4: [1, 2],
    }
    balls = [
        make_delivery(over_id=over, ball_id=n)
        for over, ids in ball_ids_by_over.items()
        for n in ids
    ]
    assert collect_sorted_rows(
        deliveries.irregular_overs(create_df(spark, "ball_by_ball", balls))
    ) == [
        (1, 1, 2, 6, 0, 59),
        (1, 1, 3, 5, 1, 61),
    ]


def test_player_identities_merges_fuzzy_matches_transitively(spark):
    names = {
        4: "Ida Qualx",
        5: "Ada Quill",
        6: "A.DA QUILL",
        7: "Ada Quallx",
        8: "Bo Wren",
        9: "…",
    }
    players = [
        dict(player_sk=n, player_id=n, player_name=name, dob=MAY_DAY)
        for n, name in names.items()
    ]
    players += [
        dict(player_sk=10, player_id=10, player_name="Ada Quill"),
        dict(player_sk=11),
    ]
    actual = identities.player_identities(create_df(spark, "player", players))
    assert collect_sorted_rows(actual) == [
        *((n, 4, 4) for n in range(4, 8)),
        *((n, n, 1) for n in (8, 9, 10)),
    ]


def test_candidate_pairs_for_common_name_are_distributed_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(identities, "PAIRS_PER_TASK", 500)
    players = [
        dict(player_sk=n, player_id=n, player_name="Guest", dob=MAY_DAY)
        for n in range(90)
    ]
    pairs = identities.duplicate_player_candidates(create_df(spark, "player", players))
    actual = collect_sorted_rows(
        pairs.select("player_a", "player_b", F.spark_partition_id().alias("task"))
    )
    assert [row[:2] for row in actual] == list(combinations(range(90), 2))
    assert max(Counter(row[2] for row in actual).values()) < len(actual) / 3


def test_surrogate_key_audit_classifies_player_references(spark):
    player_refs = [(7, 1), (7, 1), (8, 1), (None, 1), (7, None), (7, 2), (None, None)]
    balls = create_df(
        spark,
        "ball_by_ball",
        [make_delivery(striker=n, strikersk=key) for n, key in player_refs],
    )
    players = create_df(spark, "player", [{"player_sk": 1, "player_id": 7}])
    assert collect_sorted_rows(
        tables.surrogate_key_audit(balls, players), "status", "row_count"
    ) == [
        ("agrees", 2),
        ("conflicts", 1),
        ("no_key", 1),
        ("recoverable", 1),
        ("unknown_key", 1),
    ]


def test_dismissals_are_deduplicated_across_team_name_variants(spark):
    second_innings = [("Wrens", 5), ("WRENS", 5), (None, 6), ("Wrens", None)]
    balls = [make_delivery(team_batting="Owls", runs_scored=3, player_out=9)]
    balls += [
        make_delivery(innings_no=2, team_batting=t, runs_scored=1, player_out=p)
        for t, p in second_innings
    ]
    match_record = dict(
        match_sk=1, match_id=1, win_type="wickets", match_winner="Wrens", win_margin=8
    )
    actual = results.result_reconciliation(
        create_df(spark, "ball_by_ball", balls),
        create_df(spark, "match_info", [match_record]),
    )
    assert collect_sorted_rows(actual) == [(1, 3, 4, "Wrens", 8, "ok")]


def test_result_reconciliation_scans_each_table_once(spark, small_dir):
    data = DataFolder(spark, small_dir)
    plan = get_final_plan(results.result_reconciliation(data.balls, data.matches))
    assert plan.count("FileScan") == 2


def test_tie_breaks_are_reconciled_with_recorded_results(spark):
    scores = {1: (4, 6), 2: (6, 4), 3: (4, 4), 4: (4,), 5: (4, 6)}
    balls = [
        make_delivery(
            match_id=match, innings_no=innings_no, team_batting=team, runs_scored=runs
        )
        for match, totals in scores.items()
        for innings_no, team, runs in zip((3, 4), ("Owls", "Wrens"), totals)
    ]
    tied_matches = [
        dict(match_sk=n, match_id=n, win_type="Tie", match_winner="Wrens")
        for n in range(1, 5)
    ]
    actual = results.tie_break_reconciliation(
        create_df(spark, "ball_by_ball", balls),
        create_df(spark, "match_info", tied_matches),
    )
    statuses = ["ok", "winner_differs", "tied_again", "incomplete", "not_a_tie"]
    assert collect_sorted_rows(actual, "match_id", "status") == list(
        zip(scores, statuses)
    )
