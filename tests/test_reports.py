"""Test transforms and standard reports against hand-computed results for two matches."""

from datetime import date

import pytest

from scorebook.jobs.reporting import build_standard_reports
from scorebook.plans import corrected, queries, reports, transforms
from tests.support.compare import get_final_plan, collect_sorted_rows
from tests.support.datasets import make_delivery, create_df


def test_running_total_is_end_of_over_total(spark):
    over_runs = [(None, 1), (1, 4), (1, 2), (2, 6), (2, None), (3, None)]
    balls = [make_delivery(over_id=over, runs_scored=runs) for over, runs in over_runs]
    balls += [make_delivery(wides=1, runs_scored=9), make_delivery(noballs=None)]
    balls.append(make_delivery(match_id=None, runs_scored=None))
    actual = transforms.transform_deliveries(create_df(spark, "ball_by_ball", balls))
    totals = [total for (total,) in collect_sorted_rows(actual, "running_total_runs")]
    assert totals == [None, 1, 7, 7, 13, 13, 13]


def test_high_impact_requires_wicket_or_more_than_six_runs(spark):
    cases = [
        (6, 0, False),
        (2, 0, True),
        (6, 1, False),
        (None, 7, None),
        (None, 0, True),
    ]
    balls = [
        make_delivery(
            ball_id=ball_id, runs_scored=runs, extra_runs=extras, bowler_wicket=wicket
        )
        for ball_id, (runs, extras, wicket) in enumerate(cases)
    ]
    actual = transforms.transform_deliveries(create_df(spark, "ball_by_ball", balls))
    flags = [flag for _, flag in collect_sorted_rows(actual, "ball_id", "high_impact")]
    assert flags == [False, True, True, False, True]


def test_transform_matches_derives_margin_category_and_toss_result(spark):
    matches = [{"win_margin": margin} for margin in (None, 49, 50, 99)]
    winners = {"toss_winner": "A", "match_winner": "A"}
    matches.append({"win_margin": 100, "match_date": date(2020, 2, 29), **winners})
    actual = transforms.transform_matches(create_df(spark, "match_info", matches))
    assert [
        row[1:]
        for row in collect_sorted_rows(actual, "win_margin", *actual.columns[-5:])
    ] == [
        *(
            (None, None, None, category, "No")
            for category in ("low", "low", "medium", "medium")
        ),
        (2020, 2, 29, "high", "Yes"),
    ]


def test_transform_players_cleans_names_and_fills_nulls(spark):
    players = [
        {"player_name": " R. Quillé (IV)", "batting_hand": "Left-hand bat"},
        {"player_name": "Ωψ", "batting_hand": "left x", "bowling_skill": "NULL"},
        {},
    ]
    actual = transforms.transform_players(create_df(spark, "player", players))
    assert collect_sorted_rows(
        actual, "player_name", "batting_hand", "bowling_skill", "batting_style"
    ) == [
        (None, "unknown", "unknown", "Right-Handed"),
        ("", "left x", "NULL", "Right-Handed"),
        (" r quill iv", "Left-hand bat", "unknown", "Left-Handed"),
    ]


def test_years_since_debut_uses_current_year_by_default(spark):
    sheets = create_df(
        spark, "player_match", [{"season_year": 2020, "age_as_on_match": 35}, {}]
    )
    columns = ("years_since_debut", "veteran_status")
    assert collect_sorted_rows(transforms.transform_sheets(sheets, 2026), *columns) == [
        (None, "Non-Veteran"),
        (6, "Veteran"),
    ]
    years = collect_sorted_rows(transforms.transform_sheets(sheets), *columns)[1][0]
    assert years == spark.sql("SELECT year(current_date()) - 2020").first()[0]


@pytest.fixture(scope="module")
def tables(spark):
    """Return the transformed tables for two matches, keyed by feed name.

    Players 1 and 2 have the same cleaned name, player 4 is missing from the team sheets, and
    player 1 is duplicated on the team sheet for match 1.
    """
    owls = {"team_batting": "Owls"}
    wrens = {"team_batting": "Wrens", "innings_no": 2}
    caught = {"bowler_wicket": True, "out_type": "caught"}
    balls = [
        make_delivery(
            **owls, striker=1, striker_batting_position=3, bowler=3, runs_scored=4
        ),
        make_delivery(
            **owls,
            striker=2,
            striker_batting_position=1,
            bowler=3,
            runs_scored=1,
            over_id=7
        ),
        make_delivery(
            **owls, striker=2, striker_batting_position=1, bowler=3, **caught
        ),
        make_delivery(
            **owls,
            striker=1,
            striker_batting_position=3,
            bowler=3,
            wides=1,
            out_type="stumped"
        ),
        make_delivery(
            **wrens, striker=3, striker_batting_position=1, bowler=2, runs_scored=6
        ),
        make_delivery(
            **wrens,
            striker=4,
            striker_batting_position=2,
            bowler=2,
            runs_scored=2,
            over_id=None
        ),
        make_delivery(
            **owls,
            match_id=2,
            striker=2,
            striker_batting_position=1,
            bowler=3,
            runs_scored=3
        ),
    ]
    base_match = {
        "team1": "Owls",
        "team2": "Wrens",
        "venue_name": "Park",
        "toss_winner": "Owls",
    }
    sheet_rows = [
        (1, 1, "Owls"),
        (1, 1, "Owls"),
        (1, 2, "Owls"),
        (1, 3, "Wrens"),
        (2, 2, "Owls"),
    ]
    rows_by_feed = {
        "ball_by_ball": balls,
        "match_info": [
            dict(
                base_match,
                match_id=1,
                season_year=2020,
                toss_name="bat",
                match_winner="Owls",
            ),
            dict(base_match, match_id=2, season_year=2021, toss_name="field"),
        ],
        "player": [
            {"player_id": player_id, "player_name": name}
            for player_id, name in enumerate(["A. Fen", "A Fen", "Bo", "Cy"], start=1)
        ],
        "player_match": [
            {"match_id": m, "player_id": p, "player_team": t} for m, p, t in sheet_rows
        ],
        "team": [{"team_name": "Owls"}, {"team_name": "Wrens"}],
    }
    return {
        feed: transforms.transform_feed(
            feed, create_df(spark, feed, rows_by_feed[feed])
        )
        for feed in rows_by_feed
    }


def test_standard_reports_return_expected_rows(tables):
    actual = {name: df.collect() for name, df in build_standard_reports(tables).items()}
    assert actual == {
        "match_runs_by_batting_position": [
            (1, None, "Wrens", "a fen", 8),
            (1, None, "Owls", "bo", 4),
            (2, None, "Owls", "a fen", 3),
            (1, None, "Owls", "a fen", 1),
        ],
        "season_runs_by_batting_position": [("a fen", 2020, 16), ("bo", 2020, 4)],
        "powerplay_economy": [("bo", 2.0, 2), ("a fen", 6.0, 1)],
        "toss_outcomes": [
            (1, "Owls", "bat", "Owls", "Won"),
            (2, "Owls", "field", None, "Lost"),
        ],
        "runs_in_wins": [("a fen", 2.25, 4)],
        "scores_by_venue": [("Park", 8.0, 13)],
        "dismissal_frequency": [("caught", 1)],
        "toss_win_record": [("Owls", 2, 1)],
    }


def test_report_options(tables):
    deliveries = tables["ball_by_ball"]
    sheets = tables["player_match"]
    players = tables["player"]
    runs_by_striker = reports.player_runs_per_season(
        deliveries, tables["match_info"], sheets, players
    )
    assert list(map(tuple, runs_by_striker.collect())) == [
        ("a fen", 2020, 9),
        ("bo", 2020, 6),
        ("a fen", 2021, 3),
    ]
    extended_powerplay = reports.powerplay_economy(
        deliveries, sheets, players, max_over=7, min_balls=2
    )
    assert collect_sorted_rows(extended_powerplay) == [("bo", 5 / 3, 3)]
    corrected_wickets = corrected.powerplay_wickets(deliveries, sheets, players)
    assert collect_sorted_rows(corrected_wickets) == [("a fen", 6.0, 0), ("bo", 2.0, 1)]


def test_report_scan_prunes_columns_and_pushes_down_filters(spark, settings, small_dir):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(queries.dismissal_frequency(spark, small_dir))
    assert "ReadSchema: struct<wides:int,noballs:int,out_type:string>" in plan
    assert "EqualTo(wides,0), EqualTo(noballs,0), IsNotNull(out_type)" in plan


def test_unused_running_total_is_pruned_from_plan(tables):
    plan = get_final_plan(reports.dismissal_frequency(tables["ball_by_ball"]))
    assert "Window" not in plan and "Join" not in plan


@pytest.mark.parametrize(
    "chart", [queries.most_economical_bowlers, queries.top_scorers_in_wins]
)
def test_chart_queries_avoid_global_sort(spark, small_dir, chart):
    plan = get_final_plan(chart(spark, small_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
    assert "Python" not in plan


def test_top_scorer_per_season_applies_window_group_limit_before_shuffle(
    spark, small_dir
):
    assert ", 1, Partial" in get_final_plan(
        queries.top_scorer_per_season(spark, small_dir)
    )
