"""Test captain, bowler, team, batting position and scorer statistics on hand-computed cases."""

from datetime import UTC, datetime, timedelta

from scorebook.plans import conditions, corrected, players, teams
from scorebook.quality.scorers import feed_health
from tests.support.compare import collect_sorted_rows
from tests.support.datasets import make_delivery, create_df

GAMES = [
    dict(
        team1="Owls",
        team2="Wrens",
        match_winner="Owls",
        toss_winner="Owls",
        toss_name="Bat",
    ),
    dict(
        team1="Owls",
        team2="Wrens",
        match_winner="Wrens",
        toss_winner="Owls",
        toss_name="field",
    ),
    dict(
        team1="Wrens",
        team2="Owls",
        match_winner="Wrens",
        toss_winner="Wrens",
        toss_name="bat",
    ),
    dict(team1="Wrens", team2="Owls"),
]
MATCHES = [
    dict(match_sk=n, match_id=n, **game) for n, game in enumerate(GAMES, start=1)
]


def test_captain_records_counts_only_matches_as_captain(spark):
    roles = {1: "Captain", 2: "CaptainKeeper", 3: "Keeper", 4: "Captain"}
    sheets = [
        dict(
            player_match_sk=n,
            match_id=n,
            player_id=9,
            player_team="OWLS ",
            role_desc=role,
        )
        for n, role in roles.items()
    ]
    input_dfs = create_df(spark, "player_match", sheets), create_df(
        spark, "match_info", MATCHES
    )
    assert collect_sorted_rows(teams.captain_records(*input_dfs)) == [
        (9, 3, 1, 1, 1, 2, 1, 1, 0.5)
    ]


def test_home_advantage_counts_only_decided_matches(spark):
    actual = conditions.home_advantage(create_df(spark, "match_info", MATCHES))
    assert collect_sorted_rows(actual) == [
        ("Owls", 2, 1, 1, 0, 0.5),
        ("Wrens", 1, 1, 2, 1, 0.5),
    ]


def test_career_bowling_aggregates_stats_excluding_tie_breaks(spark):
    maiden = [
        make_delivery(ball_id=n, bowler=3, bowler_wicket=n == 1, extra_runs=1)
        for n in range(1, 7)
    ]
    spell = [
        make_delivery(match_id=2, ball_id=n, bowler=3, bowler_wicket=True)
        for n in range(1, 6)
    ]
    spell += [
        make_delivery(match_id=2, bowler=3, runs_scored=4),
        make_delivery(match_id=2, bowler=3, wides=2),
    ]
    tie_break = [make_delivery(innings_no=3, bowler=3, runs_scored=6)]
    actual = players.career_bowling(
        create_df(spark, "ball_by_ball", maiden + spell + tie_break)
    )
    assert collect_sorted_rows(actual) == [(3, 2, 12, 6, 6, 1, 1, 5, 6, 1.0, 3.0, 2.0)]


def test_extras_by_team_resolves_team_ids_to_names(spark):
    team_rows = [
        dict(team_sk=n, team_id=7, team_name=name)
        for n, name in enumerate(["Owls", "Owls CC"])
    ]
    balls = [
        make_delivery(season=2020, team_bowling="7", wides=2, extra_runs=2),
        make_delivery(
            season=2020, team_bowling="OWLS ", match_id=2, byes=1, extra_runs=1
        ),
        make_delivery(season=2020, team_bowling="Owls", match_id=2, runs_scored=3),
    ]
    actual = teams.extras_by_team(
        create_df(spark, "ball_by_ball", balls),
        create_df(spark, "match_info", MATCHES),
        create_df(spark, "team", team_rows),
    )
    assert collect_sorted_rows(actual) == [(2020, "owls", 2, 2, 0, 1, 0, 0, 9.0, 0.5)]


def test_batting_position_profile_aggregates_stats_per_position(spark):
    def make_delivery_at(position, **overrides):
        return make_delivery(
            season=2020,
            striker_batting_position=position,
            striker=position,
            **overrides
        )

    balls = [
        make_delivery_at(1, runs_scored=6),
        make_delivery_at(1, player_out=1),
        make_delivery_at(1, wides=1),
    ]
    balls += [
        make_delivery_at(2, runs_scored=2, player_out=1),
        make_delivery_at(12, runs_scored=4),
    ]
    assert collect_sorted_rows(
        corrected.batting_position_profile(create_df(spark, "ball_by_ball", balls))
    ) == [
        (2020, 1, 2, 6, 1, 1, 300.0, 6.0, 0.75),
        (2020, 2, 1, 2, 0, 0, 200.0, None, 0.25),
    ]


def test_feed_health_reports_metrics_per_match(spark):
    event_time = datetime(2025, 4, 6, 12, tzinfo=UTC)

    def make_message(event_id, delay_seconds, **overrides):
        timestamps = {
            "event_time": event_time,
            "received_at": event_time + timedelta(seconds=delay_seconds),
        }
        return make_delivery(
            **{
                "event_id": event_id,
                "revision": 0,
                "voided": False,
                **timestamps,
                **overrides,
            }
        )

    feed = [
        *[make_message(1, 600)] * 3,
        make_message(2, 601, revision=1, voided=True),
        make_message(3, -1),
    ]
    feed += [make_message(4, 0, event_time=None, revision=2)]
    assert collect_sorted_rows(feed_health(create_df(spark, "ball_feed", feed))) == [
        (1, 4, 2, 2, 1, 1, 1, 1, 601)
    ]
