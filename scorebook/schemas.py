"""Explicit schemas for the five cricket tables and their two input sources.

Column order matters because CSV cells are mapped by position. The spellings ``obstructingfeild``
and ``opposit_*`` match the source exports.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def project_schema(
    schema: StructType, *names: str, **extra_columns: DataType
) -> StructType:
    """Build a schema from the named columns of ``schema``, followed by ``extra_columns``."""
    return build_schema(
        **{name: schema[name].dataType for name in names}, **extra_columns
    )


BALL_BY_BALL = build_schema(
    match_id=ID,
    over_id=INT,
    ball_id=INT,
    innings_no=INT,
    team_batting=TEXT,
    team_bowling=TEXT,
    striker_batting_position=INT,
    extra_type=TEXT,
    runs_scored=INT,
    extra_runs=INT,
    wides=INT,
    legbyes=INT,
    byes=INT,
    noballs=INT,
    penalty=INT,
    bowler_extras=INT,
    out_type=TEXT,
    caught=FLAG,
    bowled=FLAG,
    run_out=FLAG,
    lbw=FLAG,
    retired_hurt=FLAG,
    stumped=FLAG,
    caught_and_bowled=FLAG,
    hit_wicket=FLAG,
    obstructingfeild=FLAG,
    bowler_wicket=FLAG,
    match_date=DATE,
    season=INT,
    striker=ID,
    non_striker=ID,
    bowler=ID,
    player_out=ID,
    fielders=ID,
    striker_match_sk=ID,
    strikersk=ID,
    nonstriker_match_sk=ID,
    nonstriker_sk=ID,
    fielder_match_sk=ID,
    fielder_sk=ID,
    bowler_match_sk=ID,
    bowler_sk=ID,
    playerout_match_sk=ID,
    battingteam_sk=ID,
    bowlingteam_sk=ID,
    keeper_catch=FLAG,
    player_out_sk=ID,
    matchdatesk=DATE,
)

MATCH_INFO = build_schema(
    match_sk=ID,
    match_id=ID,
    team1=TEXT,
    team2=TEXT,
    match_date=DATE,
    season_year=INT,
    venue_name=TEXT,
    city_name=TEXT,
    country_name=TEXT,
    toss_winner=TEXT,
    match_winner=TEXT,
    toss_name=TEXT,
    win_type=TEXT,
    outcome_type=TEXT,
    manofmatch=TEXT,
    win_margin=INT,
    country_id=ID,
)

PLAYER = build_schema(
    player_sk=ID,
    player_id=ID,
    player_name=TEXT,
    dob=DATE,
    batting_hand=TEXT,
    bowling_skill=TEXT,
    country_name=TEXT,
)

PLAYER_MATCH = build_schema(
    player_match_sk=ID,
    playermatch_key=DecimalType(10, 2),
    match_id=ID,
    player_id=ID,
    player_name=TEXT,
    dob=DATE,
    batting_hand=TEXT,
    bowling_skill=TEXT,
    country_name=TEXT,
    role_desc=TEXT,
    player_team=TEXT,
    opposit_team=TEXT,
    season_year=INT,
    is_manofthematch=FLAG,
    age_as_on_match=INT,
    isplayers_team_won=FLAG,
    batting_status=TEXT,
    bowling_status=TEXT,
    player_captain=TEXT,
    opposit_captain=TEXT,
    player_keeper=TEXT,
    opposit_keeper=TEXT,
)

TEAM = build_schema(team_sk=ID, team_id=ID, team_name=TEXT)

# Raw, unparsed export: one row per line of each CSV file.
CSV_LINES = build_schema(
    line_id=ID, feed=TEXT, file_name=TEXT, line_no=INT, line_text=TEXT
)

# Live scoring events. Each carries the full updated record for one delivery.
BALL_FEED = build_schema(
    event_id=ID,
    match_id=ID,
    innings_no=INT,
    over_id=INT,
    ball_id=INT,
    revision=INT,
    voided=FLAG,
    event_time=TIMESTAMP,
    received_at=TIMESTAMP,
    team_batting=TEXT,
    striker=ID,
    bowler=ID,
    runs_scored=INT,
    extra_runs=INT,
    wides=INT,
    noballs=INT,
    out_type=TEXT,
    bowler_wicket=FLAG,
    player_out=ID,
    commentary=TEXT,
)

# Schemas of the tables exported as CSV, keyed by feed name.
FEEDS = {
    "ball_by_ball": BALL_BY_BALL,
    "match_info": MATCH_INFO,
    "player": PLAYER,
    "player_match": PLAYER_MATCH,
    "team": TEAM,
}

TABLES = {**FEEDS, "csv_lines": CSV_LINES, "ball_feed": BALL_FEED}

INNINGS_KEY = ["match_id", "innings_no"]
OVER_KEY = [*INNINGS_KEY, "over_id"]
DELIVERY_KEY = [*OVER_KEY, "ball_id"]


def table_name(feed: str) -> str:
    """Return the name used for a feed's files, folders, tables and views."""
    return "match" if feed == "match_info" else feed
