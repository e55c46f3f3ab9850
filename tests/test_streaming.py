"""Tests that streaming jobs match batch results across out-of-order input, restarts and replays."""

from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from scorebook.sinks import files
from scorebook.sources.tables import DataFolder
from scorebook.statements import sql_statement
from scorebook.streaming.ingest import DeliveryIngest, file_summary
from scorebook.streaming.job import IncrementalStreamJob
from scorebook.streaming.leaders import SeasonRunLeaders
from scorebook.streaming.messages import deduplicate_within_arrow_batches
from scorebook.streaming.monitors import (
    CorrectionPairs,
    HighImpactAlerts,
    PlaySessions,
    ScoringWindows,
)
from scorebook.streaming.queries import stream_chase_odds
from scorebook.streaming.scoreboard import LiveChaseOdds, LiveScoreboard
from tests.support.compare import assert_matches_sql, collect_sorted_rows, sql_to_pandas
from tests.support.datasets import (
    create_arrow_table,
    make_delivery,
    create_df,
    read_rows,
)

JOBS = {
    "stream_csv_ingest": DeliveryIngest,
    "stream_live_scoreboard": LiveScoreboard,
    "stream_high_impact_alerts": HighImpactAlerts,
    "stream_scoring_windows": ScoringWindows,
    "stream_play_sessions": PlaySessions,
    "stream_correction_pairs": CorrectionPairs,
    "stream_season_run_leaders": SeasonRunLeaders,
}
MIDNIGHT = datetime(2025, 4, 6, tzinfo=UTC)


class FileStreamSource:
    """A Parquet streaming source where each added file is read as a separate micro-batch."""

    def __init__(self, spark, folder, table):
        self.data = DataFolder(spark, str(folder))
        self.table = table
        self.folder = folder / f"{table}.parquet"
        self.folder.mkdir()

    def receive(self, rows):
        filename = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(create_arrow_table(self.table, rows), self.folder / filename)
        return self.data.stream(self.table, files_per_batch=1)


def create_job(name, data, folder):
    extra_args = (
        [data.players] if JOBS[name] in (HighImpactAlerts, SeasonRunLeaders) else []
    )
    return JOBS[name](data.spark, str(folder / "job"), *extra_args)


def make_event(event_id, seconds, **overrides):
    event_time = MIDNIGHT + timedelta(seconds=seconds)
    metadata = {
        "event_id": event_id,
        "event_time": event_time,
        "received_at": event_time,
    }
    return make_delivery(**{**metadata, "revision": 0, "voided": False, **overrides})


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_batches_match_sql_after_restart_and_replay(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(IncrementalStreamJob, "most_pieces", 1)
    table = JOBS[name].source
    rows = read_rows(odd_dir, table)
    source = FileStreamSource(spark, tmp_path, table)

    def run_job(stream_df):
        return create_job(name, DataFolder(spark, odd_dir), tmp_path).catch_up(
            stream_df
        )

    source.receive(rows[2::3])
    run_job(source.receive(rows[0::3]))

    # Simulate a crash after the batch was processed but before Spark wrote its commit log entry.
    for commit_file in (tmp_path / "job/checkpoint/commits").glob("*1*"):
        commit_file.unlink()
    result_df = run_job(source.receive(rows[1::3]))
    if JOBS[name] is DeliveryIngest:
        result_df = file_summary(result_df)
    assert_matches_sql(result_df, sql_statement(name), odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "stream_live_scoreboard",
        "stream_scoring_windows",
        "stream_correction_pairs",
        "stream_season_run_leaders",
    ],
)
def test_recovers_from_failure_between_state_and_result_commits(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    job = create_job(name, DataFolder(spark, odd_dir), tmp_path)
    rows = read_rows(odd_dir, job.source)
    source = FileStreamSource(spark, tmp_path, job.source)
    job.catch_up(source.receive(rows[::2]))
    original_create_version = files.create_version

    def fail_on_result_commit(session, folder, *args):
        if "/result/" in folder:
            raise InterruptedError
        original_create_version(session, folder, *args)

    stream_df = source.receive(rows[1::2])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "create_version", fail_on_result_commit)
        job.catch_up(stream_df)
    assert_matches_sql(job.catch_up(stream_df), sql_statement(name), odd_dir)


@pytest.mark.parametrize(
    "job_class, written", [(LiveScoreboard, 1), (ScoringWindows, 2), (PlaySessions, 1)]
)
def test_small_batch_writes_only_changed_rows(spark, tmp_path, job_class, written):
    job = job_class(spark, str(tmp_path / "job"))
    source = FileStreamSource(spark, tmp_path, "ball_feed")
    job.catch_up(source.receive([make_event(n, 0, match_id=n) for n in range(500)]))
    files_before = set(job.result.read().inputFiles())
    job.catch_up(source.receive([make_event(900, 1, ball_id=2)]))
    files_after = set(job.result.read().inputFiles())
    assert (
        files_before < files_after
        and spark.read.parquet(*(files_after - files_before)).count() == written
    )


def test_hot_key_is_deduplicated_within_partitions_before_shuffle(spark):
    skewed_df = spark.range(0, 30_000, 1, 4).selectExpr(
        "if(id % 3 = 0, -1, id) AS event_id"
    )
    deduplicated_rows = collect_sorted_rows(deduplicate_within_arrow_batches(skewed_df))
    assert deduplicated_rows == [(-1,)] * 4 + [(n,) for n in range(30_000) if n % 3]


def test_late_event_merges_two_sessions(spark, tmp_path):
    job = PlaySessions(spark, str(tmp_path / "job"))
    source = FileStreamSource(spark, tmp_path, "ball_feed")
    initial_events = [make_event(1, -300), make_event(2, 300), make_event(3, 600.001)]
    assert collect_sorted_rows(
        job.catch_up(source.receive(initial_events)), "messages"
    ) == [(1,), (1,), (1,)]
    assert collect_sorted_rows(
        job.catch_up(source.receive([make_event(4, 0)])), "messages"
    ) == [(1,), (3,)]


def test_correction_pairs_use_inclusive_thirty_minute_window_across_midnight(
    spark, tmp_path
):
    job = CorrectionPairs(spark, str(tmp_path / "job"))
    source = FileStreamSource(spark, tmp_path, "ball_feed")
    corrections = [
        make_event(2, 900, revision=1, runs_scored=6),
        make_event(3, 900.001, revision=2),
        make_event(4, -899.5, revision=3, voided=True, runs_scored=1),
        make_event(5, -901, revision=1),
    ]
    assert job.catch_up(source.receive(corrections)).isEmpty()
    pairs_df = job.catch_up(source.receive([make_event(1, -900, runs_scored=4)]))
    assert collect_sorted_rows(pairs_df) == [
        (1, 2, 1, 1800, False, 2),
        (1, 4, 1, 0, True, -4),
    ]


def test_voided_delivery_stays_off_scoreboard_when_original_is_replayed(
    spark, tmp_path
):
    job = LiveScoreboard(spark, str(tmp_path / "job"))
    source = FileStreamSource(spark, tmp_path, "ball_feed")
    original_event = make_event(1, 0, runs_scored=4)
    assert collect_sorted_rows(job.catch_up(source.receive([original_event]))) == [
        (1, 1, 4, 0, 1, 1)
    ]
    source.receive([make_event(2, 5, revision=1, voided=True)])
    assert job.catch_up(source.receive([original_event])).isEmpty()


def test_live_odds_cover_every_completed_over_in_any_arrival_order(
    spark, odd_dir, tmp_path
):
    history_df = DataFolder(spark, odd_dir).balls
    location = str(tmp_path / "job")
    rows = read_rows(odd_dir, "ball_feed")
    source = FileStreamSource(spark, tmp_path, "ball_feed")
    for batch in (rows[1::2], rows[::2]):
        odds_df = LiveChaseOdds.trained_on(history_df, location).catch_up(
            source.receive(batch)
        )
    assert_matches_sql(
        odds_df.drop("win_probability"), sql_statement("live_chase_states"), odd_dir
    )
    assert (
        odds_df.where("win_probability BETWEEN 0 AND 1").count() == odds_df.count() > 0
    )
    assert files.get_latest_version(spark, f"{location}/model") == 1


def test_corrections_to_completed_match_produce_no_odds(spark, tmp_path):
    history_df = create_df(spark, "ball_by_ball", [make_delivery(match_id=1)])
    deliveries = [
        dict(runs_scored=4),
        dict(innings_no=2),
        dict(innings_no=2, over_id=2),
    ]
    events = [
        make_event(10 * match_id + index, index, match_id=match_id, **overrides)
        for match_id in (1, 2)
        for index, overrides in enumerate(deliveries)
    ]
    job = LiveChaseOdds.trained_on(history_df, str(tmp_path / "job"))
    odds_df = job.catch_up(
        FileStreamSource(spark, tmp_path, "ball_feed").receive(events)
    )
    assert collect_sorted_rows(odds_df, "match_id", "over_id", "runs_needed") == [
        (2, 1, 5)
    ]


def test_live_odds_beat_baseline_brier_score(spark, medium_dir):
    outcomes_pdf = sql_to_pandas(
        f"""SELECT match_id,
                   sum(score) FILTER (innings_no = 2) > sum(score) FILTER (innings_no = 1) AS won
            FROM ({sql_statement("stream_live_scoreboard")}) GROUP BY ALL""",
        medium_dir,
    )
    odds_pdf = stream_chase_odds(spark, medium_dir).toPandas().merge(outcomes_pdf)
    labels = odds_pdf.won.astype(float)
    assert ((odds_pdf.win_probability - labels) ** 2).mean() <= 0.85 * labels.var(
        ddof=0
    )


def test_running_job_picks_up_new_files(spark, tmp_path):
    job = ScoringWindows(spark, str(tmp_path / "job"))
    source = FileStreamSource(spark, tmp_path, "ball_feed")
    query = job.start(
        source.receive([make_event(1, 0, runs_scored=2)]), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        source.receive([make_event(2, 299, received_at=MIDNIGHT + timedelta(days=3))])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.read(), "messages", "runs", "late_messages") == [
        (1, 2, 1),
        (1, 2, 1),
    ]
