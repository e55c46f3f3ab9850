"""Tests for batch job output, idempotency and recovery from interruptions."""

import os
import subprocess
import sys
import uuid
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from scorebook import cli
from scorebook.jobs import marts
from scorebook.jobs.analysis import analyse
from scorebook.jobs.checked import validate_and_load, summarize_load
from scorebook.jobs.merges import CorrectedDeliveries, DeliveryHistory, PlayerRegistry
from scorebook.jobs.refresh import refresh_warehouse, initialize_histories
from scorebook.jobs.totals import BatterTotals, build_season_batches
from scorebook.jobs.warehouse import (
    Warehouse,
    check_external_freshness,
    load_feed,
    load_warehouse,
)
from scorebook.plans.transforms import filter_legal_deliveries
from scorebook.quality.deliveries import deduplicate_deliveries, quarantine_violations
from scorebook.schemas import BALL_BY_BALL, DELIVERY_KEY, FEEDS
from scorebook.sinks import files
from scorebook.sources.csv_files import feed_path, read_csv
from scorebook.sources.csv_lines import read_export, read_strict
from scorebook.sources.tables import DataFolder
from scorebook.statements import sql_statement
from tests.support.compare import (
    assert_matches_sql,
    get_final_plan,
    collect_sorted_rows,
)
from tests.support.datasets import make_delivery, create_df, read_rows


@pytest.fixture
def warehouse(tmp_path):
    return Warehouse(str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex}")


@pytest.fixture(scope="module")
def raw_dir(small_dir, tmp_path_factory):
    """Recreate the export's original CSV files, with headers, and return their directory."""
    root_dir = tmp_path_factory.mktemp("raw")
    for line in sorted(
        read_rows(small_dir, "csv_lines"), key=lambda line: line["line_no"]
    ):
        feed_dir = root_dir / feed_path(".", line["feed"])
        feed_dir.mkdir(exist_ok=True)
        with open(
            feed_dir / line["file_name"], "a", encoding="utf-8", newline=""
        ) as file:
            file.write(line["line_text"] + "\n")
    return str(root_dir)


def stop(*args, **kwargs):
    raise InterruptedError


def test_full_load_recovers_from_interruption_and_catalog_loss(
    spark, small_dir, raw_dir, warehouse, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "publish_external", stop)
        load_warehouse(spark, raw_dir, warehouse)
    unregistered_warehouse = Warehouse(
        warehouse.location, warehouse.database + "_again"
    )
    for target in (warehouse, warehouse, unregistered_warehouse):
        table_sizes = load_warehouse(spark, raw_dir, target, as_of_year=2026)
        assert_matches_sql(table_sizes, sql_statement("warehouse_full_load"), small_dir)

    catalog_tables = spark.catalog.listTables(warehouse.database)
    table_types = {
        table.name: table.tableType for table in catalog_tables if table.database
    }
    names = ("ball_by_ball", "match", "player", "player_match", "team")
    assert table_types == {
        **{f"live_{name}": "MANAGED" for name in names},
        **{f"external_{name}": "EXTERNAL" for name in names},
    }
    live_df = warehouse.read(spark, "live_ball_by_ball")
    assert_matches_sql(live_df, sql_statement("load_ball_by_ball"), small_dir)
    managed_dirs = {
        path.parent for path in Path(warehouse.location, "managed").rglob("*.parquet")
    }
    assert len(managed_dirs) == len(names)


def write_team_files(root_dir, **file_contents):
    """Create a raw data directory with the given team files, leaving other feeds empty."""
    for feed in FEEDS:
        (root_dir / feed_path(".", feed)).mkdir(parents=True)
    for name, text in file_contents.items():
        (root_dir / "team.csv" / name).write_text(text)
    return str(root_dir)


def test_loads_by_separate_processes_leave_one_managed_copy(spark, warehouse, tmp_path):
    submit_args = (
        f"--master local[2] --conf 'spark.checkpoint.dir={tmp_path / 'shared'}'"
    )
    env = {
        **os.environ,
        "PYTHONPATH": str(Path(cli.__file__).parents[1]),
        "PYSPARK_SUBMIT_ARGS": f"{submit_args} --conf spark.sql.shuffle.partitions=2 pyspark-shell",
    }
    for name in ("Owls", "Wrens"):
        input_dir = write_team_files(
            tmp_path / name, teams=f"team_sk,team_id,team_name\n1,7,{name}\n"
        )
        command = [
            sys.executable,
            "-m",
            "scorebook",
            "load",
            input_dir,
            "--warehouse",
            warehouse.location,
        ]
        subprocess.run(command, cwd=tmp_path, env=env, check=True, timeout=600)

    assert collect_sorted_rows(warehouse.read(spark, "live_team")) == [(1, 7, "Wrens")]
    assert collect_sorted_rows(warehouse.read(spark, "external_team")) == [
        (1, 7, "Owls")
    ]
    managed_dirs = {
        path.parent for path in Path(warehouse.location, "managed").rglob("*.parquet")
    }
    assert len(managed_dirs) == len(FEEDS)


def test_reordered_columns_are_flagged_and_loaded_by_name(spark, tmp_path):
    # The malformed lines are synthetic test data.
    input_dir = write_team_files(
        tmp_path / "raw",
        plain="team_sk,team_id,team_name\n1,7,Owls,surplus\n\n2,8\nNULL,9,\n",
        swapped="Team_Name,team_id,team_sk\nWrens,5,3\nLarks,n/a,4\n",
    )
    for _ in range(2):
        result = validate_and_load(spark, input_dir, str(tmp_path / "checked"))
    assert collect_sorted_rows(result.tables["team"]) == [
        ("plain", 2, 1, 7, "Owls"),
        ("plain", 5, None, 9, None),
        ("swapped", 2, 3, 5, "Wrens"),
    ]
    assert collect_sorted_rows(result.quarantine) == [
        ("team", "plain", 4, "2,8", "short", None),
        ("team", "swapped", 3, "Larks,n/a,4", "bad_cell", "team_id"),
    ]
    expected = [("team", "plain", "ok", 2, 1), ("team", "swapped", "reordered", 1, 1)]
    assert collect_sorted_rows(summarize_load(result)) == expected


def test_refresh_recovers_from_interruption(spark, warehouse, tmp_path, monkeypatch):
    seed_rows = [
        (1, 7, "Owlets"),
        (2, 7, "Owls"),
        (3, 8, "Wrens"),
        (4, 8, "Wrens"),
        (5, None, "Odd"),
    ]
    tables = {feed: create_df(spark, feed, []) for feed in FEEDS}
    initialize_histories(
        {**tables, "team": spark.createDataFrame(seed_rows, FEEDS["team"])}, warehouse
    )
    input_dir = write_team_files(
        tmp_path / "raw",
        april="team_id,team_name\n7,Early\n9,Larks\n,Keyless\n",
        may="team_id,team_sk\n7,6\n",
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "publish_live", stop)
        refresh_warehouse(spark, input_dir, warehouse, "spring")
    assert ("team", 5, 13) in collect_sorted_rows(
        refresh_warehouse(spark, input_dir, warehouse, "spring")
    )
    teams = collect_sorted_rows(warehouse.read(spark, "live_team"))
    assert teams == [(None, 9, "Larks"), *seed_rows[2:], (6, 7, "Owls")]
    quarantined_df = spark.read.parquet(warehouse.folder("set_aside", "spring/team"))
    assert collect_sorted_rows(quarantined_df, "file_name", "line_no", "team_name") == [
        ("april", 4, "Keyless")
    ]


def test_load_replaces_external_table_only_when_requested(spark, warehouse):
    def load_and_count(num_teams, **options):
        teams = create_df(
            spark, "team", [{"team_id": team_id} for team_id in range(num_teams)]
        )
        return [
            df.count() for df in load_feed("team", teams, warehouse, **options).values()
        ]

    assert [
        load_and_count(1),
        load_and_count(2),
        load_and_count(3, replace_external=True),
    ] == [[1, 1, 1], [2, 2, 1], [3, 3, 3]]


def test_detects_stale_external_tables(spark, raw_dir, warehouse):
    def get_stale_tables():
        return collect_sorted_rows(
            check_external_freshness(spark, warehouse).filter("NOT is_current")
        )

    load_warehouse(spark, raw_dir, warehouse)
    teams = read_csv(spark, feed_path(raw_dir, "team"), "team")
    renamed_df = teams.withColumn("team_name", F.reverse("team_name"))
    row_count = teams.count()
    load_feed("team", renamed_df, warehouse)
    assert get_stale_tables() == [("team", row_count, row_count, False)]
    load_feed("team", renamed_df, warehouse, replace_external=True)
    assert get_stale_tables() == []


def test_analysis_creates_only_temp_views(spark, small_dir):
    lines = read_export(spark, small_dir)
    analyse({feed: read_strict(lines, feed) for feed in FEEDS}, as_of_year=2026)
    assert all(table.isTemporary for table in spark.catalog.listTables())
    assert_matches_sql(
        spark.sql("SELECT * FROM match"), sql_statement("load_match"), small_dir
    )


def test_enriched_deliveries_are_partitioned_by_season(spark, odd_dir, tmp_path):
    for _ in range(2):
        published_df = marts.publish_enriched_deliveries(
            DataFolder(spark, odd_dir).balls, str(tmp_path)
        )
    assert_matches_sql(published_df, sql_statement("enriched_deliveries"), odd_dir)
    partition_df = spark.read.parquet(f"{tmp_path}/season=2020")
    assert partition_df.count() == published_df.filter("season = 2020").count() > 0


def test_wide_table_is_unchanged_when_dimensions_exceed_broadcast_threshold(
    spark, settings, odd_dir, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(marts, "BROADCAST_BYTES", 100)
    data = DataFolder(spark, odd_dir)
    wide_df = marts.with_details(data.balls, data.matches, data.players, data.sheets)
    wide_df = wide_df.select(
        *DELIVERY_KEY, "striker", "bowler", "runs_scored", *marts.DETAILS
    )
    assert "Broadcast" not in get_final_plan(wide_df)
    assert_matches_sql(wide_df, sql_statement("delivery_wide_table"), odd_dir)


def test_wide_table_raises_on_row_count_mismatch(
    spark, small_dir, tmp_path, monkeypatch
):
    data = DataFolder(spark, small_dir)
    monkeypatch.setattr(
        marts, "with_details", lambda balls, *dimensions: balls.limit(5)
    )
    with pytest.raises(RuntimeError, match="5 rows instead of"):
        marts.publish_wide_table(
            data.balls, data.matches, data.players, data.sheets, str(tmp_path)
        )


def test_deduplication_and_quarantine_preserve_full_rows(spark, tmp_path):
    balls = create_df(
        spark,
        "ball_by_ball",
        [
            make_delivery(runs_scored=4),
            make_delivery(runs_scored=1, bowler=8),
            make_delivery(runs_scored=1, bowler=8),
            make_delivery(over_id=None, runs_scored=9),
        ],
    )
    deduped_df = deduplicate_deliveries(balls, str(tmp_path / "clean"))
    assert deduped_df.columns == [*BALL_BY_BALL.names, "copies", "versions"]
    assert collect_sorted_rows(
        deduped_df, "runs_scored", "bowler", "copies", "versions"
    ) == [(1, 8, 3, 2)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/clean/quarantine"), "runs_scored"
    ) == [(9,)]

    quarantine_violations(balls, str(tmp_path / "rules"))
    violations_df = spark.read.parquet(f"{tmp_path}/rules")
    assert violations_df.columns == [*BALL_BY_BALL.names, "broken_rules"]
    assert collect_sorted_rows(violations_df, "broken_rules") == [
        (["missing_key", "runs_range"],)
    ]


def test_repeated_player_merge_leaves_values_unchanged(spark, tmp_path):
    dob = date(1990, 1, 1)
    attributes = {"player_name": "Old", "dob": dob}
    seed_rows = [{"player_sk": n, "player_id": n, **attributes} for n in (1, 2, 3)]
    updates = [
        (1, 1, "Early"),
        (2, 1, "New"),
        (3, 2, None),
        (4, 5000, "Fresh"),
        (5, None, "No id"),
    ]
    updates_df = create_df(
        spark,
        "player",
        [{"player_sk": s, "player_id": p, "player_name": n} for s, p, n in updates],
    ).withColumnRenamed("player_sk", "line_id")
    registry = PlayerRegistry(spark, str(tmp_path))
    registry.seed(create_df(spark, "player", seed_rows))

    expected_rows = [
        (1, "New", dob),
        (2, "Old", dob),
        (3, "Old", dob),
        (5000, "Fresh", None),
    ]
    actions_by_load = {
        "first": ["updated", "unchanged", "unchanged", "inserted"],
        "again": ["unchanged"] * 4,
    }
    for load_id, actions in actions_by_load.items():
        registry.merge(updates_df, load_id)
        actual = collect_sorted_rows(
            registry.read(), "player_id", "player_name", "dob", "action"
        )
        assert actual == [(*row, action) for row, action in zip(expected_rows, actions)]


def test_player_merge_writes_only_incoming_players(spark, tmp_path):
    registry = PlayerRegistry(spark, str(tmp_path))
    registry.seed(
        create_df(
            spark, "player", [{"player_sk": n, "player_id": n} for n in range(300)]
        )
    )
    files_before = set(registry.read().inputFiles())
    updates_df = create_df(spark, "player", [{"player_id": 7, "player_name": "Named"}])
    registry.merge(updates_df.withColumn("line_id", F.lit(1)), "load")
    files_after = set(registry.read().inputFiles())
    assert (
        files_before < files_after
        and spark.read.parquet(*(files_after - files_before)).count() == 1
    )
    assert registry.read().count() == 300


def test_replayed_player_load_does_not_overwrite_later_load(spark, tmp_path):
    registry = PlayerRegistry(spark, str(tmp_path))
    for load_id in "ABA":
        updates_df = create_df(
            spark, "player", [{"player_id": 1, "player_name": load_id}]
        )
        registry.merge(updates_df.withColumn("line_id", F.lit(1)), load_id)
    assert collect_sorted_rows(registry.read(), "player_name") == [("B",)]


def test_sparse_updates_preserve_base_files_until_compaction(spark, tmp_path):
    match_ids = range(0, 4096, 1024)
    seed_df = create_df(
        spark,
        "ball_by_ball",
        [make_delivery(match_id=m + n) for m in match_ids for n in (0, 1)],
    )
    history = DeliveryHistory(spark, str(tmp_path / "history"))
    corrected = CorrectedDeliveries(spark, str(tmp_path / "corrected"))
    for target, apply_changes, table_name in (
        (history, history.replace_matches, "ball_by_ball"),
        (corrected, corrected.merge, "ball_feed"),
    ):
        target.seed(seed_df)
        base_files = set(target.read().inputFiles())
        for runs in (4, 6):
            event_fields = {"event_id": runs, "revision": runs, "voided": False}
            changes = [
                make_delivery(match_id=m, runs_scored=runs, **event_fields)
                for m in match_ids
            ]
            apply_changes(create_df(spark, table_name, changes), f"load {runs}")
        assert base_files < set(target.read().inputFiles())
        merged_rows = collect_sorted_rows(
            target.read(), "match_id", "runs_scored", "origin"
        )
        assert [row[1] for row in merged_rows] == [6, 0] * len(match_ids)
        target.table.compact(most_pieces=1)
        assert len(target.read().inputFiles()) == len(match_ids)
        assert (
            collect_sorted_rows(target.read(), "match_id", "runs_scored", "origin")
            == merged_rows
        )


def test_replace_matches_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    def create_deliveries(*match_runs):
        return create_df(
            spark,
            "ball_by_ball",
            [make_delivery(match_id=m, runs_scored=r) for m, r in match_runs],
        )

    history = DeliveryHistory(spark, str(tmp_path))
    history.seed(create_deliveries((1, 1), (2, 1), (2, 1), (None, 1), (9000, 1)))
    before = collect_sorted_rows(history.match_summary())
    updates_df = create_deliveries((2, 6), (3, 4), (3, 4), (None, 2))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create_version", stop)
        history.replace_matches(updates_df, "april")
    assert collect_sorted_rows(history.match_summary()) == before

    for _ in range(2):
        DeliveryHistory(spark, str(tmp_path)).replace_matches(updates_df, "april")
        assert collect_sorted_rows(history.match_summary()) == [
            (None, "kept", 1, 1),
            (1, "kept", 1, 1),
            (2, "replaced", 1, 6),
            (3, "added", 2, 8),
            (9000, "kept", 1, 1),
        ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/set_aside/april"), "runs_scored"
    ) == [(2,)]


def test_merge_handles_out_of_order_and_duplicate_corrections(spark, odd_dir, tmp_path):
    data = DataFolder(spark, odd_dir)
    feed = data.table("ball_feed")
    table = CorrectedDeliveries(spark, str(tmp_path))
    table.seed(data.balls)
    for predicate in ("revision > 0", "revision = 0", "revision >= 0"):
        table.merge(feed.filter(predicate), predicate)
    columns = ["striker", "bowler", "runs_scored", "extra_runs", "player_out", "origin"]
    actual = table.read().select(
        "match_id", "innings_no", "over_id", "ball_id", *columns
    )
    assert_matches_sql(actual, sql_statement("apply_feed_corrections"), odd_dir)


def test_season_loads_are_incremental_and_idempotent(spark, odd_dir, tmp_path):
    deliveries = filter_legal_deliveries(DataFolder(spark, odd_dir).balls)
    is_early = F.col("season").eqNullSafe(2018)
    early_batches, later_batches = (
        build_season_batches(deliveries.filter(predicate))
        for predicate in (is_early, ~is_early)
    )
    assert BatterTotals(spark, str(tmp_path)).add_season(2018, early_batches[2018])

    totals = BatterTotals(spark, str(tmp_path))
    assert not totals.add_season(2018, early_batches[2018])
    assert totals.catch_up(later_batches, max_loads=2) == [2019, 2020]
    assert totals.catch_up(later_batches) == [2021, 2022, 2023, None]
    assert_matches_sql(
        totals.read(), sql_statement("incremental_batter_totals"), odd_dir
    )


def test_cli_commands(spark, small_dir, raw_dir, warehouse, tmp_path, capsys):
    def run_cli(*argv):
        cli.main(argv)
        return capsys.readouterr().out

    warehouse_args = (
        "--warehouse",
        warehouse.location,
        "--database",
        warehouse.database,
    )
    assert "Career batting records" in run_cli("list")
    assert "wins" in run_cli(
        "load", raw_dir, *warehouse_args, "--reports", "--legacy-forms"
    )
    assert run_cli("verify", *warehouse_args).count("true") == len(FEEDS)
    new_db_args = (
        "--warehouse",
        warehouse.location,
        "--database",
        f"{warehouse.database}_later",
    )
    assert "running_total_runs" in run_cli(
        "show", "external_ball_by_ball", *new_db_args
    )
    counts_match_sql = "SELECT count(*) = (SELECT count(*) FROM external_team) AND count(*) > 0 FROM live_team"
    assert "true" in run_cli("sql", counts_match_sql, *new_db_args)
    assert spark.catalog.currentDatabase() == "default"
    assert "toss_win_record" in run_cli("report", small_dir, *warehouse_args)
    charts_df = spark.read.parquet(warehouse.folder("reports", "charts"))
    assert_matches_sql(charts_df, sql_statement("report_chart_data"), small_dir)
    styles_sql = "SELECT batting_style FROM player"
    assert "Right-Handed" in run_cli("analyse", raw_dir, "--sql", styles_sql)
    run_cli("run", "head_to_head", small_dir, "--output", str(tmp_path / "out"))
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert_matches_sql(output_df, sql_statement("head_to_head"), small_dir)


@pytest.mark.parametrize(
    "command",
    [("update", "matches", "--load", "april"), ("stream", "alerts")],
    ids=lambda c: c[0],
)
def test_commands_with_location_are_idempotent(
    spark, small_dir, tmp_path, capsys, command
):
    outputs = []
    for _ in range(2):
        cli.main([*command, small_dir, "--location", str(tmp_path), "--rows", "1000"])
        outputs.append(sorted(capsys.readouterr().out.splitlines()))
    assert outputs[0] == outputs[1] and len(outputs[0]) > 20
