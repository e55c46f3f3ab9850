"""Test the optimisations that keep disk and memory usage of large jobs proportional to input size."""

import gzip
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from scorebook.jobs import marts
from scorebook.jobs.merges import CorrectedDeliveries, DeliveryHistory
from scorebook.jobs.reporting import publish_and_report
from scorebook.jobs.warehouse import Warehouse, load_feed
from scorebook.models.situations import build_ball_states
from scorebook.operators import spreading
from scorebook.operators.totals import running_total
from scorebook.plans.transforms import transform_deliveries
from scorebook.schemas import FEEDS, ID, build_schema
from scorebook.sinks import versioned
from scorebook.sources import csv_files
from tests.support.compare import get_final_plan, collect_sorted_rows
from tests.support.datasets import make_delivery, make_export_lines, create_df


@pytest.fixture(autouse=True)
def plan_as_for_large_tables(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0",
        }
    )


def test_delivery_history_drops_replaced_rows_without_shuffle_join(spark, tmp_path):
    history = DeliveryHistory(spark, str(tmp_path))
    history.seed(
        create_df(
            spark, "ball_by_ball", [make_delivery(match_id=m) for m in (None, 1, 2)]
        )
    )
    history.replace_matches(
        create_df(spark, "ball_by_ball", [make_delivery(match_id=2, runs_scored=6)]),
        "next",
    )
    assert "ShuffledHashJoin" not in (plan := get_final_plan(history.read()))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert collect_sorted_rows(history.read(), "match_id", "runs_scored") == [
        (None, 0),
        (1, 0),
        (2, 6),
    ]


@pytest.mark.parametrize(("blocks", "files"), [(20, 40), (30, 30)])
def test_seed_repartitions_only_to_avoid_small_files(spark, tmp_path, blocks, files):
    row_count = blocks * 250_000
    table = versioned.VersionedTable(spark, str(tmp_path), build_schema(id=ID))
    table.seed(spark.range(0, row_count, 1, 2), "id", blocks * versioned.ROWS_PER_BLOCK)
    assert (table.read().count(), len(table.read().inputFiles())) == (row_count, files)


def test_with_details_uses_hash_join_and_handles_matches_with_many_players(spark):
    player_ids = range(1, 1501)
    matchups = [(match, n, n + 1) for match in (None, 1) for n in player_ids] + [
        (2, None, None)
    ]
    balls = [
        make_delivery(match_id=m, striker=striker, bowler=bowler)
        for m, striker, bowler in matchups
    ]
    matches = [
        {"match_sk": m, "match_id": m, "venue_name": f"ground {m}"} for m in (1, 2)
    ]
    players = [
        {"player_sk": n, "player_id": n, "player_name": f"p{n}"} for n in player_ids
    ]
    sheets = [
        {"player_match_sk": 1, "match_id": 1, "player_id": 7, "age_as_on_match": 30}
    ]
    enriched_df = marts.with_details(
        create_df(spark, "ball_by_ball", balls),
        create_df(spark, "match_info", matches),
        create_df(spark, "player", players),
        create_df(spark, "player_match", sheets),
    )
    last_join = next(
        line for line in get_final_plan(enriched_df).splitlines() if "Join" in line
    )
    assert "ShuffledHashJoin" in last_join and "bowler" not in last_join
    assert enriched_df.columns == [*FEEDS["ball_by_ball"].names, *marts.DETAILS]
    detail_columns = ["venue_name", "striker_name", "bowler_name", "striker_age"]
    names = {n: f"p{n}" for n in player_ids}
    venues = {1: "ground 1", 2: "ground 2"}
    assert collect_sorted_rows(enriched_df, "match_id", "striker", *detail_columns) == [
        (
            m,
            s,
            venues.get(m),
            names.get(s),
            names.get(b),
            30 if (m, s) == (1, 7) else None,
        )
        for m, s, b in matchups
    ]


def get_compression_codecs(directory):
    footers = (pq.read_metadata(path) for path in directory.rglob("part-*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_transformed_files_and_external_tables_use_zstd(spark, tmp_path):
    warehouse = Warehouse(str(tmp_path), f"test_{uuid.uuid4().hex}")
    load_feed("team", create_df(spark, "team", [{"team_sk": 1}]), warehouse)
    assert (
        get_compression_codecs(tmp_path / "transformed")
        == get_compression_codecs(tmp_path / "external")
        == {"ZSTD"}
    )


def test_running_totals_are_hash_joined_to_deliveries_by_innings(spark):
    balls = create_df(
        spark,
        "ball_by_ball",
        [make_delivery(over_id=over, runs_scored=4) for over in (1, 2)],
    )
    (join,) = (
        line
        for line in get_final_plan(transform_deliveries(balls)).splitlines()
        if "Join" in line
    )
    assert "ShuffledHashJoin" in join and "over_id" not in join


def test_running_total_splits_skewed_partition(spark, settings):
    settings(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 7, id % 5000) AS key", "id % 20 AS step", "hash(id) AS value"
    )
    totals = running_total(df, ["key"], "step", "value", "total")
    assert "skew=true" in get_final_plan(totals.agg(F.max(F.hash("*"))))


def test_reports_read_zstd_compressed_managed_tables(spark, tmp_path):
    warehouse = Warehouse(str(tmp_path), f"test_{uuid.uuid4().hex}")
    rows_by_feed = {"ball_by_ball": [make_delivery(out_type="bowled")]}
    tables = {
        feed: create_df(spark, feed, rows_by_feed.get(feed, [])) for feed in FEEDS
    }
    assert ("dismissal_frequency", 1, 1) in collect_sorted_rows(
        publish_and_report(spark, tables, warehouse)
    )
    assert (
        spark.catalog.getTable(warehouse.table("live", "ball_by_ball")).tableType
        == "MANAGED"
    )
    assert get_compression_codecs(tmp_path / "managed") == {"ZSTD"}


def test_corrections_use_hash_joins_to_avoid_sorting_stored_deliveries(spark, tmp_path):
    table = CorrectedDeliveries(spark, str(tmp_path))
    table.seed(
        create_df(
            spark, "ball_by_ball", [make_delivery(ball_id=n) for n in (1, 2, 2, 3)]
        )
    )
    messages = [
        make_delivery(ball_id=n, event_id=n, revision=0, voided=n == 3)
        for n in (2, 3, 4)
    ]
    table.merge(create_df(spark, "ball_feed", messages), "feed")
    plan_lines = get_final_plan(table.read()).splitlines()
    joins = [line for line in plan_lines if "LeftAnti" in line or "LeftSemi" in line]
    assert len(joins) == 2 and all("ShuffledHashJoin" in join for join in joins)
    origins = collect_sorted_rows(table.read(), "ball_id", "origin")
    assert origins == [(1, "kept"), (2, "updated"), (4, "inserted")]


def test_unpack_export_writes_gzip_files_within_line_limit(spark, tmp_path):
    csv_lines = [f"{n},{n},Team {n}" for n in range(50_000)]
    lines_df = create_df(
        spark,
        "csv_lines",
        make_export_lines({("team", "team.csv"): [None, *csv_lines]}),
    )
    csv_files.unpack_export(lines_df.coalesce(1), str(tmp_path / "raw"))
    paths = (tmp_path / "raw").rglob("part-*.gz")
    file_contents = [
        gzip.decompress(path.read_bytes()).decode().splitlines() for path in paths
    ]
    assert sorted(line for lines in file_contents for line in lines) == sorted(
        csv_lines
    )
    assert max(map(len, file_contents)) == csv_files.LINES_PER_FILE


def test_ball_states_sort_parallelism_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 2)
    num_partitions = spark.sparkContext.defaultParallelism + 10
    balls = [
        make_delivery(match_id=m, runs_scored=runs)
        for runs in (4, 1)
        for m in range(num_partitions)
    ]
    actual = build_ball_states(create_df(spark, "ball_by_ball", balls))
    assert actual.rdd.getNumPartitions() == num_partitions
    assert collect_sorted_rows(actual, "match_id", "score") == [
        (m, 4) for m in range(num_partitions)
    ]
    *_, pre_shuffle_plan = get_final_plan(actual).split("Exchange")
    assert "Sort" not in pre_shuffle_plan
