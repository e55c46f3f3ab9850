"""Tests for folder, catalog and versioned table storage, including reruns and failed writes."""

import uuid
from contextlib import ExitStack
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from scorebook import workspace
from scorebook.schemas import ID, build_schema
from scorebook.session import TUNING_DEFAULTS, tuned
from scorebook.sinks import files, versioned
from scorebook.sinks.catalog import (
    ensure_database,
    publish_external,
    overwrite_managed_table,
)
from scorebook.sinks.folders import overwrite_folder
from scorebook.sinks.versioned import ROWS_PER_BLOCK, VersionedTable
from scorebook.sources.tables import read_folder
from tests.support.compare import collect_sorted_rows


def inject_failure(df):
    """Add a filter that fails the Spark job when it evaluates a row with a non-negative id."""
    return df.filter(F.assert_true(F.col("id") < 0).isNull())


@pytest.fixture
def table(spark, tmp_path):
    database = f"test_{uuid.uuid4().hex}"
    ensure_database(spark, database, str(tmp_path / "it's managed"))
    return f"{database}.scores"


def test_overwrite_drops_old_partitions_even_in_dynamic_mode(spark, settings, tmp_path):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    df = spark.range(4).selectExpr("nullif(id, 0) AS season", "id")
    overwrite_folder(df, str(tmp_path), partition_by=["season"])
    stored_df = overwrite_folder(
        df.filter("id < 2"), str(tmp_path), partition_by=["season"]
    )
    assert collect_sorted_rows(stored_df) == [(None, 0), (1, 1)]
    assert stored_df.columns == df.columns


def test_overwrite_recovers_from_failed_write_and_preserves_unrelated_files(
    spark, tmp_path
):
    with pytest.raises(PySparkException):
        overwrite_folder(inject_failure(spark.range(3)), str(tmp_path))
    assert overwrite_folder(spark.range(3), str(tmp_path)).count() == 3

    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep")
    for path in (tmp_path, notes_path):
        with pytest.raises(FileExistsError, match="notes.txt"):
            overwrite_folder(spark.range(1), str(path))
    assert notes_path.read_text() == "keep"


def test_folder_supports_single_file_output_and_schema_merging(spark, tmp_path):
    assert (
        len(
            overwrite_folder(
                spark.range(0, 9, 1, 3), str(tmp_path), files=1
            ).inputFiles()
        )
        == 1
    )
    spark.range(1).withColumn("note", F.lit("new")).write.mode("append").parquet(
        str(tmp_path)
    )
    assert read_folder(spark, str(tmp_path), merge_schema=True).columns == [
        "id",
        "note",
    ]


def test_managed_table_merges_schemas_on_overwrite(spark, table):
    overwrite_managed_table(
        spark.createDataFrame([(1, "Bree")], "id long, city string"), table
    )
    stored_df = overwrite_managed_table(
        spark.createDataFrame([("high", 2)], "size string, ID long"), table
    )
    assert stored_df.columns == ["id", "city", "size"]
    assert collect_sorted_rows(stored_df) == [(2, None, "high")]
    assert spark.catalog.getTable(table).tableType == "MANAGED"


def test_managed_table_recovers_from_failed_first_write(spark, table):
    with pytest.raises(PySparkException):
        overwrite_managed_table(inject_failure(spark.range(3)), table)
    assert overwrite_managed_table(spark.range(3), table).count() == 3


def test_external_table_is_overwritten_only_when_replace_is_set(spark, table, tmp_path):
    location = str(tmp_path / "external")
    with pytest.raises(PySparkException):
        publish_external(inject_failure(spark.range(1)), table, location)
    assert not spark.catalog.tableExists(table)

    assert publish_external(spark.range(2), table, location).count() == 2
    assert publish_external(spark.range(5), table, location).count() == 2
    assert spark.catalog.getTable(table).tableType == "EXTERNAL"

    spark.sql(f"DROP TABLE {table}")
    assert publish_external(spark.range(5), table, location).count() == 2
    replaced_df = publish_external(
        spark.range(5).withColumn("x", F.lit(1)), table, location, True
    )
    assert (replaced_df.count(), replaced_df.columns) == (5, ["id", "x"])


def test_failed_external_table_replacement_preserves_existing_rows(
    spark, table, tmp_path
):
    location = str(tmp_path / "external")
    publish_external(spark.range(2), table, location)
    with pytest.raises(PySparkException):
        publish_external(inject_failure(spark.range(5)), table, location, replace=True)
    assert spark.table(table).count() == spark.read.parquet(location).count() == 2
    for row_count in (3, 4):
        assert (
            publish_external(
                spark.range(row_count), table, location, replace=True
            ).count()
            == row_count
        )
    assert sorted(p.name for p in tmp_path.glob("external*")) == [
        "external",
        "external.previous",
    ]


def test_publish_external_refuses_to_replace_managed_table(spark, table, tmp_path):
    overwrite_managed_table(spark.range(3), table)
    with pytest.raises(ValueError, match="not an external table"):
        publish_external(
            spark.range(1), table, str(tmp_path / "external"), replace=True
        )
    assert spark.table(table).count() == 3


def test_versioned_table_rewrites_only_affected_partitions(spark, tmp_path):
    def open_table():
        return VersionedTable(spark, str(tmp_path), build_schema(id=ID), "id % 3")

    open_table().append(spark.range(9), "nine")
    unaffected_files = open_table().read({0, 2}).inputFiles()
    open_table().replace(
        open_table().read({1}).filter("id > 4").union(spark.range(10, 11)), "ten", {1}
    )
    assert collect_sorted_rows(open_table().read()) == [
        (n,) for n in (0, 2, 3, 5, 6, 7, 8, 10)
    ]
    assert open_table().read({0, 2}).inputFiles() == unaffected_files

    with pytest.raises(PySparkException):
        open_table().replace(inject_failure(spark.range(3)), "broken")
    assert [
        open_table().has_applied(load_id) for load_id in ("nine", "ten", "broken")
    ] == [True, True, False]
    assert open_table().read().count() == 8

    open_table().replace(spark.range(0), "emptied", {0, 1})
    assert collect_sorted_rows(open_table().read()) == [(2,), (5,), (8,)]
    unused_folders = open_table().unused_folders()
    assert len(unused_folders) == 3
    assert not any(
        folder in path
        for folder in unused_folders
        for path in open_table().read().inputFiles()
    )


def test_seed_runs_once_and_persists_size_based_partitioning(spark, tmp_path):
    df = spark.range(0, 40 * 1024, 256, 4)
    initial_table = VersionedTable(spark, str(tmp_path), build_schema(id=ID))
    initial_table.seed(df.repartition(4), "id", size=20 * ROWS_PER_BLOCK)

    table = VersionedTable(spark, str(tmp_path), build_schema(id=ID), "id % 2")
    table.seed(spark.range(3), "id", size=3)
    assert table.read().count() == 160
    assert table.partitions_of(df) == set(range(20))
    assert len(table.read().inputFiles()) == 20


def test_appended_batches_are_compacted(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), build_schema(id=ID), "sign(id)::int")
    for batch_id in range(5):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    unaffected_files = table.read({0}).inputFiles()
    table.compact(most_pieces=3)
    assert collect_sorted_rows(table.read()) == [(n,) for n in range(5)]
    assert (len(table.read({1}).inputFiles()), table.read({0}).inputFiles()) == (
        1,
        unaffected_files,
    )
    assert table.has_applied(4) and not table.has_applied(5)


def test_compaction_skips_large_files_and_deletes_only_current_run_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "KEPT_VERSIONS", 1)
    VersionedTable(spark, str(tmp_path), build_schema(id=ID)).append(spark.range(1), 0)
    (previous_run_folder,) = (tmp_path / "data").iterdir()
    table = VersionedTable(spark, str(tmp_path), build_schema(id=ID))
    file_snapshots = []
    for batch_id in range(1, 8):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
        table.compact(most_pieces=2)
        file_snapshots.append(set(table.read().inputFiles()))
    assert [len(paths) for paths in file_snapshots] == [
        2,
        1,
        2,
        3,
        2,
        3,
        4,
    ] and file_snapshots[1] < file_snapshots[-1]
    assert collect_sorted_rows(table.read()) == [(n,) for n in range(8)]
    assert table.unused_folders() == [str(previous_run_folder)]


def test_iterate_deletes_only_its_own_superseded_checkpoints(spark, tmp_path):
    initial_df = workspace.materialize(spark.range(3))
    checkpoint_paths = []

    def increment_ids(df):
        checkpoint_paths.append(df.inputFiles()[0])
        return df.selectExpr("id + 1 AS id")

    assert collect_sorted_rows(
        workspace.iterate(initial_df, increment_ids, times=3, store_every=1)
    ) == [(3,), (4,), (5,)]
    assert [files.exists(spark, path) for path in checkpoint_paths] == [
        True,
        False,
        False,
    ]
    external_df = overwrite_folder(spark.range(3), str(tmp_path))
    workspace.delete_checkpoints(external_df)
    assert external_df.count() == 3


def test_tuning_preserves_user_overrides_and_restores_session_config(spark):
    session = spark.newSession()
    overridden_key, *other_keys = TUNING_DEFAULTS
    session.conf.set(overridden_key, "9000")
    original_conf = session.conf.getAll
    with tuned(session):
        assert session.conf.get(overridden_key) == "9000"
        assert all(session.conf.get(key) == TUNING_DEFAULTS[key] for key in other_keys)
    assert session.conf.getAll == original_conf


def test_tuning_stays_active_until_last_overlapping_context_exits(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    with ExitStack() as outer_stack:
        outer_stack.enter_context(tuned(session))
        with tuned(session):
            outer_stack.close()
            assert session.conf.getAll == {**original_conf, **TUNING_DEFAULTS}
    assert session.conf.getAll == original_conf


def test_versions_increment_and_cannot_be_overwritten(spark, tmp_path):
    folder = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        files.read_latest_version(spark, folder)
    for version in range(1, 12):
        files.create_version(spark, folder, {"number": version})
        assert files.read_latest_version(spark, folder) == {"number": version}
    with pytest.raises(FileExistsError):
        files.create_version(spark, folder, {}, version=11)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    stored_df = workspace.materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in stored_df.inputFiles()
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(session)
