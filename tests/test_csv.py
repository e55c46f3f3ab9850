"""Tests for parsing CSV cells, lines and files. The malformed lines are synthetic."""

from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from scorebook.functions.cells import (
    classify_cell_sql,
    normalize_legacy_sql,
    build_valid_line_pattern,
    split_cells,
    parse_cell_sql,
)
from scorebook.quality.exports import quarantine_lines
from scorebook.schemas import DATE, FEEDS, FLAG, ID, INT, TEXT, build_schema
from scorebook.sources.csv_files import (
    feed_path,
    read_csv,
    read_csv_feeds,
    read_lines,
    unpack_export,
)
from scorebook.sources.csv_lines import read_export, read_strict, read_tolerant
from tests.support.compare import (
    assert_tables_equal,
    get_final_plan,
    collect_sorted_rows,
)
from tests.support.datasets import make_export_lines, create_df

APRIL_18 = date(2008, 4, 18)

# Per data type: (raw cell, expected strict value, expected tolerant value).
CELL_PARSING_CASES = {
    INT: [
        ("+7", 7, 7),
        ("-0", 0, 0),
        *((text, None, None) for text in ("4.0", " 4", "NULL")),
    ],
    ID: [("4294967296", 2**32, 2**32), ("9" * 20, None, None), ("1e3", None, None)],
    FLAG: [
        ("TRUE", True, True),
        ("False", False, False),
        ("1", None, True),
        ("yes", None, None),
    ],
    TEXT: [("", None, None), ("NULL", "NULL", None), ("null ", "null ", "null ")],
    DATE: [
        ("2008-04-18", APRIL_18, APRIL_18),
        ("2008-04-18 10:30:00", APRIL_18, APRIL_18),
        ("4/18/2008", None, APRIL_18),
        ("18/4/2008", None, None),
        ("2008-04-1", None, None),
        ("2008", None, None),
        ("2009-02-29", None, None),
    ],
    DecimalType(10, 2): [
        ("12.345", Decimal("12.35"), Decimal("12.35")),
        ("-1", Decimal("-1.00"), Decimal("-1.00")),
        ("33598700006", None, None),
        ("99999999.995", None, None),
    ],
}


@pytest.mark.parametrize(
    "kind", CELL_PARSING_CASES, ids=lambda dtype: dtype.simpleString()
)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_strict_and_tolerant_cell_parsing(spark, settings, kind, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    cells = spark.createDataFrame(
        [row[:1] for row in CELL_PARSING_CASES[kind]], "cell string"
    )
    cell_exprs = ("cell", normalize_legacy_sql("cell", kind))
    parsed_df = cells.selectExpr(
        "cell", *(parse_cell_sql(expr, kind) for expr in cell_exprs)
    )
    assert [tuple(row) for row in parsed_df.collect()] == CELL_PARSING_CASES[kind]


@pytest.mark.parametrize(
    "kind", CELL_PARSING_CASES, ids=lambda dtype: dtype.simpleString()
)
def test_valid_line_pattern_rejects_malformed_cells(spark, kind):
    texts = [row[0] for rows in CELL_PARSING_CASES.values() for row in rows] + [
        "false",
        "--1",
        "1-",
    ]
    texts += [
        sign + "9" * n + suffix
        for sign, n, suffix in product("-+ 9", range(21), ("", ".99"))
    ]
    for year, month, day in product((1900, 2023, 2024), range(14), range(33)):
        texts += [f"{year}-{month:02}-{day:02}", f"{month}/{day}/{year}"]
    cells = spark.createDataFrame([(text,) for text in texts if text], "cell string")
    matched_df = cells.filter(
        F.col("cell").rlike(build_valid_line_pattern(build_schema(cell=kind)))
    )
    statuses = {
        status
        for (status,) in matched_df.selectExpr(
            classify_cell_sql("cell", kind)
        ).collect()
    }
    assert "read" in statuses and "junk" not in statuses


def test_split_cells_preserves_quoted_commas(spark):
    expected = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b",c,"",",",d': ["a,b", "c", "", ",", "d"],
        '1,"cut, off': ["1", '"cut', " off"],
        '"' + "x," * 20_000 + '"': ["x," * 20_000],
    }
    df = spark.createDataFrame([(line,) for line in expected], "line string")
    assert dict(df.select("line", split_cells(F.col("line"))).collect()) == expected


@pytest.fixture
def team_lines(spark):
    header = "Team_Id,TEAM_SK,Team_Name\r"
    files = {
        ("team", "swapped.csv"): [header, "1,2,Owls \r", " ", "3", "5,6,A,x"],
        ("team", "bare.csv"): [None, "7,x,NULL"],
    }
    return create_df(spark, "csv_lines", make_export_lines(files))


def test_read_strict_maps_columns_by_position(team_lines):
    expected = [(1, 2, "Owls "), (3, None, None), (5, 6, "A"), (7, None, "NULL")]
    assert collect_sorted_rows(read_strict(team_lines, "team")) == expected


def test_read_tolerant_maps_columns_by_name(team_lines):
    expected = [(None, 3, None), (2, 1, "Owls "), (6, 5, "A"), (7, None, None)]
    assert collect_sorted_rows(read_tolerant(team_lines, "team")) == expected


def test_quarantine_lines_is_idempotent(spark, team_lines, tmp_path):
    for _ in range(2):
        quarantined_df = quarantine_lines(team_lines, str(tmp_path))
    assert collect_sorted_rows(quarantined_df, "line_text", "reason", "bad_column") == [
        ("3", "short", "team_id"),
        ("7,x,NULL", "bad_cell", "team_id"),
    ]
    accepted_df = spark.read.parquet(f"{tmp_path}/verdict=accepted/feed=team")
    assert collect_sorted_rows(accepted_df, "line_text") == [
        ("1,2,Owls \r",),
        ("5,6,A,x",),
    ]


def test_read_csv_handles_header_and_legacy_formats(spark, tmp_path):
    path = tmp_path / "player.csv"
    path.write_bytes(b'Any,Names\r\n1,2,"Quill, ""Ada""",4/18/2008,NULL\r\n\r\n3\r\n')
    nulls = (None,) * 6
    assert collect_sorted_rows(read_csv(spark, str(path), "player")) == [
        (1, 2, 'Quill, "Ada"', None, "NULL", None, None),
        (3, *nulls),
    ]
    assert collect_sorted_rows(
        read_csv(spark, str(path), "player", legacy_forms=True)
    ) == [
        (1, 2, 'Quill, "Ada"', APRIL_18, None, None, None),
        (3, *nulls),
    ]


def test_unpacked_files_match_parsed_export_lines(spark, odd_dir, tmp_path):
    lines = read_export(spark, odd_dir)
    raw_dir = str(tmp_path / "raw")
    unpack_export(lines, raw_dir)
    csv_tables = read_csv_feeds(spark, raw_dir, header=False)
    for feed in FEEDS:
        assert_tables_equal(
            csv_tables[feed].toArrow(), read_strict(lines, feed).toArrow()
        )


@pytest.mark.parametrize("spread", [False, True])
def test_read_export_shuffles_only_when_requested(spark, small_dir, spread):
    teams = read_strict(read_export(spark, small_dir, spread), "team")
    assert ("Exchange" in get_final_plan(teams)) == spread


def test_both_readers_treat_tab_only_lines_as_data(spark, tmp_path):
    texts = ["team_sk,team_id,team_name", "1,2,Owls", "\t", "  "]
    (tmp_path / "team.csv").write_text("\n".join(texts))
    lines = create_df(
        spark, "csv_lines", make_export_lines({("team", "team.csv"): texts})
    )
    expected = [(None, None, None), (1, 2, "Owls")]
    assert (
        collect_sorted_rows(read_csv(spark, str(tmp_path / "team.csv"), "team"))
        == expected
    )
    assert collect_sorted_rows(read_strict(lines, "team")) == expected


def test_line_numbers_are_preserved_across_input_splits(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    texts = [f"{line_no},x\r" if line_no % 7 else "" for line_no in range(1, 900)]
    for feed in FEEDS:
        (tmp_path / feed_path(".", feed)).mkdir()
    (tmp_path / "team.csv/april").mkdir()
    names = ["april/a+b 50%.csv", "may.csv"]
    for name in names:
        (tmp_path / "team.csv" / name).write_bytes("\n".join(texts).encode())
    actual = collect_sorted_rows(read_lines(spark, str(tmp_path)))
    assert [row[2:] for row in actual] == [
        (n, *line) for n in names for line in enumerate(texts, 1)
    ]
