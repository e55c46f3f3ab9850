"""Helpers for building small test datasets."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from scorebook.schemas import DELIVERY_KEY, TABLES

MAX_INT32 = 2**31 - 1
SURROGATE_KEYS = {
    "match_info": "match_sk",
    "player": "player_sk",
    "player_match": "player_match_sk",
    "team": "team_sk",
}
NON_NULL_COLUMNS = {
    *SURROGATE_KEYS.values(),
    "event_id",
    "revision",
    "voided",
    "received_at",
}

# To simulate skew, about a third of each table's rows get the same hot key in these columns.
SKEW_COLUMNS = {
    "ball_by_ball": [["match_id"], ["striker"], ["bowler"]],
    "match_info": [["venue_name"], ["match_date"], ["team1"]],
    "player": [["dob"]],
    "player_match": [["player_id"]],
    "ball_feed": [["match_id"]],
}

# Synthetic export files that are deliberately malformed.
EDGE_CASE_FILES = {
    ("player", "no_header.csv"): [
        None,
        '9001,9001,"Quill, Ada",1990-02-30,Left-hand bat,NULL,"A, B"\r',
        '+9002,9002,"",2/29/1992,,,',
        "9003, 9003,Édo Ünal,1992-2-3,left,x,y,surplus,more",
        '9004,9004,"back\\",1992-02-03T10:00:00,a,b,c',
        "9005,9005,cut,1992-0",
        "   \r",
        "",
        ",",
        "(5 rows exported)",
    ],
    ("player", "other_names.csv"): [
        "PLAYER_ID,player_name,Player_Name,dob ,extra\r",
        "2,First Name,Second Name,1980-01-01,x",
        "9001,NULL,ignored,,",
    ],
    ("player", "quoted_header.csv"): [
        '"a, b","Player_Id","player_name"',
        "x,9100,Quoted Header",
    ],
    ("player", "header_only.csv"): ["player_sk,player_id"],
    ("team", "numbers.csv"): [
        "team_sk,team_id,team_name,",
        "9223372036854775807,9223372036854775808,Edge ",
        "-0,4.0,#hash",
        "1e3,٣,\ttab",
    ],
    ("player_match", "decimals.csv"): [
        "",
        "1,99999999.994",
        "2,99999999.995",
        "3,-.005",
        "4,1e2",
        '5,"1,000"',
        "6,7.,1,1,n,,,,,,,,2147483648,TRUE,35,yes",
    ],
    ("unknown_feed", "other.csv"): ["a,b", "1,2"],
}


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Create an Arrow table with the schema of ``table_name``; omitted columns are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name]))


def create_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of ``table_name``; omitted columns are null."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), TABLES[table_name]
    )


def make_delivery(**overrides) -> dict:
    """Return the first delivery of match 1, a legal dot ball, with ``overrides`` applied."""
    zeros = dict.fromkeys(("runs_scored", "extra_runs", "wides", "noballs"), 0)
    return {
        **dict.fromkeys(DELIVERY_KEY, 1),
        **zeros,
        "bowler_wicket": False,
        **overrides,
    }


def make_export_lines(
    files: dict[tuple[str, str], list[str | None]], first_id: int = 1
) -> list[dict]:
    """Convert files keyed by (feed, file name) to ``csv_lines`` rows, skipping ``None`` lines."""
    lines = [
        {"feed": feed, "file_name": file_name, "line_no": line_no, "line_text": text}
        for (feed, file_name), texts in files.items()
        for line_no, text in enumerate(texts, start=1)
        if text is not None
    ]
    return [
        {"line_id": line_id, **line}
        for line_id, line in enumerate(lines, start=first_id)
    ]


def read_rows(data_dir: Path | str, table_name: str) -> list[dict]:
    """Read a Parquet table from ``data_dir`` as a list of dictionaries."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all tables as Parquet and return the directory path. Omitted tables are empty."""
    output_dir.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _corrupt_rows(
    table_name: str, rows: list[dict], rng: np.random.Generator
) -> list[dict]:
    def sample_rows(fraction: float) -> list[dict]:
        return [row for row in rows if rng.random() < fraction]

    for columns in SKEW_COLUMNS.get(table_name, []):
        hot_key = {column: rows[len(rows) // 2][column] for column in columns}
        for row in sample_rows(1 / 3):
            row.update(hot_key)
    if table_name in SURROGATE_KEYS:
        rows += [dict(row) for row in sample_rows(0.15)]
        for row, key in zip(rows, rng.permutation(len(rows))):
            row[SURROGATE_KEYS[table_name]] = 2**33 + int(key)
    required_columns = NON_NULL_COLUMNS | (
        set(DELIVERY_KEY) if table_name == "ball_feed" else set()
    )
    for column in sorted(set(TABLES[table_name].names) - required_columns):
        for row in sample_rows(0.03):
            row[column] = None
    for row in rows:
        if row.get("match_id") is not None and row["match_id"] % 2:
            row["match_id"] += 2**40

    if table_name == "ball_feed":
        rows = list({row["event_id"]: row for row in rows}.values())
    if table_name not in SURROGATE_KEYS:
        rows[7].update(runs_scored=MAX_INT32, extra_runs=MAX_INT32, wides=0, noballs=0)
        rows += sample_rows(0.05) + [rows[40]] * (len(rows) // 4)
    return [rows[index] for index in rng.permutation(len(rows))]


def write_edge_case_tables(source_dir: str, output_dir: Path, seed: int = 7) -> str:
    """Write a corrupted copy of a dataset, preserving only the tables' guaranteed constraints."""
    rng = np.random.default_rng(seed)
    tables = {name: read_rows(source_dir, name) for name in TABLES}
    lines = tables.pop("csv_lines")
    tables = {name: _corrupt_rows(name, rows, rng) for name, rows in tables.items()}
    lines += make_export_lines(
        EDGE_CASE_FILES, first_id=max(line["line_id"] for line in lines) + 1
    )
    return write_tables(output_dir, csv_lines=lines, **tables)
