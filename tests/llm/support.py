"""Helpers for building small test corpora and checking results. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.statements import sql_statement
from tests.support.compare import assert_tables_equal

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "text_key",
    "size",
    "group",
    "chunk",
    "at",
    "range",
    "Kept",
    "n_words",
    "a.b",
]


def words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace only."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(num_words: int, seed: int, vocabulary: int = 100_000) -> str:
    """Generate a text of random alphabetic words."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=num_words)
    return " ".join(map(str, word_ids)).translate(
        str.maketrans("0123456789", "abcdeñghié")
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, blank and very long texts, and duplicate rows and IDs."""
    return [
        (9001, None, "odd"),
        (9002, "", "odd"),
        (9003, " \t\r\n\v\f ", None),
        (None, prose(70, 9004), "odd"),
        (None, None, None),
        *[(9005, prose(60, 9005), "odd")] * 2,
        (9006, prose(55, 9006), None),
        (9006, prose(56, 9007), "odd"),
        (2**40, prose(30_000, 9008), "odd"),
        (-7, "\tno\u00a0break\u2003here 😀 İ\x00x\x1c.  two  spaces\r\n\nend ", ""),
    ]


def create_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, adding conflicting column names."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    conflicting_cols = (F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return (
        spark.createDataFrame(table)
        .repartition(partitions)
        .select("*", *conflicting_cols)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, in the same order as ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def min_component_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum ID in each row's connected component, given edges between row indices."""
    components = [{i} for i in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for i in merged:
                components[i] = merged
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]


def assert_matches_named_sql(result: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that ``result`` matches the named SQL query run in DuckDB on the folder's documents."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_tables_equal(
            result.toArrow(), connection.sql(sql_statement(query_name)).to_arrow_table()
        )
