"""Fixtures that make small corpora exercise the same code paths as large ones."""

import pytest

from scorebook.llm import chunks


@pytest.fixture(autouse=True)
def few_partitions(settings):
    settings({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture
def small_chunks(monkeypatch):
    monkeypatch.setattr(chunks, "CHUNK_BYTES", 4000)
    monkeypatch.setattr(chunks, "SHARD_KEYS", 3000)
