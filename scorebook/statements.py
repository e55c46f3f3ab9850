"""Reference SQL for the queries, stored in each package's ``sql`` folder.

The statements target DuckDB and are not optimised for scale. Tests compare Spark results against
them. A statement can include another using ``{{name}}``.
"""

import re
from pathlib import Path

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")
_PATHS = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def statement_names() -> set[str]:
    """Return all statement names. A query's reference statement has the same name as the query."""
    return set(_PATHS)


def sql_statement(name: str) -> str:
    """Load the named SQL statement, recursively expanding its includes."""
    return _INCLUDE.sub(
        lambda match: sql_statement(match[1]), _PATHS[name].read_text("utf-8")
    )
