"""Load the reference SQL statements that are stored alongside the jobs and specify their results.

The statements target DuckDB and query the input tables as views. A ``{{name}}`` placeholder refers to the
result of the statement with that name.
"""

import re
from pathlib import Path

_SQL_FILES = {file.stem: file for file in Path(__file__).parent.rglob("*.sql")}


def statement_names() -> list[str]:
    return sorted(_SQL_FILES)


def expand_subqueries(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named statement as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])}\n)", sql
    )


def load_statement(name: str) -> str:
    """Load a SQL statement by name and expand its placeholders."""
    return expand_subqueries(_SQL_FILES[name].read_text(encoding="utf-8").strip())
