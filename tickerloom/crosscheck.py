"""DuckDB reference queries for validating the results of the Spark jobs.

Each ``.sql`` file is stored alongside the jobs and named after the table it computes under the default settings. It
references input tables and other files' tables by name. A file such as ``ledger_of.sql`` is a template:
``ledger_of_fee_accounts`` resolves to that file with ``fee_accounts`` substituted for ``$table``. The SQL is written
for readability rather than speed or scale, and no job runs it.
"""

import re
from functools import cache
from pathlib import Path


def has_statement(name: str) -> bool:
    """Return whether reference SQL exists for the named table."""
    return _get_definition(name) is not None


def build_statement(name: str) -> str:
    """Build a self-contained query for the named table, with its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{table} AS MATERIALIZED (\n{_get_definition(table)})"
        for table in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _get_definition(name: str) -> str | None:
    template, _, table = name.partition("_of_")
    if table and f"{template}_of" in _files():
        return _files()[f"{template}_of"].replace("$table", table)
    return _files().get(name)


@cache
def _resolve_dependencies(name: str) -> tuple[str, ...]:
    direct_deps = filter(
        has_statement, re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _get_definition(name))
    )
    return tuple(
        dict.fromkeys(
            [
                *(dep for table in direct_deps for dep in _resolve_dependencies(table)),
                name,
            ]
        )
    )
