"""Reference SQL for the queries, written for DuckDB and used to verify their results in tests.

Each package has one file per query in its ``sql`` directory. The SQL favours clarity and
correctness over performance. A ``$name`` placeholder expands to the named file as a subquery.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> set[str]:
    """Return the names of all SQL statements, including shared subqueries."""
    return set(_files())


def sql(name: str) -> str:
    """Render a self-contained SQL statement over views named after the feeds and tables."""
    template = Template(_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {ref: f"(\n{sql(ref)})" for ref in template.get_identifiers()}
    )
