"""Load the reference SQL definitions stored alongside the queries.

Each ``.sql`` file defines the expected result of the query with the same name. The SQL uses the
DuckDB dialect and is not written to scale. A file can include another with ``${name}``.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def expand_definitions(statement: str) -> str:
    """Recursively replace each ``${name}`` in ``statement`` with its SQL definition."""
    template = Template(statement)
    return template.safe_substitute(
        {name: get_definition(name) for name in template.get_identifiers()}
    )


def get_definition(name: str) -> str:
    """Return the fully expanded SQL definition of ``name``."""
    return expand_definitions(_files()[name].read_text(encoding="utf-8"))


def has_definition(name: str) -> bool:
    """Return whether ``name`` has a SQL definition.

    Approximate queries, models and results with non-deterministic tie-breaking have none.
    """
    return name in _files()
