"""Reference SQL definitions of each job's expected output.

Each query lives in the `sql` directory next to its job and runs against the input tables in DuckDB's dialect. The
queries favour readability over performance, and the tests compare every job with its definition.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def render_definition(name: str, **overrides: str) -> str:
    """Render the named SQL definition, expanding each `$name` as a subquery. `overrides` replace definitions by name."""
    template = Template(
        overrides.get(name) or _SQL_FILES[name].read_text(encoding="utf-8")
    )
    subqueries = {
        ref: f"(\n{render_definition(ref, **overrides)}\n)"
        for ref in template.get_identifiers()
    }
    return template.safe_substitute(subqueries)
