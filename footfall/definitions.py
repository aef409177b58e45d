"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each query with an exact result has a file of the same name in its package's `sql` directory. The
SQL defines the expected result without regard to scalability, and tests compare Spark's output to it.
A `${name}` placeholder expands to the contents of `name.sql`.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Load the SQL that defines `name` over the input tables, expanding placeholders recursively."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    fragments = {
        identifier: load_sql_definition(identifier)
        for identifier in template.get_identifiers()
    }
    return template.safe_substitute(fragments)
