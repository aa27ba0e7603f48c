"""Reference implementations of the jobs in plain DuckDB SQL.

A ``.sql`` file named after the job sits next to its code and defines the expected output, without
optimizing for speed or skew. The tests compare the Spark results against it.
"""

from pathlib import Path

_PACKAGE = Path(__file__).parent
_SHARED_DEFINITIONS_PATH = _PACKAGE / "shared_definitions.sql"


def spec_names() -> list[str]:
    """Return the names of the jobs that have a SQL spec."""
    return sorted(
        path.stem
        for path in _PACKAGE.rglob("*.sql")
        if path != _SHARED_DEFINITIONS_PATH
    )


def spec_sql(name: str) -> str:
    """Return the SQL statement that computes a job's expected output from the input tables."""
    (path,) = _PACKAGE.rglob(f"{name}.sql")
    return with_shared_definitions(path.read_text("utf-8"))


def with_shared_definitions(query: str) -> str:
    """Prepend the shared definitions to ``query`` to form a complete statement."""
    return f"{_SHARED_DEFINITIONS_PATH.read_text('utf-8')}\nSELECT * FROM (\n{query})"
