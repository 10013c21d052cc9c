"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each is stored in the `sql` directory next to its query's code and is written for clarity rather than scale. Tests
validate the Spark queries against them. They read input tables by name and may use the CTEs in `shared_relations.sql`.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs to a SQL statement."""
    return f"{(_PACKAGE_DIR / 'shared_relations.sql').read_text()}SELECT * FROM (\n{statement})"


def load_sql_definitions() -> dict[str, str]:
    """Load the available SQL definitions, including the shared CTEs, keyed by query name."""
    return {
        path.stem: with_shared_ctes(path.read_text())
        for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    }
