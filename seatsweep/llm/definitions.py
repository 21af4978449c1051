"""DuckDB SQL reference implementations of the exact corpus queries, used in tests."""

from pathlib import Path


def load_sql_definition(name: str) -> str:
    """Load the query in ``sql/<name>.sql``, which reads from a view named ``documents``."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")
