"""Reference implementations of the named queries in plain DuckDB SQL.

Each package keeps the statements for its queries in its ``sql`` folder. They favor clarity and
correctness over performance, and the tests compare the Spark results against them.
"""

from __future__ import annotations

from pathlib import Path

from seatsweep.queries import PACKAGES

_PACKAGE_DIR = Path(__file__).parent


def load_sql_definitions() -> dict[str, str]:
    """Load the SQL keyed by query name. It expects views named after the tables and raw inputs."""
    shared_sql = (_PACKAGE_DIR / "shared_terms.sql").read_text(encoding="utf-8")
    return {
        path.stem: f"{shared_sql}SELECT * FROM (\n{path.read_text(encoding='utf-8')})"
        for package in PACKAGES
        for path in sorted(_PACKAGE_DIR.glob(f"{package}/sql/*.sql"))
    }
