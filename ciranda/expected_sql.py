"""Reference queries that independently compute each job's expected output in DuckDB SQL over the raw extracts.

Each query is stored next to the job's module, in ``sql/<job>.sql``, and assumes the default settings.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def expected_sql(job: Callable) -> str | None:
    """Return the job's reference query, or None if it has none because its result cannot be expressed in SQL."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
