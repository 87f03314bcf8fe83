"""Reference SQL for the predefined queries, written for DuckDB with the time zone set to UTC.

Each query's SQL is stored next to its code in ``sql/<function name>.sql`` and reads the tables in a
data directory as views. The statements favour clarity over scalability: they document the expected
results, and the tests run them as an independent check.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent

# Shared CTEs that other statements can reference by file stem.
_SHARED_SQL_PATHS = (
    _PACKAGE_DIR / "operators/sql/clean_bids.sql",
    _PACKAGE_DIR / "reports/sql/widened_order_lines.sql",
    _PACKAGE_DIR / "sources/sql/archive_as_text.sql",
    _PACKAGE_DIR / "sources/sql/delivered_records.sql",
)


def load_reference_sql(query: Callable) -> str | None:
    """Return self-contained SQL for a query function, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not path.exists():
        return None
    statement = path.read_text(encoding="utf-8")
    ctes = [
        f"{cte_path.stem} AS (\n{cte_path.read_text(encoding='utf-8')})"
        for cte_path in _SHARED_SQL_PATHS
        if re.search(rf"\b{cte_path.stem}\b", statement)
    ]
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )
