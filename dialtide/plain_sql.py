"""DuckDB reference queries for the reports.

The ``.sql`` file next to each report defines its expected result in straightforward SQL, without
optimizing for scale. The tests validate the Spark plans against these queries.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def render_sql(name: str) -> str:
    """Load ``<name>.sql`` and recursively expand each ``{{other}}`` placeholder into a subquery."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{render_sql(match[1])})", template)
