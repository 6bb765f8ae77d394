"""Reference DuckDB SQL that tests use to compute the expected result of each predefined query.

Each file lives in the `sql` directory of the query's package and is named after what it computes.
The SQL favours readability over scalability. `{{name}}` expands to `name.sql` as a subquery, which
reads the export's tables unless an enclosing CTE shadows their names.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_expected_sql(name: str) -> bool:
    """Return whether a reference SQL file with this name exists."""
    return name in _FILES


def expected_sql(name: str) -> str:
    """Render the reference SQL statement. It expects a view named after each export table."""
    template = _FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{expected_sql(match[1])})", template
    )
