"""Reference DuckDB queries for the reports, used to validate the Spark plans.

The queries live in the `sql` folder next to each report's code and read the source tables by name.
A `$other` placeholder expands to the query in `other.sql` as a subquery.
"""

import re
from pathlib import Path

SQL_FOLDERS = tuple(sorted(Path(__file__).parent.glob("*/sql")))


def load_equivalent_sql(name: str, *extra_folders: Path) -> str:
    """Load the query in `<name>.sql`, recursively expanding its subquery placeholders."""
    for folder in (*extra_folders, *SQL_FOLDERS):
        if (path := folder / f"{name}.sql").exists():
            return re.sub(
                r"\$([a-z_]+)",
                lambda match: f"(\n{load_equivalent_sql(match[1], *extra_folders)})",
                path.read_text(encoding="utf-8"),
            )
    raise FileNotFoundError(f"There is no statement {name}.sql.")
