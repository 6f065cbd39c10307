"""Independent DuckDB reference queries for jobs with exact results. Tests compare job output against them.

Each file is named after its job. A `{name}` placeholder includes the text of another file. Files that
start with an underscore are fragments used only through such placeholders.
"""

import re
from importlib.resources import files


def expand_query(template: str) -> str:
    """Replace every `{name}` placeholder with the query of that name."""
    return re.sub(r"\{([a-z_]\w*)\}", lambda match: expected_sql(match[1]), template)


def expected_sql(name: str) -> str:
    """Return the expanded reference query for job `name`. It reads views named after the input tables."""
    return expand_query((files(__name__) / f"{name}.sql").read_text(encoding="utf-8"))


def jobs_with_sql() -> list[str]:
    names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql")
        for name in names
        if name.endswith(".sql") and not name.startswith("_")
    )
