"""Simple DuckDB reference queries used to verify the results of the Spark jobs.

Each statement is stored in a `.sql` file next to its Spark implementation and reads the dataset's
tables as views. A `{{name}}` placeholder expands to the named statement as a subquery.
"""

import re
from pathlib import Path


def get_all_statements() -> dict[str, str]:
    """Return all SQL statements keyed by name, with placeholders expanded."""
    templates = {
        file.stem: file.read_text("utf-8")
        for file in Path(__file__).parent.rglob("*.sql")
    }

    def render(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: f"(\n{render(match[1])})", templates[name]
        )

    return {name: render(name) for name in sorted(templates)}
