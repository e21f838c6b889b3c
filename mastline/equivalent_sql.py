"""DuckDB SQL reference implementations of the queries, used by the tests to verify results.

Each statement is named after its query and stored in the `sql` directory next to the query's code. Statements are
written for clarity, not scale, and may reference the input tables and each other by name. No job runs them.
"""

import re
from pathlib import Path

STATEMENTS = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def statement(name: str) -> str:
    """Return the named statement as self-contained SQL, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql_text = STATEMENTS[cte_name].read_text(encoding="utf-8")
        for relation in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql_text):
            if relation in STATEMENTS and relation not in ctes:
                add_cte(relation)
        ctes[cte_name] = f"{cte_name} AS (\n{sql_text})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
