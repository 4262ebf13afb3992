"""DuckDB SQL reference implementations of the queries, run against the input tables.

Each file contains one SELECT. A `-- uses: a, b` line declares the files it depends on as CTEs.
A `{name}` placeholder expands to another file's full statement, which can reference the tables
in scope at that point.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_FOLDER = Path(__file__).parent


def names() -> list[str]:
    return sorted(path.stem for path in _SQL_FOLDER.glob("*.sql"))


def build_statement(name: str) -> str:
    """Build the SQL statement for `name`, with its transitive dependencies as CTEs."""
    sql_by_name = {}
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        sql_by_name[current] = (_SQL_FOLDER / f"{current}.sql").read_text(
            encoding="utf-8"
        )
        directives = re.findall(r"^-- uses: (.+)$", sql_by_name[current], re.MULTILINE)
        dependencies[current] = [dep for line in directives for dep in line.split(", ")]
        pending += [dep for dep in dependencies[current] if dep not in sql_by_name]
    ctes = [
        f"{cte_name} AS (\n{sql_by_name[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    ]
    statement = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    return re.sub(r"\{(\w+)\}", lambda match: build_statement(match[1]), statement)
