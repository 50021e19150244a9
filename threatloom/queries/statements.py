"""Load the DuckDB reference implementations stored as `.sql` files next to the queries.

The SQL is deliberately naive (self-joins, recursion, unpartitioned windows) and provides the
expected results for the Spark tests. A `-- uses: a, b` directive exposes other files as CTEs.
"""

import re
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Map each `.sql` file stem in this package and `extra_dirs` to a self-contained statement."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    sql_files = (
        path for directory in search_dirs for path in sorted(directory.rglob("*.sql"))
    )
    sql_by_name = {path.stem: path.read_text(encoding="utf-8") for path in sql_files}

    def resolve_deps(name: str) -> list[str]:
        direct_deps = [
            dep
            for line in _USES_DIRECTIVE.findall(sql_by_name[name])
            for dep in line.split(", ")
        ]
        return list(
            dict.fromkeys(
                table for dep in direct_deps for table in (*resolve_deps(dep), dep)
            )
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{dep} AS MATERIALIZED (\n{sql_by_name[dep]})"
            for dep in resolve_deps(name)
        )
        return (
            f"WITH {ctes}\nSELECT * FROM (\n{sql_by_name[name]})"
            if ctes
            else sql_by_name[name]
        )

    return {name: build_statement(name) for name in sql_by_name}
