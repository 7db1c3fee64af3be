"""Reference implementations of each job's exact result, as plain DuckDB SQL over the input tables.

The queries live in `sql/<job>.sql` next to the jobs and assume the default settings. They are written for
clarity rather than scale, share no code with the plans, and provide the expected results for the tests. A
query can depend on other queries, and on the views in `sql/views`, by declaring them in a `-- uses: a, b` line.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def statements() -> dict[str, str]:
    return {
        path.stem: path.read_text().strip()
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order."""
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(statements()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in [*_resolve_dependencies(dep), dep]
        )
    )


def expected_sql(job: str) -> str:
    """Build a self-contained query that returns the job's expected result."""
    ctes = ",\n".join(
        f"{name} AS (\n{statements()[name]}\n)"
        for name in [*_resolve_dependencies(job), job]
    )
    return f"WITH {ctes}\nSELECT * FROM {job}"
