"""Reference DuckDB SQL that defines the expected query results. It is not optimized for scale.

Each statement lives in `sql/<name>.sql` next to the implementation, and the tests compare their
results. A statement can declare dependencies with a `-- uses: a, b` line and query them as CTEs.
A `{name}` placeholder inlines another statement's full SQL, which can reference the enclosing CTEs.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\{([a-z_]+)\}")


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Return self-contained SQL for every statement in this package and the given directories, keyed by name."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    raw_sql = {
        file.stem: file.read_text(encoding="utf-8")
        for root in search_dirs
        for file in root.glob("*/sql/*.sql")
    }

    def resolve_dependencies(name: str) -> list[str]:
        """Return a statement's transitive dependencies in topological order."""
        direct_deps = [
            dep
            for line in _USES_PATTERN.findall(raw_sql[name])
            for dep in line.split(", ")
        ]
        return list(
            dict.fromkeys(
                cte for dep in direct_deps for cte in (*resolve_dependencies(dep), dep)
            )
        )

    def render_sql(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{raw_sql[cte]})"
            for cte in (*resolve_dependencies(name), name)
        )
        return _PLACEHOLDER_PATTERN.sub(
            lambda match: render_sql(match[1]), f"WITH {ctes}\nSELECT * FROM {name}"
        )

    return {name: render_sql(name) for name in sorted(raw_sql)}
