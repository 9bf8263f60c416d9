"""Plain SQL definitions of the queries' results, in DuckDB's dialect.

Each `<package>/sql/<name>.sql` says what a query returns with no regard for scale. The tests run
it over the same tables and compare. A line `-- needs: a, b` names other definitions that it uses.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_DEPENDENCY_PATTERN = re.compile(r"^-- needs: (.+)$", re.MULTILINE)


def load_sql_definition(name: str) -> str:
    """The named definition as one self-contained statement."""
    return prepend_dependency_ctes(_read_sql_source(name))


def prepend_dependency_ctes(sql: str) -> str:
    """Put the definitions that `sql` needs in front of it, as common table expressions."""
    needed: dict[str, str] = {}

    def collect(text: str) -> None:
        for line in _DEPENDENCY_PATTERN.findall(text):
            for name in line.split(", "):
                source = _read_sql_source(name)
                collect(source)
                needed.setdefault(name, source)

    collect(sql)
    if not needed:
        return sql
    prefix = ",\n".join(f"{name} AS (\n{source})" for name, source in needed.items())
    return f"WITH {prefix}\nSELECT * FROM (\n{sql})"


def _read_sql_source(name: str) -> str:
    paths = list(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"))
    if len(paths) != 1:
        raise LookupError(
            f"expected one SQL definition named {name}, found {len(paths)}"
        )
    return paths[0].read_text(encoding="utf-8")
