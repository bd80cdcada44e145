"""Independent DuckDB SQL reference implementations of the queries, used as test oracles.

Each file is one ``SELECT`` over the input tables. A ``-- uses: a, b`` directive includes
other files as CTEs of the same name. ``-- uses: c AS a, b`` substitutes ``c`` for ``a``
in everything that follows, so one chain of CTEs can be reused with different inputs.
"""

from pathlib import Path

_SQL_FOLDER = Path(__file__).parent
_USES_PREFIX = "-- uses:"


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(path.stem for path in _SQL_FOLDER.glob("*.sql"))


def _add_cte(name: str, ctes: dict[str, str]) -> None:
    sql = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    directives = (
        line.removeprefix(_USES_PREFIX)
        for line in sql.splitlines()
        if line.startswith(_USES_PREFIX)
    )
    for entry in (
        entry.strip() for directive in directives for entry in directive.split(",")
    ):
        dependency, _, alias = entry.partition(" AS ")
        if alias:
            ctes[alias] = build_statement(dependency)
        elif dependency not in ctes:
            _add_cte(dependency, ctes)
    ctes[name] = sql


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement with its dependencies included as CTEs."""
    ctes = {}
    _add_cte(name, ctes)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
