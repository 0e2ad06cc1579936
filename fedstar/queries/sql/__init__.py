"""Reference implementations of each query in plain DuckDB SQL over the input tables.

The statements favour clarity over performance: they compare all pairs and number rows in a single window.
A file's `-- uses:` line lists the SQL files it depends on. A dependency named `earlier_<name>` evaluates that file
against the inputs of the earlier of two runs. `refreshed_<name>` evaluates it for the later run, using the countries
and organisations stored across both runs.
"""

import re
from functools import cache
from pathlib import Path

_EARLIER_PREFIX = "earlier_"
_REFRESHED_PREFIX = "refreshed_"


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }


def _resolve_dependencies(name: str, ctes: dict[str, str]) -> dict[str, str]:
    if name in ctes:
        return ctes
    if name.startswith(_EARLIER_PREFIX):
        subquery = build_statement(name.removeprefix(_EARLIER_PREFIX))
        return ctes | {
            name: f"WITH {_read_sql_files()['inputs_of_earlier_run']}SELECT * FROM ({subquery})\n"
        }
    if name.startswith(_REFRESHED_PREFIX):
        countries_sql = build_statement("dim_country_incremental")
        organisations_sql = build_statement("stored_organisations")
        subquery = build_statement(
            name.removeprefix(_REFRESHED_PREFIX),
            dim_country=countries_sql,
            dim_organisation=organisations_sql,
        )
        return ctes | {name: subquery}
    for dependency in re.findall(
        r"\w+",
        " ".join(re.findall(r"^-- uses:(.*)$", _read_sql_files()[name], re.MULTILINE)),
    ):
        ctes = _resolve_dependencies(dependency, ctes)
    return ctes | {name: _read_sql_files()[name]}


def build_statement(name: str, **overrides: str) -> str:
    """Build a query's SQL with its dependencies as CTEs. `overrides` replaces the SQL of the named dependencies."""
    ctes_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name, overrides).items()
    )
    return f"WITH {ctes_sql}\nSELECT * FROM {name}"
