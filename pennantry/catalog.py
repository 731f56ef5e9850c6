"""Registry of queries by name, and the reference SQL that defines their expected results."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame

from pennantry import streaming
from pennantry.plans import (
    audits,
    forecasts,
    players,
    publishing,
    ratings,
    report,
    standings,
    subscribers,
    upkeep,
)

QUERY_MODULES = (
    report,
    publishing,
    subscribers,
    upkeep,
    audits,
    standings,
    players,
    ratings,
    forecasts,
    streaming,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in QUERY_MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
}


def get_reference_sql(name: str) -> str | None:
    """Return a query's reference DuckDB SQL over the source tables, or None if it has none.

    The SQL favours readability over scalability, and the tests validate each query against it.
    It is stored next to the query's code as ``<name>.sql``. A ``-- uses: a, b`` line includes
    ``a.sql`` and ``b.sql`` as CTEs with those names.
    """
    if name not in _find_sql_files():
        return None
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in _resolve_sql_ctes(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_sql_ctes(name: str) -> dict[str, str]:
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    ctes = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            ctes |= _resolve_sql_ctes(dependency)
    return ctes | {name: sql}


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
