"""Look up queries and their SQL definitions by name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "loading",
    "warehouse",
    "quality",
    "funnel",
    "retention",
    "churn",
    "journeys",
    "sketches",
    "streams",
    "models",
)

# The pct(a, b) macro in the SQL files expands to a percentage, rounded exactly to two decimals.
_PCT = re.compile(r"\bpct\((\w+), (\w+)\)")
_PCT_IN_INTEGERS = r"((20000 * \1 + \2) // nullif(2 * \2, 0) / 100.0)"


def topic_queries(topic: str) -> dict[str, Query]:
    """Return the public functions of a topic's ``queries`` module, in definition order."""
    module = import_module(f"{__package__}.{topic}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_queries() -> dict[str, Query]:
    return {
        name: query for topic in TOPICS for name, query in topic_queries(topic).items()
    }


def with_shared_views(sql: str) -> str:
    """Prepend the CTEs in ``shared_views.sql`` to a DuckDB query and expand ``pct`` macros."""
    views = (resources.files(__package__) / "shared_views.sql").read_text(
        encoding="utf-8"
    )
    return _PCT.sub(_PCT_IN_INTEGERS, f"{views}SELECT * FROM (\n{sql}\n)")


def sql_definition(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL over the input tables, or None if it has none."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        with_shared_views(path.read_text(encoding="utf-8")) if path.is_file() else None
    )
