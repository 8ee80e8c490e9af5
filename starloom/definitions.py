"""Reference implementations of the jobs in DuckDB SQL.

A job's definition is the SQL file of the same name next to its module. It is written to be easy to verify
on small data and never runs on Spark; the tests compare each job's output against it. Definitions omit
surrogate keys, whose values are arbitrary, and may use the shared CTEs from the files listed below.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from functools import cache
from pathlib import Path
from string import Template

from starloom.model import DIMENSIONS, ENTITIES, Entity

_NO_PARENT_SQL = (
    "(SELECT 0 AS run_no, 0 AS source_id, 0 AS version_no, false AS active_flag)"
)


def get_sql_definition(job: Callable) -> str | None:
    """Return the job's reference query over the landing tables, or None for approximate and ML jobs."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return (
        with_shared_subqueries(path.read_text(encoding="utf-8"))
        if path.exists()
        else None
    )


def with_shared_subqueries(query: str) -> str:
    """Prepend the shared CTEs, such as ``current_sales`` and ``store_versions``, to a query."""
    return f"WITH RECURSIVE\n{_build_shared_subqueries()}SELECT * FROM (\n{query}\n)"


@cache
def _build_shared_subqueries() -> str:
    ctes = [
        *(_fill("sources/extracts.sql", entity=entity.name) for entity in ENTITIES),
        _fill("sources/landing.sql"),
        _fill("sources/typed_records.sql"),
        *map(_dimension_replay, DIMENSIONS),
        _fill("plans/warehouse_replay.sql"),
        _fill("quality/customer_clusters.sql"),
    ]
    return ",\n".join(ctes)


def _dimension_replay(dimension: Entity) -> str:
    parent = dimension.parent
    return _fill(
        "plans/dimension_replay.sql",
        entity=dimension.name,
        texts=", ".join(dimension.texts),
        parent_id=parent.id_column if parent else "NULL::BIGINT",
        parent_states=f"{parent.name}_states" if parent else _NO_PARENT_SQL,
    )


def _fill(template_path: str, **substitutions: str) -> str:
    return Template(
        (Path(__file__).parent / template_path).read_text(encoding="utf-8")
    ).substitute(substitutions)
