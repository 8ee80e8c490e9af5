"""Optional pre-load checks that can stop a run after an extract is staged and before its target is written."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from starloom.model import source_of
from starloom.operators.constraints import find_constraint_violations
from starloom.plans.warehouse import Warehouse

PreLoadCheck = Callable[[Warehouse, str, datetime], None]
"""A check called with the warehouse, target and run timestamp. It raises an exception to stop the run."""


class LoadStopped(RuntimeError):
    """Raised by a pre-load check. Completed targets stay loaded, and the same load can be restarted."""


def stop_before(stop_target: str, stop_run: datetime) -> PreLoadCheck:
    """Return a check that stops at the given target and run, to load in stages or test a restart."""

    def check(warehouse: Warehouse, target: str, run_ts: datetime) -> None:
        if (target, run_ts) == (stop_target, stop_run):
            raise LoadStopped(
                f"run {run_ts}: stopped before {target} was stored in {warehouse.root}"
            )

    return check


def limit_close_percent(max_percent: float) -> PreLoadCheck:
    """Return a check that fails if a partial or empty extract would close over ``max_percent`` of active versions."""

    def check(warehouse: Warehouse, target: str, run_ts: datetime) -> None:
        entity = source_of(target)
        if entity.is_fact:
            return
        active_ids = warehouse.active(entity).selectExpr("source_id AS id")
        close_count = active_ids.join(
            warehouse.temp[entity].read().select("id").distinct(), "id", "anti"
        ).count()
        if close_count and close_count * 100 > max_percent * active_ids.count():
            raise LoadStopped(
                f"run {run_ts}: would close {close_count} versions of {target}, over {max_percent}%"
            )

    return check


def refuse_findings(warehouse: Warehouse, target: str, run_ts: datetime) -> None:
    """Stop the run on a duplicate id or text length violation, as a database enforcing constraints would."""
    entity = source_of(target)
    if violation := find_constraint_violations(
        warehouse.temp[entity].read(), entity
    ).first():
        raise LoadStopped(
            f"run {run_ts}: {violation.problem} in {entity.name}.{violation.column_name}, id {violation.id}"
        )
