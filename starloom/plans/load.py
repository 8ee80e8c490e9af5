"""Orchestration of a single end-to-end load run and the replay of all runs.

Loads are idempotent: a target that already contains a run is skipped. The same call therefore handles
the initial load, restarts after a failure and incremental loads.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from starloom.model import TARGETS, Entity, source_of, resolve_dependencies
from starloom.plans import steps
from starloom.plans.gates import PreLoadCheck
from starloom.plans.warehouse import Warehouse, run_version, runs_after
from starloom.sources.landing import LandingZone

log = logging.getLogger(__name__)


def load_run(
    warehouse: Warehouse,
    landing: LandingZone,
    run_ts: datetime,
    targets: Iterable[str] = TARGETS,
    gates: Sequence[PreLoadCheck] = (),
    extract_ts: datetime | None = None,
) -> None:
    """Load one run into an existing warehouse: parents before children, then the fact, then the aggregate.

    All entities are staged concurrently, and each is merged as soon as its parent is written. Once
    an entity has failed, no further merge starts; completed targets stay loaded. A resumed run
    reuses its staged data unless the extract has changed.

    Args:
        warehouse: The warehouse to load into.
        landing: The landing zone containing the extracts.
        run_ts: The run timestamp, recorded on every row the run changes.
        targets: The targets to load. Their dependencies are added automatically.
        gates: Checks to call before each target is written.
        extract_ts: The timestamp of the run whose extracts to load. Defaults to ``run_ts``.
    """
    targets = resolve_dependencies(targets)
    pending_targets = [
        target for target in targets if not warehouse.has_reached(target, run_ts)
    ]
    is_resumed = pending_targets != targets
    futures: dict[Entity, Future] = {}

    def load_entity(entity: Entity, dependencies: list[Future]) -> None:
        extract = landing.extract(entity, extract_ts or run_ts)
        if not (is_resumed and steps.is_staged(warehouse, entity, extract)):
            steps.stage_extract(warehouse, entity, extract)
        wait(dependencies)
        if any(
            future.done() and future.exception() for future in list(futures.values())
        ):
            return
        for target in (
            target for target in pending_targets if source_of(target) is entity
        ):
            for check in gates:
                check(warehouse, target, run_ts)
            steps.load_target(warehouse, target, run_ts)
            log.info("run %s: loaded %s", run_ts, target)

    with ThreadPoolExecutor(len(TARGETS)) as pool:
        for entity in dict.fromkeys(map(source_of, pending_targets)):
            dependencies = [
                future
                for other, future in futures.items()
                if entity.is_fact or other is entity.parent
            ]
            futures[entity] = pool.submit(
                inheritable_thread_target(warehouse.spark)(load_entity),
                entity,
                dependencies,
            )
    for future in futures.values():
        future.result()


def load_warehouse(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    targets: Iterable[str] = TARGETS,
    gates: Sequence[PreLoadCheck] = (),
) -> Warehouse:
    """Bring the warehouse at ``root`` up to date with every run in a landing folder, and return it.

    Missing tables are created. Without ``root``, a new warehouse is built in the session's shared folder.
    """
    warehouse = Warehouse(spark, root)
    landing = LandingZone(spark, source_dir)
    load_runs(warehouse, landing, landing.runs.clocks, targets, gates)
    return warehouse


def load_runs(
    warehouse: Warehouse,
    landing: LandingZone,
    runs: Sequence[datetime],
    targets: Iterable[str] = TARGETS,
    gates: Sequence[PreLoadCheck] = (),
    after_run: Callable[[Warehouse], None] | None = None,
) -> None:
    """Create missing tables and load the pending runs, calling ``after_run`` after each.

    Runs load in chronological order. A late-arriving run older than one already loaded is skipped with a warning.
    """
    targets = resolve_dependencies(targets)
    skipped_runs = warehouse.skipped_runs(runs, targets)
    for run_ts in skipped_runs:
        log.warning(
            "run %s was listed after a newer one was loaded, and is left out until it is backfilled",
            run_ts,
        )
    pending_runs = runs_after(runs, min(map(warehouse.loaded_version, targets)))
    warehouse.create(set(map(source_of, targets)), targets)
    for run_ts in (run_ts for run_ts in pending_runs if run_ts not in skipped_runs):
        load_run(warehouse, landing, run_ts, targets, gates)
        if after_run:
            after_run(warehouse)


def roll_back_for_late_runs(
    warehouse: Warehouse, landing: LandingZone
) -> list[datetime]:
    """Roll back all runs from the first skipped run onward, so that the next load replays them in order.

    Returns the skipped runs. Earlier runs and their surrogate keys are unchanged. Nothing is rolled
    back if the snapshot to restore has expired. The call is safe to retry after a failure.
    """
    skipped_runs = warehouse.skipped_runs(landing.runs.clocks)
    if skipped_runs:
        log.warning("backfilling %s", ", ".join(map(str, skipped_runs)))
        for target in TARGETS:
            warehouse.read(target, as_of=skipped_runs[0])
        for table in (
            table
            for target in reversed(TARGETS)
            for table in warehouse.tables_of(target)
        ):
            table.withdraw(run_version(skipped_runs[0]))
    return skipped_runs
