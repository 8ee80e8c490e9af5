"""CLI to capture and load runs, run jobs, query warehouse tables, and list superseded directories."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime

from starloom.jobs import JOBS, get_job_description, run_job
from starloom.model import TARGETS
from starloom.plans.catalog import publish_layers
from starloom.plans.gates import LoadStopped, refuse_findings, limit_close_percent
from starloom.plans.load import load_runs, roll_back_for_late_runs
from starloom.plans.warehouse import Warehouse
from starloom.session import build_session
from starloom.sources.capture import capture_run
from starloom.sources.landing import LandingZone
from starloom.sources.tables import publish
from starloom.streaming.runner import TriggerConfig

log = logging.getLogger("starloom")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit status 1 if a quality gate stopped the load or the warehouse does not exist."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.action(options)
    except (LoadStopped, FileNotFoundError) as exc:
        log.error("%s", exc)
        return 1
    return 0


def _capture_command(options: argparse.Namespace) -> None:
    capture_run(
        build_session(), options.tables, options.source, options.clock or datetime.now()
    )


def _load(options: argparse.Namespace) -> None:
    quality_gates = [refuse_findings] if options.strict else []
    if options.max_close_percent is not None:
        quality_gates.append(limit_close_percent(options.max_close_percent))
    spark = build_session()
    warehouse = Warehouse(spark, options.warehouse)
    landing = LandingZone(spark, options.source)
    if options.backfill:
        roll_back_for_late_runs(warehouse, landing)
    post_run_hook = publish_layers if options.publish else None
    if post_run_hook:
        post_run_hook(warehouse)
    load_runs(
        warehouse,
        landing,
        landing.runs.clocks,
        options.targets,
        quality_gates,
        post_run_hook,
    )


def _run_command(options: argparse.Namespace) -> None:
    result = run_job(
        build_session(),
        options.job,
        options.source,
        options.out,
        TriggerConfig(interval=options.every),
    )
    if options.out:
        result = publish(result, options.out, f"results/{options.job}")
    result.show(options.rows, truncate=40)


def _list_jobs_command(options: argparse.Namespace) -> None:
    for name in JOBS:
        print(f"{name}: {get_job_description(name)}")


def _query_command(options: argparse.Namespace) -> None:
    spark = build_session()
    warehouse = Warehouse.existing(spark, options.warehouse)
    warehouse.register_views()
    if options.publish:
        publish_layers(warehouse)
    spark.sql(options.query).show(options.rows, truncate=40)


def _list_superseded_command(options: argparse.Namespace) -> None:
    for folder in Warehouse.existing(
        build_session(), options.warehouse
    ).superseded_folders():
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    source, warehouse, rows, catalog = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    source.add_argument("--source", required=True, help="the landing folder")
    warehouse.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    rows.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    catalog.add_argument(
        "--publish",
        action="store_true",
        help="publish the layers as namespaces STG, TMP and TGT",
    )

    parser = argparse.ArgumentParser(
        prog="starloom", description="A retail star schema on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    capture = subparsers.add_parser(
        "capture", parents=[source], help="copy the source tables in as a new run"
    )
    capture.add_argument(
        "--tables",
        required=True,
        help="the catalog namespace of the eight source tables",
    )
    capture.add_argument(
        "--clock",
        type=datetime.fromisoformat,
        help="the run's clock; by default the time now",
    )
    capture.set_defaults(action=_capture_command)

    load = subparsers.add_parser(
        "load",
        parents=[source, warehouse, catalog],
        help="load the runs not stored yet",
    )
    load.add_argument(
        "--targets",
        nargs="+",
        choices=TARGETS,
        default=TARGETS,
        help="only these and their parents",
    )
    load.add_argument(
        "--max-close-percent",
        type=float,
        help="stop before more of a dimension is closed",
    )
    load.add_argument(
        "--strict",
        action="store_true",
        help="stop at a repeated id or an over-long text",
    )
    load.add_argument(
        "--backfill",
        action="store_true",
        help="take in late runs by redoing the runs after them",
    )
    load.set_defaults(action=_load)

    run = subparsers.add_parser("run", parents=[source, rows], help="run one job")
    run.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from the list of jobs"
    )
    run.add_argument("--out", help="where to store the job's tables and its result")
    run.add_argument(
        "--every",
        help="keep a stream running, and look for new files this often, as in '5 minutes'",
    )
    run.set_defaults(action=_run_command)

    query = subparsers.add_parser(
        "sql",
        parents=[warehouse, rows, catalog],
        help="query the tables with Spark SQL",
    )
    query.add_argument("query")
    query.set_defaults(action=_query_command)

    superseded = subparsers.add_parser(
        "superseded", parents=[warehouse], help="list the folders that may be expired"
    )
    superseded.set_defaults(action=_list_superseded_command)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(
        action=_list_jobs_command
    )
    return parser
