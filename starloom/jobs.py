"""Job registry. Each job takes a session and a landing directory, and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starloom import history, learning, loads, quality, reports, streaming
from starloom.streaming.runner import CATCH_UP_TRIGGER, TriggerConfig

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: getattr(package, name)
    for package in (loads, quality, history, reports, streaming, learning)
    for name in package.__all__
}


def run_job(
    spark: SparkSession,
    name: str,
    source_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Run a job by name, passing ``out_dir`` to jobs that write tables and the ``pace`` trigger to streaming jobs."""
    job = JOBS[name]
    options = {"out_dir": out_dir, "pace": pace}
    job_params = inspect.signature(job).parameters
    return job(
        spark,
        source_dir,
        **{option: value for option, value in options.items() if option in job_params},
    )


def get_job_description(name: str) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(JOBS[name]).splitlines()[0]
