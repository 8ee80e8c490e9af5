"""Run one corpus job over a corpus folder."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from starloom.llm import jobs
from starloom.session import build_session
from starloom.sources.tables import publish

JOBS = {
    job.__name__: job
    for job in (
        jobs.quality_scores,
        jobs.document_languages,
        jobs.simhash_groups,
        jobs.repeated_passages,
        jobs.benchmark_leaks,
        jobs.url_verdicts,
        jobs.formatted_conversations,
        jobs.token_round_trip,
        jobs.nearest_vectors,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="starloom.llm",
        description=__doc__,
        epilog="\n".join(f"{name}: {job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("--source", required=True, help="the corpus folder")
    parser.add_argument(
        "--out", help="where to publish the result, under the job's name"
    )
    args = parser.parse_args(argv)
    result = JOBS[args.job](build_session(), args.source)
    (publish(result, args.out, args.job) if args.out else result).show(truncate=40)


if __name__ == "__main__":
    main()
