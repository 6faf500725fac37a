"""Run one of the corpus jobs on a folder of Parquet tables: ``python -m wardmill.llm --help``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from wardmill.llm import jobs
from wardmill.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m wardmill.llm", description=jobs.__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("run_"):
            subparser = subparsers.add_parser(
                name.removeprefix("run_"), help=job.__doc__
            )
            subparser.add_argument(
                "--source",
                dest="source_dir",
                required=True,
                help="a folder of input tables",
            )
            subparser.add_argument(
                "--output", required=True, help="a new folder for the result"
            )
            for param_name in list(inspect.signature(job).parameters)[2:]:
                subparser.add_argument(f"--{param_name}")
            subparser.set_defaults(job=job)
    job_kwargs = vars(parser.parse_args(argv))
    job = job_kwargs.pop("job")
    output_dir = job_kwargs.pop("output")
    job(build_session(), **job_kwargs).write.parquet(output_dir)


if __name__ == "__main__":
    main()
