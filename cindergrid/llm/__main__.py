"""Command-line interface: ``python -m cindergrid.llm <job> --data <folder> --out <folder>``."""

import argparse
import inspect
from collections.abc import Sequence

from cindergrid.llm.queries import JOBS
from cindergrid.session import build_session
from cindergrid.sources.scratch import scratch_scope
from cindergrid.sources.sinks import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus job and write its result to ``<out>/<job>``."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="cindergrid.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument("--data", required=True, help="the folder of the input tables")
    parser.add_argument("--out", required=True, help="the folder to publish to")
    options = parser.parse_args(argv)

    job = jobs[options.job]
    spark = build_session(f"cindergrid {options.job}")
    job_kwargs = (
        {"out_dir": options.out}
        if "out_dir" in inspect.signature(job).parameters
        else {}
    )
    with scratch_scope(spark):
        write_table(
            job(spark, options.data, **job_kwargs), f"{options.out}/{options.job}"
        )


if __name__ == "__main__":
    main()
