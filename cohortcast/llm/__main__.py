"""Command-line interface for the corpus jobs. See `python -m cohortcast.llm --help`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from cohortcast.llm import jobs
from cohortcast.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    registry = {
        name: job
        for name, job in inspect.getmembers(jobs, inspect.isfunction)
        if job.__module__ == jobs.__name__
    }
    epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(job).splitlines()[0]}"
        for name, job in registry.items()
    )
    parser = argparse.ArgumentParser(
        "cohortcast.llm", epilog=epilog, formatter_class=argparse.RawTextHelpFormatter
    )
    parser.add_argument(
        "job", choices=registry, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument(
        "--result", help="new folder for the result, which is otherwise shown"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)
    result_df = registry[args.job](build_session(args.master), args.data)
    if args.result is None:
        result_df.show(truncate=40)
    else:
        result_df.write.parquet(args.result)


if __name__ == "__main__":
    main()
