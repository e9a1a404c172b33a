"""Command-line entry point: ``python -m tallyhouse.llm JOB CORPUS_DIR OUTPUT_DIR``."""

import argparse
import inspect

from tallyhouse.llm import jobs
from tallyhouse.session import get_session


def main() -> None:
    parser = argparse.ArgumentParser(
        prog="tallyhouse.llm", description="Run a corpus job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if list(inspect.signature(job).parameters) == ["spark", "data_dir"]:
            description = inspect.getdoc(job).replace("``", "")
            summary = description.splitlines()[0].replace("%", "%%")
            subparser = subparsers.add_parser(
                name, help=summary, description=description
            )
            subparser.set_defaults(job=job)
            subparser.add_argument(
                "corpus_dir", help="the folder that holds the tables"
            )
            subparser.add_argument(
                "output_dir", help="a new folder for the result, as Parquet"
            )
    args = parser.parse_args()
    args.job(get_session(), args.corpus_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
