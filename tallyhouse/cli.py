"""Command-line interface: ``python -m tallyhouse JOB DATA_DIR [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.validation import BatchRejectedError
from tallyhouse.session import get_session
from tallyhouse.upkeep.databases import DATABASES

# Every public function in these modules is a job that takes a SparkSession and the feed directory.
_JOB_MODULES = (
    "shop.jobs",
    "hr.jobs",
    "clinic.jobs",
    "library.jobs",
    "school.jobs",
    "streaming.jobs",
    "upkeep.databases",
    "upkeep.checks",
    "upkeep.deletes",
    "upkeep.indexes",
    "questions.shop",
    "questions.hr",
    "questions.clinic",
    "questions.library",
    "questions.school",
    "questions.screening",
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    f"{path.removesuffix('.jobs')}.{name}": job
    for path in _JOB_MODULES
    for name, job in vars(import_module(f"tallyhouse.{path}")).items()
    if inspect.isfunction(job)
    and job.__module__.endswith(path)
    and not name.startswith("_")
}


def query(
    spark: SparkSession,
    data_dir: str,
    database: str,
    text: str,
    store_dir: str | None = None,
) -> DataFrame:
    """Run a SQL query against one database, using unqualified table names."""
    return DATABASES[database](spark, data_dir, store_dir).sql(text)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        result = job(get_session(), **options)
    except BatchRejectedError as exc:
        raise SystemExit(f"Nothing was written. {exc}") from exc
    if output:
        result.write.parquet(output)
    else:
        result.show(num_rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in {"sql": query, **JOBS}.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder that holds the feeds")
        if job is query:
            subparser.add_argument("database", choices=DATABASES)
            subparser.add_argument("text", help="the query")
        for parameter in inspect.signature(job).parameters.values():
            if parameter.default is not parameter.empty:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_argparse_kwargs(parameter),
                )
        subparser.add_argument(
            "--output", help="a new folder for the result, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="or else, how many rows to print"
        )
    return parser


def _argparse_kwargs(parameter: inspect.Parameter) -> dict:
    """Infer the ``add_argument`` kwargs for an optional job parameter from its default value."""
    default = parameter.default
    if parameter.name == "store_dir":
        return {
            "help": "the folder of stored tables (default: one that lasts for this run)"
        }
    base_kwargs = {"default": default, "help": "default: %(default)s"}
    if isinstance(default, bool):
        return {**base_kwargs, "action": argparse.BooleanOptionalAction}
    if isinstance(default, tuple):
        return {**base_kwargs, "nargs": "+", "choices": default}
    arg_type = type(default)
    return {
        **base_kwargs,
        "type": arg_type.fromisoformat if isinstance(default, date) else arg_type,
    }
