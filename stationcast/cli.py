"""Run any job from the command line: ``python -m stationcast JOB SOURCE [options]``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from stationcast import jobs
from stationcast.session import local_session


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public :mod:`stationcast.jobs` functions that take ``spark`` and ``source`` first, keyed by name."""
    module_infos = pkgutil.iter_modules(jobs.__path__, prefix=f"{jobs.__name__}.")
    modules = (
        importlib.import_module(module_info.name) for module_info in module_infos
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a job parameter that is required, or is a string, integer, boolean or tuple."""
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if default is inspect.Parameter.empty:
        parser.add_argument(flag, required=True)
    elif isinstance(default, bool):
        parser.add_argument(flag, action="store_true")
    elif isinstance(default, tuple):
        element_type = type(default[0]) if default else str
        parser.add_argument(
            flag,
            type=element_type,
            nargs="+",
            default=default,
            help="default: %(default)s",
        )
    elif isinstance(default, str | int):
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )
    elif parameter.annotation == str | None:
        parser.add_argument(flag)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stationcast", description="Weather-station time series on Apache Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in all_jobs().items():
        description = inspect.getdoc(job).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "source", help="a data folder, or one network's table or text files"
        )
        subparser.add_argument(
            "--result",
            help="a new folder for the returned rows; otherwise the first are shown",
        )
        subparser.add_argument(
            "--cluster",
            action="store_true",
            help="use the session that spark-submit configured",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stationcast").setLevel(logging.INFO)
    job = options.pop("job")
    result_path = options.pop("result")
    spark = (
        SparkSession.builder.getOrCreate()
        if options.pop("cluster")
        else local_session()
    )
    result_df = job(spark, **options)
    if result_path is None:
        result_df.show()
    else:
        result_df.write.parquet(result_path)
