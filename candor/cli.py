"""Command-line interface: ``candor <job> <data_dir> [options]``. Options are derived from each job's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence

from candor import catalog
from candor.models.kernels import Kernel
from candor.session import build_session
from candor.sources.tables import Request

# argparse settings for each supported parameter type. Parameters of other types can only be set from Python.
OPTION_STYLES = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    Kernel: {"type": Kernel},
    Request: {"type": int, "nargs": 3, "metavar": ("LOCATION", "BUSINESS", "REQUEST")},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[Kernel]: {"type": Kernel, "nargs": "+"},
}


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="candor",
        description="Run one of Candor's Spark jobs on a folder of tables.",
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted((jobs or catalog.jobs()).items()):
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--result",
            help="write the job's result here as Parquet, instead of showing its start",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        subparser.add_argument(
            "--conf",
            type=setting,
            action="append",
            default=[],
            help="a Spark setting, as NAME=VALUE",
        )
    return parser


def setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    hints = typing.get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        param_type = (
            typing.get_args(hints[name])[0]
            if isinstance(hints[name], types.UnionType)
            else hints[name]
        )
        if param_type not in OPTION_STYLES:
            continue
        is_required = parameter.default is parameter.empty
        subparser.add_argument(
            f"--{name.replace('_', '-')}",
            required=is_required,
            default=argparse.SUPPRESS,
            help=(
                None
                if is_required or not parameter.default
                else f"default: {parameter.default}"
            ),
            **OPTION_STYLES[param_type],
        )


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job, result_path, master, conf = (
        options.pop(name) for name in ("job", "result", "master", "conf")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("candor").setLevel(logging.INFO)
    try:
        result_df = job(build_session(master, dict(conf)), **options)
    except FileExistsError as exc:
        raise SystemExit(f"candor: {exc}") from exc
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show()
