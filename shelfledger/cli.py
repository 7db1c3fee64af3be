"""Command-line interface: `python -m shelfledger JOB --data FOLDER --out FOLDER [options]`."""

from __future__ import annotations

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from shelfledger import jobs, streaming
from shelfledger.session import build_session
from shelfledger.sources.inputs import Locations
from shelfledger.sources.outputs import Run


def discover_jobs() -> dict[str, Callable]:
    """Return all entry points by name: public functions in `jobs` and `streaming` that take (spark, data) first."""
    modules = [
        import_module(module_info.name)
        for package in (jobs, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data"]
    }


def writes_outputs(job: Callable) -> bool:
    """Return whether a job writes its own outputs rather than only returning a result."""
    return "out" in inspect.signature(job).parameters


def _named_input(text: str) -> tuple[str, str]:
    name, separator, path = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=PATH, not {text!r}")
    return name, path


def _add_job_option(
    subparser: argparse.ArgumentParser, name: str, default: object
) -> None:
    if isinstance(default, bool):
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, tuple):
        kwargs = {"nargs": "*"}
    else:
        kwargs = {"type": str if default is None else type(default)}
    subparser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help="default: %(default)s",
        **kwargs,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfledger", description="Run one back-office job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.add_argument("--data", help="folder of <table>.parquet inputs")
        subparser.add_argument(
            "--input",
            action="append",
            default=[],
            type=_named_input,
            metavar="NAME=PATH",
            help="an input elsewhere",
        )
        subparser.add_argument(
            "--out", required=True, help="folder under which the outputs are published"
        )
        for option, default in (job.__kwdefaults__ or {}).items():
            _add_job_option(subparser, option, default)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    settings = vars(_build_parser().parse_args(argv))
    name = settings.pop("job")
    out = settings.pop("out")
    data = Locations(settings.pop("data"), **dict(settings.pop("input")))
    job = discover_jobs()[name]
    spark = build_session()
    if writes_outputs(job):
        result = job(spark, data, out, **settings)
    else:
        run = Run(spark, out, name, inputs=data, **settings)
        if not run.published:
            run.publish(result=job(spark, data, **settings))
        result = run.read("result")
    print(f"{name}: {result.count()} rows, outputs under {out}")
