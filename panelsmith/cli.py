"""Command-line interface: ``panelsmith <job> <data_dir> [options]``.

Each job's options are generated from its function signature, and its help text from the function's docstring.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass, replace
from functools import partial
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from panelsmith.plans import (
    fits,
    importing,
    intake,
    maps,
    model_inputs,
    older_workflow,
    predictions,
    preparation,
    profiles,
    refits,
    runs,
    samples,
    scoring,
    selection,
    training,
)
from panelsmith.session import build_session
from panelsmith.sources.outputs import FORMAT_OPTIONS
from panelsmith.streaming import upkeep

JOB_MODULES = (
    importing,
    intake,
    samples,
    profiles,
    preparation,
    training,
    older_workflow,
    refits,
    fits,
    model_inputs,
    selection,
    scoring,
    predictions,
    runs,
    maps,
    upkeep,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    run_command("panelsmith", discover_jobs(), argv)


def run_command(
    program: str,
    jobs: Mapping[str, Callable[..., DataFrame]],
    argv: Sequence[str] | None,
) -> None:
    """Parse the arguments, run the selected job, and show or save its result."""
    options = vars(_build_parser(program, jobs).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save_as")
    file_format = options.pop("format")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("panelsmith").setLevel(logging.INFO)
    result_df = job(build_session(), options.pop("data_dir"), **options)
    if output_path:
        result_df.write.options(**FORMAT_OPTIONS[file_format]).save(
            output_path, format=file_format
        )
    else:
        result_df.show(truncate=40)


def _build_parser(
    program: str, jobs: Mapping[str, Callable[..., DataFrame]]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of input tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"), **_option_kwargs(parameter)
            )
        subparser.add_argument(
            "--save-as",
            help="write the result to this new folder instead of showing its first rows",
        )
        subparser.add_argument(
            "--format",
            choices=["parquet", "csv"],
            default="parquet",
            help="the format for --save-as",
        )
    return parser


def _option_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    default = parameter.default
    if default is parameter.empty:
        return {"required": True, "type": int if parameter.annotation == "int" else str}
    if isinstance(default, bool):
        return {"action": "store_true"}
    if is_dataclass(default):
        return {
            "default": default,
            "type": partial(_from_json, default),
            "metavar": "JSON",
            "help": f"changes to {default}",
        }
    if default is None:
        return {"nargs": "+"} if parameter.annotation.startswith("Sequence") else {}
    return {"default": default, "type": type(default), "help": f"default: {default}"}


def _from_json(settings: Any, text: str) -> Any:
    try:
        return _apply_override(settings, json.loads(text))
    except (AttributeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _apply_override(setting: Any, override: Any) -> Any:
    if is_dataclass(setting):
        return replace(
            setting,
            **{
                name: _apply_override(getattr(setting, name), value)
                for name, value in override.items()
            },
        )
    return tuple(override) if isinstance(override, list) else override
