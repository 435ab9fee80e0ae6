"""Command-line interface that exposes each job as a subcommand and its parameters as options.

    python -m spokewise start-station-flow --source kafka://broker:9092/snapshots \\
        --table bikes.flow --location /lake/flow --progress /progress/flow --every "30 seconds"
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import NoneType, UnionType
from typing import Literal, get_args, get_origin, get_type_hints
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spokewise import plans
from spokewise.session import session_builder
from spokewise.sources.replay import StoredLog
from spokewise.sources.topics import (
    FolderTopic,
    KafkaTopic,
    MessageTarget,
    RecordSource,
)

_EPILOG = (
    "A topic is kafka://SERVERS/TOPIC, folder:PATH (read as files land) or, as a source, the PATH of a stored log. "
    "Settings follow as in ?start=latest&fail_on_data_loss=true. An input table is the path of a Parquet dataset."
)


def parse_source(address: str) -> RecordSource:
    """Parse a source address into a topic or stored log."""
    location, _, query = address.partition("?")
    options = {
        name: value if name == "start" else json.loads(value)
        for name, value in parse_qsl(query)
    }
    if location.startswith("kafka://"):
        servers, topic = location.removeprefix("kafka://").split("/")
        return KafkaTopic(servers, topic, **options)
    if location.startswith("folder:"):
        return FolderTopic(location.removeprefix("folder:"), **options)
    return StoredLog(location, **options)


def parse_target(address: str) -> MessageTarget:
    """Parse a target address into a topic. A plain path is treated as a folder-backed topic."""
    return parse_source(
        address if address.startswith(("kafka://", "folder:")) else f"folder:{address}"
    )


_PARSERS = {
    str: str,
    int: int,
    float: float,
    DataFrame: str,
    RecordSource: parse_source,
    MessageTarget: parse_target,
}


def _get_argument_spec(hint: object) -> dict | None:
    """Return the ``add_argument`` kwargs for a type hint, or None if the CLI does not support the type."""
    origin = get_origin(hint)
    type_args = get_args(hint)
    if hint is bool:
        return {"action": argparse.BooleanOptionalAction}
    if origin is Literal:
        return {"choices": type_args}
    if origin is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    if origin is Sequence:
        return (
            {"type": _PARSERS[type_args[0]], "nargs": "+"}
            if type_args[0] in _PARSERS
            else None
        )
    if origin is UnionType:
        spec = _get_argument_spec(type_args[0])
        return {
            **spec,
            "type": lambda text: None if text == "none" else spec["type"](text),
        }
    return {"type": _PARSERS[hint]} if hint in _PARSERS else None


def _get_job_arguments(job: Callable) -> dict[str, dict] | None:
    """Return a job's argument specs by parameter name, or None if a required parameter has an unsupported type."""
    hints, specs = get_type_hints(job), {}
    for name, parameter in inspect.signature(job).parameters.items():
        required = parameter.default is parameter.empty
        if spec := _get_argument_spec(hints[name]):
            help_text = None if required else f"default: {parameter.default}"
            specs[name] = {**spec, "required": required, "help": help_text}
        elif required and name != "spark":
            return None
    return specs


def jobs() -> dict[str, Callable]:
    """Discover standalone jobs: public functions in ``plans`` that take a session or an output destination."""
    commands = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            if function.__module__ != module_info.name or name.startswith("_"):
                continue
            hints = get_type_hints(function)
            is_standalone = not hints.keys().isdisjoint(["spark", "location", "topic"])
            if (
                is_standalone
                and hints["return"] in (DataFrame, StreamingQuery, NoneType)
                and _get_job_arguments(function)
            ):
                commands[name.replace("_", "-")] = function
    return commands


def build_parser(
    commands: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each of ``commands``, defaulting to all discovered jobs."""
    parser = argparse.ArgumentParser("spokewise", epilog=_EPILOG)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (commands or jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            epilog=_EPILOG,
        )
        subparser.set_defaults(job=job)
        for parameter, spec in _get_job_arguments(job).items():
            subparser.add_argument(
                f"--{parameter.replace('_', '-')}", default=argparse.SUPPRESS, **spec
            )
        if get_type_hints(job)["return"] is DataFrame:
            subparser.add_argument(
                "--save",
                metavar="PATH",
                help="write the result to a new Parquet dataset",
            )
    return parser


def run_job(
    spark: SparkSession, job: Callable, save: str | None = None, **arguments
) -> None:
    """Run a job to completion. Write a DataFrame result to ``save`` if given, otherwise show its first rows."""
    for name, hint in get_type_hints(job).items():
        if name == "spark":
            arguments[name] = spark
        elif DataFrame in (hint, *get_args(hint)) and arguments.get(name):
            arguments[name] = spark.read.parquet(arguments[name])
    result = job(**arguments)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif save:
        result.write.parquet(save)
    elif result is not None:
        result.show()


def main(
    argv: Sequence[str] | None = None, commands: Mapping[str, Callable] | None = None
) -> None:
    """Run the job named on the command line."""
    arguments = vars(build_parser(commands).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("spokewise").setLevel(logging.INFO)
    run_job(session_builder(arguments["job"].__name__).getOrCreate(), **arguments)
