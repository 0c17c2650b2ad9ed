"""The command line: list the jobs, run one, keep live streams running, edit rules, or reset the layers."""

from __future__ import annotations

import argparse
import inspect
import re
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from types import ModuleType

from postpulse.plans import (
    crawl,
    dashboards,
    deployment,
    ingest,
    labels,
    layers,
    learning,
    live,
    network,
    reports,
    subscriptions,
)
from postpulse.plans.common import load_active_rules
from postpulse.session import build_session
from postpulse.sources.layers import Layers
from postpulse.sources.scratch import cleaning_up
from postpulse.sources.tables import Warehouse
from postpulse.streaming.subscriptions import RuleSet

_JOB_MODULES = (
    ingest,
    subscriptions,
    layers,
    labels,
    learning,
    dashboards,
    reports,
    crawl,
    network,
    deployment,
)

# Parsers keyed by the first type in a parameter's annotation. Other types are left as strings.
_PARAMETER_PARSERS: dict[str, Callable[[str], object]] = {
    "bool": lambda text: {"true": True, "false": False}[text.lower()],
    "int": int,
    "float": float,
    "date": date.fromisoformat,
    "datetime": datetime.fromisoformat,
    "timedelta": lambda seconds: timedelta(seconds=float(seconds)),
    "tuple": lambda text: tuple(text.split(",")),
}


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in `modules`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_jobs() -> dict[str, Callable]:
    """Return all runnable jobs, keyed by name."""
    return get_public_functions(*_JOB_MODULES)


def parse_parameters(
    function: Callable, assignments: Sequence[str]
) -> dict[str, object]:
    """Parse `name=value` strings into keyword arguments for `function`."""
    defaults = {
        p.name: p.default
        for p in inspect.signature(function).parameters.values()
        if p.kind is p.KEYWORD_ONLY
    }
    kwargs = {}
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        if name not in defaults:
            valid_names = ", ".join(defaults) or "none"
            raise ValueError(
                f"{function.__name__} has no parameter {name!r}; it takes: {valid_names}"
            )
        type_name = re.match(r"\w+", function.__annotations__[name])[0]
        try:
            kwargs[name] = _PARAMETER_PARSERS.get(type_name, str)(text)
        except (KeyError, ValueError):
            raise ValueError(f"{text!r} is no valid {type_name} for {name}") from None
    missing = [
        name
        for name, default in defaults.items()
        if default is inspect.Parameter.empty and name not in kwargs
    ]
    if missing:
        raise ValueError(
            f"{function.__name__} needs {', '.join(f'{name}=...' for name in missing)}"
        )
    return kwargs


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("postpulse", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="show the jobs and the live streams")
    run_cmd = commands.add_parser(
        "run", help="run a job and show the start of its result"
    )
    run_cmd.add_argument("name", choices=get_jobs(), metavar="job")
    run_cmd.add_argument("data", help="the folder of input tables")
    run_cmd.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new Parquet folder instead",
    )
    live_cmd = commands.add_parser(
        "live", help="run streams until they are stopped or fail"
    )
    live_cmd.add_argument("name", choices=get_public_functions(live))
    live_cmd.add_argument("data", help="the folder of input tables")
    live_cmd.add_argument("warehouse", help="the folder for tables and stream progress")
    reset_cmd = commands.add_parser(
        "reset", help="empty bronze, silver and gold and forget their stream progress"
    )
    reset_cmd.add_argument(
        "warehouse", help="the folder for tables and stream progress"
    )
    rules_cmd = commands.add_parser(
        "rules",
        help="add or delete a rule of the running producer, and list those in force",
    )
    rules_cmd.add_argument("data", help="the folder of input tables")
    rules_cmd.add_argument(
        "warehouse", help="the folder for tables and stream progress"
    )
    rules_cmd.add_argument("--add", nargs=2, metavar=("RULE_ID", "NAME,NAME"))
    rules_cmd.add_argument("--delete", metavar="RULE_ID")
    for command in (run_cmd, live_cmd):
        command.add_argument("parameters", nargs="*", metavar="name=value")
    return parser


def _edit_rules(args: argparse.Namespace) -> None:
    spark = build_session()
    rule_set = RuleSet(Warehouse.at(spark, args.warehouse))
    if args.add:
        rule_set.add(args.add[0], args.add[1].split(","))
    if args.delete:
        rule_set.delete(args.delete)
    active_rules_df = rule_set.in_force(load_active_rules(spark, args.data))
    for rule_id, usernames in active_rules_df.sort("rule_id").toLocalIterator():
        print(rule_id, ",".join(usernames))


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested command."""
    parser = _parser()
    args = parser.parse_args(argv)
    functions_by_command = {"run": get_jobs(), "live": get_public_functions(live)}
    if args.command == "list":
        for command, functions in functions_by_command.items():
            for name, function in functions.items():
                print(f"{command:4} {name:31} {function.__doc__.splitlines()[0]}")
        return
    if args.command == "reset":
        for folder in Layers.create(
            Warehouse.at(build_session(), args.warehouse)
        ).reset():
            print(f"No longer used, and safe to remove: {folder}")
        return
    if args.command == "rules":
        _edit_rules(args)
        return
    function = functions_by_command[args.command][args.name]
    try:
        parameters = parse_parameters(function, args.parameters)
    except ValueError as error:
        parser.error(str(error))
    spark = build_session()
    if args.command == "live":
        with function(
            Warehouse.at(spark, args.warehouse), args.data, **parameters
        ) as streams:
            streams.wait()
        return
    with cleaning_up():
        result_df = function(spark, args.data, **parameters)
        if args.save:
            result_df.write.parquet(args.save)
        else:
            result_df.show(truncate=40)
