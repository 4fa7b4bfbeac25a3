"""Command-line interface for running named queries and managing the model registry."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast.jobs.deployment import register_run, score_with_production
from holdfast.models.learners import make_learner
from holdfast.models.registry import DEFAULT_MODEL_NAME, STAGES, STAGING, ModelRegistry
from holdfast.models.run_store import RunStore
from holdfast.plans.catalog import QUERIES
from holdfast.sources.tables import read_subscribers


def _session() -> SparkSession:
    """The master, the memory and ``spark.checkpoint.dir`` come from ``spark-submit``."""
    conf = {
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    return SparkSession.builder.appName("holdfast").config(map=conf).getOrCreate()


def _as_setting(value: object, default: object) -> object:
    """Convert parsed JSON to a setting.

    An object with a ``model_type`` builds a learner. Any other object overrides fields of ``default``.
    """
    if isinstance(value, list):
        return [_as_setting(element, None) for element in value]
    if isinstance(value, dict):
        return (
            make_learner(**value)
            if "model_type" in value
            else dataclasses.replace(default, **value)
        )
    return value


def _settings(
    query: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict[str, object]:
    defaults = {
        name: param.default
        for name, param in list(inspect.signature(query).parameters.items())[2:]
    }
    settings = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in defaults:
            raise SystemExit(
                f"{query.__name__} has no setting {name!r}; it has: {', '.join(defaults) or 'none'}"
            )
        try:
            settings[name] = _as_setting(json.loads(raw_value), defaults[name])
        except json.JSONDecodeError:
            settings[name] = raw_value
    return settings


def _list(_: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        settings = ", ".join(list(inspect.signature(query).parameters)[2:])
        print(f"{name}({settings})\n    {inspect.getdoc(query)}")


def _run(arguments: argparse.Namespace) -> None:
    query = QUERIES[arguments.query]
    settings = _settings(query, arguments.settings)
    result = query(_session(), arguments.data, **settings)
    if arguments.result:
        result.write.parquet(arguments.result)
    else:
        result.show(truncate=False)


def _registry(arguments: argparse.Namespace) -> ModelRegistry:
    return ModelRegistry(_session(), arguments.store, arguments.model_name)


def _score(arguments: argparse.Namespace) -> None:
    score_with_production(
        read_subscribers(_session(), arguments.data),
        _registry(arguments),
        arguments.output,
    )


def _register(arguments: argparse.Namespace) -> None:
    print(
        register_run(
            RunStore(_session(), arguments.runs),
            arguments.run_id,
            _registry(arguments),
            arguments.stage,
        )
    )


def _stage(arguments: argparse.Namespace) -> None:
    _registry(arguments).move(arguments.version, arguments.stage)


def _versions(arguments: argparse.Namespace) -> None:
    print(json.dumps(_registry(arguments).describe(), indent=2))


def _parser() -> argparse.ArgumentParser:
    data = argparse.ArgumentParser(add_help=False)
    data.add_argument("--data", required=True, help="folder of the input tables")
    store = argparse.ArgumentParser(add_help=False)
    store.add_argument("--store", required=True, help="folder of the model store")
    store.add_argument("--model-name", default=DEFAULT_MODEL_NAME)

    parser = argparse.ArgumentParser(
        prog="holdfast", description="Churn prediction and retention analytics on Spark"
    )
    commands = parser.add_subparsers(required=True)
    commands.add_parser(
        "list", help="list the queries and their settings"
    ).set_defaults(act=_list)

    run = commands.add_parser("run", parents=[data], help="run a query")
    run.add_argument("query", choices=QUERIES, metavar="QUERY")
    run.add_argument(
        "--set",
        dest="settings",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="text or JSON",
    )
    run.add_argument(
        "--result",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )
    run.set_defaults(act=_run)

    score = commands.add_parser(
        "score",
        parents=[data, store],
        help="score the subscribers with the production model",
    )
    score.add_argument("--output", required=True)
    score.set_defaults(act=_score)

    register = commands.add_parser(
        "register", parents=[store], help="make a tracked run's model a new version"
    )
    register.add_argument("run_id")
    register.add_argument("--runs", required=True, help="folder of the run store")
    register.add_argument("--stage", choices=STAGES, default=STAGING)
    register.set_defaults(act=_register)

    stage = commands.add_parser(
        "stage", parents=[store], help="move a model version to a stage"
    )
    stage.add_argument("version", type=int)
    stage.add_argument("stage", choices=STAGES)
    stage.set_defaults(act=_stage)

    commands.add_parser(
        "versions", parents=[store], help="list a model's versions"
    ).set_defaults(act=_versions)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("holdfast").setLevel(logging.INFO)
    arguments.act(arguments)
