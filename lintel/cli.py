"""Command-line interface: list jobs, run a job, run workflow stages, or print an output path."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lintel.explain.endpoints import CONCURRENCY, HttpEndpoint
from lintel.plans.catalog import discover_jobs
from lintel.plans.stages import STAGE_ORDER, Workflow
from lintel.sources.receipts import MissingInput
from lintel.sources.store import MissingOutput, Store


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return 0

    try:
        arguments.action(arguments, parser)
    except (MissingInput, MissingOutput) as error:
        print(f"lintel: {error}", file=sys.stderr)
        return 1
    return 0


def _run_job(arguments: argparse.Namespace, parser: argparse.ArgumentParser) -> None:
    job = discover_jobs()[arguments.job]
    endpoint = _build_endpoint(arguments, parser)
    store = _open_store(arguments)
    all_options = {
        "output_dir": store.root,
        "endpoint": endpoint,
        "concurrency": arguments.concurrency,
    }
    job_options = {
        name: value
        for name, value in all_options.items()
        if name in inspect.signature(job).parameters
    }
    result = store.write(
        f"results/{arguments.job}", job(store.spark, arguments.input, **job_options)
    )
    result.show(arguments.show, truncate=40)


def _run_stages(arguments: argparse.Namespace, parser: argparse.ArgumentParser) -> None:
    endpoint = _build_endpoint(arguments, parser)
    store = _open_store(arguments)
    workflow = Workflow(arguments.input, store, endpoint, arguments.csv, arguments.tune)
    if arguments.only is None:
        result = workflow.run(arguments.redo)
    elif arguments.only in workflow.stages:
        workflow.run_stage(arguments.only, arguments.redo)
        result = store.read(workflow.stages[arguments.only].result)
    else:
        parser.error(f"with these options the stages are {', '.join(workflow.stages)}")
    result.show(arguments.show, truncate=40)


def _print_current_path(
    arguments: argparse.Namespace, parser: argparse.ArgumentParser
) -> None:
    print(_open_store(arguments).current(arguments.name))


def _build_endpoint(
    arguments: argparse.Namespace, parser: argparse.ArgumentParser
) -> HttpEndpoint | None:
    endpoint = (
        HttpEndpoint.from_environment(concurrency=arguments.concurrency)
        if arguments.live
        else None
    )
    if arguments.live and endpoint is None:
        parser.error(
            "--live needs LLM_API_KEY, LLM_API_URL and LLM_MODEL in the environment"
        )
    return endpoint


def _open_store(arguments: argparse.Namespace) -> Store:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lintel").setLevel(logging.INFO)
    return Store(SparkSession.builder.appName("lintel").getOrCreate(), arguments.output)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--input", required=True, help="the folder of the <table>.parquet inputs"
    )
    common.add_argument("--output", required=True, help="the folder for all outputs")
    common.add_argument(
        "--live",
        action="store_true",
        help="ask the hosted model that the environment names",
    )
    common.add_argument(
        "--concurrency",
        type=int,
        default=CONCURRENCY,
        metavar="N",
        help="most open calls to it",
    )
    common.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="how many result rows to print",
    )

    parser = argparse.ArgumentParser(
        prog="lintel", description="Clean, profile, model and explain housing tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run_parser = subparsers.add_parser(
        "run", parents=[common], help="run one job and store its result"
    )
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.set_defaults(action=_run_job)
    stages_parser = subparsers.add_parser(
        "stages", parents=[common], help="run or resume the workflow"
    )
    stages_parser.add_argument(
        "--csv",
        action="store_true",
        help="take the input as a folder of housing CSV files",
    )
    stages_parser.add_argument(
        "--tune", action="store_true", help="search for the best forest before training"
    )
    stages_parser.add_argument(
        "--only", choices=STAGE_ORDER, help="run just this stage"
    )
    stages_parser.add_argument(
        "--redo", action="store_true", help="run finished stages again"
    )
    stages_parser.set_defaults(action=_run_stages)
    path_parser = subparsers.add_parser(
        "path", help="print the folder of an output's current version"
    )
    path_parser.add_argument("name", metavar="NAME")
    path_parser.add_argument(
        "--output", required=True, help="the folder for all outputs"
    )
    path_parser.set_defaults(action=_print_current_path)
    return parser
