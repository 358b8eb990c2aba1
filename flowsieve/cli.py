"""Command-line interface to list jobs, run a job or a single pipeline stage, and import raw files."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields
from importlib import import_module
from types import ModuleType

from pyspark.sql import SparkSession

from flowsieve import plans, streaming
from flowsieve.plans.full_run import STAGES, FullRun
from flowsieve.session import build_session
from flowsieve.sources import raw
from flowsieve.sources.store import Store
from flowsieve.sources.tables import table_location
from flowsieve.streaming.run import Intake

IMPORTERS = {
    "capture_lines": raw.read_capture_files,
    "flows": raw.read_ingested_flows,
    "uploads": raw.read_upload_files,
    "requests": raw.read_request_files,
    "response_policy": raw.read_policy_file,
}


def get_module_jobs(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in the module that require exactly ``spark`` and ``data_dir``."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        parameters = inspect.signature(function).parameters.values()
        required = [
            parameter.name
            for parameter in parameters
            if parameter.default is parameter.empty
        ]
        if (
            function.__module__ == module.__name__
            and not name.startswith("_")
            and required == ["spark", "data_dir"]
        ):
            jobs[name] = function
    return jobs


def find_jobs() -> dict[str, Callable]:
    """Discover the jobs in the ``plans`` and ``streaming`` packages."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(import_module(module_info.name))
    return jobs


def build_session_parser() -> argparse.ArgumentParser:
    """Build the parent parser shared by all commands that start a Spark session."""
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--data-dir", required=True, help="the folder with the input tables"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    return parser


def start_session(args: argparse.Namespace) -> SparkSession:
    return build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    session_parser = build_session_parser()
    parser = argparse.ArgumentParser(prog="flowsieve", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser(
        "run", parents=[session_parser], help="run a job and show its first rows"
    )
    run_parser.add_argument("job", choices=jobs, metavar="job")
    run_parser.add_argument(
        "--out-dir",
        help="where to publish the job's outputs, and its result as results/<job>",
    )
    run_parser.add_argument(
        "--model-dir", help="where a detector has been published (scoring jobs)"
    )
    run_parser.add_argument(
        "--bundle", help="which detector of that folder to use, such as detector_new"
    )
    run_parser.add_argument(
        "--as-rerun",
        action="store_true",
        help="register a refit as a rerun (register_trained_runs)",
    )
    run_parser.add_argument("--show", type=int, default=20, metavar="ROWS")
    streaming_group = run_parser.add_argument_group("streaming jobs")
    streaming_group.add_argument(
        "--max-files", type=int, help="the most files per micro-batch"
    )
    streaming_group.add_argument(
        "--max-bytes", type=int, help="the most bytes per micro-batch"
    )
    streaming_group.add_argument(
        "--interval",
        help="keep running, with one micro-batch per interval, such as '10 seconds'",
    )
    streaming_group.add_argument("--stop-after", type=float, metavar="SECONDS")

    stage_parser = subparsers.add_parser(
        "stage",
        parents=[session_parser],
        help="run one stage of the full run by itself",
    )
    stage_parser.add_argument("stage", choices=STAGES)
    stage_parser.add_argument(
        "--out-dir", required=True, help="the folder with the earlier stages' outputs"
    )

    import_parser = subparsers.add_parser(
        "import",
        parents=[session_parser],
        help="make a new input table from loose files",
    )
    import_parser.add_argument("table", choices=IMPORTERS)
    import_parser.add_argument(
        "path",
        help="a file or folder; for flows, the output folder of ingest_capture_files",
    )
    return parser


def _build_job_kwargs(job: Callable, args: argparse.Namespace) -> dict:
    """Convert CLI options to the job's keyword arguments. ``--out-dir`` is valid for every job."""
    job_params = inspect.signature(job).parameters
    trigger_config = Intake(
        **{field.name: getattr(args, field.name) for field in fields(Intake)}
    )
    if args.model_dir and "model_dir" not in job_params:
        raise ValueError(f"{args.job} uses no published detector.")
    if trigger_config != Intake() and "intake" not in job_params:
        raise ValueError(f"{args.job} is not a streaming job.")
    options = {
        "out_dir": args.out_dir,
        "model_dir": args.model_dir,
        "intake": trigger_config,
    }
    explicit_options = {
        name: value for name in ("bundle", "as_rerun") if (value := getattr(args, name))
    }
    if unsupported := [name for name in explicit_options if name not in job_params]:
        raise ValueError(f"{args.job} has no option {unsupported[0]}.")
    return {
        name: value for name, value in options.items() if name in job_params
    } | explicit_options


def _run_command(args: argparse.Namespace, jobs: dict[str, Callable]) -> None:
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return
    spark = start_session(args)
    if args.command == "stage":
        FullRun(spark, args.data_dir, args.out_dir).run_stage(args.stage)
    elif args.command == "import":
        imported_df = IMPORTERS[args.table](spark, args.path)
        imported_df.write.parquet(table_location(spark, args.data_dir, args.table).uri)
    else:
        job = jobs[args.job]
        result_df = job(spark, args.data_dir, **_build_job_kwargs(job, args))
        if args.out_dir:
            result_df = Store(spark, args.out_dir).write_table(
                f"results/{args.job}", result_df
            )
        result_df.show(args.show)


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("flowsieve").setLevel(logging.INFO)
    jobs = find_jobs()
    try:
        _run_command(_build_parser(jobs).parse_args(argv), jobs)
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"flowsieve: {error}") from error
