"""Command-line interface for running study files and listing or running built-in jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from pathlib import Path

from wardsift.catalog import discover_jobs
from wardsift.plans.study import run_study
from wardsift.plans.study_file import read_sources, read_study
from wardsift.session import build_session
from wardsift.sources.store import Store

_JOB_OPTIONS = ("secret", "rate", "seed", "retrain")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Print an error and exit with status 2 if the arguments are invalid."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wardsift").setLevel(logging.INFO)
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.command(arguments)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wardsift", description="Extracts from health records."
    )
    subparsers = parser.add_subparsers(required=True)

    study = subparsers.add_parser(
        "study", help="store and preview the extracts of a study file"
    )
    study.add_argument("study_file", help="a TOML file with one section per extract")
    study.add_argument("output_dir")
    study.set_defaults(command=_run_study)

    subparsers.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )

    run = subparsers.add_parser(
        "run", help="run a job and store its result as <job>_result"
    )
    run.add_argument("job", choices=discover_jobs(), metavar="job")
    run.add_argument(
        "data_dir", help="a folder with stays.parquet and so on, or a sources.toml"
    )
    run.add_argument("output_dir")
    run.add_argument(
        "--secret-file", dest="secret", type=Path, help="for pseudonymized_release"
    )
    run.add_argument("--rate", type=float, help="for patient_sample")
    run.add_argument("--seed", type=int, help="for patient_sample")
    run.add_argument(
        "--retrain", action="store_const", const=True, help="for a stored model"
    )
    run.set_defaults(command=_run_job)
    return parser


def _run_study(arguments: argparse.Namespace) -> None:
    study = read_study(arguments.study_file)
    for name, result in run_study(
        study, Store(build_session(), arguments.output_dir)
    ).items():
        print(name)
        result.preview.show()
        result.overview.show(len(result.rows.columns), truncate=60)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    job = discover_jobs()[arguments.job]
    signature = inspect.signature(job)
    cli_args = vars(arguments)
    options = {
        name: cli_args[name] for name in _JOB_OPTIONS if cli_args[name] is not None
    }
    if "secret" in options:
        options["secret"] = options["secret"].read_bytes()
    if "output_dir" in signature.parameters:
        options["output_dir"] = arguments.output_dir
    try:
        signature.bind(None, arguments.data_dir, **options)
    except TypeError as error:
        raise ValueError(f"{arguments.job}: {error}") from error

    spark = build_session()
    data_path = arguments.data_dir
    result = job(
        spark,
        read_sources(data_path) if data_path.endswith(".toml") else data_path,
        **options,
    )
    Store(spark, arguments.output_dir).save(f"{arguments.job}_result", result).show()
