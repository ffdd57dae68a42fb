"""Command-line interface. See `python -m cohortcast --help`."""

from __future__ import annotations

import argparse
import ast
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortcast.plans import (
    audits,
    blends,
    calibration,
    classifiers,
    devices,
    estimates,
    evaluation,
    events,
    exports,
    features,
    handset_models,
    importance,
    ingest,
    later_batches,
    matrices,
    networks,
    reports,
    tuning,
    workflow,
)
from cohortcast.plans.presets import PRESETS
from cohortcast.session import build_session
from cohortcast.sources.csv_files import write_csv
from cohortcast.sources.schemas import SOURCE_TABLES
from cohortcast.sources.tables import Tables
from cohortcast.streaming.events import (
    maintain_app_tokens,
    maintain_device_summary,
    maintain_local_hour_tokens,
    maintain_zone_hourly_counts,
)
from cohortcast.streaming.ingest import ingest_csv_lines
from cohortcast.streaming.predictions import maintain_blend, maintain_handset_scores
from cohortcast.streaming.runner import read_table_stream

JOB_MODULES = (
    ingest,
    audits,
    devices,
    events,
    exports,
    features,
    later_batches,
    matrices,
    estimates,
    reports,
    classifiers,
    networks,
    handset_models,
    importance,
    tuning,
    evaluation,
    blends,
    calibration,
    workflow,
)

# Stream name -> (start function, streaming input tables, static lookup tables).
STREAMS = {
    "csv_ingest": (ingest_csv_lines, ["csv_lines"], []),
    "device_summary": (maintain_device_summary, ["device_events"], []),
    "zone_hourly_counts": (
        maintain_zone_hourly_counts,
        ["device_events"],
        ["zone_polygons"],
    ),
    "local_hour_tokens": (
        maintain_local_hour_tokens,
        ["device_events"],
        ["zone_polygons", "zone_offsets"],
    ),
    "app_tokens": (
        maintain_app_tokens,
        ["device_events", "app_events"],
        ["app_labels"],
    ),
    "blend": (maintain_blend, ["model_scores"], []),
    "handset_scores": (maintain_handset_scores, ["phone_brand_device_model"], []),
}


def discover_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in `JOB_MODULES` that take `spark` and `data_dir` and return a DataFrame."""
    jobs = {}
    for module in JOB_MODULES:
        for name, function in vars(module).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                signature = inspect.signature(function)
                has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
                if has_job_params and signature.return_annotation == "DataFrame":
                    jobs[name] = function
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:32}{inspect.getdoc(job).splitlines()[0]}"
                for name, job in discover_batch_jobs().items()
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cohortcast").setLevel(logging.INFO)
    spark = build_session(args.master, {name: str(value) for name, value in args.conf})
    result_df = args.action(spark, args)
    if args.result is None:
        result_df.show(truncate=40)
    elif args.format == "csv":
        write_csv(result_df, args.result)
    else:
        result_df.write.parquet(args.result)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = discover_batch_jobs()[args.job]
    signature = inspect.signature(job)
    options = dict(args.set)
    if args.output:
        options["output_dir"] = args.output
    if "preset" in options:
        options["preset"] = PRESETS[options["preset"]]
    try:
        bound_args = signature.bind(spark, args.data, **options)
    except TypeError as error:
        raise SystemExit(
            f"{args.job}: {error}; it takes {', '.join(list(signature.parameters)[2:])}"
        ) from error
    bound_args.apply_defaults()
    if args.model:
        if "preset" not in bound_args.arguments:
            raise SystemExit(
                f"{args.job} has no single model whose settings --model could change"
            )
        bound_args.arguments["preset"] = bound_args.arguments["preset"].with_settings(
            **dict(args.model)
        )
    return job(*bound_args.args, **bound_args.kwargs)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    source_paths = {
        table.name: f"{args.csv_dir}/{table.name}.csv" for table in SOURCE_TABLES
    } | dict(args.source)
    return ingest.load_source_files(spark, source_paths, args.output, args.multiline)


def _blend(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return blends.blend_prediction_files(spark, args.files, args.output)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    start_stream, streaming_tables, lookup_tables = STREAMS[args.stream]
    inputs = [
        read_table_stream(spark, name, f"{args.inbox}/{name}")
        for name in streaming_tables
    ]
    if lookup_tables and not args.data:
        raise SystemExit(
            f"{args.stream} needs --data, the folder with {' and '.join(lookup_tables)}"
        )
    inputs += [Tables(spark, args.data).read(name) for name in lookup_tables]
    if start_stream is maintain_handset_scores:
        if not args.model_dir:
            raise SystemExit(f"{args.stream} needs --model-dir")
        inputs.append(args.model_dir)
    return start_stream(*inputs, args.output, args.interval).finish()


def _assignment(text: str) -> tuple[str, object]:
    """Parse NAME=VALUE, reading VALUE as a Python literal and falling back to a string.

    Values whose name ends in `_id` or `_dir` always stay strings.
    """
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, (
            value if name.endswith(("_id", "_dir")) else ast.literal_eval(value)
        )
    except (SyntaxError, ValueError):
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cohortcast", description="Predict gender-and-age cohorts from usage logs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    assignment_kwargs = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }

    def add_command(
        name: str, action: Callable, summary: str, needs_output: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--output",
            required=needs_output,
            help="folder for the tables, models and files written",
        )
        subparser.add_argument(
            "--result", help="new folder for the result, which is otherwise shown"
        )
        subparser.add_argument(
            "--format",
            choices=["parquet", "csv"],
            default="parquet",
            help="format of --result",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument("--conf", **assignment_kwargs, help="a Spark setting")
        return subparser

    subparsers.add_parser("list", help="list the batch jobs")

    run_parser = add_command("run", _run, "run a batch job", needs_output=False)
    run_parser.add_argument(
        "job", choices=discover_batch_jobs(), metavar="JOB", help="a name from `list`"
    )
    run_parser.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    run_parser.add_argument("--set", **assignment_kwargs, help="a parameter of the job")
    run_parser.add_argument(
        "--model", **assignment_kwargs, help="a setting of the job's model"
    )

    load_parser = add_command(
        "load", _load, "bulk-load the seven source tables from CSV"
    )
    load_parser.add_argument(
        "csv_dir", help="folder with one <table>.csv file or folder per table"
    )
    load_parser.add_argument(
        "--source", **assignment_kwargs, help="another path for one table"
    )
    load_parser.add_argument(
        "--multiline",
        action="append",
        default=[],
        choices=[table.name for table in SOURCE_TABLES],
        metavar="TABLE",
        help="a table whose quoted text may hold line breaks",
    )

    blend_parser = add_command("blend", _blend, "average prediction files")
    blend_parser.add_argument("files", nargs="+")

    stream_parser = add_command(
        "stream", _stream, "keep a stored table current as files arrive"
    )
    stream_parser.add_argument("stream", choices=STREAMS)
    stream_parser.add_argument(
        "--inbox",
        required=True,
        help="folder in whose <table> subfolders Parquet files arrive",
    )
    stream_parser.add_argument("--data", help="folder with the zone and label tables")
    stream_parser.add_argument("--model-dir", help="a saved handset model")
    stream_parser.add_argument(
        "--interval",
        help="such as '1 minute'; without it, stop when the inbox is worked off",
    )
    return parser
