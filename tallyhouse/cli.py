"""Command-line interface for running built-in jobs and operating a deployment."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.errors import AnalysisException

from tallyhouse.deployment import DeploymentConfig
from tallyhouse.operators import dead_letters, publishing, serving
from tallyhouse.plans import inputs
from tallyhouse.plans.catalog import JOBS
from tallyhouse.session import build_session
from tallyhouse.sources import jsonl
from tallyhouse.sources.tables import MINUTE_METRICS, PRODUCT_WINDOW_METRICS
from tallyhouse.streaming.progress import FLOW_PROGRESS, ProgressLog

_REPORT_INTERVAL = timedelta(seconds=30)


def list_jobs(_: argparse.Namespace) -> None:
    """List the built-in jobs."""
    width = max(map(len, JOBS))
    lines = [
        f"{name:{width}}  {inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    ]
    print("\n".join(lines))


def run_job(args: argparse.Namespace) -> None:
    """Run a built-in job on a data directory."""
    job = JOBS[args.job]
    cli_options = {
        name: getattr(args, name) for name in ("limit", "cutoff", "work_dir")
    }
    options = {name: value for name, value in cli_options.items() if value is not None}
    if unsupported := options.keys() - inspect.signature(job).parameters.keys():
        raise ValueError(f"{args.job} takes no --{min(unsupported).replace('_', '-')}")
    result_df = job(build_session(args.master), args.data, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=60)


def export(args: argparse.Namespace) -> None:
    """Export publishable events from the journals in a data directory as JSON Lines."""
    events_df = inputs.outgoing_events(build_session(args.master), args.data)
    jsonl.write_lines(publishing.export_lines(events_df), args.output)


def publish(args: argparse.Namespace) -> None:
    """Validate the journals in a data directory and publish their events to the topics."""
    spark = build_session(args.master)
    events_df = inputs.outgoing_events(spark, args.data)
    print(json.dumps(publishing.publish(events_df, args.config.event_topics(spark))))


def stream(args: argparse.Namespace) -> None:
    """Run the streaming application, resuming from its checkpoints."""
    spark = build_session(args.master)
    settings = args.config.stream.settings(args.until_caught_up)
    progress_table = args.config.serving.open(spark, FLOW_PROGRESS)
    with (
        ProgressLog(spark, settings, progress_table) as progress_log,
        args.config.marketplace(spark).start(spark, settings) as queries,
    ):
        while not queries.wait(_REPORT_INTERVAL):
            progress_log.flush()


def backfill(args: argparse.Namespace) -> None:
    """Backfill both serving tables from the topics for a time range, including late events."""
    spark = build_session(args.master)
    args.config.marketplace(spark).backfill(spark, args.since, args.until)


def redrive(args: argparse.Namespace) -> None:
    """Republish dead letters that now pass validation, and copy the rest to quarantine."""
    spark = build_session(args.master)
    topics = args.config.topics
    recovered_df = dead_letters.redrive(
        topics.open(spark, topics.dead_letters).read(spark),
        topics.schema_versions,
        args.config.event_topics(spark),
        topics.open(spark, topics.quarantine),
        args.config.serving.open(spark, dead_letters.REDRIVEN),
    )
    print(json.dumps({"recovered": recovered_df.count()}))


def summary(args: argparse.Namespace) -> None:
    """Print the latest order count, revenue and payment success rate as JSON."""
    table = args.config.serving.open(build_session(args.master), MINUTE_METRICS)
    print(json.dumps(serving.summary(table.read()).first().asDict()))


def top_products(args: argparse.Namespace) -> None:
    """Print the top products by revenue in the latest window as JSON."""
    table = args.config.serving.open(build_session(args.master), PRODUCT_WINDOW_METRICS)
    top_df = serving.top_products(table.read_newest("window_end"), args.limit).orderBy(
        "revenue_rank"
    )
    print(
        json.dumps(
            [row.asDict() for row in top_df.drop("revenue_rank").head(args.limit)]
        )
    )


def _load_deployment(path: str) -> DeploymentConfig:
    try:
        return DeploymentConfig.load(path)
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_limit(text: str) -> int:
    if not text.isdigit() or not 1 <= int(text) <= serving.MAX_TOP_PRODUCTS:
        raise argparse.ArgumentTypeError(
            f"must be from 1 to {serving.MAX_TOP_PRODUCTS}"
        )
    return int(text)


def _parse_timestamp(text: str) -> datetime:
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--traceback", action="store_true", help="show where an input error arose"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action, needs_config: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        if needs_config:
            subparser.add_argument(
                "--config", required=True, type=_load_deployment, help="a TOML file"
            )
        return subparser

    add_command("jobs", list_jobs, needs_config=False)
    run_parser = add_command("run", run_job, needs_config=False)
    run_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="a name listed by `jobs`"
    )
    run_parser.add_argument("--data", required=True, help="the folder of input tables")
    run_parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )
    run_parser.add_argument(
        "--limit", type=_parse_limit, help="the length of a job's top lists"
    )
    run_parser.add_argument(
        "--cutoff",
        type=_parse_timestamp,
        help="where a model or drill divides the data",
    )
    run_parser.add_argument(
        "--work-dir", help="where a job keeps tables and progress for its next run"
    )

    export_parser = add_command("export", export, needs_config=False)
    export_parser.add_argument("--data", required=True, help="the journals' folder")
    export_parser.add_argument(
        "--output", required=True, help="a new folder for the files"
    )
    add_command("publish", publish).add_argument(
        "--data", required=True, help="the journals' folder"
    )
    add_command("stream", stream).add_argument(
        "--until-caught-up",
        action="store_true",
        help="work off what has arrived, then stop",
    )
    backfill_parser = add_command("backfill", backfill)
    backfill_parser.add_argument(
        "--since", required=True, type=_parse_timestamp, help="ISO time, UTC by default"
    )
    backfill_parser.add_argument(
        "--until", required=True, type=_parse_timestamp, help="ISO time, excluded"
    )
    add_command("redrive", redrive)
    add_command("summary", summary)
    add_command("top-products", top_products).add_argument(
        "--limit", type=_parse_limit, default=10
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        args.action(args)
    except (ValueError, AnalysisException) as error:
        if args.traceback:
            raise
        raise SystemExit(f"tallyhouse: error: {error}") from error
