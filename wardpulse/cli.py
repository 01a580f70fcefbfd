"""Spark batch and streaming jobs that derive decisions from citizen incident reports."""

import argparse
import logging
import signal
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from wardpulse import jobs
from wardpulse.config import ENV_VAR_SETTINGS, JobConfig
from wardpulse.session import build_session, require_shared_storage
from wardpulse.sinks.api import HttpSender, dry_run
from wardpulse.sources.checkpoints import read_offset_log
from wardpulse.sources.tables import stream_table
from wardpulse.sources.zone_files import load_zones
from wardpulse.streaming.decisions import run_service
from wardpulse.streaming.producer import start_producer
from wardpulse.streaming.runner import run_until
from wardpulse.streaming.system import run_system

STOP_SIGNALS = (signal.SIGINT, signal.SIGTERM)
PREVIEW_ROWS = 20

log = logging.getLogger(__name__)


@contextmanager
def stop_requests() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT or SIGTERM, allowing a graceful shutdown."""
    stop_event = threading.Event()
    old_handlers = {
        sig: signal.signal(sig, lambda *_: stop_event.set()) for sig in STOP_SIGNALS
    }
    try:
        yield stop_event
    finally:
        for sig, handler in old_handlers.items():
            signal.signal(sig, handler)


def serve(arguments: argparse.Namespace) -> None:
    """Run the main job until stopped, reading reports and writing decisions to CSV and the API."""
    config = JobConfig.from_env()
    send = dry_run if arguments.dry_run else HttpSender(config.api_url)
    spark = build_session()
    source = arguments.signals or config.source_dir or config.topic
    log.info("Reading %s, writing to %s", source, config.output_dir)
    with stop_requests() as stop_event:
        if arguments.signals:
            run_system(
                stream_table(spark, source, "citizen_signals"),
                config,
                send,
                stop_event.is_set,
            )
        else:
            run_service(spark, config, send, stop_event.is_set)


def produce(arguments: argparse.Namespace) -> None:
    """Run the producer until stopped, publishing citizen signals to the topic as reports."""
    spark = build_session()
    config = JobConfig.from_env()
    require_shared_storage(spark, arguments.output_dir)
    signals = stream_table(spark, arguments.data_dir, "citizen_signals")
    broker = None if arguments.dry_run else config
    with stop_requests() as stop_event:
        producer = start_producer(signals, arguments.output_dir, config.trigger, broker)
        run_until(producer, stop_event.is_set)


def list_jobs(arguments: argparse.Namespace) -> None:
    """List the available jobs with their descriptions and settings."""
    for name, job in jobs.discover_jobs().items():
        settings = "".join(f" [{option}]" for option in jobs.options(job))
        print(f"{name}{settings}\n    {jobs.get_job_summary(job)}")


def run(arguments: argparse.Namespace) -> None:
    """Run one job on a directory of tables."""
    job = jobs.discover_jobs().get(arguments.job)
    if job is None:
        raise ValueError(
            f"There is no job {arguments.job!r}; the list command shows them all"
        )
    settings = dict(arguments.settings)
    if arguments.post:
        settings["send"] = HttpSender(JobConfig.from_env().api_url)
    if arguments.produce:
        settings["broker"] = JobConfig.from_env()
    if unknown := sorted(settings.keys() - jobs.options(job)):
        raise ValueError(f"{arguments.job} has no setting {', '.join(unknown)}")

    result = job(build_session(), arguments.data_dir, **settings)
    if arguments.result:
        result.write.parquet(arguments.result)
    else:
        result.show(PREVIEW_ROWS)


def import_zones(arguments: argparse.Namespace) -> None:
    """Build the zones table from CSV files, failing if any file is invalid."""
    load_zones(build_session(), arguments.path).write.parquet(
        f"{arguments.data_dir}/zones.parquet"
    )


def import_offsets(arguments: argparse.Namespace) -> None:
    """Build the offset log from the checkpoint of a stream that reads the Kafka topic."""
    offsets = read_offset_log(
        build_session(), arguments.path, JobConfig.from_env().topic
    )
    offsets.write.parquet(f"{arguments.data_dir}/offset_log.parquet")


def _parse_setting(text: str) -> tuple[str, str | int]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, int(value) if name.endswith("_count") else value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardpulse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, action) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    serve_cmd = add_command("serve", serve)
    serve_cmd.epilog = (
        f"Settings come from the environment: {', '.join(ENV_VAR_SETTINGS)}."
    )
    serve_cmd.add_argument(
        "--dry-run", action="store_true", help="only pretend to call the API"
    )
    serve_cmd.add_argument(
        "--signals", metavar="DATA", help="publish and decide on these signals"
    )

    produce_cmd = add_command("produce", produce)
    produce_cmd.add_argument("data_dir", help="the folder of the tables")
    produce_cmd.add_argument(
        "output_dir", help="the folder for the records and the checkpoint"
    )
    produce_cmd.add_argument(
        "--dry-run", action="store_true", help="leave the broker alone"
    )

    add_command("list", list_jobs)

    run_cmd = add_command("run", run)
    run_cmd.add_argument("job")
    run_cmd.add_argument("data_dir", help="the folder of the tables")
    run_cmd.add_argument(
        "settings", nargs="*", type=_parse_setting, metavar="NAME=VALUE"
    )
    run_cmd.add_argument(
        "--result", help="a new folder to write the result to, as Parquet"
    )
    run_cmd.add_argument(
        "--post", action="store_true", help="really post payloads, to API_URL"
    )
    run_cmd.add_argument(
        "--produce", action="store_true", help="also produce to KAFKA_TOPIC"
    )

    for name, action in (
        ("import-zones", import_zones),
        ("import-offsets", import_offsets),
    ):
        import_cmd = add_command(name, action)
        import_cmd.add_argument("path", help="what to read")
        import_cmd.add_argument("data_dir", help="the folder of the tables")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, exiting with a one-line error on an invalid setting or missing input."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardpulse").setLevel(logging.INFO)
    try:
        arguments.action(arguments)
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"wardpulse: {error}") from error
