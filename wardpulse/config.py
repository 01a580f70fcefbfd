"""Configuration for the streaming decision job."""

import os
from collections.abc import Mapping
from dataclasses import dataclass

from wardpulse.functions.payload import DEFAULT_CITY

EARLIEST = "earliest"
LATEST = "latest"


def _parse_bool(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise ValueError("expected true or false")
    return text.lower() == "true"


def _count(text: str) -> int:
    if int(text) < 1:
        raise ValueError("expected a positive number")
    return int(text)


def _parse_trigger(text: str) -> str | None:
    return None if text == "once" else text


# Maps each environment variable to its JobConfig field and parser.
ENV_VAR_SETTINGS = {
    "KAFKA_BOOTSTRAP_SERVERS": ("bootstrap_servers", str),
    "KAFKA_TOPIC": ("topic", str),
    "KAFKA_STARTING_OFFSETS": ("starting_offsets", str),
    "KAFKA_FAIL_ON_DATA_LOSS": ("fail_on_data_loss", _parse_bool),
    "KAFKA_MAX_OFFSETS_PER_TRIGGER": ("max_offsets_per_trigger", _count),
    "SOURCE_DIR": ("source_dir", str),
    "OUTPUT_DIR": ("output_dir", str),
    "CHECKPOINT_DIR": ("checkpoint_dir", str),
    "API_URL": ("api_url", str),
    "CITY": ("city", str),
    "TRIGGER": ("trigger", _parse_trigger),
    "CSV_FILES_PER_BATCH": ("files_per_batch", _count),
    "IGNORE_CLOCKS_AHEAD": ("ignore_clocks_ahead", _parse_bool),
}


@dataclass(frozen=True)
class JobConfig:
    """Source, sink and API settings for the streaming job.

    ``source_dir`` replaces the broker with a directory of topic records. If ``trigger`` is None,
    the job processes the available data and stops. If ``files_per_batch`` is None, each task writes
    its own CSV file. ``ignore_clocks_ahead`` excludes reports dated well after their arrival, so
    that they can't advance the watermark past valid reports.
    """

    bootstrap_servers: str = "localhost:9093"
    topic: str = "incidents"
    starting_offsets: str = LATEST
    fail_on_data_loss: bool = False
    max_offsets_per_trigger: int | None = None
    source_dir: str | None = None
    output_dir: str = "out/incidents_decisions"
    checkpoint_dir: str = "checkpoints/incidents_decisions"
    api_url: str = "http://localhost:8001/incidents/"
    city: str = DEFAULT_CITY
    trigger: str | None = "30 seconds"
    files_per_batch: int | None = None
    ignore_clocks_ahead: bool = False

    @classmethod
    def from_env(cls, environ: Mapping[str, str] = os.environ) -> "JobConfig":
        """Build a config from the ``ENV_VAR_SETTINGS`` variables, using defaults for unset ones."""
        settings = {}
        for env_var, (setting, parse) in ENV_VAR_SETTINGS.items():
            if text := environ.get(env_var):
                try:
                    settings[setting] = parse(text)
                except ValueError as error:
                    raise ValueError(f"{env_var}={text!r}: {error}") from error
        return cls(**settings)
