"""Tests for the CLI and environment configuration. No test connects to a broker or an API."""

import json
from pathlib import Path

import pytest

from tests.support import START, at, make_topic_record, report, rows, make_signal
from wardpulse import cli, jobs, session
from wardpulse.config import JobConfig
from wardpulse.schemas import TABLE_SCHEMAS
from wardpulse.sinks.decision_csv import read_csv
from wardpulse.sinks.topic import to_kafka
from wardpulse.sources.tables import read_table
from wardpulse.sources.topic import from_kafka, build_kafka_options
from wardpulse.streaming.decisions import get_delivery_log


@pytest.fixture
def run(spark, monkeypatch):
    """Return a function that runs a CLI command in the test Spark session."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_config_defaults_to_latest_offsets_and_tolerates_data_loss():
    config = JobConfig.from_env(
        {"KAFKA_TOPIC": "faults", "KAFKA_MAX_OFFSETS_PER_TRIGGER": "500"}
    )
    assert (config.trigger, config.city) == ("30 seconds", "Madrid")
    assert build_kafka_options(config) == {
        "kafka.bootstrap.servers": "localhost:9093",
        "subscribe": "faults",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "500",
    }


@pytest.mark.parametrize("variable", ["CSV_FILES_PER_BATCH", "KAFKA_FAIL_ON_DATA_LOSS"])
def test_invalid_config_error_names_the_variable(variable):
    with pytest.raises(ValueError, match=variable):
        JobConfig.from_env({variable: "0"})


def test_kafka_column_mapping_round_trips(spark):
    kafka_schema = (
        "key binary, value binary, partition int, offset long, timestamp timestamp"
    )
    records = from_kafka(
        spark.createDataFrame([(b"k", b"{}", 3, 2**40, START)], kafka_schema)
    )
    assert records.schema == TABLE_SCHEMAS["report_topic"]
    assert rows(records) == [(3, 2**40, b"k", b"{}", START)]
    assert rows(to_kafka(records), "key", "value") == [(b"k", b"{}")]


def test_serve_reads_config_from_environment(spark, run, tables, out, monkeypatch):
    data_dir = tables(
        report_topic=[make_topic_record(0, report("new", 1, incident_lat=1.0))]
    )
    environment = {
        "SOURCE_DIR": f"{data_dir}/report_topic.parquet",
        "KAFKA_STARTING_OFFSETS": "earliest",
        "OUTPUT_DIR": out,
        "CHECKPOINT_DIR": f"{out}-checkpoint",
        "CITY": "Ulm",
        "TRIGGER": "once",
    }
    for variable, value in environment.items():
        monkeypatch.setenv(variable, value)
    run("serve", "--dry-run")
    assert rows(read_csv(spark, f"{out}/csv"), "decision_reason") == [("unattended",)]
    assert json.loads(get_delivery_log(spark, out).read().first().body)["city"] == "Ulm"


def test_serve_rejects_local_paths_on_a_cluster(spark, run, out, monkeypatch):
    monkeypatch.setattr(session, "_is_local", lambda spark: False)
    with pytest.raises(SystemExit, match="each machine's own disk"):
        run("serve", "--dry-run")
    session.require_shared_storage(spark, f"file://{out}")


def test_producer_uses_configured_trigger(spark, run, tables, out, monkeypatch):
    def stop_when_idle(query, should_stop):
        query.processAllAvailable()
        assert query.isActive and not should_stop()
        query.stop()

    monkeypatch.setenv("TRIGGER", "1 second")
    monkeypatch.setattr(cli, "run_until", stop_when_idle)
    run(
        "produce",
        tables(citizen_signals=[make_signal(5, "fresh", 1)]),
        out,
        "--dry-run",
    )
    assert rows(spark.read.parquet(f"{out}/topic"), "msg_key") == [("5",)]


def test_every_job_is_listed_with_a_summary_and_in_the_readme(run, capsys):
    run("list")
    listing = capsys.readouterr().out
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    for name, job in jobs.discover_jobs().items():
        assert name in listing and jobs.get_job_summary(job) in listing
        assert f"`{name}`" in readme


def test_run_passes_settings_to_job(spark, run, tangled_dir, tmp_path, out):
    result_dir = tmp_path / "result"
    settings = f"output_dir={out}", "file_count=2"
    run("run", "decision_csv_export", tangled_dir, *settings, "--result", result_dir)
    assert len(list(Path(out).rglob("*.csv"))) == 2
    assert rows(spark.read.parquet(str(result_dir))) == rows(
        read_csv(spark, f"{out}/csv")
    )


@pytest.mark.parametrize(
    ("words", "complaint"),
    [
        (["nothing", "nowhere"], "no job 'nothing'"),
        (["zone_assign", "nowhere", "city=Ulm"], "no setting city"),
        (["zone_assign", "nowhere"], "'reports' is missing"),
    ],
)
def test_invalid_command_exits_with_error_message(run, words, complaint):
    with pytest.raises(SystemExit, match=complaint):
        run("run", *words)


def test_zones_are_imported_from_csv(spark, run, tmp_path, out):
    (tmp_path / "boxes.csv").write_text("a,b,1,2,3,4\n")
    run("import-zones", tmp_path / "boxes.csv", out)
    assert rows(read_table(spark, out, "zones")) == [("a", "b", 1.0, 2.0, 3.0, 4.0)]


def test_offsets_are_imported_from_a_checkpoint(spark, run, tmp_path, out):
    # Build a synthetic checkpoint in the layout that Spark's Kafka source writes.
    for log_dir in ("offsets", "commits"):
        (tmp_path / log_dir).mkdir()
    for batch_id, end_offsets in enumerate([{"0": 5}, {"0": 9, "1": 2**40}]):
        metadata = {
            "batchWatermarkMs": 0,
            "batchTimestampMs": int(at(batch_id).timestamp() * 1000),
        }
        lines = ["v1", json.dumps(metadata), json.dumps({JobConfig.topic: end_offsets})]
        (tmp_path / "offsets" / str(batch_id)).write_text("\n".join(lines))
    (tmp_path / "commits" / "0").write_text('v1\n{"nextBatchWatermarkMs":0}')
    run("import-offsets", tmp_path, out)
    assert rows(read_table(spark, out, "offset_log")) == [
        (0, 0, 5, at(0), True),
        (1, 0, 9, at(1), False),
        (1, 1, 2**40, at(1), False),
    ]
