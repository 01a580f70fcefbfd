"""Alternative streaming decision jobs: retractions, closed windows, spatial and sliding windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardpulse.functions.aggregates import max_if, min_if, sum_columns
from wardpulse.functions.rules import (
    CONSENSUS_NEW,
    decision_reason,
    is_future_dated,
    is_decided,
    is_new,
    kind_counts,
)
from wardpulse.functions.time import MINUTE
from wardpulse.operators.decisions import (
    aggregate_windows,
    timestamped_reports,
    with_decision,
)
from wardpulse.operators.messages import parse_timestamped_reports
from wardpulse.operators.spatial import ZoneGrid
from wardpulse.schemas import (
    GROUP,
    GROUP_SCHEMA,
    LONG,
    POSITION,
    STRING,
    TIMESTAMP,
    ZONE,
    ZONE_AND_TYPE,
    schema_of,
)
from wardpulse.session import resolve_output_dir
from wardpulse.sinks.batches import BatchLog, UpsertTable
from wardpulse.sinks.decision_counts import (
    count_reports,
    get_counts_table,
    merge_counts,
)
from wardpulse.sources.tables import read_table, stream_table, resolve_table_path
from wardpulse.sources.topic import stream_topic_table
from wardpulse.streaming.runner import (
    await_queries,
    replay_in_two_phases,
    start,
    start_upserts,
)

DEFAULT_SECOND_BATCH_AT = "2025-03-28T19:05:00Z"
SLIDE = 5 * MINUTE

_WINDOW_COUNTS_SCHEMA = schema_of(GROUP_SCHEMA, new_count=LONG, end_count=LONG)
CLOSED_SCHEMA = schema_of(_WINDOW_COUNTS_SCHEMA, decision_reason=STRING)
GEO_SCHEMA = schema_of(_WINDOW_COUNTS_SCHEMA, moved_count=LONG)
_ZONE_ASSIGNMENT_SCHEMA = schema_of(GEO_SCHEMA, event_ts=TIMESTAMP)
SLIDING_SCHEMA = schema_of(
    _WINDOW_COUNTS_SCHEMA, first_new_ts=TIMESTAMP, last_new_ts=TIMESTAMP
)


def start_current_decisions(
    reports: DataFrame, output_dir: str, trigger: str | None = None
) -> StreamingQuery:
    """Merge a stream of typed reports into the counts table ``output_dir/decisions``.

    The table is the job's only state, so late reports are never dropped and no state accumulates
    in memory.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = get_counts_table(batch_df.sparkSession, f"{output_dir}/decisions")
        merge_counts(table, count_reports(batch_df), batch_id)

    projected = reports.select("reported_at", "report_kind", *ZONE_AND_TYPE)
    return start(
        projected.writeStream.foreachBatch(merge_batch),
        f"{output_dir}/checkpoint",
        trigger,
    )


def current_decisions_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    second_batch_at: str = DEFAULT_SECOND_BATCH_AT,
) -> DataFrame:
    """Replay the archive in two micro-batches and return the current decisions, marking a decision
    as retracted if later reports leave its group undecided."""
    job_dir = resolve_output_dir(spark, output_dir, "current_decisions_stream")
    archive_path = resolve_table_path(spark, data_dir, "reports")
    for reports in replay_in_two_phases(
        spark, archive_path, "reports", second_batch_at
    ):
        await_queries(start_current_decisions(reports, job_dir))
    return (
        get_counts_table(spark, f"{job_dir}/decisions")
        .read()
        .filter("ever_decided")
        .select(*CLOSED_SCHEMA.names, (~is_decided()).alias("retracted"))
    )


def start_closed_windows(
    records: DataFrame, output_dir: str, trigger: str | None = None
) -> list[StreamingQuery]:
    """Append each decision to ``output_dir/decisions`` once, when the watermark closes its window.

    A single future-dated report would advance the watermark and close every window early, so such
    reports go to ``output_dir/quarantine``. Spark's file sink makes both outputs exactly-once.
    """
    reports = parse_timestamped_reports(
        records, ["report_kind", *ZONE_AND_TYPE]
    ).filter(~is_future_dated())
    outputs = {
        "decisions": with_decision(aggregate_windows(reports, *kind_counts())).filter(
            is_decided()
        ),
        "quarantine": parse_timestamped_reports(records, [])
        .filter(is_future_dated())
        .select(*records.columns, "event_ts"),
    }
    return [
        start(
            df.writeStream.format("parquet").option("path", f"{output_dir}/{name}"),
            f"{output_dir}/checkpoint/{name}",
            trigger,
        )
        for name, df in outputs.items()
    ]


def closed_windows_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit each decision once, when its window closes, excluding future-dated reports."""
    job_dir = resolve_output_dir(spark, output_dir, "closed_windows_stream")
    await_queries(*start_closed_windows(stream_topic_table(spark, data_dir), job_dir))
    return spark.read.schema(CLOSED_SCHEMA).parquet(f"{job_dir}/decisions")


def start_zone_assignment(
    reports: DataFrame, zones: DataFrame, output_dir: str, trigger: str | None = None
) -> StreamingQuery:
    """Assign reports to zones by coordinates and append per-batch counts to ``output_dir/placed``.

    This runs as a separate query because the spatial join with a large zone catalog first counts
    its hot cells, and that aggregation can't precede the windowed aggregation in the same stream.
    """
    grid = ZoneGrid(zones)
    reported_zone = F.struct(*ZONE)

    def write_zone_counts(batch_df: DataFrame, batch_id: int) -> None:
        assigned = grid.assign(batch_df).withColumn(
            "zone", F.coalesce("zone", reported_zone)
        )
        is_reassigned = (F.col("zone") != reported_zone).alias("moved")
        counts = aggregate_windows(
            assigned.select("zone.*", "type", "report_kind", "event_ts", is_reassigned),
            *kind_counts(),
            F.count_if("moved").alias("moved_count"),
            F.max("event_ts").alias("event_ts"),
        )
        BatchLog(
            batch_df.sparkSession, f"{output_dir}/placed", _ZONE_ASSIGNMENT_SCHEMA
        ).append(counts, batch_id)

    projected = timestamped_reports(reports).select(
        "event_ts", "report_kind", *ZONE_AND_TYPE, *POSITION
    )
    return start(
        projected.writeStream.foreachBatch(write_zone_counts),
        f"{output_dir}/checkpoint/placed",
        trigger,
    )


def get_geo_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the upsert table of counts per window, assigned zone and type."""
    return UpsertTable(spark, f"{output_dir}/groups", GEO_SCHEMA, GROUP)


def start_geo_decisions(
    spark: SparkSession, output_dir: str, trigger: str | None = None
) -> StreamingQuery:
    """Sum the ``start_zone_assignment`` counts into the geo table, using the standard watermark."""
    zone_counts = spark.readStream.schema(_ZONE_ASSIGNMENT_SCHEMA).parquet(
        f"{output_dir}/placed/batch_id=*"
    )
    groups = aggregate_windows(
        zone_counts, *sum_columns("new_count", "end_count", "moved_count")
    )
    checkpoint_dir = f"{output_dir}/checkpoint/groups"
    return start_upserts(
        groups, get_geo_table(spark, output_dir), checkpoint_dir, trigger
    )


def geo_decisions_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute decisions with zones assigned by coordinates, falling back to the reported zone."""
    job_dir = resolve_output_dir(spark, output_dir, "geo_decisions_stream")
    reports = stream_table(spark, data_dir, "reports")
    zones = read_table(spark, data_dir, "zones")
    await_queries(start_zone_assignment(reports, zones, job_dir))
    await_queries(start_geo_decisions(spark, job_dir))
    return with_decision(get_geo_table(spark, job_dir).read()).filter(is_decided())


def get_sliding_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the upsert table of counts per sliding window, zone and type."""
    return UpsertTable(spark, f"{output_dir}/groups", SLIDING_SCHEMA, GROUP)


def start_sliding_windows(
    reports: DataFrame, output_dir: str, trigger: str | None = None
) -> StreamingQuery:
    """Upsert sliding-window counts of a typed report stream, using the standard watermark."""
    groups = aggregate_windows(
        timestamped_reports(reports),
        *kind_counts(),
        min_if(is_new(), "event_ts").alias("first_new_ts"),
        max_if(is_new(), "event_ts").alias("last_new_ts"),
        slide=SLIDE,
    )
    table = get_sliding_table(reports.sparkSession, output_dir)
    return start_upserts(groups, table, f"{output_dir}/checkpoint", trigger)


def sliding_consensus_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect consensus that spans tumbling-window boundaries, using ten-minute windows that slide
    every five minutes."""
    job_dir = resolve_output_dir(spark, output_dir, "sliding_consensus_stream")
    await_queries(
        start_sliding_windows(stream_table(spark, data_dir, "reports"), job_dir)
    )
    groups = get_sliding_table(spark, job_dir).read()
    return groups.filter(decision_reason() == CONSENSUS_NEW).drop("end_count")
