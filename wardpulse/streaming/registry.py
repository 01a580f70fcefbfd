"""Live incident registry, maintained incrementally from the stream of citizen signals.

A micro-batch normally continues from the latest incident for each zone and type, which is stored
separately from the history. However, signals can be duplicated or arrive out of order. When a zone
and type receives a late signal, it is replayed from the signal log, starting at the incident that
the signal belongs to. Earlier incidents can't change, so earlier days are not read.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardpulse.functions.aggregates import sum_columns
from wardpulse.functions.time import DAY, time_bucket_index
from wardpulse.operators.correlate import (
    ACTIVE,
    REPLACED,
    SIGNAL_COLUMNS,
    SIGNAL_ORDER,
    correlate,
    incident_registry,
    filter_valid_signals,
)
from wardpulse.operators.joins import Lookup
from wardpulse.schemas import (
    LONG,
    STRING,
    TIMESTAMP,
    ZONE_AND_TYPE,
    ZONE_AND_TYPE_SCHEMA,
    schema_of,
)
from wardpulse.session import materialize, resolve_output_dir
from wardpulse.sinks.batches import UpsertTable, CompactedLog
from wardpulse.sources.tables import stream_table
from wardpulse.streaming.runner import await_queries, start

# Lookback windows in days, tried in order until a late signal's incident is found.
LOOKBACK_DAYS = (1, 32, 1 << 40)

REGISTRY_SCHEMA = schema_of(
    schema_of(incident_id=LONG),
    ZONE_AND_TYPE_SCHEMA,
    opened_ts=TIMESTAMP,
    last_signal_ts=TIMESTAMP,
    signal_count=LONG,
    incident_state=STRING,
)


def get_registry_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the table of all incidents (active, closed or replaced), clustered by opening day."""
    schema = schema_of(REGISTRY_SCHEMA, day_no=LONG)
    return UpsertTable(
        spark, f"{output_dir}/incidents", schema, ["incident_id"], pack_by="day_no"
    )


def _with_day(df: DataFrame, ts_col: str = "opened_ts") -> DataFrame:
    return df.withColumn("day_no", time_bucket_index(ts_col, DAY))


def _signal_sort_key(ts_col: str, id_col: str) -> Column:
    return F.struct(F.col(ts_col).alias("ts"), F.col(id_col).alias("signal_id"))


def _opening_sort_key() -> Column:
    return _signal_sort_key("opened_ts", "incident_id")


def _get_min_day(df: DataFrame, ts_col: Column | str) -> int | None:
    return df.agg(F.min(time_bucket_index(ts_col, DAY))).first()[0]


def _find_replay_starts(
    table: UpsertTable, late_keys: Lookup, day_no: int, batch_id: int
) -> Lookup:
    """Find the replay start (``outset``) for each zone and type with a late signal.

    This is the latest incident opening at or before the signal, or the signal itself if none exists.
    """
    prior_opening = F.max(
        F.when(_opening_sort_key() <= F.col("since"), _opening_sort_key())
    )
    start_key = F.coalesce(prior_opening, F.min("since")).alias("outset")
    for lookback_days in LOOKBACK_DAYS:
        grouped = late_keys.join(
            table.read_from(day_no - lookback_days, batch_id - 1)
        ).groupBy(*ZONE_AND_TYPE)
        replay_starts = Lookup(
            grouped.agg(start_key, prior_opening.isNull().alias("is_unsure")),
            ZONE_AND_TYPE,
        )
        if replay_starts.rows.filter("is_unsure").isEmpty():
            break
    return replay_starts


def _apply_signals(active: DataFrame, signals: DataFrame) -> DataFrame:
    """Apply ``signals`` and return the updated ``active`` incidents along with any new ones."""
    return (
        incident_registry(correlate(signals, active))
        .unionByName(active.drop("incident_state"), allowMissingColumns=True)
        .groupBy("incident_id", *ZONE_AND_TYPE)
        .agg(
            F.min("opened_ts").alias("opened_ts"),
            F.max("last_signal_ts").alias("last_signal_ts"),
            *sum_columns("signal_count"),
            F.coalesce(F.max("incident_state"), F.lit(REPLACED)).alias(
                "incident_state"
            ),
        )
    )


def _upsert_changed_incidents(
    table: UpsertTable,
    latest_table: UpsertTable,
    signal_log: CompactedLog,
    batch_id: int,
) -> DataFrame:
    """Apply an incremental micro-batch to the registry and return the recomputed incidents."""
    signals = signal_log.read_batch(batch_id)
    min_signal_key = F.min(_signal_sort_key(*SIGNAL_ORDER)).alias("since")
    affected_keys = Lookup(
        signals.groupBy(*ZONE_AND_TYPE).agg(min_signal_key), ZONE_AND_TYPE
    )
    latest_incidents = materialize(
        affected_keys.join(latest_table.read_through(batch_id - 1))
    )
    is_late = F.col("last_signal_ts") >= F.col("since.ts")
    stale = active = latest_incidents.filter(
        ~is_late & (F.col("incident_state") == ACTIVE)
    ).drop("since")
    if (
        day_no := _get_min_day(
            latest_incidents.filter(is_late), F.least("since.ts", "opened_ts")
        )
    ) is not None:
        late_keys = Lookup(
            latest_incidents.filter(is_late).select(*ZONE_AND_TYPE, "since"),
            ZONE_AND_TYPE,
        )
        replay_starts = _find_replay_starts(table, late_keys, day_no, batch_id)
        start_key = F.col("outset")
        day_no = _get_min_day(replay_starts.rows, start_key.ts)
        signal_history = signal_log.read_from(day_no, batch_id).drop("batch_id")
        replay_signals = replay_starts.join(
            signal_history, "semi", _signal_sort_key(*SIGNAL_ORDER) >= start_key
        )
        signals = materialize(replay_starts.join(signals, "anti").union(replay_signals))
        existing = table.read_from(day_no, batch_id - 1).drop("day_no")
        stale = active.union(
            replay_starts.join(existing, "semi", _opening_sort_key() >= start_key)
        )
    recomputed = materialize(_apply_signals(active, signals))
    table.replace(_with_day(stale), _with_day(recomputed), batch_id)
    return recomputed


def start_registry(
    signals: DataFrame, output_dir: str, trigger: str | None = None
) -> StreamingQuery:
    """Start a query that upserts incidents changed by the signal stream into the registry table."""

    def update_registry(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        table = get_registry_table(spark, output_dir)
        latest_path = f"{output_dir}/latest"
        latest_table = UpsertTable(
            spark, latest_path, REGISTRY_SCHEMA, ZONE_AND_TYPE, is_live=True
        )
        signal_log = CompactedLog(
            spark, f"{output_dir}/signals", batch.schema, pack_by="day_no"
        )
        signal_log.append(batch, batch_id)
        if batch_id:
            incidents = _upsert_changed_incidents(
                table, latest_table, signal_log, batch_id
            )
        else:
            table.upsert(
                _with_day(incident_registry(correlate(signal_log.read_batch(0)))), 0
            )
            incidents = table.changes(0)
        latest_incident = F.max_by(
            F.struct(*REGISTRY_SCHEMA.names), _opening_sort_key()
        ).alias("last")
        latest_table.upsert(
            incidents.groupBy(*ZONE_AND_TYPE).agg(latest_incident).select("last.*"),
            batch_id,
        )

    valid_signals = _with_day(
        filter_valid_signals(signals).select(*SIGNAL_COLUMNS), "signal_ts"
    )
    return start(
        valid_signals.writeStream.foreachBatch(update_registry),
        f"{output_dir}/checkpoint",
        trigger,
    )


def incident_registry_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the registry from the signal stream, tracking incidents until closed or replaced."""
    job_dir = resolve_output_dir(spark, output_dir, "incident_registry_stream")
    await_queries(
        start_registry(stream_table(spark, data_dir, "citizen_signals"), job_dir)
    )
    return get_registry_table(spark, job_dir).read().drop("day_no")
