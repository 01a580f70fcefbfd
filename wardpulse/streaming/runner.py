"""Helpers for starting, awaiting and stopping streaming queries."""

import logging
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardpulse.functions.time import instant
from wardpulse.session import CLEAN_CHECKPOINTS
from wardpulse.sinks.batches import UpsertTable
from wardpulse.sources.tables import stream_files

POLL_SECONDS = 0.1

log = logging.getLogger(__name__)


def start(
    writer: DataStreamWriter, checkpoint_dir: str, trigger: str | None
) -> StreamingQuery:
    """Start a query. With a ``trigger`` interval such as ``30 seconds`` it runs until stopped;
    without one it processes the available data and terminates."""
    if trigger and SparkSession.active().conf.get(CLEAN_CHECKPOINTS, "false") != "true":
        log.warning(
            "Without %s, each micro-batch leaves its working files", CLEAN_CHECKPOINTS
        )
    trigger_options = {"processingTime": trigger} if trigger else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger_options)
        .start()
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for queries to terminate, stopping them all if one fails or the wait is interrupted."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def run_until_caught_up(start_query: Callable[[], StreamingQuery]) -> None:
    """Rerun an ``availableNow`` query until a run finds no new data.

    Each run terminates on its own. Stopping a polling query would interrupt it and could fail it.
    """
    while True:
        await_queries(query := start_query())
        sources = [
            source for progress in query.recentProgress for source in progress.sources
        ]
        if all(source.startOffset == source.endOffset for source in sources):
            return


def run_until(query: StreamingQuery, should_stop: Callable[[], bool]) -> None:
    """Run a query until ``should_stop`` returns true, then stop after the current micro-batch."""
    try:
        while query.isActive and not should_stop():
            time.sleep(POLL_SECONDS)
        last_batch_id = _get_last_batch_id(query)
        while (
            query.isActive
            and query.status["isTriggerActive"]
            and _get_last_batch_id(query) == last_batch_id
        ):
            time.sleep(POLL_SECONDS)
        failed_before_stop = query.exception() is not None
    finally:
        query.stop()
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        # Stopping may interrupt the next trigger, which some file systems report as an error.
        if failed_before_stop or "java.lang.InterruptedException" not in str(error):
            raise
        log.info("The stop interrupted a trigger; the next start repeats it")


def _get_last_batch_id(query: StreamingQuery) -> int | None:
    progress = query.lastProgress
    return progress.batchId if progress else None


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch within the context so multiple sinks don't recompute it."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def start_upserts(
    groups: DataFrame, table: UpsertTable, checkpoint_dir: str, trigger: str | None
) -> StreamingQuery:
    """Keep ``table`` in sync with a streaming aggregate by upserting the groups that change."""

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as updates:
            if updates.count():
                table.upsert(updates, batch_id)

    writer = groups.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return start(writer, checkpoint_dir, trigger)


def replay_in_two_phases(
    spark: SparkSession, path: str, table: str, cutoff: str
) -> Iterator[DataFrame]:
    """Replay a table by arrival time, yielding the stream twice: first with only the rows that
    arrived before ``cutoff``, then with all rows.

    No data is copied. The stream unions one source for each side of the cutoff. In the first phase,
    the second source points to a glob that matches no files.
    """
    is_before_cutoff = F.col("kafka_ts") < instant(cutoff)
    before_cutoff = stream_files(spark, path, table).filter(is_before_cutoff)
    for after_cutoff_path in (f"{path}/{{nothing-yet}}", path):
        yield before_cutoff.union(
            stream_files(spark, after_cutoff_path, table).filter(~is_before_cutoff)
        )
