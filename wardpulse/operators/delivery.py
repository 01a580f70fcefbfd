"""Deliver payloads from the executors through a sender callable."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import DataFrame

from wardpulse.functions.payload import call_succeeded, payload_body
from wardpulse.schemas import BOOLEAN, INT, STRING, schema_of
from wardpulse.session import get_max_concurrent_calls_per_task, get_sender_task_count

Sender = Callable[[str], int | tuple[int, str]]
"""Sends one JSON body and returns a status code or a (status code, response body) tuple. May raise.
Must be picklable and thread-safe."""

# Threads take calls in slices, kept small so that a slow call blocks few others.
SLICES_PER_THREAD = 16

_CALL_SCHEMA = schema_of(
    event_id=STRING, body=STRING, status_code=INT, error=STRING, refusal=STRING
)
OUTCOME_SCHEMA = schema_of(
    event_id=STRING,
    body=STRING,
    status_code=INT,
    ok=BOOLEAN,
    error=STRING,
    refusal=STRING,
)


def _send_one(send: Sender, body: str) -> tuple[int | None, str | None, str | None]:
    try:
        response = send(body)
        status, text = response if isinstance(response, tuple) else (response, "")
        return int(status), None, None if 200 <= int(status) <= 299 else str(text)
    except Exception as error:
        return None, repr(error), None


def _send_batch(send: Sender, bodies: tuple[str, ...]) -> list[tuple]:
    return [_send_one(send, body) for body in bodies]


def deliver(payloads: DataFrame, send: Sender, *passthrough_cols: str) -> DataFrame:
    """Call ``send`` once per payload, without retries, and return one row per outcome.

    Failures are recorded rather than raised: ``refusal`` holds the body of a non-2xx response and
    ``error`` holds an exception. ``passthrough_cols`` are copied to the output. Regardless of the
    payload count, at most ``get_sender_task_count`` times ``get_max_concurrent_calls_per_task``
    calls are in flight at once.

    The calls run every time the result is evaluated, so write it out and read the stored rows. If
    an executor is lost, its task's calls are repeated; this is safe because the API is idempotent
    on ``event_id``.
    """
    num_threads = get_max_concurrent_calls_per_task(payloads.sparkSession)

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(num_threads) as pool:
            for batch in batches:
                bodies, string_type = batch["body"].to_pylist(), batch["body"].type
                slices = batched(
                    bodies, len(bodies) // (num_threads * SLICES_PER_THREAD) + 1
                )
                codes, errors, rejections = zip(
                    *chain(*pool.map(partial(_send_batch, send), slices))
                )
                yield (
                    batch.append_column("status_code", pa.array(codes, pa.int32()))
                    .append_column("error", pa.array(errors, string_type))
                    .append_column("refusal", pa.array(rejections, string_type))
                )

    return (
        payloads.select(*passthrough_cols, "event_id", payload_body().alias("body"))
        .repartition(get_sender_task_count(payloads.sparkSession), "body")
        .mapInArrow(
            send_partition,
            schema_of(payloads.select(*passthrough_cols).schema, _CALL_SCHEMA),
        )
        .withColumn("ok", call_succeeded())
        .select(*OUTCOME_SCHEMA.names, *passthrough_cols)
    )
