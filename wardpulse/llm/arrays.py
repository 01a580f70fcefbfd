"""Array helpers for executor-side code: size-bounded batching, ragged arrays and span hashing."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_BATCH_BYTES = 1 << 19
ROW_BYTES = 256
LONG_SPAN_BYTES = 96
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and their n + 1 offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_batch_slices(
    texts: pa.Array, batch_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[slice]:
    """Yield slices that group whole texts into batches of about ``batch_bytes`` each."""
    ends = np.cumsum(np.diff(get_bytes_and_offsets(texts)[1]) + ROW_BYTES)
    starts = np.flatnonzero(changes(ends // batch_bytes)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``kernel`` to size-bounded batches of texts."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[batch_slice]) for batch_slice in iter_batch_slices(texts)]
        )

    return F.arrow_udf(apply_in_batches, return_type)


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from their predecessor; the first is always true."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def explode_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each element's parent list index and position in that list."""
    parent_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - lengths_to_offsets(lengths)[parent_indices],
    )


def build_list_array(
    values: pa.Array, parent_indices: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group ``values`` into ``num_lists`` lists. Values must be sorted by ``parent_indices``."""
    offsets = lengths_to_offsets(np.bincount(parent_indices, minlength=num_lists))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def build_struct_array(**fields) -> pa.StructArray:
    """Build a struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read the 8-byte window at every offset as a uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over the full contents of each byte span."""
    windows = sliding_uint64(data)
    prefixes = windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(prefixes + lengths.astype(np.uint64) * 0x9E3779B97F4A7C15)
    pending, offset = np.flatnonzero(lengths > 8), 8
    while len(pending) and offset < LONG_SPAN_BYTES:
        remaining = lengths[pending] - offset
        blocks = (
            windows[starts[pending] + offset] & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ blocks)
        pending = pending[remaining > 8]
        offset = offset + 8
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] :][: lengths[span]])
    return hashes
