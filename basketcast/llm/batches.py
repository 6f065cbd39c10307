"""Helpers for processing Arrow text batches in small slices, keeping task memory independent of Spark's batch size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prefer_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 16 MiB unless the session already sets a limit.

    Each task holds several off-heap copies of a batch, and full-text batches grow to whatever limit is set.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "16m")


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into contiguous slices, each with a total size below `limit` excluding its first row."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes, dtype=np.int64) // limit, prepend=-1)
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]


def iter_text_slices(
    texts: pa.Array, max_rows: int = 10_000, n_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.StringArray]]:
    """Yield (row slice, texts) chunks of about `n_bytes` without splitting any text. Nulls become empty strings."""
    texts = texts.fill_null("") if texts.null_count else texts
    for rows in split_by_size(pc.binary_length(texts).to_numpy(), n_bytes):
        for start in range(rows.start, rows.stop, max_rows):
            row_slice = slice(start, min(start + max_rows, rows.stop))
            yield row_slice, texts[row_slice].cast(pa.string())


def text_udf(
    func: Callable[[Iterator[pa.StringArray]], Iterable[pa.Array]],
    return_type: str,
    max_rows: int = 10_000,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF over a text column. `func` consumes a task's text slices and produces one value per row."""
    prefer_small_batches(SparkSession.active())

    @F.arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(
            texts for batch in batches for _, texts in iter_text_slices(batch, max_rows)
        )

    return process_batches


def get_bytes_and_offsets(
    values: pa.StringArray | pa.BinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the array's bytes and its value offsets, including the final end offset."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values`. Empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment id and index within that segment, given the segment sizes."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_offsets(sizes)[segment_ids],
    )


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts on ASCII whitespace. Return the flattened words and the offsets marking text boundaries."""
    parts = pc.ascii_split_whitespace(texts)
    data, byte_offsets = get_bytes_and_offsets(parts.flatten())
    empty_idx = np.flatnonzero(byte_offsets[1:] == byte_offsets[:-1])
    text_offsets = parts.offsets.to_numpy()
    byte_offsets = np.delete(byte_offsets, empty_idx)
    words = pa.StringArray.from_buffers(
        len(byte_offsets) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(data)
    )
    return words, text_offsets - np.searchsorted(empty_idx, text_offsets)
