"""Run NumPy code on small Arrow batches of text inside Spark tasks."""

import pickle
from collections.abc import Callable
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BATCH_SIZE_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Intermediate arrays use about 20x the batch size, so Spark's default is far too large for text.
BATCH_BYTES = 2 * 1024 * 1024


def make_arrow_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> Callable[..., Column]:
    """Wrap a function over Arrow arrays as a Spark UDF.

    Sets the session's Arrow batch size unless it is already configured. The UDF is marked
    nondeterministic only to stop the optimiser from inlining it into a filter and evaluating it twice.
    """
    if spark.conf.get(BATCH_SIZE_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_SIZE_CONFIG_KEY, str(BATCH_BYTES))
    return F.arrow_udf(lambda *arrays: func(*arrays), return_type).asNondeterministic()


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a bounded-size object with its code. Each Python worker caches it across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, value: Any) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


class Ragged(NamedTuple):
    """A ragged array: variable-length rows stored as concatenated values and row offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each row."""
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        """Return a view of the row at ``index``."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def keep(self, mask: np.ndarray) -> "Ragged":
        """Keep only the values where ``mask`` is true, preserving all rows."""
        dropped_before = np.searchsorted(np.flatnonzero(~mask), self.offsets)
        return Ragged(self.values[mask], self.offsets - dropped_before)

    def windows(self, size: int, overlap: int, padding: int) -> "Ragged":
        """Cover each row with one or more sliding windows, right-padding the last with ``padding``."""
        stride = size - overlap
        counts = np.maximum(-((overlap - self.lengths) // stride), 1)
        starts = np.repeat(self.starts, counts) + stride * concat_ranges(0, counts)
        padded = np.append(self.values, np.full(size, padding, self.values.dtype))
        windows = np.lib.stride_tricks.sliding_window_view(padded, size)[starts]
        offsets = lengths_to_offsets(counts)
        last_idx = offsets[1:] - 1
        last_lengths = self.lengths - stride * (counts - 1)
        windows[last_idx] = np.where(
            np.arange(size) < last_lengths[:, None], windows[last_idx], padding
        )
        return Ragged(windows, offsets)

    def to_lists(self) -> pa.ListArray:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Return the raw bytes of each row as an Arrow binary array."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(self.values))]
        return pa.Array.from_buffers(pa.binary(), len(self.starts), buffers)


def texts_to_ragged(texts: pa.Array) -> Ragged:
    """Convert texts to a ragged array of bytes. Nulls become empty rows."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, filled.offset * 8)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lists_to_ragged(lists: pa.Array) -> Ragged:
    """Convert numeric Arrow lists to a ragged array. Nulls become empty rows."""
    return Ragged(
        lists.flatten().to_numpy(),
        lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to cumulative offsets starting at zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
