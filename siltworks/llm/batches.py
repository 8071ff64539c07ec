"""Helpers for applying Python functions to size-bounded Arrow batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from siltworks.llm.corpus import sanitize_text

CHUNK_BYTES = 1 << 19


def iter_chunks(
    texts: pa.Array | pa.ChunkedArray, piece_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``piece_bytes``. Texts are never split, so a slice may exceed that size."""
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        sizes = pc.binary_length(chunk).to_numpy().astype(np.int64) + 1
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // piece_bytes, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], len(chunk)]):
            yield chunk[start:end]


class _PickleByValue:
    """Unpickles as the wrapped value. A plain broadcast would pickle its classes and functions by reference only."""

    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a size-bounded model so it is sent once per Python worker rather than with each task."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def map_texts(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    column: Column | str,
    return_type: str,
    piece_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF. Only the text leaves the JVM, and it is never null.

    Results are streamed back in chunks, so neither Python nor the JVM buffers the output of a whole batch.
    """
    broadcast_func = share(spark, func)

    @F.arrow_udf(return_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(broadcast_func.value, iter_chunks(texts, piece_bytes))
        pa.default_memory_pool().release_unused()

    return map_batches(sanitize_text(column))
