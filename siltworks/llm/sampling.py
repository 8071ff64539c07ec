"""Model fitting on a bounded, deterministic sample. Training runs in a single task; only the model is collected."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

_SAMPLE_HASH_RANGE = 1 << 62


@dataclass(frozen=True)
class SampleLimit:
    """Row and byte limits for a sample. The row that reaches either limit is included; texts are never truncated."""

    rows: int = 10_000
    text_bytes: int = 32 << 20


def draw(df: DataFrame, expected_rows: int) -> DataFrame:
    """Sample about ``expected_rows`` distinct rows, or all if there are fewer, adding the sampling hash as ``draw``.

    The hash is computed from the ``key`` column, so the sample does not depend on partitioning or task retries.
    """
    fraction = min(1.0, expected_rows / max(df.count(), 1))
    hashed_df = df.withColumn(
        "draw", F.pmod(F.xxhash64("key"), F.lit(_SAMPLE_HASH_RANGE))
    )
    return hashed_df.where(
        F.col("draw") < int(fraction * _SAMPLE_HASH_RANGE)
    ).distinct()


def _limit_batches(
    batches: Iterator[pa.RecordBatch], limit: SampleLimit
) -> Iterator[pa.RecordBatch]:
    rows_left = limit.rows
    bytes_left = limit.text_bytes
    for batch in batches:
        if rows_left > 0 and bytes_left > 0:
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
            )
            head = batch[
                : min(rows_left, int(np.searchsorted(cumulative_bytes, bytes_left)) + 1)
            ]
            rows_left = rows_left - len(head)
            bytes_left = bytes_left - int(cumulative_bytes[len(head) - 1])
            yield head


def fit_on_sample(
    df: DataFrame, fit: Callable[[pa.Table], Any], limit: SampleLimit
) -> Any:
    """Call ``fit`` on a sample of ``df`` in a deterministic pseudo-random order and return the result.

    ``df`` must have a ``key`` column and a non-null ``text`` column. ``fit`` must accept an empty table and return
    plain data, such as numpy arrays.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if sample_batches := list(_limit_batches(batches, limit)):
            yield pa.record_batch(
                {"model": [pickle.dumps(fit(pa.Table.from_batches(sample_batches)))]}
            )

    sample_df = (
        draw(df, limit.rows).repartition(1).sortWithinPartitions("draw", *df.columns)
    )
    model_rows = sample_df.mapInArrow(fit_partition, "model binary").collect()
    return (
        pickle.loads(model_rows[0].model)
        if model_rows
        else fit(to_arrow_schema(sample_df.schema).empty_table())
    )
