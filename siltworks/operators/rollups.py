"""Post-processing for rollup aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_grand_total(rollup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ensure the rollup has a grand total row (``level = 'all'``), which Spark omits for empty input."""
    measures = [field for field in rollup.schema if field.name not in ("level", *keys)]
    placeholder = rollup.sparkSession.sql("SELECT 'all' AS level")
    return (
        rollup.unionByName(placeholder, allowMissingColumns=True)
        .groupBy("level", *keys)
        .agg(
            *(
                F.coalesce(F.max(field.name), F.lit(0).cast(field.dataType)).alias(
                    field.name
                )
                for field in measures
            )
        )
    )
