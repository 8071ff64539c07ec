"""Filter documents by id or by deduplication decision."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.llm.exact_dedup import remove_whitespace
from siltworks.operators.skew import join_per_key, get_latest_per_key
from siltworks.session import materialize, materialize_with_metrics


def _filter_by_ids(
    docs: DataFrame, ids: DataFrame, id_col: Column | str, how: str
) -> DataFrame:
    packed = docs.select(id_col, F.struct("*")).toDF("id", "row")
    ids = ids.select(ids[0].cast(packed.schema["id"].dataType).alias("id"))
    return join_per_key(packed, ids, ["id"], how, nulls_match=True).select("row.*")


def exclude_ids(
    docs: DataFrame, ids: DataFrame, id_col: Column | str = "doc_id"
) -> DataFrame:
    """Drop rows whose id is in the single-column ``ids``, using a null-safe anti join. The schema is unchanged."""
    return _filter_by_ids(docs, materialize(ids.distinct()), id_col, "left_anti")


def apply_dedup_decisions(
    docs: DataFrame,
    decisions: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows kept by ``decisions`` from :func:`find_duplicates_ignoring_whitespace`. The schema is unchanged.

    Rows are matched by id. If an id, including null, has both kept and dropped rows, they are disambiguated by text.
    """
    per_id = decisions.groupBy(id_col).agg(
        F.bool_and("kept").alias("all_kept"), F.bool_or("kept").alias("any_kept")
    )
    affected_ids, metrics = materialize_with_metrics(
        per_id.filter("NOT all_kept"), mixed=F.count_if("any_kept")
    )
    unaffected_docs = _filter_by_ids(docs, affected_ids, id_col, "left_anti")
    if not metrics["mixed"]:
        return unaffected_docs

    ambiguous_ids = affected_ids.filter("any_kept")
    text = F.coalesce(text_col, F.lit(""))
    join_keys = ["id", "digest"]
    kept_keys = (
        _filter_by_ids(decisions.filter("kept"), ambiguous_ids, id_col, "left_semi")
        .select(id_col, "text_sha256")
        .toDF(*join_keys)
    )
    candidates = (
        _filter_by_ids(docs, ambiguous_ids, id_col, "left_semi")
        .select(
            id_col,
            F.sha2(remove_whitespace(text), 256),
            F.length(text),
            F.xxhash64(text_col),
            F.struct("*"),
        )
        .toDF(*join_keys, "length", "tie_break", "row")
    )
    matched = join_per_key(
        candidates, materialize(kept_keys), join_keys, "left_semi", nulls_match=True
    )
    return unaffected_docs.union(
        get_latest_per_key(matched, join_keys, ["length", "tie_break"]).select("row.*")
    )
