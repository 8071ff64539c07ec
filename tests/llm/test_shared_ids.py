"""Test that filter stages retain a valid row even when a dropped row has the same id, including a null id."""

from __future__ import annotations

from collections import Counter

import pytest

from corpus_pipeline import drop_benchmark_leaks, drop_exact_copies
from tests.comparing import row_multiset
from tests.llm.texts import documents, make_prose, with_conflicting_columns


@pytest.mark.parametrize("shared_id", [7, None])
def test_exact_dedup_retains_valid_rows_with_shared_ids(spark, sample_dir, shared_id):
    retained_rows = [
        (1, "a b"),
        (shared_id, "c   d"),
        (shared_id, "e"),
        (shared_id, None),
    ]
    duplicate_rows = [(shared_id, "ab"), (shared_id, "c d"), (shared_id, "e")]
    docs_df = with_conflicting_columns(documents(spark, duplicate_rows + retained_rows))
    deduped_df = drop_exact_copies(spark, docs_df, sample_dir)
    assert deduped_df.columns == docs_df.columns and row_multiset(
        deduped_df.select("doc_id", "text")
    ) == Counter(retained_rows)


def test_decontamination_retains_clean_rows_with_shared_ids(spark, tmp_path):
    benchmark_text = make_prose(30, 1)
    documents(
        spark, [(1, benchmark_text)], "item_id bigint, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    clean_rows = [(7, make_prose(40, 2)), (None, make_prose(40, 3)), (None, None)]
    contaminated_rows = [
        (7, f"{make_prose(9, 4)} {benchmark_text}"),
        (None, benchmark_text),
    ]
    clean_df = drop_benchmark_leaks(
        spark, documents(spark, contaminated_rows + clean_rows), str(tmp_path)
    )
    assert row_multiset(clean_df) == Counter(clean_rows)
