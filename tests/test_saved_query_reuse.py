"""Tests for the caching that lets a saved query's row count and preview share a single execution."""

import time

from basketflow.plans import saved_queries
from basketflow.sources.inputs import ParquetFolder


def test_all_queries_are_resolved_before_any_is_cached(spark, tmp_path, monkeypatch):
    spark.range(3).write.parquet(f"{tmp_path}/numbers.parquet")
    for name in ("early", "late"):
        (tmp_path / f"{name}.sql").write_text(f"SELECT id AS {name}_id FROM numbers")
    calls = []
    original_query = saved_queries.read_only_query
    original_cached = saved_queries.cached

    def spy_read_only_query(source, text):
        time.sleep(2 * ("late" in text))
        result_df = original_query(source, text)
        calls.append("bound")
        return result_df

    def spy_cached(df):
        calls.append("cached")
        return original_cached(df)

    monkeypatch.setattr(saved_queries, "read_only_query", spy_read_only_query)
    monkeypatch.setattr(saved_queries, "cached", spy_cached)

    summaries = saved_queries.summarize_saved_queries(
        ParquetFolder(spark, str(tmp_path)), str(tmp_path)
    )

    assert calls == ["bound", "bound", "cached", "cached"]
    assert [summary.row_count for summary in summaries] == [3, 3]
