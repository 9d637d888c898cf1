"""Physical plans: no Python in the hot path, pruned scans, pushed filters."""

from __future__ import annotations

from feedmill.plans import reports
from tests.helpers import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(df, table: str) -> int:
    """How often the plan scans the landed table."""
    return sum("FileScan" in line and table in line for line in _plan(df).splitlines())


def test_decode_runs_without_python(spark):
    plan = _plan(reports.json_decode(spark, tables("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_preview_reads_only_the_target_key(spark):
    df = reports.new_posts_preview(spark, tables("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan
    scans = [line for line in df._jdf.queryExecution().toString().splitlines() if "stored_posts" in line and "ReadSchema" in line]
    assert scans and all("ReadSchema: struct<id:string>" in s for s in scans)


def test_listing_scan_prunes_columns_and_pushes_enabled(spark):
    plan = reports.feed_top_n(spark, tables("sf0.001"))._jdf.queryExecution().toString()
    assert "PushedFilters: [IsNotNull(enabled), EqualTo(enabled,true)" in plan
    assert "ReadSchema: struct<id:string,title" not in plan


def test_outcomes_scan_the_target_once(spark):
    assert _scans(reports.message_outcomes(spark, tables("sf0.001")), "stored_posts") == 1


def test_summary_takes_all_figures_from_one_listing(spark):
    assert 1 <= _scans(reports.run_summary(spark, tables("sf0.001")), "submissions") <= 2


def test_no_query_funnels_rows_into_one_task(spark):
    names = [
        "feed_select", "feed_top_n", "newer_than_cursor", "skipped_old_posts", "new_posts_preview",
        "json_decode", "enforce_constraints", "earliest_message_per_id", "repeated_post_messages",
        "anti_join_stored", "message_outcomes", "backfill_publish_history", "lost_posts_history",
        "run_summary", "stale_scores", "cursor_resets",
    ]
    for name in names:
        plan = getattr(reports, name)(spark, tables("sf0.001"))._jdf.queryExecution().executedPlan().toString()
        assert "SinglePartition" not in plan, name
        assert "windowspecdefinition(hot_rank" not in plan and "windowspecdefinition(fetched_at" not in plan, name
