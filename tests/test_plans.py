"""Physical plans: work stays in the JVM, filters reach the scan, aggregates combine map-side."""

from __future__ import annotations

import contextlib
import io

from lapstream.operators.diagnostics import field_inventory
from lapstream.plans import checks, staging
from lapstream.plans.silver import silver_tables
from lapstream.sources.topics import FileTopicLog

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_no_python_in_job_plans(spark, small):
    for job in (checks.quality_report_job, checks.silver_funnel_job, checks.field_inventory_job,
                staging.stg_laps_job, checks.quarantine_lineage_job):
        text = plan(job(spark, small))
        assert not any(node in text for node in PYTHON_NODES), job.__name__


def test_required_columns_are_pushed_to_the_scan(spark, small):
    text = plan(silver_tables(spark, small, ["laps"])["laps"])
    assert "PushedFilters: [IsNotNull(session_key), IsNotNull(driver_number), IsNotNull(lap_number), IsNotNull(date_start)]" in text


def test_quality_report_scans_each_table_once(spark, small):
    text = plan(checks.quality_report_job(spark, small))
    scans = [line for line in text.splitlines() if line.startswith("(") and "Scan parquet" in line]
    assert len(scans) == 5


def test_aggregates_combine_before_shuffling(spark, small):
    log = FileTopicLog(spark, f"{small}/topic_messages.parquet")
    text = plan(field_inventory(log.read()))
    assert "HashAggregate" in text[: text.index("Exchange")]


def test_records_are_not_sorted_where_only_their_order_counts(spark, small):
    from lapstream.plans import timeline

    for job in (timeline.event_gaps_job, timeline.disturbed_feed_job):
        # What the numbering wrote for its sort, before the rest of the plan.
        assert "value#" not in plan(job(spark, small)), job.__name__
