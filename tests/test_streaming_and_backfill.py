"""Streaming ingest (restart, exactly once, late data), backfill messages and replay."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from lapstream.operators.refine import silver
from lapstream.sources.tables import Lakehouse
from lapstream.sources.topics import RECORD_SCHEMA


def _lap(n, t="2024-03-02T15:03:35Z"):
    # Made-up lap records for the test.
    return json.dumps({"session_key": 1, "driver_number": 4, "lap_number": n, "date_start": t,
                       "lap_duration": 90.0 + n})


def _write(spark, path, rows):
    spark.createDataFrame(rows, RECORD_SCHEMA).write.mode("append").parquet(path)


def _counted_in_python(responses):
    best = {}
    for r in responses:
        if r.http_status != 200:
            continue
        k = (r.endpoint, r.query)
        rank = (r.attempt, r.fetched_at, r.landed_path)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    return [v[1] for v in best.values()]


def _array(body):
    try:
        parsed = json.loads(body)
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, list) else None


def test_new_bronze_table_reads_as_empty(spark):
    lakehouse = Lakehouse.fresh(spark, "test-empty")
    lakehouse.ensure_bronze_table("laps")
    assert lakehouse.bronze("laps").count() == 0
    assert spark.table(lakehouse.table_name("bronze", "laps")).count() == 0
