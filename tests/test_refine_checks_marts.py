"""Silver, quality rules and marts on small hand-built tables, including odd rows."""

from __future__ import annotations

import datetime as dt

from lapstream.entities import entity
from lapstream.operators import refine
from lapstream.plans.silver import refine as refine_job
from lapstream.plans.staging import staging
from lapstream.sources.tables import Lakehouse

TS = dt.datetime(2025, 1, 1)


def bronze(spark, name, rows):
    """Bronze rows from dicts of business values plus (partition, offset)."""
    e = entity(name)
    data = [
        tuple(r.get(c) for c in e.business_columns) + (p, o, TS, TS) for r, (p, o) in rows
    ]
    return spark.createDataFrame(data, e.bronze_schema)


LAP = {"session_key": 1, "driver_number": 44, "lap_number": 3, "date_start": "2024-03-02T15:03:35Z",
       "lap_duration": 90.5, "segments_sector_1": [2048, None]}


def test_exact_repeats_collapse_and_corrections_stay(spark):
    corrected = dict(LAP, lap_duration=91.0)
    other_segments = dict(LAP, segments_sector_1=[2048, 2049])
    df = bronze(spark, "laps", [(LAP, (0, 1)), (LAP, (0, 7)), (corrected, (0, 2)), (other_segments, (1, 0))])
    assert refine.silver(df, "laps").count() == 3


def test_quarantine_keeps_earliest_lineage(spark):
    bad = dict(LAP, date_start=None)
    df = bronze(spark, "laps", [(bad, (0, 9)), (bad, (0, 5)), (bad, (1, 0)), ({}, (0, 3)), ({}, (0, 4))])
    rows = {r.kafka_offset: r for r in refine.quarantine(df, "laps").collect()}
    assert sorted(rows) == [3, 5]
    assert rows[5].n_copies == 3 and rows[5].kafka_partition == 0
    assert rows[3].n_copies == 2


def test_nan_and_empty_strings(spark):
    nan_lap = dict(LAP, lap_duration=float("nan"))
    empty = dict(LAP, date_start="")
    df = bronze(spark, "laps", [(nan_lap, (0, 1)), (nan_lap, (0, 2)), (empty, (0, 3))])
    assert refine.silver(df, "laps").count() == 2
    (f,) = refine.funnel(df, "laps").collect()
    assert (f.n_bronze, f.n_deduped, f.n_clean, f.n_quarantined) == (3, 2, 2, 0)


def test_refine_job_is_idempotent_and_replaces_quarantine(spark):
    lakehouse = Lakehouse.fresh(spark, "test-refine")
    bad = dict(LAP, driver_number=None)
    first = bronze(spark, "laps", [(LAP, (0, 1)), (LAP, (0, 2)), (bad, (0, 3))])
    counts = refine_job(first, lakehouse, "laps")
    assert counts == {"entity": "laps", "n_bronze": 3, "n_deduped": 2, "n_clean": 1, "n_quarantined": 1}
    assert refine_job(first, lakehouse, "laps") == counts
    assert lakehouse.read("silver", "laps").count() == 1
    assert lakehouse.read("quarantine", "laps").count() == 1
    clean_only = bronze(spark, "laps", [(LAP, (0, 1))])
    refine_job(clean_only, lakehouse, "laps")
    assert lakehouse.read("quarantine", "laps").count() == 0
    assert spark.table(lakehouse.table_name("silver", "laps")).count() == 1


def test_clean_plus_quarantined_is_distinct(spark, medium):
    from lapstream.sources.tables import ParquetFolder

    source = ParquetFolder(spark, medium)
    for name in ("laps", "sessions", "drivers"):
        df = source.bronze(name)
        distinct = df.select(*entity(name).business_columns).distinct().count()
        clean = refine.silver(df, name).count()
        quarantined = refine.quarantine(df, name).count()
        assert clean + quarantined == distinct


def test_refine_of_empty_bronze_writes_empty_tables(spark):
    lakehouse = Lakehouse.fresh(spark, "test-empty-refine")
    lakehouse.ensure_bronze_table("weather")
    counts = refine_job(lakehouse.bronze("weather"), lakehouse, "weather")
    assert counts == {"entity": "weather", "n_bronze": 0, "n_deduped": 0, "n_clean": 0, "n_quarantined": 0}
    assert lakehouse.read("silver", "weather").columns == entity("weather").business_columns
    assert lakehouse.read("quarantine", "weather").count() == 0
