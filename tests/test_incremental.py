"""Adding new messages gives what a full rebuild gives, in any portions and after a stop at any step."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lapstream.entities import ENTITIES
from lapstream.operators.refine import funnel
from lapstream.plans import incremental
from lapstream.plans.incremental import build, missing_from, table_sizes
from lapstream.sources.tables import Lakehouse, ParquetFolder
from lapstream.sources.topics import FileTopicLog


def test_missing_records_compare_nulls_arrays_and_nan(spark):
    schema = "a int, b array<int>, c double"
    known = spark.createDataFrame([(1, [1, None], float("nan")), (None, None, None), (2, [], 0.0)], schema)
    records = spark.createDataFrame([(1, [1, None], float("nan")), (None, None, None), (2, None, 0.0), (3, [3], 1.0)], schema)
    assert sorted(map(tuple, missing_from(records, known).collect())) == [(2, None, 0.0), (3, [3], 1.0)]


def test_daily_run_counts(spark, small):
    rows = {r.entity: r for r in incremental.incremental_refresh_job(spark, small).collect()}
    log = FileTopicLog(spark, f"{small}/topic_messages.parquet")
    assert {n: r.n_messages for n, r in rows.items()} == {n: log.read([n]).count() for n in ENTITIES}


def test_daily_run_counts_tables_only_after_they_grew(spark, small, monkeypatch):
    reads, read = [], Lakehouse.read
    monkeypatch.setattr(Lakehouse, "read", lambda self, layer, name: reads.append((layer, name)) or read(self, layer, name))
    incremental.incremental_refresh_job(spark, small)
    assert [reads.count(("bronze", name)) for name in ENTITIES] == [1] * 10


def test_build_tells_the_sizes_of_its_tables(spark, small):
    lakehouse = Lakehouse.fresh(spark, "test-sizes")
    rows = ParquetFolder(spark, small)
    for name in ENTITIES:  # One entity has no rows at all.
        lakehouse.append_bronze(rows.bronze(name).filter(F.lit(name != "weather")), name, "given")
    sizes = build(lakehouse)
    assert sizes == table_sizes(lakehouse)
    assert sizes["weather"] == [0, 0, 0] and all(min(sizes[name][:2]) > 0 for name in ENTITIES if name != "weather")
