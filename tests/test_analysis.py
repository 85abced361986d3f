"""Operators of the analysis jobs against plain Python, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from pyspark.sql import functions as F

from lapstream.operators import asof
from lapstream.operators.asof import latest_before
from lapstream.operators.corrections import current_versions
from lapstream.operators.laps import lap_context, lap_gaps, session_results, tyre_degradation
from lapstream.plans.analysis import settle
from lapstream.entities import ENTITIES
from lapstream.sources.tables import Lakehouse


def _greatest(values):
    """The greatest value, NULLs aside; NaN is above all others."""
    found = [v for v in values if v is not None]
    return max(found, key=lambda v: (isinstance(v, float) and math.isnan(v), v), default=None)


def test_latest_before_matches_a_search_through_all_readings(spark):
    draw = random.Random(5)
    # One key holds most rows, so it spans several ranges; many times are equal.
    key = lambda: draw.choice([1, 1, 1, 1, 2, 3, None])
    readings = [(key(), draw.choice([None, *range(0, 400, 7)]), draw.choice([None, 1.5, math.nan, draw.random()])) for _ in range(600)]
    rows = [(i, key(), draw.choice([None, *range(400)])) for i in range(900)] + [(7, 1, 50)] * 3
    found = latest_before(
        spark.createDataFrame(rows, "id int, k int, t int"), spark.createDataFrame(readings, "k int, t int, v double"), ["k"], "t", ["v"]
    ).collect()

    def search(k, t):
        if k is None or t is None:
            return None
        times = [r[1] for r in readings if r[0] == k and r[1] is not None and r[1] <= t]
        return _greatest(r[2] for r in readings if times and r[0] == k and r[1] == max(times))

    assert sorted(map(repr, map(tuple, found))) == sorted(repr((i, k, t, search(k, t))) for i, k, t in rows)


def test_latest_before_deals_rows_to_more_tasks_as_they_grow(spark, monkeypatch):
    monkeypatch.setattr(asof, "TASK_ROWS", 500)
    rows = spark.range(8000).selectExpr("id % 400 k", "id t")
    found = latest_before(rows, rows.selectExpr("k", "t", "t v").filter("t < 400"), ["k"], "t", ["v"])
    sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 8000 and max(sizes) < 1500
    assert found.filter("v = k").count() == 8000


def _frame(spark, name, records):
    fields = ENTITIES[name].business_columns
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in records], ENTITIES[name].schema)


def test_lap_context_of_open_and_overlapping_stints(spark):
    lap = {"session_key": 1, "driver_number": 4, "date_start": "2024-03-02T15:00:00+04:00", "lap_duration": 90.0}
    laps = _frame(spark, "laps", [lap | {"lap_number": n} for n in (1, 5, 9)] + [lap | {"lap_number": 20, "date_start": ""}])
    stint = {"session_key": 1, "driver_number": 4, "tyre_age_at_start": 2}
    stints = _frame(spark, "stints", [
        stint | {"stint_number": 1, "lap_start": 1, "lap_end": 5, "compound": "SOFT"},
        stint | {"stint_number": 2, "lap_start": 5, "compound": "HARD"},
        stint | {"stint_number": 2, "lap_start": 6, "compound": "MEDIUM"},
        stint | {"stint_number": 9, "lap_end": 50, "compound": "WET"},
    ])
    positions = _frame(spark, "positions", [
        {"session_key": 1, "driver_number": 4, "date": "2024-03-02T11:00:00Z", "position": 3},
        {"session_key": 1, "driver_number": 4, "date": "2024-03-02T12:00:00Z", "position": 1},
    ])
    weather = _frame(spark, "weather", [])
    got = {r.lap_number: r for r in lap_context(laps, stints, positions, weather).collect()}
    assert [(got[n].compound, got[n].tyre_age, got[n].position) for n in (1, 5, 9, 20)] == [
        ("SOFT", 2, 3), ("HARD", 2, 3), ("MEDIUM", 6, 3), ("MEDIUM", 17, None)
    ]
    assert got[1].date_start == dt.datetime(2024, 3, 2, 11) and got[20].date_start is None
    assert got[1].air_temperature is None


def test_tyre_wear_of_drivers_with_different_pace(spark):
    # Each lap of age costs 0.05 s; driver 2 is ten seconds slower and only has old tyres.
    laps, stints = [], []
    for driver, level, age in ((1, 80.0, 0), (2, 90.0, 20)):
        stints.append({"session_key": 1, "driver_number": driver, "stint_number": 1, "lap_start": 1, "tyre_age_at_start": age, "compound": " soft\t"})
        for n in range(1, 11):
            laps.append({"session_key": 1, "driver_number": driver, "lap_number": n, "date_start": "", "is_pit_out_lap": False,
                         "lap_duration": level + 0.05 * (age + n - 1)})
    (row,) = tyre_degradation(_frame(spark, "laps", laps), _frame(spark, "stints", stints)).collect()
    assert (row.compound, row.n_laps, row.n_drivers) == ("SOFT", 20, 2)
    assert row.seconds_per_lap == pytest.approx(0.05, abs=1e-12)
    (row,) = tyre_degradation(_frame(spark, "laps", laps[:1]), _frame(spark, "stints", stints)).collect()
    assert row.mean_lap == 80.0 and row.seconds_per_lap is None


def test_results_ignore_corrections_and_implausible_values(spark):
    lap = {"session_key": 1, "driver_number": 4, "lap_number": 1, "date_start": "x"}
    place = {"session_key": 1, "driver_number": 4}
    sheet = session_results({
        "laps": _frame(spark, "laps", [lap | {"lap_duration": d} for d in (91.0, 90.5, math.nan, -1.0, None)]),
        "positions": _frame(spark, "positions", [
            place | {"date": "2024-03-02T15:00:00Z", "position": 8}, place | {"date": "2024-03-02T16:00:00+02:00", "position": 2},
            place | {"date": "2024-03-02T16:00:00+02:00", "position": 5}, place | {"date": "2024-03-02T17:00:00Z", "position": 99},
            place | {"date": "", "position": 1},
        ]),
        "pit_stops": _frame(spark, "pit_stops", [{"session_key": 2, "driver_number": 4, "lap_number": 3, "date": ""}] * 2),
        "drivers": _frame(spark, "drivers", [
            place | {"full_name": "A"}, place | {"full_name": "B", "team_name": "T"}, {"session_key": 3, "driver_number": 9}
        ]),
    })
    assert sorted(map(tuple, sheet.collect())) == [(1, 4, "B", "T", 5, 8, 1, 90.5, 0), (2, 4, None, None, None, None, 0, None, 1)]


def test_late_copy_of_an_old_version_is_not_current(spark):
    at = dt.datetime(2025, 5, 1, 12)
    names = ["Old", "New", "Old", "Old"]
    rows = [(7, name, 0, i, at + dt.timedelta(minutes=i)) for i, name in enumerate(names)] + [(None, "Lost", 0, 9, at)]
    schema = "meeting_key int, meeting_name string, kafka_partition int, kafka_offset long, kafka_timestamp timestamp"
    bronze = spark.createDataFrame([], ENTITIES["meetings"].bronze_schema).unionByName(
        spark.createDataFrame(rows, schema), allowMissingColumns=True
    )
    (row,) = current_versions(bronze, "meetings").collect()
    assert (row.meeting_key, row.meeting_name, row.n_versions, row.kafka_offset) == (7, "New", 2, 1)
    lakehouse = Lakehouse.fresh(spark, "test-current")
    (report,) = settle(lambda _: bronze, lakehouse, ["meetings"]).collect()
    assert tuple(report) == ("meetings", "7", 2, 0, 1)
    stored = lakehouse.read("current", "meetings")
    assert stored.columns == ENTITIES["meetings"].business_columns and stored.count() == 1


def test_gaps_with_equal_ends_and_an_unknown_next_lap(spark):
    def lap(driver, number, begins, duration=None):
        start = f"2024-03-02T15:00:{begins:02d}Z" if begins is not None else ""
        return {"session_key": 1, "driver_number": driver, "lap_number": number, "date_start": start, "lap_duration": duration}

    laps = [lap(1, 1, 0), lap(1, 2, 10, 9.5), lap(2, 1, 0), lap(2, 2, 10), lap(3, 1, 1, 11.25), lap(3, 1, 1, math.nan), lap(4, 1, None, 5.0)]
    races = _frame(spark, "sessions", [{"session_key": 1, "session_type": "Race"}])
    rows = sorted(map(tuple, lap_gaps(_frame(spark, "laps", laps), races).drop("session_key", "lap_end").collect()))
    assert rows == [(1, 1, 1, 0.0, None), (1, 2, 1, 0.0, None), (2, 1, 1, 0.0, None), (3, 1, 3, 2.25, 2.25)]
