"""Lost fields of messages, laps beside neutral times, and passes, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import re
import statistics

from lapstream.entities import ENTITIES
from lapstream.operators.overtakes import overtakes
from lapstream.operators.pace import clean_pace
from lapstream.plans.dead_letters import store_dead_letters
from lapstream.sources.tables import Lakehouse

# Made-up message values, some deliberately corrupted, with what each loses.
UNREADABLE, UNKNOWN, WRONG = "unreadable", "unknown field", "wrong type"
LAPS = [
    (None, {(None, UNREADABLE)}),
    ("", {(None, UNREADABLE)}),
    ("null", {(None, UNREADABLE)}),
    ('[{"lap_number": 1}]', {(None, UNREADABLE)}),
    ('{"lap_number": 1', {(None, UNREADABLE)}),
    ('{"lap_number": 1} junk', {(None, UNREADABLE)}),
    ("{}", set()),
    ('{"lap_number": 1, "lap_duration": 90, "is_pit_out_lap": false, "segments_sector_1": [1, null]}', set()),
    ('{"lap_number": null, "other": null}', set()),
    ('{"Lap_Number": 1, "other": {"a": 1}}', {("Lap_Number", UNKNOWN), ("other", UNKNOWN)}),
    ('{"lap_number": "1", "st_speed": 1.5, "session_key": 1}', {("lap_number", WRONG), ("st_speed", WRONG)}),
    ('{"segments_sector_1": ["a"], "lap_duration": NaN, "x": 1}', {("segments_sector_1", WRONG), ("x", UNKNOWN)}),
    ('{"lap_duration": "NaN", "duration_sector_1": NaN}', {("lap_duration", WRONG)}),
]


def test_every_lost_field_is_listed_and_its_message_stored_once(spark):
    sent = [("laps", i, value, lost) for i, (value, lost) in enumerate(LAPS)]
    sent += [("weather", 0, '{"humidity": 5, "lap_number": 1}', {("lap_number", UNKNOWN)}), ("other", 0, "junk", set())]
    rows = [(b"k", None if v is None else bytearray(v, "utf-8"), t, 2, i, dt.datetime(2024, 1, 1)) for t, i, v, _ in sent]
    messages = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    lakehouse = Lakehouse.fresh(spark, "losses")
    found = sorted(map(repr, map(tuple, store_dead_letters(messages, lakehouse).collect())))
    assert found == sorted(repr((t, 2, i, field, reason)) for t, i, _, lost in sent for field, reason in lost)
    stored = {(r.topic, r.offset): r.value for r in lakehouse.read("quarantine", "messages").collect()}
    assert stored == {(r[2], r[4]): r[1] for r, s in zip(rows, sent) if s[3]}


def test_clean_pace_matches_a_search_through_all_neutral_times(spark):
    draw = random.Random(8)
    text = lambda second: f"2024-03-02T15:{second // 60:02}:{second % 60:02}+00:00"
    kinds = [
        ("RED", "Flag", None), ("GREEN", "Flag", None), ("CHEQUERED", "Flag", "x"), ("YELLOW", "Flag", None), (None, "SafetyCar", None),
        (None, "SafetyCar", "SAFETY CAR DEPLOYED"), (None, "SafetyCar", "SAFETY CAR IN THIS LAP"), ("RED", "SafetyCar", "ENDING"),
    ]
    told = [(s, draw.randrange(0, 3000, 10), *draw.choice(kinds)) for s in (1, 1, 1, 2) for _ in range(9)] + [(3, 100, *kinds[0])]
    laps = [(draw.randrange(1, 5), draw.randrange(3), draw.randrange(0, 3000, 5), float(draw.randrange(0, 120, 5))) for _ in range(400)]
    laps = sorted(set(laps))
    neutral = []
    for session, at, flag, category, message in told:
        if flag == "RED" or (category == "SafetyCar" and (message or "").endswith("DEPLOYED")):
            ends = [
                t[1] for t in told if t[0] == session and t[1] > at
                and (t[2] in ("GREEN", "CHEQUERED") or (t[3] == "SafetyCar" and t[4] is not None and not t[4].endswith("DEPLOYED")))
            ]
            neutral.append((session, at, min(ends, default=10**9)))
    expected = {}
    for session, driver, at, duration in laps:
        hit = any(s == session and at < until and at + duration > since for s, since, until in neutral)
        expected.setdefault((session, driver), ([], []))[hit].append(duration)

    def frame(name, records):
        fields = ENTITIES[name].business_columns
        return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in records], ENTITIES[name].schema)

    control = [{"session_key": s, "date": text(at), "flag": f, "category": c, "message": m} for s, at, f, c, m in told]
    driven = [
        {"session_key": s, "driver_number": d, "date_start": text(at), "lap_duration": x, "is_pit_out_lap": False} for s, d, at, x in laps
    ]
    # None of these count: no start, an unknown duration, a lap out of the pits.
    odd = {"session_key": 1, "driver_number": 9, "date_start": text(5), "lap_duration": 80.0, "is_pit_out_lap": False}
    odd = [odd | {"date_start": ""}, odd | {"date_start": None}, odd | {"lap_duration": float("nan")}, odd | {"is_pit_out_lap": True}]
    found = clean_pace(frame("laps", driven + odd), frame("race_control", control + [{"session_key": 1, "flag": "RED", "date": ""}]))
    assert {(r[0], r[1]): tuple(r[2:]) for r in found.collect()} == {
        k: (len(clean), len(hit), statistics.median(clean) if clean else None) for k, (clean, hit) in expected.items()
    }


def test_overtakes_match_a_replay_of_the_session(spark):
    draw = random.Random(2)
    start = dt.datetime(2024, 3, 2, 15)
    told = [(1, draw.randrange(1, 6), draw.randrange(300), draw.choice([None, 0, 31, *range(1, 7)])) for _ in range(400)]
    told += [(2, 1, 5, 1), (2, 2, 5, 2), (2, 1, 9, 2), (2, 2, 12, 2), (2, 2, 20, 1)]
    expected = set()
    for session in (1, 2):
        place, last = {}, {}
        for second in range(300):
            now = {}
            for s, driver, at, position in told:
                if s == session and at == second and position in range(1, 31):
                    now[driver] = max(position, now.get(driver, 0))
            place |= now
            for a in place:
                for b in place:
                    if place[a] != place[b]:
                        if place[a] < place[b] and last.get((a, b)) is False:
                            expected.add((session, start + dt.timedelta(seconds=second), a, b, place[a]))
                        last[a, b] = place[a] < place[b]
    rows = [((start + dt.timedelta(seconds=at)).isoformat() + "Z", s, None, d, p) for s, d, at, p in told] * 2 + [("", 1, None, 1, 1)]
    found = overtakes(spark.createDataFrame(rows, ENTITIES["positions"].schema)).collect()
    assert len(found) == len(expected) > 50 and set(map(tuple, found)) == expected


def test_rows_of_a_pair_of_drivers_are_shuffled_once(spark):
    at = ["2024-05-01T10:00:00", "2024-05-01T10:01:00"]
    rows = [{"session_key": 1, "driver_number": d, "date": at[i], "position": (d + i) % 2 + 1} for d in (1, 2) for i in (0, 1)]
    passes = overtakes(spark.createDataFrame(rows, ENTITIES["positions"].schema))
    assert [(p.driver_number, p.passed_driver, p.position) for p in passes.collect()] == [(1, 2, 1)]
    plan = passes._jdf.queryExecution().executedPlan().initialPlan().toString()
    assert len(re.findall(r"hashpartitioning\(session_key#\d+, one#\d+, two#\d+", plan)) == 1
