"""Message decoding and time parsing on hand-written edge cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lapstream.functions.payload import arrays_to_json, encode_key, encode_value, top_level_fields
from lapstream.functions.times import utc_time, wall_time
from lapstream.sources.topics import RECORD_SCHEMA

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def _messages(spark, values, topic="laps"):
    rows = [
        (None, None if v is None else v.encode(), topic, 0, i, T0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_wall_and_utc_time(spark):
    df = spark.createDataFrame(
        [("2024-12-08T13:03:35+04:00",), ("2024-03-02T15:03:35.123000+00:00",),
         ("2024-03-02T15:03:35Z",), ("2024-03-02T15:03:35",), ("2024-03-02T15:03:35-03:30",),
         ("",), (None,)],
        "t string",
    )
    rows = df.select(wall_time("t").alias("w"), utc_time(F.col("t")).alias("u")).collect()
    assert rows[0].w == dt.datetime(2024, 12, 8, 13, 3, 35)
    assert rows[0].u == dt.datetime(2024, 12, 8, 9, 3, 35)
    assert rows[1].w == rows[1].u == dt.datetime(2024, 3, 2, 15, 3, 35, 123000)
    assert rows[2].w == rows[2].u == dt.datetime(2024, 3, 2, 15, 3, 35)
    assert rows[3].u == dt.datetime(2024, 3, 2, 15, 3, 35)
    assert rows[4].u == dt.datetime(2024, 3, 2, 18, 33, 35)
    assert rows[5].w is None and rows[6].w is None


def test_wall_time_rejects_malformed_text(spark):
    df = spark.createDataFrame([("not a time",)], "t string")
    with pytest.raises(Exception):
        df.select(wall_time("t")).collect()


def test_encode_round_trip(spark):
    df = spark.createDataFrame(
        [(7, None, [1, None], 1.5)], "a int, b string, c array<int>, d double"
    )
    row = df.select(
        encode_value("a", "b", "c", "d").alias("v"), encode_key("a").alias("k"),
        encode_key("b").alias("nk"),
    ).first()
    assert bytes(row.v).decode() == '{"a":7,"b":null,"c":[1,null],"d":1.5}'
    assert bytes(row.k) == b"7" and row.nk is None
    parsed = (
        df.select(encode_value("a", "b", "c", "d").alias("value"))
        .select(F.from_json(F.col("value").cast("string"), df.schema).alias("r"))
        .select("r.*")
        .first()
    )
    assert parsed == df.first()


def test_arrays_to_json_and_field_names(spark):
    df = spark.createDataFrame([([2048, None, 2051], []), (None, [1])], "a array<int>, b array<int>")
    assert [tuple(r) for r in arrays_to_json(df).collect()] == [("[2048,null,2051]", "[]"), (None, "[1]")]
    fields = spark.createDataFrame(
        [('{"a":1,"b":null,"a":2}',), ("[1]",), ("junk",), (None,)], "v string"
    ).select(top_level_fields(F.col("v")).alias("f"))
    assert [r.f for r in fields.collect()] == [["a", "b"], None, None, None]


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    moments=st.lists(
        st.tuples(
            st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2060, 12, 31)),
            st.integers(-14 * 60, 14 * 60),
            st.sampled_from(["offset", "Z", "none"]),
            st.booleans(),
        ),
        min_size=1,
        max_size=20,
    )
)
def test_time_text_matches_python_parsing(spark, moments):
    texts = []
    for moment, minutes, style, fraction in moments:
        moment = moment if fraction else moment.replace(microsecond=0)
        text = moment.isoformat()
        if style == "Z":
            text += "Z"
        elif style == "offset":
            sign = "-" if minutes < 0 else "+"
            text += f"{sign}{abs(minutes) // 60:02d}:{abs(minutes) % 60:02d}"
        texts.append(text)
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", wall_time("t").alias("w"), utc_time("t").alias("u")
    ).collect()
    for r in rows:
        parsed = dt.datetime.fromisoformat(r.t.replace("Z", "+00:00"))
        assert r.w == parsed.replace(tzinfo=None)
        if parsed.tzinfo is not None:
            parsed = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
        assert r.u == parsed
