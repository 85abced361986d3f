"""Properties of silver: independent of arrival order and copies, idempotent, and a partition
of the distinct tuples into clean and quarantined rows."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lapstream.entities import entity
from lapstream.operators.refine import funnel, quarantine, silver

E = entity("pit_stops")
TS = dt.datetime(2025, 1, 1)

maybe_int = st.one_of(st.none(), st.integers(1, 3))
maybe_double = st.one_of(st.none(), st.sampled_from([0.0, 2.5, 301.0, float("nan")]))
maybe_date = st.one_of(st.none(), st.sampled_from(["", "2024-03-02T15:03:35Z", "2024-03-02T15:03:35+00:00"]))
record = st.tuples(maybe_date, maybe_int, maybe_int, maybe_double, maybe_double, maybe_double, maybe_int, maybe_int)


def _bronze(spark, records, shift=0):
    rows = [r + (0, i + shift, TS, TS) for i, r in enumerate(records)]
    return spark.createDataFrame(rows, E.bronze_schema)


def _key(row):
    return tuple(("nan",) if isinstance(v, float) and v != v else (v,) for v in row)


def _rows(df):
    return sorted((_key(r) for r in df.collect()), key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records=st.lists(record, min_size=1, max_size=25), seed=st.integers(0, 1000))
def test_silver_ignores_order_and_copies(spark, records, seed):
    rng = random.Random(seed)
    resent = records + [rng.choice(records) for _ in range(len(records) // 2 + 1)]
    rng.shuffle(resent)
    first = silver(_bronze(spark, records), E)
    second = silver(_bronze(spark, resent, shift=100), E)
    assert _rows(first) == _rows(second)
    distinct = {_key(r) for r in records}
    (counts,) = funnel(_bronze(spark, resent), E).collect()
    assert counts.n_deduped == len(distinct)
    assert counts.n_clean + counts.n_quarantined == counts.n_deduped
    assert counts.n_clean == first.count()
    assert counts.n_quarantined == quarantine(_bronze(spark, resent), E).count()
    # Refining silver again (as if it were bronze) changes nothing.
    assert _rows(silver(first, E)) == _rows(first)
