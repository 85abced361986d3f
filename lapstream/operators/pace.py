"""Pace on clear track: typical laps without those that a safety car or a red flag slowed down."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapstream.functions.times import utc_time
from lapstream.operators.asof import latest_before
from lapstream.operators.laps import plausible_lap

# The end of a neutral time that no message ends.
_NEVER = 2**63 - 1


def _micros(text: str) -> Column:
    return F.unix_micros(utc_time(text).cast("timestamp"))


def neutral_times(race_control: DataFrame) -> DataFrame:
    """When racing was suspended: ``session_key``, ``at`` and ``until``, in microseconds.

    A red flag or a deployed safety car begins such a time. The next later green or chequered flag, or other message
    about the safety car, ends it. Times may overlap, and one that nothing ends lasts for good.
    """
    about_car, deployed = F.col("category") == "SafetyCar", F.col("message").endswith("DEPLOYED")
    told = race_control.select(
        "session_key",
        _micros("date").alias("at"),
        F.coalesce((F.col("flag") == "RED") | (about_car & deployed), F.lit(False)).alias("begins"),
        F.coalesce(F.col("flag").isin("GREEN", "CHEQUERED") | (about_car & ~deployed), F.lit(False)).alias("ends"),
    ).filter("at is not null")
    # Looking backwards in time, the next end is the latest one.
    begun = told.filter("begins").select("session_key", "at", (-F.col("at") - 1).alias("back")).distinct()
    ended = told.filter("ends").select("session_key", (-F.col("at")).alias("back"), F.col("at").alias("until"))
    found = latest_before(begun, ended, ["session_key"], "back", ["until"])
    return found.select("session_key", "at", F.coalesce("until", F.lit(_NEVER)).alias("until"))


def timed_laps(laps: DataFrame, race_control: DataFrame) -> DataFrame:
    """Every plausible lap that did not leave the pits, and whether it was ``disturbed`` by a neutral time.

    Takes silver laps. A lap runs from its start for its duration; laps without a start are left out. Later neutral times
    end no earlier than those before them, so only the last one that begins within the lap or before it matters.
    """
    begin = _micros("date_start")
    duration = F.round(F.col("lap_duration") * 1_000_000).cast("long")
    timed = laps.filter(~F.col("is_pit_out_lap") & plausible_lap()).select(
        "session_key", "driver_number", "lap_duration", begin.alias("begin"), (begin + duration - 1).alias("at")
    )
    last = latest_before(timed.filter("begin is not null"), neutral_times(race_control), ["session_key"], "at", ["until"])
    disturbed = F.coalesce(F.col("until") > F.col("begin"), F.lit(False))
    return last.select("session_key", "driver_number", "lap_duration", disturbed.alias("disturbed"))


def clean_pace(laps: DataFrame, race_control: DataFrame) -> DataFrame:
    """Per session and driver: laps on clear track, disturbed laps, and the median of the former.

    The median is exact. Equal durations combine before they shuffle.
    """
    clean = F.when(~F.col("disturbed"), F.col("lap_duration"))
    return timed_laps(laps, race_control).groupBy("session_key", "driver_number").agg(
        F.count(clean).alias("n_clean"), F.count_if("disturbed").alias("n_disturbed"), F.median(clean).alias("median_lap")
    )
