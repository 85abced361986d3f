"""Laps with what surrounded them: the tyre, the running position, the weather; and tyre wear from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapstream.functions.times import utc_time
from lapstream.operators.asof import latest_before

LAP_KEY = ["session_key", "driver_number", "lap_number"]
# Lap durations that the range rule for laps accepts, in seconds.
SHORTEST_LAP, LONGEST_LAP = 0, 600
_NANOSECONDS = 10**9


def plausible_lap(duration: str = "lap_duration") -> Column:
    """True for a duration within the range rule for laps; NULL and NaN are outside."""
    return F.coalesce(F.col(duration).between(SHORTEST_LAP, LONGEST_LAP), F.lit(False))


def lap_tyres(laps: DataFrame, stints: DataFrame) -> DataFrame:
    """``compound`` and ``tyre_age`` for each lap (:data:`LAP_KEY`, once) that lies within a stint.

    A stint without an end is open, one without a start matches nothing. Of several matching stints the highest
    number counts; if its rows differ, each value is the greatest among them. Lap numbers are made distinct before
    the join, so repeated and corrected laps don't multiply it.
    """
    driver = ["session_key", "driver_number"]
    stretches = (
        stints.filter("lap_start is not null")
        .groupBy(*driver, "stint_number", "lap_start", "lap_end")
        .agg(F.max("compound").alias("compound"), F.max("tyre_age_at_start").alias("_age"))
    )
    within = F.col("lap_number").between(F.col("lap_start"), F.coalesce("lap_end", "lap_number"))
    age = F.col("_age").cast("long") + F.col("lap_number") - F.col("lap_start")
    matches = laps.select(*LAP_KEY).distinct().join(stretches, driver).filter(within)
    per_stint = matches.groupBy(*LAP_KEY, "stint_number").agg(
        F.max("compound").alias("compound"), F.max(age).try_cast("int").alias("tyre_age")
    )
    latest = F.max_by(F.struct("compound", "tyre_age"), "stint_number").alias("_tyre")
    return per_stint.groupBy(*LAP_KEY).agg(latest).select(*LAP_KEY, "_tyre.*")


def lap_context(laps: DataFrame, stints: DataFrame, positions: DataFrame, weather: DataFrame) -> DataFrame:
    """Every lap with the tyre it was driven on, and the driver's position and the weather when it began.

    Times are instants, in UTC; a lap without one has neither position nor weather.
    """
    started = laps.select(*LAP_KEY, utc_time("date_start").alias("date_start"), "lap_duration", "is_pit_out_lap")
    with_tyres = started.join(lap_tyres(laps, stints), LAP_KEY, "left")
    order = positions.select("session_key", "driver_number", utc_time("date").alias("date_start"), "position")
    readings = weather.select(
        "session_key", utc_time("date").alias("date_start"), "air_temperature", "track_temperature", "rainfall"
    )
    placed = latest_before(with_tyres, order, ["session_key", "driver_number"], "date_start", ["position"])
    return latest_before(
        placed, readings, ["session_key"], "date_start", ["air_temperature", "track_temperature", "rainfall"]
    )


def tyre_degradation(laps: DataFrame, stints: DataFrame) -> DataFrame:
    """Per session and compound: laps, drivers, mean lap, and seconds a lap that each lap of tyre age costs.

    The last is a least-squares slope with a level of its own for each driver, NULL if no driver has two different
    ages. It comes from each driver's sums, which combine in any order. They are exact: durations count in whole
    nanoseconds, so that neither the order of rows nor the number of tasks shows in the result.
    """
    compound = F.upper(F.trim("compound", F.lit(" \t\n\x0b\f\r"))).alias("compound")
    age = F.col("tyre_age").cast("decimal(38,0)")
    duration = F.round(F.col("lap_duration").cast("decimal(38,12)") * _NANOSECONDS).cast("decimal(38,0)")
    counted = (
        laps.filter(~F.col("is_pit_out_lap") & plausible_lap())
        .join(lap_tyres(laps, stints), LAP_KEY)
        .filter("compound is not null and tyre_age is not null")
        .select("session_key", compound, "driver_number", age.alias("x"), duration.alias("y"))
    )

    def total(value: Column) -> Column:
        return F.sum(value).cast("decimal(38,0)")

    per_driver = counted.groupBy("session_key", "compound", "driver_number").agg(
        F.count(F.lit(1)).alias("n"),
        total(F.col("x")).alias("x"),
        total(F.col("y")).alias("y"),
        total((F.col("x") * F.col("x")).cast("decimal(38,0)")).alias("xx"),
        total((F.col("x") * F.col("y")).cast("decimal(38,0)")).alias("xy"),
    )
    n = F.col("n").cast("decimal(38,0)")

    def about_means(products: str, a: str, b: str) -> Column:
        """Sum of products of deviations from the driver's means; only the last division rounds."""
        whole = (n * F.col(products)).cast("decimal(38,0)") - (F.col(a) * F.col(b)).cast("decimal(38,0)")
        return F.sum((whole.cast("double") / F.col("n")).cast("decimal(38,9)"))

    slope = about_means("xy", "x", "y").cast("double") / F.nullif(about_means("xx", "x", "x").cast("double"), F.lit(0.0))
    return per_driver.groupBy("session_key", "compound").agg(
        F.sum("n").alias("n_laps"),
        F.count(F.lit(1)).alias("n_drivers"),
        (F.sum("y").cast("double") / F.sum("n") / _NANOSECONDS).alias("mean_lap"),
        (slope / _NANOSECONDS).alias("seconds_per_lap"),
    )


def session_results(bronze: dict[str, DataFrame]) -> DataFrame:
    """One row per session and driver: name, team, first and last position, laps, best lap and pit stops.

    Takes the valid rows of positions, laps, pit_stops and drivers; repeats may stay in, since no value depends on
    them. All four tables add their parts to one aggregate. Drivers who only stand in the driver list have no result.
    """
    driver = ["session_key", "driver_number"]
    at = utc_time("date")
    placed = at.isNotNull() & F.col("position").between(1, 30)
    positions = bronze["positions"].select(
        *driver,
        F.lit(True).alias("took_part"),
        F.when(placed, F.struct(at.alias("at"), (-F.col("position")).alias("place"))).alias("first"),
        F.when(placed, F.struct(at.alias("at"), F.col("position").alias("place"))).alias("last"),
    )
    laps = bronze["laps"].groupBy(*LAP_KEY).agg(F.min(F.when(plausible_lap(), F.col("lap_duration"))).alias("best_lap"))
    laps = laps.select(*driver, F.lit(True).alias("took_part"), F.lit(1).alias("lap"), "best_lap")
    stops = bronze["pit_stops"].select(*LAP_KEY).distinct()
    stops = stops.select(*driver, F.lit(True).alias("took_part"), F.lit(1).alias("stop"))
    parts = positions
    for part in (laps, stops, bronze["drivers"].select(*driver, "full_name", "team_name")):
        parts = parts.unionByName(part, allowMissingColumns=True)
    sheet = parts.groupBy(*driver).agg(
        F.max("took_part").alias("took_part"),
        F.max("full_name").alias("full_name"),
        F.max("team_name").alias("team_name"),
        (-F.min("first")["place"]).alias("first_position"),
        F.max("last")["place"].alias("last_position"),
        F.count("lap").alias("n_laps"),
        F.min("best_lap").alias("best_lap"),
        F.count("stop").alias("n_stops"),
    )
    return sheet.filter("took_part").drop("took_part")


def lap_gaps(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each driver's place after every lap of a race, with the seconds behind the first and behind the car ahead.

    A lap ends when the driver's next one begins, or, where that is unknown, after its own duration; the earliest such
    time counts. Takes valid rows, repeats included: only earliest times matter. Laps without a known end are left out.
    """
    races = sessions.filter("session_type = 'Race'").select("session_key").distinct()
    begin, seconds = utc_time("date_start"), F.col("lap_duration")
    usable = seconds.between(0, 1e9) & ~F.isnan(seconds)
    duration = F.make_dt_interval(secs=F.when(usable, seconds).cast("decimal(18,6)"))
    # A lap's row tells when it began to the lap before, and how long it took to itself.
    own = laps.select(*LAP_KEY, F.lit(True).alias("driven"), (begin + duration).alias("after_duration"))
    before = laps.select(*LAP_KEY[:2], (F.col("lap_number").cast("long") - 1).alias("lap_number"), begin.alias("next_begins"))
    ends = (
        own.unionByName(before, allowMissingColumns=True)
        .join(races, "session_key", "left_semi")
        .groupBy(*LAP_KEY)
        .agg(F.max("driven").alias("driven"), F.coalesce(F.min("next_begins"), F.min("after_duration")).alias("lap_end"))
        .filter("driven and lap_end is not null")
        .withColumn("at", F.unix_micros(F.col("lap_end").cast("timestamp")))
    )
    # A window holds one lap of one race: a row for each driver.
    lap = Window.partitionBy("session_key", "lap_number").orderBy("at")
    earlier = lap.rangeBetween(Window.unboundedPreceding, -1)
    return ends.select(
        *LAP_KEY[:2],
        F.col("lap_number").cast("int"),
        "lap_end",
        F.rank().over(lap).alias("place"),
        ((F.col("at") - F.min("at").over(lap)) / 1e6).alias("gap_to_leader"),
        ((F.col("at") - F.max("at").over(earlier)) / 1e6).alias("gap_ahead"),
    )
