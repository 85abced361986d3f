"""Who passed whom: changes of order between two drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapstream.functions.times import utc_time

_PAIR = ["session_key", "one", "two"]


def overtakes(positions: DataFrame) -> DataFrame:
    """Every pass in a session: when, by whom, of whom, and the position of the driver who passed.

    Takes valid rows, repeats included. A driver keeps a position until the next one is told; of several at one instant
    the greatest counts. Equal positions decide nothing, so a pass counts once the order is strictly the other way round.

    Each pair of drivers is followed for itself, so a long session spreads over many tasks. Only changes of position
    are followed, and only pairs whose positions overlap in the session: others never change their order.
    """
    driver = ["session_key", "driver_number"]
    told = (
        positions.filter(F.col("position").between(1, 30))
        .select(*driver, utc_time("date").alias("at"), "position")
        .filter("at is not null")
        .groupBy(*driver, "at")
        .agg(F.max("position").alias("position"))
    )
    before = F.lag("position").over(Window.partitionBy(*driver).orderBy("at"))
    changes = told.withColumn("before", before).filter("before is null or before <> position").drop("before")

    reach = told.groupBy(*driver).agg(F.min("position").alias("best"), F.max("position").alias("worst"))
    one = reach.selectExpr("session_key", "driver_number one", "best one_best", "worst one_worst")
    two = reach.selectExpr("session_key", "driver_number two", "best two_best", "worst two_worst")
    pairs = one.join(two, "session_key").filter("one < two and one_best < two_worst and two_best < one_worst").select(*_PAIR)
    # Each pair hears of the changes of both.
    heard = pairs.select(*_PAIR, F.explode(F.array("one", "two")).alias("driver_number")).join(changes, driver)
    # Sent to the pair's task once: the windows tell both drivers' places, so rows of one instant need no aggregate.
    place = lambda who: F.when(F.col("driver_number") == F.col(who), F.col("position")).alias(f"{who}_place")
    steps = heard.select(*_PAIR, "at", place("one"), place("two")).repartition(*_PAIR)

    pair = Window.partitionBy(*_PAIR).orderBy("at")
    # Without a frame of its own, a window takes in all rows of the same instant; both then tell the same order.
    current = {c: F.last(c, ignorenulls=True).over(pair) for c in ("one_place", "two_place")}
    ordered = steps.withColumns(current).withColumn("ahead", F.col("one_place") < F.col("two_place"))
    ordered = ordered.filter("one_place <> two_place").withColumn("was_ahead", F.lag("ahead").over(pair))
    return ordered.filter("ahead <> was_ahead").select(
        "session_key",
        F.col("at").alias("passed_at"),
        F.when(F.col("ahead"), F.col("one")).otherwise(F.col("two")).alias("driver_number"),
        F.when(F.col("ahead"), F.col("two")).otherwise(F.col("one")).alias("passed_driver"),
        F.least("one_place", "two_place").alias("position"),
    )
