"""As-of join: each row with the latest reading at or before its time.

A window over a session would bring the whole session into one task. Here readings and rows are sorted together
by key and time over as many ranges as the data needs. A row finds its reading within its own range, or else takes
the last one of an earlier range, from a small table with one row for each key and range.

Sorted rows take many times the memory of their compressed bytes, by which adaptive execution sizes tasks. So
the number of tasks that search the ranges follows the number of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapstream.session import new_run_dir

# Rows that a task sorts, on average.
TASK_ROWS = 250_000


def latest_before(rows: DataFrame, readings: DataFrame, keys: list[str], time: str, values: list[str]) -> DataFrame:
    """``rows`` with the ``values`` of the latest of ``readings`` with the same ``keys`` at or before ``time``.

    Both tables have the keys and the time. Every row comes back once; ``values`` are NULL where nothing was read
    yet, or where a key or the time is NULL. If several readings share the latest time, each value is the greatest
    among them, NULLs aside.
    """
    spark = rows.sparkSession
    usable = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in (*keys, time)])
    found = F.struct(*[F.max(v).alias(v) for v in values])
    marks = readings.filter(usable).groupBy(*keys, time).agg(found.alias("_found"))
    marks = marks.select(*keys, time, F.lit(False).alias("_asks"), F.lit(0).cast("long").alias("_spread"), "_found")
    # The hash lets rows of one instant spread over several ranges.
    asking = rows.filter(usable).select(
        *keys, time, F.lit(True).alias("_asks"), F.xxhash64(*rows.columns).alias("_spread"), F.struct(*rows.columns).alias("_row")
    )
    order = [*keys, time, "_asks", "_spread"]
    placed = (
        marks.unionByName(asking, allowMissingColumns=True)
        .repartitionByRange(*order)
        .withColumn("_range", F.spark_partition_id())
        .drop("_spread")
    )
    # Writing pins the ranges, which two readers must see alike, and tells the number of rows.
    path = new_run_dir(spark, "ranges")
    placed.write.parquet(path)
    placed = spark.read.schema(placed.schema).parquet(path)
    tasks = placed.count() // TASK_ROWS + 1

    last = F.max_by("_found", time).alias("_last")
    ends = placed.filter("not _asks").groupBy(*keys, "_range").agg(last)
    spans = placed.select(*keys, "_range").distinct().join(ends, [*keys, "_range"], "left")
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select(*keys, "_range", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))

    so_far = Window.partitionBy(*keys, "_range").orderBy(time, "_asks").rowsBetween(Window.unboundedPreceding, 0)
    dealt = placed.repartition(tasks, *keys, "_range")
    filled = dealt.withColumn("_here", F.last("_found", ignorenulls=True).over(so_far)).filter("_asks")
    joined = filled.join(carried, [*keys, "_range"]).withColumn("_found", F.coalesce("_here", "_carried"))
    answered = joined.select("_row.*", *[F.col(f"_found.{v}").alias(v) for v in values])
    return answered.unionByName(rows.filter(~usable), allowMissingColumns=True)
