"""Groups of similar sets among the members of shared buckets, without comparing all pairs.

Two sets that fall into a bucket together may be similar. In a bucket of many members, comparing all pairs would
take the square of its size. Instead, all members are first compared with the bucket's centre, the one that meets
most others in its buckets, such as the original of many edited copies. This joins most of the group at once.

A pair that is still apart can only be similar in two ways. Either both have an item in common that the centre
lacks, such as the same edit; then they meet again in a much smaller bucket of that item. Or what each shares with
the centre is enough by itself, which their sizes tell; then they are compared. So every pair is either compared in
full, or known to be connected or too far apart, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapstream.llm.components import connected_components
from lapstream.llm.stored import stored

# Tables of keys with at most this many rows, some 50 MB, may be broadcast; so may sets with as many items.
SMALL_ROWS = 1_000_000
# In buckets of up to this many members, those that their centre leaves apart are compared with each other. Buckets
# that hold an item in common are far fewer, so the number is multiplied by this from one level of them to the next.
FEW = 8


def small(keys: DataFrame) -> DataFrame:
    """The table, to be broadcast if its rows, which are counted first, are few enough."""
    keys = stored(keys)
    return F.broadcast(keys) if keys.count() <= SMALL_ROWS else keys


def similar_groups(
    buckets: DataFrame,
    items_of: Callable[[DataFrame], DataFrame],
    percent: int,
    compare: Callable[[DataFrame, int], DataFrame] | None = None,
) -> DataFrame:
    """``node`` and ``component`` of all sets linked by a Jaccard similarity of ``percent`` or more.

    ``buckets`` has a row (``bucket``, ``id``) for every bucket that a set is in; rows may repeat.
    ``items_of`` takes a table of ids and returns their ``id`` and ``items``, an array of distinct
    numbers. Sets that are the smallest of their component, or linked with none, are not listed.

    With ``compare``, ``items`` may be anything that has a size and tells the set, such as its text. It takes the
    columns ``id, centre, many, items, centre_items`` and ``percent``, and returns what :func:`_intersected` does.
    """
    compare = compare or _intersected
    ends = buckets.groupBy("bucket").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    members = stored(buckets.join(small(ends.filter("first < last").select("bucket")), "bucket").distinct())
    items = stored(items_of(members.select("id").distinct()))
    meetings = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("met"))
    # The fraction keeps the order of equally central members the same in all buckets.
    central = members.join(meetings, "bucket").groupBy("id").agg(F.sum("met").alias("met"))
    fraction = F.pmod(F.xxhash64("id"), F.lit(1024)) / 1024
    central = stored(central.select("id", (F.col("met") + fraction).alias("central")))
    linked, few = members.selectExpr("id node", "id component").limit(0), FEW
    while not members.isEmpty():
        centres = members.join(central, "id").groupBy("bucket").agg(
            F.max_by("id", F.struct("central", "id")).alias("centre"), (F.count(F.lit(1)) > few).alias("many")
        )
        members = stored(members.join(centres, "bucket").filter("id <> centre"))
        met = stored(_compared(members.groupBy("id", "centre").agg(F.max("many").alias("many")), items, percent, compare))
        linked = _joined(linked, met.filter("similar"))

        # Only buckets that still hold several components are open.
        labelled = _labelled(_labelled(members, linked, "id", "label"), linked, "centre", "main")
        open_ = labelled.filter("label <> main").select("bucket").distinct()
        apart = stored(labelled.join(open_, "bucket"))
        pairs = _pairs(apart.filter("not many"))
        crowd = apart.filter("many").select("id", "centre", "label", "main").distinct()
        crowd = stored(crowd.join(met.drop("similar"), ["id", "centre"]))
        pairs = pairs.unionAll(_near_centre(crowd, percent))
        again = crowd.select("id", "label", "centre", F.explode("own").alias("item")).select(
            F.xxhash64("centre", "item").alias("bucket"), "id", "label"
        )
        few *= FEW
        counts = again.groupBy("bucket").agg(
            F.min("label").alias("first"), F.max("label").alias("last"), (F.count(F.lit(1)) > few).alias("many")
        )
        again = stored(again.join(counts.filter("first < last").select("bucket", "many"), "bucket"))
        pairs = pairs.unionAll(_pairs(again.filter("not many"))).distinct()
        rest = _compared(pairs.withColumn("many", F.lit(False)), items, percent, compare)
        linked = _joined(linked, rest.filter("similar"))
        members = again.filter("many").select("bucket", "id").distinct()
    return linked


def _joined(linked: DataFrame, links: DataFrame) -> DataFrame:
    return connected_components(links.selectExpr("id a", "centre b").unionAll(linked.selectExpr("node a", "component b")))


def _labelled(rows: DataFrame, linked: DataFrame, column: str, label: str) -> DataFrame:
    """The rows with the component that the set in ``column`` belongs to."""
    found = linked.select(F.col("node").alias(column), F.col("component").alias(label))
    return rows.join(found, column, "left").withColumn(label, F.coalesce(label, column))


def _pairs(members: DataFrame) -> DataFrame:
    """All pairs from different components within buckets of few members."""
    others = members.select("bucket", F.col("id").alias("centre"), F.col("label").alias("other"))
    both = members.select("bucket", "id", "label").join(others, "bucket")
    return both.filter("id < centre and label <> other").select("id", "centre")


def _near_centre(crowd: DataFrame, percent: int) -> DataFrame:
    """The pairs around a centre that can be similar by what they share with it alone.

    They have at most the smaller of both shares in common. So a partner's size lies between ``percent`` of the
    set's own and what its share allows; sizes are matched in steps of 2 %.
    """
    step = lambda size: F.floor(F.log(size) * 50).cast("int")
    whole = 1 + 100 / percent
    outside = crowd.filter("label <> main").filter(F.col("common") * 100 >= F.col("size") * percent)
    outside = outside.select(
        "id", "centre", "label", F.col("size").alias("own_size"), F.col("common").alias("own_common"),
        F.explode(
            F.sequence(step(F.col("size") * percent / 100) - 1, step(F.col("common") * whole - F.col("size") + 1) + 1)
        ).alias("step"),
    )
    others = crowd.select(
        F.col("id").alias("other"), "centre", F.col("label").alias("other_label"), "size", "common", step(F.col("size")).alias("step")
    )
    least = F.least("common", "own_common")
    return (
        outside.join(others, ["centre", "step"])
        .filter(F.col("label") != F.col("other_label"))
        .filter(least * 100 >= (F.col("size") + F.col("own_size") - least) * percent)
        .select(F.least("id", "other").alias("id"), F.greatest("id", "other").alias("centre"))
    )


def _own_items(percent: int) -> Column:
    """Items of a set that its centre lacks, as many as any similar set that shares one must share one of.

    A similar set has ``percent`` of the items too. Those beyond the centre's share must be among the ones that the
    centre lacks, so in any fixed order, two similar sets have one in common before so many are left.
    """
    own = F.sort_array(F.array_except("items", "centre_items"))
    shared = F.greatest(F.lit(1), F.ceil(F.col("size") * percent / 100 - 1e-6).cast("int") - F.col("common"))
    count = F.greatest(F.lit(0), F.col("size") - F.col("common") - shared + 1)
    return F.transform(F.slice(own, F.lit(1), count), lambda item: F.shiftright(item, 32).cast("int"))


def _compared(
    pairs: DataFrame, items: DataFrame, percent: int, compare: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """Pairs ``id``, ``centre`` compared in full, as :func:`_intersected` tells."""
    pairs = stored(pairs)
    centres = items.join(pairs.select(F.col("centre").alias("id")).distinct(), "id", "left_semi").selectExpr(
        "id centre", "items centre_items"
    )
    # Centres are few; their sets travel to the others if they are small enough together.
    extent = F.length if items.schema["items"].dataType.typeName() == "string" else F.size
    if (centres.agg(F.sum(extent("centre_items"))).first()[0] or 0) <= SMALL_ROWS:
        centres = F.broadcast(centres)
    return compare(items.join(small(pairs), "id").join(centres, "centre"), percent)


def _intersected(both: DataFrame, percent: int) -> DataFrame:
    """For each pair: the ``size`` of the set, its items in ``common`` with the centre, and whether they are ``similar``.

    Where ``many`` is true, ``own`` lists items that the centre lacks.
    """
    both = both.withColumns({"size": F.size("items"), "centre_size": F.size("centre_items")})
    # Sets that differ more in size can't be similar enough.
    both = both.filter(
        F.col("many") | (F.least("size", "centre_size") * 100 >= F.greatest("size", "centre_size") * percent)
    )
    both = both.withColumn("common", F.size(F.array_intersect("items", "centre_items")))
    similar = F.col("common") * 100 >= (F.col("size") + F.col("centre_size") - F.col("common")) * percent
    return both.select(
        "id", "centre", "size", "common", similar.alias("similar"), F.when(F.col("many"), _own_items(percent)).alias("own")
    )
