"""What messages lose when they are decoded into typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapstream.entities import ENTITIES
from lapstream.functions.payload import only_value, parse_payload


def _losses(name: str) -> Column:
    """``field`` and ``reason`` of everything that a message of one topic loses."""
    e = ENTITIES[name]

    def lost(sent: Column, read: Column) -> Column:
        """``sent`` maps all fields to their values as text, ``read`` is the decoded record."""
        arrived = F.array(*[F.when(read[c].isNotNull(), F.lit(c)) for c in e.business_columns])
        filled = F.map_keys(F.map_filter(sent, lambda _, value: value.isNotNull()))
        known = F.array(*map(F.lit, e.business_columns))
        reason = lambda field: F.when(F.array_contains(known, field), "wrong type").otherwise("unknown field")
        return F.transform(
            F.array_except(filled, arrived), lambda field: F.struct(field.alias("field"), reason(field).alias("reason"))
        )

    unreadable = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit("unreadable").alias("reason")))
    value = F.col("value")
    sent = only_value(value.cast("string"), T.MapType(T.StringType(), T.StringType()))
    both = F.struct(sent.alias("sent"), parse_payload(value, e.schema).alias("read"))
    # The lambda's variable holds both readings, so that each is made once.
    return F.transform(
        F.array(both), lambda b: F.when(b["sent"].isNull(), unreadable).otherwise(lost(b["sent"], b["read"]))
    )[0]


def with_losses(messages: DataFrame) -> DataFrame:
    """The messages of all entity topics with ``losses``, an array of ``field`` and ``reason``.

    Reasons are ``unreadable`` (no JSON object; ``field`` is NULL), ``unknown field`` and ``wrong type``. A field whose
    value is null loses nothing. All topics are decoded in one pass over the log.
    """
    losses = F.lit(None)
    for name in ENTITIES:
        losses = F.when(F.col("topic") == name, _losses(name)).otherwise(losses)
    return messages.filter(F.col("topic").isin(list(ENTITIES))).withColumn("losses", losses)
