"""The daily run: new topic messages to bronze, silver, quarantine and marts, by adding only what is new.

Silver is a set of records, so new messages can only add to it. Each micro-batch is compared with silver once: the batch is
the small side, so silver is scanned but neither shuffled nor written again. The result is that of a full rebuild.

A batch goes through steps that can each be repeated. Its bronze rows, the records it adds, and their places in silver and
the facts are folders named after the batch. The added records are settled before silver changes, and kept; a run that
stops anywhere finds them again and only repeats the writes.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapstream.entities import ENTITIES, LINEAGE_COLUMNS, entity
from lapstream.operators.diagnostics import union_all
from lapstream.operators.refine import message_position, quarantine, rejected_rows, silver
from lapstream.plans.concurrent import run_each
from lapstream.plans.marts import MART_SOURCES, mart
from lapstream.plans.refresh import take_over
from lapstream.plans.silver import refine_all
from lapstream.session import new_run_dir
from lapstream.sources.files import path_exists
from lapstream.sources.tables import Lakehouse
from lapstream.sources.topics import FileTopicLog
from lapstream.streaming.bronze import drain

# Facts are projections of one silver table, so they grow with it; dimensions are small and replaced.
FACTS = {"laps": "fact_laps", "pit_stops": "fact_pit_stops"}
DIMENSIONS = ("dim_driver", "dim_session")


def missing_from(records: DataFrame, table: DataFrame) -> DataFrame:
    """The ``records``, which are distinct, that ``table`` doesn't hold; NULLs are equal, arrays compare by value.

    Only rows of ``table`` that are among the records take part in the last join, so ``table`` needn't be shuffled
    when the records are few.
    """

    def keyed(rows: DataFrame, key: str, record: str) -> DataFrame:
        return rows.select(F.xxhash64(*records.columns).alias(key), F.struct(*records.columns).alias(record))

    same = (F.col("key") == F.col("known_key")) & F.col("record").eqNullSafe(F.col("known"))
    fresh = keyed(records, "key", "record")
    known = keyed(table, "known_key", "known").join(fresh, same, "left_semi")
    return fresh.join(known, same, "left_anti").select("record.*")


def add_batch(lakehouse: Lakehouse, name: str, rows: DataFrame, batch: str) -> None:
    """Add what is new in a batch of bronze rows to silver, quarantine and facts; repeating it changes nothing."""
    spark, e = lakehouse.spark, entity(name)
    added = f"{lakehouse.root}/added/{name}/{batch}"
    if not path_exists(spark, f"{added}/_SUCCESS"):
        missing_from(silver(rows, e), lakehouse.read("silver", name)).write.mode("overwrite").parquet(added)
    records = spark.read.schema(e.schema).parquet(added)
    lakehouse.append(records, "silver", name, batch)
    if name in FACTS:
        lakehouse.append(mart(FACTS[name], {name: records}), "marts", FACTS[name], batch)
    if not rejected_rows(rows, e).isEmpty():
        # Quarantine is small. It is replaced, since a known record may turn up in an earlier message.
        found = lakehouse.read("quarantine", name).unionByName(quarantine(rows, e).drop("n_copies"))
        earliest = [F.min_by(c, message_position()).alias(c) for c in LINEAGE_COLUMNS]
        path = new_run_dir(spark, f"quarantine-{name}")
        found.groupBy(*e.business_columns).agg(*earliest).write.parquet(path)
        lakehouse.replace(spark.read.parquet(path), "quarantine", name)


def table_sizes(lakehouse: Lakehouse) -> dict[str, list[int]]:
    """Rows of each entity in bronze, silver and quarantine; one query for each entity, answered from file footers."""
    layers = ("bronze", "silver", "quarantine")

    def sizes(name: str) -> list[int]:
        rows = union_all([lakehouse.read(layer, name).select(F.lit(layer).alias("layer")) for layer in layers])
        found = dict(rows.groupBy("layer").agg(F.count(F.lit(1))).collect())
        return [found.get(layer, 0) for layer in layers]

    return {name: sizes(name) for name in ENTITIES}


def replace_marts(lakehouse: Lakehouse, names) -> None:
    """Build some of the marts anew from the silver tables that they need."""
    tables = {source: lakehouse.read("silver", source) for name in names for source in MART_SOURCES[name]}
    run_each(lambda name: lakehouse.replace(mart(name, tables), "marts", name), names)


def build(lakehouse: Lakehouse) -> dict[str, list[int]]:
    """Build silver, quarantine and marts from all of bronze, for later runs to add to; returns the table sizes."""
    funnel = refine_all(lakehouse.spark, lakehouse.bronze, lakehouse)
    lakehouse.ensure_namespace("marts")
    replace_marts(lakehouse, MART_SOURCES)
    return {r.entity: [r.n_bronze, r.n_clean, r.n_quarantined] for r in funnel.collect()}


def add_new_messages(lakehouse: Lakehouse, topics, *, sizes: dict[str, list[int]] | None = None, **options) -> DataFrame:
    """Take in what has arrived since the last run; returns what it added, one row per entity.

    ``sizes`` are the present :func:`table_sizes`, if they are known; otherwise the tables are counted.
    """
    before = sizes or table_sizes(lakehouse)
    drain(lakehouse, topics, ENTITIES, then=partial(add_batch, lakehouse), **options)
    after = table_sizes(lakehouse)
    replace_marts(lakehouse, DIMENSIONS)
    rows = [
        (name, *(now - then for now, then in zip(after[name], before[name])), *after[name][1:]) for name in ENTITIES
    ]
    return lakehouse.spark.createDataFrame(
        rows, "entity string, n_messages long, n_added long, n_rejected long, n_silver long, n_quarantined long"
    )


def incremental_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Take over the bronze tables of ``folder``, build the rest, then add the messages of its topic log."""
    lakehouse = Lakehouse.fresh(spark, "daily")
    take_over(lakehouse, folder)
    sizes = build(lakehouse)
    return add_new_messages(lakehouse, FileTopicLog(spark, f"{folder.rstrip('/')}/topic_messages.parquet"), sizes=sizes)

