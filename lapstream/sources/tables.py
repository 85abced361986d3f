"""Tables: read-only folders of parquet tables, and the lakehouse that the pipeline maintains.

The lakehouse keeps its layers (bronze, silver, quarantine, current, marts, reports) as catalog tables with
explicit locations under one root folder, so the data outlives the session and a new session can
re-register it. Bronze is append-only and written one micro-batch per subfolder; every other
layer is replaced whole on each run.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapstream.entities import Entity, entity
from lapstream.session import new_run_dir
from lapstream.sources.files import make_dirs


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the columns of ``schema`` in its order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class ParquetFolder:
    """Tables stored as ``<folder>/<name>.parquet`` (a parquet file or a folder of them)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def bronze(self, name: str | Entity) -> DataFrame:
        """A bronze table read with the entity's declared schema (business columns plus lineage)."""
        e = entity(name)
        return self.table(e.name, e.bronze_schema)


@dataclass
class Lakehouse:
    """The pipeline's own tables: ``<root>/<layer>/<name>``, registered as ``<prefix>_<layer>.<name>``.

    ``fmt`` is the table format of the silver, quarantine and mart layers; bronze is written by
    streaming micro-batches. Tables may hold further batches in subfolders, so files are looked up recursively.
    """

    spark: SparkSession
    root: str
    prefix: str = "lake"
    fmt: str = "parquet"

    LAYERS = ("bronze", "silver", "quarantine", "current", "marts", "reports")

    def __post_init__(self) -> None:
        self.root = self.root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str, **kwargs) -> "Lakehouse":
        """A new, empty lakehouse in its own folder under the shared folder.

        Its namespaces carry the folder's unique name, so several lakehouses can live in one
        session without their catalog tables pointing at each other's folders.
        """
        root = new_run_dir(spark, label)
        prefix = re.sub(r"[^0-9a-zA-Z]+", "_", root.rsplit("/", 1)[-1]).lower()
        return cls(spark, root, prefix=prefix, **kwargs)

    # -- names and places -------------------------------------------------------------------
    def namespace(self, layer: str) -> str:
        if layer not in self.LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.prefix}_{layer}"

    def table_name(self, layer: str, name: str) -> str:
        return f"{self.namespace(layer)}.{name}"

    def location(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def checkpoint(self, purpose: str) -> str:
        return f"{self.root}/checkpoints/{purpose}"

    def ensure_namespace(self, layer: str) -> None:
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace(layer)} "
            f"LOCATION '{self.root}/{layer}'"
        )

    # -- bronze: append-only ----------------------------------------------------------------
    def ensure_bronze_table(self, name: str | Entity) -> str:
        """Create the bronze table of an entity if it is missing; returns its name."""
        e = entity(name)
        self.ensure_namespace("bronze")
        table = self.table_name("bronze", e.name)
        # An empty folder makes a table that has never received a batch read as zero rows.
        make_dirs(self.spark, self.location("bronze", e.name))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({e.bronze_schema.toDDL()}) USING parquet "
            f"OPTIONS (recursiveFileLookup 'true') LOCATION '{self.location('bronze', e.name)}'"
        )
        return table

    def bronze(self, name: str | Entity, batch: str = "") -> DataFrame:
        """All rows of a bronze table, or of one batch, read from its location with the declared schema."""
        e = entity(name)
        return (
            self.spark.read.schema(e.bronze_schema)
            .option("recursiveFileLookup", "true")
            .parquet(f"{self.location('bronze', e.name)}/{batch}".rstrip("/"))
        )

    def append_bronze(self, df: DataFrame, name: str | Entity, batch: str) -> None:
        """Write one batch of bronze rows into its own subfolder.

        The batch label names the subfolder, so writing the same batch again replaces it rather
        than adding a second copy: a retried micro-batch lands exactly once.
        """
        e = entity(name)
        self.ensure_bronze_table(e)
        rows = conform(df, e.bronze_schema)
        rows.write.mode("overwrite").parquet(f"{self.location('bronze', e.name)}/{batch}")
        # Sessions keep a table's file list; without this, the batch would be missing by name.
        self.spark.sql(f"REFRESH TABLE {self.table_name('bronze', e.name)}")

    # -- replaced layers --------------------------------------------------------------------
    def replace(self, df: DataFrame, layer: str, name: str) -> str:
        """Replace a table's contents with ``df`` (also when ``df`` is empty); returns its name."""
        self.ensure_namespace(layer)
        table = self.table_name(layer, name)
        location = self.location(layer, name)
        df.write.mode("overwrite").format(self.fmt).save(location)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} USING {self.fmt} "
            f"OPTIONS (recursiveFileLookup 'true') LOCATION '{location}'"
        )
        self.spark.sql(f"REFRESH TABLE {table}")
        return table

    def append(self, df: DataFrame, layer: str, name: str, batch: str) -> None:
        """Add rows to a replaced table, in a folder named after the batch; the same batch again replaces itself."""
        df.write.mode("overwrite").format(self.fmt).save(f"{self.location(layer, name)}/{batch}")
        self.spark.sql(f"REFRESH TABLE {self.table_name(layer, name)}")

    def read(self, layer: str, name: str) -> DataFrame:
        if layer == "bronze":
            return self.bronze(name)
        reader = self.spark.read.format(self.fmt).option("recursiveFileLookup", "true")
        return reader.load(self.location(layer, name))
