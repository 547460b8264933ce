"""Stored tables: ordinary Parquet folders that Spark writes and any job reads.

A *refresh* writes complete tables, each as ``<table>.parquet``, into a new folder
and then names that folder in the store's marker.  Until then readers see the
folder named before, and afterwards only the new one, so a refresh that fails
publishes nothing.  A published folder is a root like any other: every job that
takes a root can read it.

Between refreshes, rows are *appended* to a table of the published folder.  Nothing
is ever overwritten or removed; where rows replace earlier ones, the newest count
(``newest_rows``).
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import table_path

MARKER = T.StructType([T.StructField("value", T.StringType())])


def new_run_id() -> str:
    # Sortable by time, unique across concurrent writers.
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def append_rows(rows: DataFrame, path: str, partition_by: tuple[str, ...] = (),
                sort_by: tuple[str, ...] = (), split_by: tuple[str, ...] = ()) -> int:
    """Add ``rows`` to the Parquet folder ``path`` and return their number.

    With ``partition_by``, rows are range-partitioned on the partition
    columns, then ``sort_by``, then ``split_by``: each task writes a
    contiguous, sorted slice, a large partition value spreads over many
    tasks and files, and ``split_by`` (a high-cardinality column) lets
    even one hot ``sort_by`` value span several tasks.
    """
    if partition_by:
        rows = rows.repartitionByRange(*partition_by, *sort_by, *split_by)
    if partition_by or sort_by:
        rows = rows.sortWithinPartitions(*partition_by, *sort_by, *split_by)
    # Rows are counted as they are written, not by reading them back.
    observation = Observation(f"rows-{uuid.uuid4()}")
    writer = rows.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("append")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
    return observation.get["rows"]


def stored_rows(spark: SparkSession, path: str, schema: T.StructType, form: str = "parquet") -> DataFrame:
    """Rows appended to ``path`` so far, none if there is no such table yet."""
    try:
        return spark.read.schema(schema).format(form).load(path).select(*schema.fieldNames())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def newest_rows(rows: DataFrame, key: list[str], written: str) -> DataFrame:
    """Of the rows that share ``key``, the one ``written`` last."""
    order = Window.partitionBy(*key).orderBy(F.desc(written))
    return rows.withColumn("_turn", F.row_number().over(order)).where("_turn = 1").drop("_turn")


class Refresh:
    """One new folder of complete tables, unseen until it is published."""

    def __init__(self, store: "TableStore"):
        self.store = store
        self.run_id = new_run_id()
        self.root = f"{store.root}/tables/{self.run_id}"
        self.row_counts: dict[str, int] = {}

    def write(self, table: str, rows: DataFrame, **layout: tuple[str, ...]) -> str:
        """Write ``rows`` as ``table``, laid out as in ``append_rows``; returns its folder."""
        path = table_path(self.root, table)
        self.row_counts[table] = append_rows(rows, path, **layout)
        return path

    def write_many(self, writes: list[tuple[str, DataFrame, dict]], threads: int = 4) -> None:
        """Write independent tables at once, as concurrent Spark jobs.

        Small tables leave most of the cluster idle when written one after
        another; submitted together, their jobs share it.
        """
        with ThreadPoolExecutor(max_workers=threads) as pool:
            list(pool.map(lambda write: self.write(write[0], write[1], **write[2]), writes))

    def publish(self) -> str:
        """Make this folder the published one; returns it."""
        marker = self.store.spark.createDataFrame([(self.run_id,)], "run_id string")
        marker.coalesce(1).write.mode("append").text(self.store.marker)
        return self.root


class TableStore:
    """A folder with refreshed tables, of which the newest published ones count."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.marker = f"{self.root}/published"

    def begin(self) -> Refresh:
        return Refresh(self)

    def published(self) -> str | None:
        """The root folder published last, if any."""
        newest = stored_rows(self.spark, self.marker, MARKER, "text").agg(F.max("value")).first()[0]
        return newest and f"{self.root}/tables/{newest}"

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """The published rows of ``table``, read against ``schema`` when given."""
        root = self.published()
        if root is None:
            raise KeyError(f"nothing is published under {self.root}")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        rows = reader.parquet(table_path(root, table))
        return rows if schema is None else rows.select(*schema.fieldNames())

