"""Reading the voting tables.

A *root* is a folder holding one Parquet dataset per table, named
``<table>.parquet`` (a file or a folder of part files).  Tables are read
against their declared schema, so no schema inference runs and a missing
optional column reads as null; Catalyst prunes columns and pushes filters
into the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..schemas import SOURCE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, declared: bool = True) -> DataFrame:
    """Read table ``name`` under ``root``; ``declared=False`` keeps the file schema."""
    path = table_path(root, name)
    if declared and name in SOURCE_SCHEMAS:
        schema = SOURCE_SCHEMAS[name]
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    return spark.read.parquet(path)


class VotingTables:
    """Lazily read source tables of one root; each attribute is a DataFrame."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "VotingTables":
        """Tables given as DataFrames, e.g. rows a caller already holds."""
        tables = cls(spark, root="")
        tables.__dict__.update(frames)
        return tables

    def table(self, name: str) -> DataFrame:
        if name in self.__dict__:
            return self.__dict__[name]
        return read_table(self.spark, self.root, name)

    @cached_property
    def agegroup(self) -> DataFrame:
        return self.table("agegroup")

    @cached_property
    def county(self) -> DataFrame:
        return self.table("county")

    @cached_property
    def edition(self) -> DataFrame:
        return self.table("edition")

    @cached_property
    def viewercategory(self) -> DataFrame:
        return self.table("viewercategory")

    @cached_property
    def participants(self) -> DataFrame:
        return self.table("participants")

    @cached_property
    def viewers(self) -> DataFrame:
        return self.table("viewers")

    @cached_property
    def votes(self) -> DataFrame:
        return self.table("votes")

    @cached_property
    def vote_batches(self) -> DataFrame:
        return self.table("vote_batches")

    @cached_property
    def docstore(self) -> DataFrame:
        return self.table("docstore")

    @cached_property
    def vote_maps(self) -> DataFrame:
        return self.table("vote_maps")
