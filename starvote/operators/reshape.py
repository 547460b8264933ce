"""Reshaping rows into maps, id lists and documents, and keyed writes.

Wide-row and document stores keep one record per key holding a map or a
list.  Folding runs as a grouped aggregate whose groups are bounded by the
number of distinct map keys (voting modes), never by the number of votes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def to_map(df: DataFrame, keys: list[str], map_key: str, map_value: str,
           name: str = "votes") -> DataFrame:
    """One row per ``keys`` with a map from ``map_key`` to ``map_value``.

    Entries are sorted by map key, so the same rows always give the same map.
    ``map_key`` must be unique within a group and never null.
    """
    entries = F.array_sort(F.collect_list(F.struct(F.col(map_key).alias("key"),
                                                   F.col(map_value).alias("value"))))
    return df.groupBy(*keys).agg(F.map_from_entries(entries).alias(name))


def list_to_map(entries: Column, key_field: str, value_field: str) -> Column:
    """A list of ``{key_field, value_field}`` structs as a map."""
    return F.map_from_entries(F.transform(entries, lambda e: F.struct(
        e[key_field].alias("key"), e[value_field].alias("value"))))


def map_to_list(m: Column, key_field: str, value_field: str) -> Column:
    """A map as a list of ``{key_field, value_field}`` structs, sorted by key."""
    return F.transform(F.array_sort(F.map_entries(m)), lambda e: F.struct(
        e["key"].alias(key_field), e["value"].alias(value_field)))


def to_array(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Distinct values per group as an array sorted in ascending binary order."""
    return df.groupBy(*keys).agg(F.array_sort(F.collect_set(value)).alias(name))


def union_documents(*docs: DataFrame) -> DataFrame:
    """Documents of different shapes in one collection; nested fields merge."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), docs)


def upsert(target: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``rows`` replace the ``target`` rows with the same key, whole;
    target rows with other keys stay; new keys are added."""
    kept = target.join(rows.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(rows)


def first_per_key(df: DataFrame, key: str, order: list[Column],
                  attempt: str = "attempt") -> DataFrame:
    """Number the rows sharing ``key`` in ``order`` (1 = the one that is kept).

    Rows with the same key can only be as many as the distinct variants of
    one document (for example vote modes sharing an initial), so the window
    stays small.
    """
    return df.withColumn(attempt, F.row_number().over(Window.partitionBy(key).orderBy(*order))
                         .cast("int"))
