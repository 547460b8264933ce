"""Serving stores kept in step with the votes by writing only what changed.

A store is its stored table plus a table of changes, partitioned by edition year.
A change replaces the whole entry of its key or marks it as gone, and the newest
one counts.  Entries that are right already are not written, so they keep the time
at which they were saved, and nothing of other editions is touched.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import DEFAULT_YEARS
from ..functions.documents import parse_body, partition_of
from ..operators.reshape import map_to_list
from ..schemas import SOURCE_SCHEMAS
from ..session import default_store_root, durable
from ..sources.store import append_rows, new_run_id, newest_rows, stored_rows
from ..sources.tables import VotingTables, table_path
from .serving import fact_docs, mode_maps, mode_totals, save_order, utc_now_ntz, vote_docs

DOCUMENT_KEY = ["edition_year", "doc_id"]
WIDE_ROW_KEY = ["edition_year", "participant_name"]


def with_changes(stored: DataFrame, path: str, key: list[str]) -> DataFrame:
    """The ``stored`` entries after all changes kept in ``path``."""
    rows = stored.withColumns({"changed_at": F.lit(None).cast("string"), "gone": F.lit(False)})
    changes = stored_rows(stored.sparkSession, path, rows.schema)
    return newest_rows(rows.unionByName(changes), key, "changed_at").where("not gone").drop("changed_at", "gone")


def current_documents(spark: SparkSession, root: str, store_root: str, years=DEFAULT_YEARS) -> DataFrame:
    """The document store's entries for ``years``: ids that start with the year and a colon."""
    of_years = reduce(Column.__or__, [F.col("doc_id").startswith(f"{int(year)}:") for year in years])
    stored = VotingTables(spark, root).docstore.where(of_years).withColumn(
        "edition_year", partition_of("doc_id").cast("long"))
    return with_changes(stored, table_path(store_root, "docstore"), DOCUMENT_KEY).where(
        F.col("edition_year").isin(*years))


def current_wide_rows(spark: SparkSession, root: str, store_root: str, years=DEFAULT_YEARS) -> DataFrame:
    """The wide-row store's entries for ``years``."""
    stored = VotingTables(spark, root).vote_maps.select(*SOURCE_SCHEMAS["vote_maps"].fieldNames())
    return with_changes(stored, table_path(store_root, "vote_maps"), WIDE_ROW_KEY).where(
        F.col("edition_year").isin(*years))


def write_changes(fresh: DataFrame, stored: DataFrame, path: str, key: list[str], same: Column,
                  written: str) -> DataFrame:
    """Append to ``path`` what turns the ``stored`` entries into the ``fresh`` ones.

    ``same`` compares the structs ``fresh`` and ``stored`` of one key; ``written`` is
    the column with the time of writing.  Returns the key and action of each change.
    """
    content = [c for c in fresh.columns if c not in key]
    both = fresh.select(*key, F.struct(*content).alias("fresh")).join(
        stored.select(*key, F.struct(*content).alias("stored")), key, "full")
    action = (F.when(F.col("stored").isNull(), "insert").when(F.col("fresh").isNull(), "delete")
              .when(~same, "replace"))
    # Worked out once: after the write, the stores no longer differ.
    changes = durable(both.withColumn("action", action).where("action is not null"))
    now = utc_now_ntz(dt.datetime.now(dt.timezone.utc))
    append_rows(changes.select(*key, "fresh.*", now.alias(written), F.lit(new_run_id()).alias("changed_at"),
                               (F.col("action") == "delete").alias("gone")),
                path, partition_by=("edition_year",), sort_by=(key[-1],))
    return changes.select(*key, "action")


def sync_serving_stores(spark: SparkSession, root: str, years=DEFAULT_YEARS,
                        store_root: str | None = None) -> DataFrame:
    """Write the documents and wide rows of ``years`` that are new, changed or gone, and list them.

    A second run finds both stores right and returns no rows.
    """
    store_root = store_root or default_store_root(spark, "synced", root)
    totals = durable(mode_totals(spark, root, years))
    votes = vote_docs(totals)
    documents = save_order(votes, fact_docs(votes)).where("attempt = 1").select(
        F.col("data.edition_year").alias("edition_year"), F.col("_id").alias("doc_id"), F.col("type").alias("doc_type"),
        F.to_json(F.struct("_id", "type", "data")).alias("body"))
    # Parsed and written again, equal documents have equal texts whatever their spacing and field order.
    same_body = F.to_json(parse_body("stored.body")).eqNullSafe(F.to_json(parse_body("fresh.body")))
    maps = mode_maps(totals).select(*WIDE_ROW_KEY, map_to_list(F.col("votes"), "vote_mode", "total_votes").alias("votes"))
    done = [
        ("documents", "doc_id", write_changes(
            documents, current_documents(spark, root, store_root, years), table_path(store_root, "docstore"),
            DOCUMENT_KEY, F.col("stored.doc_type").eqNullSafe(F.col("fresh.doc_type")) & same_body, "saved_at")),
        ("wide_rows", "participant_name", write_changes(
            maps, current_wide_rows(spark, root, store_root, years), table_path(store_root, "vote_maps"),
            WIDE_ROW_KEY, F.array_sort("stored.votes").eqNullSafe(F.array_sort("fresh.votes")), "written_at"))]
    return reduce(DataFrame.unionByName, [
        changes.select(F.lit(store).alias("store"), "edition_year", F.col(entry).alias("entry"), "action")
        for store, entry, changes in done])
