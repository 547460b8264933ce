"""Serving stores: map-valued wide rows and linked JSON documents.

Both stores are fed by the same mode totals from the vote fact.  The wide-row
store keeps one row per edition and act with a mode-to-total map, laid out
by edition year and sorted by act for partition reads.  The document store
keeps one vote document per edition, act and mode and one fact document per
edition and act listing its vote documents' ids.  Saves never overwrite: a
document whose id already exists is refused and reported.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import DEFAULT_YEARS
from ..functions.documents import document_id, envelope, upper_initial
from ..operators.reshape import first_per_key, list_to_map, map_to_list, to_array, to_map, union_documents
from ..schemas import SOURCE_SCHEMAS
from ..session import default_store_root
from ..sources.store import TableStore, append_rows, newest_rows, stored_rows
from ..sources.tables import VotingTables, table_path
from .star import Star


def utc_now_ntz(moment: dt.datetime) -> Column:
    """``moment`` as a zone-less timestamp literal, its UTC wall-clock time.

    Built from text, so neither the Python nor the session time zone shifts it.
    """
    if moment.tzinfo is not None:
        moment = moment.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.to_timestamp_ntz(F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")),
                              F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS"))


# -- totals, maps and documents ----------------------------------------------

def totals_by_mode(star: Star, years=DEFAULT_YEARS) -> DataFrame:
    """Vote totals by edition, act and mode from the vote fact, known acts only."""
    return (star.fact_votes.where(F.col("edition_year").isin(*[int(y) for y in years]))
            .join(star.dim_participant.select("participant_name"), "participant_name",
                  "left_semi")
            .groupBy("edition_year", "participant_name", "vote_mode")
            .agg(F.sum("total_votes").cast("long").alias("total_votes")))


def mode_maps(totals: DataFrame) -> DataFrame:
    """One row per edition and act with a map from voting mode to total."""
    return to_map(totals, ["edition_year", "participant_name"], "vote_mode", "total_votes")


def vote_docs(totals: DataFrame) -> DataFrame:
    """One vote document per mode total: ``<year>:vote:<act>:<mode initial>``."""
    doc_id = document_id("edition_year", F.lit("vote"), "participant_name",
                         upper_initial("vote_mode"))
    data = F.struct("edition_year", "participant_name", "vote_mode", "total_votes")
    return totals.select(*envelope(doc_id, "vote", data))


def fact_docs(votes_docs: DataFrame) -> DataFrame:
    """One fact document per edition and act listing its vote-document ids."""
    ids = votes_docs.select(F.col("data.edition_year").alias("edition_year"),
                            F.col("data.participant_name").alias("participant_name"), "_id")
    lists = to_array(ids, ["edition_year", "participant_name"], "_id", "votes")
    return lists.select(*envelope(
        document_id("edition_year", F.lit("fact"), "participant_name"), "fact",
        F.struct("edition_year", "participant_name", "votes")))


def save_order(votes_docs: DataFrame, facts_docs: DataFrame) -> DataFrame:
    """All new documents with their save attempt per id: vote documents in
    ``(_id, vote_mode)`` order first, then fact documents."""
    tagged = union_documents(votes_docs.withColumn("_seq", F.lit(0)),
                             facts_docs.withColumn("_seq", F.lit(1)))
    return first_per_key(tagged, "_id", [F.col("_seq"), F.col("data.vote_mode").asc_nulls_first()])


def mode_totals(spark: SparkSession, root: str, years=DEFAULT_YEARS,
                star: Star | None = None) -> DataFrame:
    """Vote totals by edition, act and mode; the input of both serving stores."""
    return totals_by_mode(star or Star(VotingTables(spark, root)), years)


def votes_by_participant(spark: SparkSession, root: str, years=DEFAULT_YEARS,
                         star: Star | None = None) -> DataFrame:
    """Mode totals folded into one map-valued row per edition and act."""
    return mode_maps(mode_totals(spark, root, years, star))


def vote_documents(spark: SparkSession, root: str, years=DEFAULT_YEARS,
                   star: Star | None = None) -> DataFrame:
    """Vote documents, one per edition, act and mode."""
    return vote_docs(mode_totals(spark, root, years, star))


def fact_documents(spark: SparkSession, root: str, years=DEFAULT_YEARS,
                   star: Star | None = None) -> DataFrame:
    """Fact documents listing the ids of their vote documents."""
    return fact_docs(vote_documents(spark, root, years, star))


# -- the document collection -------------------------------------------------

def rebuild_document_store(totals: DataFrame, store: TableStore, export_root: str,
                           bare_votes: bool = False) -> dict:
    """Replace the collection with documents built from ``totals``.

    Saves run in save order; a repeated id is refused and reported.  Saved
    documents are stored partitioned by edition year and exported as JSON
    (``{_id, type, data}``, partitioned by year) under ``export_root``;
    ``bare_votes`` writes vote documents as their bare payload instead, for
    readers that expect that layout.  Publishing is atomic: the new
    collection, conflicts and export appear together or not at all.  Returns
    the run id and export folder.
    """
    votes_docs = vote_docs(totals)
    ordered = save_order(votes_docs, fact_docs(votes_docs)) \
        .withColumn("edition_year", F.col("data.edition_year"))
    run = store.begin()
    saved = ordered.where(F.col("attempt") == 1).select("_id", "type", "data", "edition_year")
    run.write("documents", saved, partition_by=("edition_year",), sort_by=("_id",))
    conflicts = ordered.where(F.col("attempt") > 1).select("_id", "type", "attempt", "data")
    run.write("conflicts", conflicts)
    published = store.spark.read.schema(saved.schema).parquet(table_path(run.root, "documents"))
    export = f"{export_root.rstrip('/')}/run={run.run_id}"
    if bare_votes:
        lines = published.select(F.when(F.col("type") == "vote", F.to_json("data"))
                                 .otherwise(F.to_json(F.struct("_id", "type", "data")))
                                 .alias("value"), "edition_year")
        lines.write.mode("errorifexists").partitionBy("edition_year").text(export)
    else:
        (published.select("_id", "type", "data", "edition_year").write.mode("errorifexists")
         .partitionBy("edition_year").json(export))
    run.publish()
    return {"run_id": run.run_id, "export": export}


def document_store_counts(store: TableStore) -> DataFrame:
    """Saved and refused documents per type (vote and fact always present)."""
    typed = T.StructType([T.StructField("type", T.StringType())])
    saved = store.read("documents", typed).groupBy("type") \
        .agg(F.count(F.lit(1)).alias("n_docs"))
    refused = store.read("conflicts", typed).groupBy("type") \
        .agg(F.count(F.lit(1)).alias("n_conflicts"))
    types = store.spark.createDataFrame([("vote",), ("fact",)], "type string")
    return (types.join(saved, "type", "left").join(refused, "type", "left")
            .select(F.col("type").alias("doc_type"),
                    F.coalesce("n_docs", F.lit(0)).cast("long").alias("n_docs"),
                    F.coalesce("n_conflicts", F.lit(0)).cast("long").alias("n_conflicts")))


def build_document_store(spark: SparkSession, root: str, years=DEFAULT_YEARS,
                         store_root: str | None = None) -> DataFrame:
    """Rebuild the year-partitioned document collection, export it as JSON and
    count saved and refused documents by type."""
    store_root = store_root or default_store_root(spark, "documents", root)
    store = TableStore(spark, f"{store_root}/collection")
    rebuild_document_store(mode_totals(spark, root, years), store, f"{store_root}/export")
    return document_store_counts(store)


def export_documents(spark: SparkSession, root: str, years=DEFAULT_YEARS,
                     store_root: str | None = None) -> DataFrame:
    """Rebuild and export the collection, then read the JSON export back:
    one row per exported document with its data as JSON text."""
    store_root = store_root or default_store_root(spark, "documents", root)
    store = TableStore(spark, f"{store_root}/collection")
    out = rebuild_document_store(mode_totals(spark, root, years), store, f"{store_root}/export")
    lines = spark.read.text(out["export"])
    return lines.select(F.get_json_object("value", "$._id").alias("_id"),
                        F.get_json_object("value", "$.type").alias("type"),
                        F.get_json_object("value", "$.data").alias("data_json"))


def insert_documents(new_docs: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Decide for every new document whether it is saved or why it is refused."""
    in_store = stored_ids.select(F.col("doc_id").alias("_id")).distinct() \
        .withColumn("_stored", F.lit(True))
    flagged = new_docs.join(in_store, "_id", "left")
    conflict = (F.when(F.col("_stored"), F.lit("docstore"))
                .when(F.col("attempt") > 1, F.lit("batch")))
    return flagged.select("_id", "attempt", "type", conflict.isNull().alias("saved"),
                          conflict.alias("conflict"), "data")


def insert_new_documents(spark: SparkSession, root: str, years=DEFAULT_YEARS,
                         store_root: str | None = None) -> DataFrame:
    """Save new vote and fact documents into the existing collection without
    overwriting; every id already present is reported, stored documents stay."""
    tables = VotingTables(spark, root)
    votes_docs = vote_documents(spark, root, years)
    decided = insert_documents(save_order(votes_docs, fact_docs(votes_docs)), tables.docstore)
    path = _additions(spark, root, store_root)
    saved_at = utc_now_ntz(dt.datetime.now(dt.timezone.utc))
    additions = decided.where("saved").select(
        F.col("_id").alias("doc_id"), F.col("type").alias("doc_type"),
        F.to_json(F.struct("_id", "type", "data")).alias("body"), saved_at.alias("saved_at"))
    # Documents an earlier insert already added are stored; never add them twice.
    earlier = stored_rows(spark, path, SOURCE_SCHEMAS["docstore"]).select("doc_id")
    append_rows(additions.join(earlier, "doc_id", "left_anti"), path)
    return decided.drop("data")


def _additions(spark: SparkSession, root: str, store_root: str | None) -> str:
    return table_path(store_root or default_store_root(spark, "docstore", root), "docstore")


def document_collection(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """The stored documents plus every document added by earlier inserts."""
    added = stored_rows(spark, _additions(spark, root, store_root), SOURCE_SCHEMAS["docstore"])
    return VotingTables(spark, root).docstore.unionByName(added)


# -- the wide-row store ------------------------------------------------------

def stored_maps(vote_maps: DataFrame) -> DataFrame:
    """Stored wide rows with each mode list read as a map."""
    return vote_maps.select("edition_year", "participant_name",
                            list_to_map(F.col("votes"), "vote_mode", "total_votes").alias("votes"),
                            "written_at")


WIDE_KEY = ["edition_year", "participant_name"]


def store_maps(new_maps: DataFrame, vote_maps: DataFrame, store_root: str) -> DataFrame:
    """Upsert ``new_maps`` into the stored wide rows, replacing whole rows by key.

    The table starts with the rows of ``vote_maps``, of which those sharing a key
    are copies of one row.  After that only the new rows are written, each year's in
    its own partition, and the newest row of a key counts.  Returns all rows that count.
    """
    spark, path = new_maps.sparkSession, table_path(store_root, "vote_maps")
    layout = {"partition_by": ("edition_year",), "sort_by": ("participant_name",)}
    stored = stored_rows(spark, path, SOURCE_SCHEMAS["vote_maps"])
    if stored.isEmpty():
        append_rows(vote_maps.dropDuplicates(WIDE_KEY), path, **layout)
    now = utc_now_ntz(dt.datetime.now(dt.timezone.utc))
    append_rows(new_maps.select(*WIDE_KEY, map_to_list(F.col("votes"), "vote_mode", "total_votes").alias("votes"),
                                now.alias("written_at")), path, **layout)
    stored = stored_rows(spark, path, SOURCE_SCHEMAS["vote_maps"])
    return stored_maps(newest_rows(stored, WIDE_KEY, "written_at"))


def migrate_wide_rows(spark: SparkSession, root: str, years=DEFAULT_YEARS,
                      store_root: str | None = None) -> DataFrame:
    """Upsert fresh mode-total maps into vote_maps and store the merged rows."""
    return store_maps(votes_by_participant(spark, root, years), VotingTables(spark, root).vote_maps,
                      store_root or default_store_root(spark, "wide_rows", root))


def vote_maps_for_year(spark: SparkSession, root: str, year: int = 2021) -> DataFrame:
    """One edition's wide rows in act-name (binary) order, as stored."""
    return (VotingTables(spark, root).vote_maps.where(F.col("edition_year") == F.lit(year))
            .orderBy(F.col("participant_name").asc_nulls_last()))


def stale_vote_maps(spark: SparkSession, root: str, years=DEFAULT_YEARS) -> DataFrame:
    """Keys whose stored wide row is missing, extra or different from fresh totals."""
    fresh = votes_by_participant(spark, root, years).withColumnRenamed("votes", "fresh")
    stored = (stored_maps(VotingTables(spark, root).vote_maps.dropDuplicates(WIDE_KEY))
              .where(F.col("edition_year").isin(*[int(y) for y in years]))
              .select("edition_year", "participant_name", F.col("votes").alias("stored")))
    both = stored.join(fresh, ["edition_year", "participant_name"], "full")
    same = F.array_sort(F.map_entries("stored")) == F.array_sort(F.map_entries("fresh"))
    status = (F.when(F.col("stored").isNull(), "missing").when(F.col("fresh").isNull(), "extra")
              .when(~same, "changed"))
    return (both.withColumn("status", status).where(F.col("status").isNotNull())
            .select("edition_year", "participant_name", "status",
                    F.when(F.col("stored").isNull(), 0).otherwise(F.size("stored")).cast("int").alias("stored_modes"),
                    F.when(F.col("fresh").isNull(), 0).otherwise(F.size("fresh")).cast("int").alias("fresh_modes")))


# -- reference SQL (DuckDB) --------------------------------------------------

VOTE_MAPS_FOR_YEAR_SQL = """
SELECT * FROM vote_maps WHERE edition_year = 2021 ORDER BY participant_name COLLATE "C"
"""
