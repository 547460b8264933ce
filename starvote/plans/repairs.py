"""Repairs of the stored voting tables.

Modes and act names that differ from a known one only by letter case or white
space are corrected.  What to correct is decided once per distinct text, and the
votes then look their text up.  Counties stored more than once are merged, and acts
and viewers are pointed at the county that stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schemas import VOTE_MODES
from ..session import default_store_root
from ..sources.store import TableStore
from ..sources.tables import VotingTables
from .checks import VOTE_COLUMNS

SPACE = " \t\n\r"


def plain_spelling(text: Column) -> Column:
    """Small letters, single spaces and none at the ends; accents stay."""
    return F.lower(F.regexp_replace(F.btrim(text, F.lit(SPACE)), f"[{SPACE}]+", " "))


def corrected_mode(mode: Column) -> Column:
    """The voting mode that ``mode`` is a spelling of, else ``mode`` itself."""
    known = F.create_map(*[F.lit(x) for m in VOTE_MODES for x in (m.lower(), m)])
    return F.coalesce(F.try_element_at(known, plain_spelling(mode)), mode)


def name_corrections(names: DataFrame, participants: DataFrame) -> DataFrame:
    """``partname`` and ``act`` for every unknown name of ``names`` that is a spelling of exactly one act."""
    acts = (participants.where(F.col("partname").isNotNull())
            .groupBy(plain_spelling(F.col("partname")).alias("spelling"))
            .agg(F.min("partname").alias("act"), F.max("partname").alias("other"))
            .where("act = other").drop("other"))
    unknown = names.join(participants, "partname", "left_anti").withColumn("spelling", plain_spelling(F.col("partname")))
    return unknown.join(acts, "spelling").drop("spelling")


def repair(tables: VotingTables, store: TableStore) -> DataFrame:
    """Store the corrected votes and a log of what changed; returns the stored votes."""
    votes = tables.votes
    names = votes.where(F.col("partname").isNotNull()).groupBy("partname").agg(F.count(F.lit(1)).alias("rows"))
    run = store.begin()
    path = run.write("name_corrections", name_corrections(names, tables.participants.select("partname")))
    corrections = tables.spark.read.schema("partname string, rows bigint, act string").parquet(path)
    mode = corrected_mode(F.col("votemode"))
    repaired = votes.join(corrections.drop("rows"), "partname", "left").select(
        "viewerid", "votedate", mode.alias("votemode"), "vote", "edition_year",
        F.coalesce("act", "partname").alias("partname"),
        F.coalesce(mode != F.col("votemode"), F.lit(False)).alias("mode_repaired"),
        F.col("act").isNotNull().alias("name_repaired"))
    run.write("votes", repaired)
    modes = votes.groupBy("votemode").agg(F.count(F.lit(1)).alias("rows")).where(mode != F.col("votemode"))
    run.write("corrections", modes.select(
        F.lit("votemode").alias("column_name"), F.col("votemode").alias("old_value"), mode.alias("new_value"),
        "rows").unionByName(corrections.select(
            F.lit("partname").alias("column_name"), F.col("partname").alias("old_value"),
            F.col("act").alias("new_value"), "rows")))
    run.publish()
    return store.read("votes", repaired.schema).select(*VOTE_COLUMNS, "mode_repaired", "name_repaired")


def repair_votes(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Votes with misspelled modes and act names corrected, and which of them changed."""
    return repair(VotingTables(spark, root), TableStore(spark, store_root or default_store_root(spark, "repairs", root)))


def merge_counties(tables: VotingTables, store: TableStore) -> DataFrame:
    """Store counties, acts and viewers with one county row per name; returns what became of every county.

    Names count as the same if they differ only by case or white space; a null or
    blank name is like no other.  The row with the smallest id stays.
    """
    spelling = plain_spelling(F.col("countyname"))
    name = F.when(spelling != "", spelling)
    kept = F.when(name.isNull(), F.col("countyid")).otherwise(F.min("countyid").over(Window.partitionBy(name)))
    merged = tables.county.withColumn("kept_id", kept)  # counties are few: a country has tens of them
    moves = merged.where("kept_id <> countyid").select("countyid", "kept_id")

    def moved(rows: DataFrame, column: str) -> DataFrame:
        found = rows.join(moves, rows[column] == moves["countyid"], "left")
        new = F.coalesce("kept_id", rows[column]).alias(column)
        return found.select(*[new if c == column else rows[c] for c in rows.columns])

    run = store.begin()
    run.write_many([("county", merged.where("kept_id = countyid").drop("kept_id"), {}),
                    ("participants", moved(tables.participants, "countyid"), {}),
                    ("viewers", moved(tables.viewers, "county"), {})])
    run.publish()
    acts = tables.participants.groupBy("countyid").agg(F.count("*").alias("acts_moved"))
    viewers = tables.viewers.groupBy(F.col("county").alias("countyid")).agg(F.count("*").alias("viewers_moved"))
    counted = merged.select("countyid", "kept_id").join(acts, "countyid", "left").join(viewers, "countyid", "left")
    gone = F.col("kept_id") != F.col("countyid")
    return counted.select("countyid", "kept_id", *[
        F.when(gone, F.coalesce(c, F.lit(0))).otherwise(0).cast("long").alias(c) for c in ("acts_moved", "viewers_moved")])


def merge_duplicate_counties(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Counties stored under several ids or spellings merged into one, with the acts and viewers moved."""
    return merge_counties(VotingTables(spark, root),
                          TableStore(spark, store_root or default_store_root(spark, "counties", root)))
