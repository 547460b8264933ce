"""The final night's count replayed: who took the lead, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.running import running
from ..sources.tables import VotingTables, read_table


def lead_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every moment of a final night at which another act took the lead.

    Scored votes cast while the lines were open count, votes of one moment
    together.  An act leads once its total is above all others; while acts tie for
    the first place, the last leader keeps the lead.

    Totals only grow.  So the lead can change only at a moment that lifts the
    highest total so far, and the next best act then stands either at that earlier
    height or at the second highest total of the moment itself.
    """
    nights = read_table(spark, root, "final_nights").select(
        F.col("edyear").alias("edition_year"), "opens_at", "closes_at")
    counted = (VotingTables(spark, root).votes.where("vote is not null and partname is not null")
               .join(nights, "edition_year").where("votedate >= opens_at and votedate < closes_at")
               .groupBy("edition_year", F.col("votedate").alias("taken_at"), F.col("partname").alias("participant_name"))
               .agg(F.count(F.lit(1)).alias("votes"))
               .withColumn("second", F.window("taken_at", "1 second")).withColumn("second", F.col("second.start")))
    along = {"part": "second", "order": "taken_at"}
    totals = running(counted, ["edition_year", "participant_name"], fold="sum", value="votes", name="total_votes", **along)

    # At most one row per act shares a moment.
    moment = Window.partitionBy("edition_year", "second", "taken_at").orderBy(F.desc("total_votes"))
    best = totals.select("*", F.row_number().over(moment).alias("_place"),
                         F.lead("total_votes", 1, 0).over(moment).alias("_second")).where("_place = 1")
    best = running(best, ["edition_year"], fold="max", value="total_votes", name="_height", inclusive=False, **along)
    margin = F.col("total_votes") - F.greatest("_second", "_height")
    leaders = best.withColumn("margin", margin).where("margin > 0").select(
        "edition_year", "second", "taken_at", "participant_name", "total_votes", "margin",
        F.struct("taken_at", "participant_name").alias("_leader"), F.lit(1).alias("_one"))

    leaders = running(leaders, ["edition_year"], fold="max", value="_leader", name="_last", inclusive=False, **along)
    changes = leaders.where("_last is null or _last.participant_name <> participant_name")
    numbered = running(changes, ["edition_year"], fold="sum", value="_one", name="lead_no", **along)
    return numbered.select("edition_year", F.col("lead_no").cast("int").alias("lead_no"), "taken_at",
                           "participant_name", "total_votes", "margin")
