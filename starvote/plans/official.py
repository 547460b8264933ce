"""Official results: corrected, valid votes cast while the lines were open."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import default_store_root
from ..sources.store import TableStore
from ..sources.tables import VotingTables, read_table
from .checks import VOTE_COLUMNS, split_votes
from .repairs import repair


def official_results(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Votes cast and votes counted of every act in an edition, and its rank by either.

    Spelling is repaired first; then a vote counts if it is valid, has a score and
    came while the lines were open.  The results are stored together with every
    vote left out and the reason.
    """
    store_root = store_root or default_store_root(spark, "official", root)
    tables = VotingTables(spark, root)
    tables.votes = repair(tables, TableStore(spark, f"{store_root}/repaired")).select(*VOTE_COLUMNS)
    nights = read_table(spark, root, "final_nights").select(F.col("edyear").alias("edition_year"), "opens_at", "closes_at")
    outcome = (F.when(F.col("reason").isNotNull(), F.col("reason")).when(F.col("vote").isNull(), "no_score")
               .when(F.col("opens_at").isNull(), "no_final_night")
               .when(F.col("votedate") < F.col("opens_at"), "before_opening")
               .when(F.col("votedate") >= F.col("closes_at"), "after_closing"))
    store = TableStore(spark, f"{store_root}/results")
    run = store.begin()
    judged = split_votes(tables).join(nights, "edition_year", "left").withColumn("left_out", outcome)
    judged = spark.read.schema(judged.schema).parquet(run.write("judged", judged))

    scored = F.when(F.col("vote").isNotNull(), F.col("copies"))
    acts = (judged.where(F.col("opens_at").isNotNull()).groupBy("edition_year", F.col("partname").alias("participant_name"))
            .agg(F.coalesce(F.sum(scored), F.lit(0)).cast("long").alias("votes_cast"),
                 F.count_if(F.col("left_out").isNull()).alias("votes_counted"))
            .join(tables.participants.select(F.col("partname").alias("participant_name")), "participant_name", "left_semi"))

    def rank(votes: str):
        return F.rank().over(Window.partitionBy("edition_year").orderBy(F.desc(votes)))  # over one row per act

    results = acts.select("edition_year", "participant_name", "votes_cast", "votes_counted",
                          rank("votes_cast").alias("cast_rank"), rank("votes_counted").alias("official_rank"))
    # Of equal rows one counts; its repeats are left out as well.
    repeats = F.when(F.col("left_out").isNull(), F.col("copies") - 1).otherwise(F.col("copies"))
    run.write_many([("results", results, {}), ("left_out", judged.select(
        *VOTE_COLUMNS, repeats.alias("copies"), F.coalesce("left_out", F.lit("repeated_row")).alias("reason"))
        .where("copies > 0"), {})])
    run.publish()
    return store.read("results", results.schema)
