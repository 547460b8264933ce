"""Voting analytics: rankings, turnout, shares, distributions and timelines.

All of these read the votes table (plus lookups) and aggregate it.  Grouped
counts use Spark's partial (map-side) aggregation, so an edition or act that
holds a large share of all votes is reduced inside every task before the
shuffle.  Rankings use an exact salted top-k, so no edition is ranked in a
single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import valid_mode
from ..functions.tariff import EXACT_YEAR_TARIFF
from ..operators.ranking import top_k_with_ties
from ..operators.relational import label_id
from ..schemas import SCORE_RANGE
from ..sources.tables import VotingTables, read_table
from .reports import AUDIENCE, INCOME_TYPE


def _votes(spark: SparkSession, root: str) -> DataFrame:
    return VotingTables(spark, root).votes


def top_participants_by_edition(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ten acts with the most scored votes in each edition, ties sharing a rank."""
    totals = (_votes(spark, root)
              .where(F.col("edition_year").isNotNull() & F.col("partname").isNotNull())
              .groupBy("edition_year", "partname").agg(F.count("vote").alias("total_votes")))
    ranked = top_k_with_ties(totals, ["edition_year"], "total_votes", top, "vote_rank",
                             member="partname")
    return ranked.select("edition_year", F.col("partname").alias("participant_name"),
                         "total_votes", "vote_rank")


def heavy_voters(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """Viewers casting the most vote rows per edition (call centres, scripted voting)."""
    per_viewer = (_votes(spark, root).where(F.col("edition_year").isNotNull())
                  .groupBy("edition_year", "viewerid")
                  .agg(F.count(F.lit(1)).alias("vote_rows"),
                       F.count_distinct("votedate").alias("ballots")))
    ranked = top_k_with_ties(per_viewer, ["edition_year"], "vote_rows", top, "vote_rank",
                             member="viewerid")
    return ranked.select("edition_year", "viewerid", "vote_rows", "ballots", "vote_rank")


def voter_turnout(spark: SparkSession, root: str) -> DataFrame:
    """Distinct voters, ballots, vote rows and scored votes per edition and mode.

    Counted in stages (ballot, then viewer, then edition and mode) rather
    than with two distinct counts in one aggregate, which would copy every
    vote row once per distinct count before the shuffle.
    """
    group = ["edition_year", "vote_mode"]
    per_ballot = (_votes(spark, root).withColumnRenamed("votemode", "vote_mode")
                  .groupBy(*group, "viewerid", "votedate")
                  .agg(F.count(F.lit(1)).alias("n_rows"), F.count("vote").alias("n_scored")))
    per_viewer = (per_ballot.groupBy(*group, "viewerid")
                  .agg(F.count("votedate").alias("n_ballots"), F.sum("n_rows").alias("n_rows"),
                       F.sum("n_scored").alias("n_scored")))
    return (per_viewer.groupBy(*group)
            .agg(F.count("viewerid").alias("voters"),
                 F.sum(F.when(F.col("viewerid").isNotNull(), F.col("n_ballots")))
                 .alias("ballots"),
                 F.sum("n_rows").alias("vote_rows"), F.sum("n_scored").alias("scored_votes"))
            .select(*group, "voters", F.coalesce("ballots", F.lit(0)).cast("long").alias("ballots"),
                    F.col("vote_rows").cast("long"), F.col("scored_votes").cast("long")))


def home_support_share(spark: SparkSession, root: str, label: str = AUDIENCE) -> DataFrame:
    """Share of each act's audience votes that came from its own county, per edition."""
    tables = VotingTables(spark, root)
    cat = label_id(tables.viewercategory, "catname", "catid", label)
    per_viewer = (tables.votes.where(F.col("edition_year").isNotNull())
                  .groupBy("viewerid", "edition_year", "partname")
                  .agg(F.count("vote").alias("n_scored")))
    viewers = (tables.viewers.where(F.col("category") == cat)
               .select("viewerid", F.col("county").alias("viewer_county")))
    by_county = (per_viewer.join(viewers, "viewerid")
                 .groupBy("edition_year", "partname", "viewer_county")
                 .agg(F.sum("n_scored").alias("n_scored")))
    acts = tables.participants.select("partname", "countyid")
    home = F.col("viewer_county") == F.col("countyid")
    out = (by_county.join(acts, "partname")
           .groupBy("edition_year", F.col("partname").alias("participant_name"))
           .agg(F.sum("n_scored").cast("long").alias("audience_votes"),
                F.coalesce(F.sum(F.when(home, F.col("n_scored"))), F.lit(0)).cast("long")
                .alias("home_votes")))
    return out.withColumn("home_share", F.when(
        F.col("audience_votes") > 0,
        F.col("home_votes").cast("double") / F.col("audience_votes").cast("double")))


def mode_share_by_edition(spark: SparkSession, root: str) -> DataFrame:
    """Share of each valid voting mode in the scored votes of every edition."""
    counts = (_votes(spark, root)
              .where(F.col("edition_year").isNotNull() & F.col("vote").isNotNull()
                     & valid_mode("votemode"))
              .groupBy("edition_year", F.col("votemode").alias("vote_mode"))
              .agg(F.count(F.lit(1)).alias("scored_votes")))
    # At most four rows per edition reach this window.
    edition_total = F.sum("scored_votes").over(Window.partitionBy("edition_year"))
    return counts.withColumn("share", F.col("scored_votes") / edition_total)


def score_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How often each act got each score from 1 to 5 in each edition."""
    low, high = SCORE_RANGE
    return (_votes(spark, root)
            .where(F.col("edition_year").isNotNull() & F.col("partname").isNotNull()
                   & F.col("vote").between(low, high))
            .groupBy("edition_year", "partname", F.col("vote").alias("score"))
            .agg(F.count(F.lit(1)).alias("vote_rows")))


def votes_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Hourly vote timeline per edition, late and early votes included."""
    hour = F.window("votedate", "1 hour")["start"]
    return (_votes(spark, root)
            .groupBy("edition_year", hour.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("vote_rows"), F.count("vote").alias("scored_votes"),
                 F.count_distinct("viewerid").alias("voters")))


def ballot_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Ballots per edition by how many acts they score."""
    ballots = (_votes(spark, root).where(F.col("edition_year").isNotNull())
               .groupBy("viewerid", "votedate", "edition_year")
               .agg(F.count_distinct("partname").alias("acts_scored")))
    return (ballots.groupBy("edition_year", "acts_scored")
            .agg(F.count(F.lit(1)).alias("ballots")))


def voter_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Distinct voting viewers per edition by age group, home county and category."""
    tables = VotingTables(spark, root)
    voters = (tables.votes.where(F.col("edition_year").isNotNull())
              .select("edition_year", "viewerid").distinct())
    ages = tables.agegroup.select(F.col("age_groupid").alias("age_group"), "age_group_desc")
    counties = tables.county.select(F.col("countyid").alias("county"),
                                    F.col("countyname").alias("county_name"))
    cats = tables.viewercategory.select(F.col("catid").alias("category"),
                                        F.col("catname").alias("category_name"))
    profiled = (voters.join(tables.viewers, "viewerid")
                .join(ages, "age_group", "left").join(counties, "county", "left")
                .join(cats, "category", "left"))
    return (profiled.groupBy("edition_year", "age_group_desc", "county_name", "category_name")
            .agg(F.count(F.lit(1)).alias("voters")))


def vote_charges(spark: SparkSession, root: str) -> DataFrame:
    """Billing per edition, mode and day: rows and exact-year tariff charges."""
    per_day = (_votes(spark, root)
               .groupBy("edition_year", F.col("votemode").alias("vote_mode"),
                        F.to_date("votedate").alias("vote_day"))
               .agg(F.count(F.lit(1)).alias("vote_rows")))
    price = EXACT_YEAR_TARIFF.price(F.col("edition_year"), F.col("vote_mode"))
    return per_day.withColumn("charge", (price * F.col("vote_rows")).cast(INCOME_TYPE))


def approx_distinct_voters(spark: SparkSession, root: str, precision: int = 14) -> DataFrame:
    """Estimated distinct voters per act and edition, from one sketch each (about 0.7% error)."""
    return (_votes(spark, root)
            .where(F.col("edition_year").isNotNull() & F.col("partname").isNotNull())
            .groupBy("edition_year", "partname")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("viewerid", precision)).cast("double")
                 .alias("approx_voters")))


def refund_closed_line_votes(spark: SparkSession, root: str) -> DataFrame:
    """What each viewer is owed per edition for votes charged before the lines opened or after they closed."""
    nights = read_table(spark, root, "final_nights").select(
        F.col("edyear").alias("edition_year"), "opens_at", "closes_at")
    price = EXACT_YEAR_TARIFF.price(F.col("edition_year"), F.col("votemode"))
    early, late = F.col("votedate") < F.col("opens_at"), F.col("votedate") >= F.col("closes_at")
    charged = (_votes(spark, root).withColumn("price", price).where("price > 0")
               .join(nights, "edition_year").where(early | late))
    return charged.groupBy("viewerid", "edition_year").agg(
        F.count_if(early).alias("early_votes"), F.count_if(late).alias("late_votes"),
        F.sum("price").cast(INCOME_TYPE).alias("refund"))


def voter_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of each edition's new voters vote again in every later edition."""
    editions = read_table(spark, root, "edition").select(F.col("edyear").alias("edition_year")).distinct()
    # A viewer's set holds at most one year per edition.
    years = (_votes(spark, root).join(editions, "edition_year", "left_semi").groupBy("viewerid")
             .agg(F.collect_set("edition_year").alias("years")))
    voters = (years.select(F.array_min("years").alias("cohort_year"), F.explode("years").alias("edition_year"))
              .groupBy("cohort_year", "edition_year").agg(F.count(F.lit(1)).alias("voters")))
    first = Window.partitionBy("cohort_year")
    size = F.max(F.when(F.col("edition_year") == F.col("cohort_year"), F.col("voters"))).over(first)
    return (voters.withColumn("cohort_size", size)
            .withColumn("retention", F.col("voters") / F.col("cohort_size")))


def acts_scored_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of acts scored on the same ballots, and how much more often than chance.

    Ballots naming the same acts are counted together first, so pairs are made
    once per distinct choice of acts, not once per ballot.  A ballot has few rows, so
    votes are dealt by ballot before they are gathered: gathering them earlier would
    hold a whole piece of the input in memory and save nothing.
    """
    ballots = (_votes(spark, root).where(F.col("edition_year").isNotNull() & F.col("partname").isNotNull())
               .select("edition_year", "viewerid", "votedate", "partname").repartition("viewerid", "votedate")
               .groupBy("edition_year", "viewerid", "votedate")
               .agg(F.array_sort(F.collect_set("partname")).alias("acts")))
    choices = ballots.groupBy("edition_year", "acts").agg(F.count(F.lit(1)).alias("ballots"))
    # Both are few rows per edition; from the ballots they need no shuffle of the choices.
    editions = ballots.where(F.size("acts") > 0).groupBy("edition_year").agg(F.count(F.lit(1)).alias("n"))
    named = (ballots.select("edition_year", F.explode("acts").alias("act"))
             .groupBy("edition_year", "act").agg(F.count(F.lit(1)).alias("named")))
    later = F.transform("acts", lambda a, i: F.transform(
        F.slice("acts", i + 2, F.size("acts")), lambda b: F.struct(a.alias("act_a"), b.alias("act_b"))))
    # Pairs take far more room than the choices they come from, so small pieces of these must not be merged.
    pieces = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = (choices.where(F.size("acts") > 1).repartition(pieces, "acts")
             .select("edition_year", F.explode(F.flatten(later)).alias("pair"), "ballots")
             .groupBy("edition_year", "pair.act_a", "pair.act_b").agg(F.sum("ballots").alias("ballots")))
    for side in ("a", "b"):
        pairs = pairs.join(named.select("edition_year", F.col("act").alias(f"act_{side}"),
                                        F.col("named").cast("double").alias(side)),
                           ["edition_year", f"act_{side}"])
    lift = F.col("ballots").cast("double") * F.col("n") / (F.col("a") * F.col("b"))
    return pairs.join(editions, "edition_year").select(
        "edition_year", "act_a", "act_b", "ballots", lift.alias("lift"))


def county_voting_blocs(spark: SparkSession, root: str) -> DataFrame:
    """Votes from each county for each county's acts, against what both counties' sizes explain."""
    tables = VotingTables(spark, root)
    known = tables.county.select(F.col("countyid").alias("voter_county"))
    editions = tables.edition.select(F.col("edyear").alias("edition_year"))
    viewers = tables.viewers.select("viewerid", F.col("county").alias("voter_county")).join(
        known, "voter_county", "left_semi")
    acts = tables.participants.select("partname", F.col("countyid").alias("act_county")).join(
        known.withColumnRenamed("voter_county", "act_county"), "act_county", "left_semi")
    # Votes shrink to one row per edition, county and act before they meet the acts.
    per_act = (tables.votes.where(F.col("vote").isNotNull()).select("viewerid", "edition_year", "partname")
               .join(viewers, "viewerid").groupBy("edition_year", "voter_county", "partname")
               .agg(F.count(F.lit(1)).alias("votes")))
    cells = (per_act.join(editions, "edition_year", "left_semi").join(acts, "partname")
             .groupBy("edition_year", "voter_county", "act_county").agg(F.sum("votes").alias("votes")))

    def total(*keys: str) -> Column:
        return F.sum("votes").over(Window.partitionBy("edition_year", *keys)).cast("double")

    return (cells.withColumn("expected", total("voter_county") * total("act_county") / total())
            .withColumn("ratio", F.col("votes") / F.col("expected")))


# -- reference SQL (DuckDB) --------------------------------------------------

TOP_PARTICIPANTS_BY_EDITION_SQL = """
SELECT edition_year, participant_name, total_votes, vote_rank FROM (
  SELECT edition_year, partname AS participant_name, COUNT(vote) AS total_votes,
         CAST(rank() OVER (PARTITION BY edition_year ORDER BY COUNT(vote) DESC) AS INTEGER)
           AS vote_rank
  FROM votes WHERE edition_year IS NOT NULL AND partname IS NOT NULL
  GROUP BY edition_year, partname)
WHERE vote_rank <= 10
"""

HEAVY_VOTERS_SQL = """
SELECT * FROM (
  SELECT edition_year, viewerid, COUNT(*) AS vote_rows, COUNT(DISTINCT votedate) AS ballots,
         CAST(rank() OVER (PARTITION BY edition_year ORDER BY COUNT(*) DESC) AS INTEGER)
           AS vote_rank
  FROM votes WHERE edition_year IS NOT NULL GROUP BY edition_year, viewerid)
WHERE vote_rank <= 20
"""

VOTER_TURNOUT_SQL = """
SELECT edition_year, votemode AS vote_mode, COUNT(DISTINCT viewerid) AS voters,
       COUNT(DISTINCT (viewerid, votedate)) AS ballots, COUNT(*) AS vote_rows,
       COUNT(vote) AS scored_votes
FROM votes GROUP BY edition_year, votemode
"""

HOME_SUPPORT_SHARE_SQL = """
SELECT v.edition_year, p.partname AS participant_name, COUNT(v.vote) AS audience_votes,
       COUNT(v.vote) FILTER (WHERE w.county = p.countyid) AS home_votes,
       CASE WHEN COUNT(v.vote) > 0
            THEN CAST(COUNT(v.vote) FILTER (WHERE w.county = p.countyid) AS DOUBLE)
                 / COUNT(v.vote) END AS home_share
FROM votes v JOIN participants p ON v.partname = p.partname
JOIN viewers w ON v.viewerid = w.viewerid
WHERE v.edition_year IS NOT NULL
  AND w.category = (SELECT catid FROM viewercategory WHERE catname = 'Audience')
GROUP BY v.edition_year, p.partname
"""

MODE_SHARE_BY_EDITION_SQL = """
SELECT edition_year, votemode AS vote_mode, COUNT(*) AS scored_votes,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY edition_year) AS share
FROM votes
WHERE edition_year IS NOT NULL AND vote IS NOT NULL
  AND votemode IN ('Phone', 'Facebook', 'Instagram', 'Web')
GROUP BY edition_year, votemode
"""

SCORE_DISTRIBUTION_SQL = """
SELECT edition_year, partname, vote AS score, COUNT(*) AS vote_rows FROM votes
WHERE edition_year IS NOT NULL AND partname IS NOT NULL AND vote BETWEEN 1 AND 5
GROUP BY ALL
"""

VOTES_BY_HOUR_SQL = """
SELECT edition_year, date_trunc('hour', votedate) AS window_start, COUNT(*) AS vote_rows,
       COUNT(vote) AS scored_votes, COUNT(DISTINCT viewerid) AS voters
FROM votes GROUP BY ALL
"""

BALLOT_SIZES_SQL = """
SELECT edition_year, acts_scored, COUNT(*) AS ballots FROM (
  SELECT viewerid, votedate, edition_year, COUNT(DISTINCT partname) AS acts_scored
  FROM votes WHERE edition_year IS NOT NULL GROUP BY ALL)
GROUP BY ALL
"""

VOTER_DEMOGRAPHICS_SQL = """
SELECT v.edition_year, a.age_group_desc, c.countyname AS county_name,
       vc.catname AS category_name, COUNT(DISTINCT v.viewerid) AS voters
FROM (SELECT DISTINCT edition_year, viewerid FROM votes WHERE edition_year IS NOT NULL) v
JOIN viewers w ON v.viewerid = w.viewerid
LEFT JOIN agegroup a ON w.age_group = a.age_groupid
LEFT JOIN county c ON w.county = c.countyid
LEFT JOIN viewercategory vc ON w.category = vc.catid
GROUP BY ALL
"""

def jury_vs_audience(spark: SparkSession, root: str, jury: str = "Jury",
                     audience: str = AUDIENCE) -> DataFrame:
    """Per edition and act, scored votes and mean score from jury and from
    audience viewers, and the gap between the means (jury minus audience).

    The categories are found by label, never by id.  An act needs at least
    one scored vote from either side; a side without votes has a null mean.
    """
    tables = VotingTables(spark, root)
    jury_id = label_id(tables.viewercategory, "catname", "catid", jury)
    audience_id = label_id(tables.viewercategory, "catname", "catid", audience)
    low, high = SCORE_RANGE
    votes = (tables.votes.where(F.col("edition_year").isNotNull() & F.col("partname").isNotNull()
                                & F.col("vote").between(low, high))
             .select("viewerid", "edition_year", "partname", "vote"))
    viewers = tables.viewers.select("viewerid", "category")
    is_jury = F.col("category") == jury_id
    is_audience = F.col("category") == audience_id
    per_act = (votes.join(viewers, "viewerid").where(is_jury | is_audience)
               .groupBy("edition_year", F.col("partname").alias("participant_name"))
               .agg(F.count(F.when(is_jury, F.col("vote"))).alias("jury_votes"),
                    F.avg(F.when(is_jury, F.col("vote"))).alias("jury_mean"),
                    F.count(F.when(is_audience, F.col("vote"))).alias("audience_votes"),
                    F.avg(F.when(is_audience, F.col("vote"))).alias("audience_mean")))
    return per_act.withColumn("mean_gap", F.col("jury_mean") - F.col("audience_mean"))


JURY_VS_AUDIENCE_SQL = """
WITH labelled AS (
  SELECT v.edition_year, v.partname, v.vote,
         w.category = (SELECT catid FROM viewercategory WHERE catname = 'Jury') AS jury,
         w.category = (SELECT catid FROM viewercategory WHERE catname = 'Audience') AS audience
  FROM votes v JOIN viewers w ON v.viewerid = w.viewerid
  WHERE v.edition_year IS NOT NULL AND v.partname IS NOT NULL AND v.vote BETWEEN 1 AND 5)
SELECT edition_year, partname AS participant_name,
       COUNT(vote) FILTER (WHERE jury) AS jury_votes,
       AVG(vote) FILTER (WHERE jury) AS jury_mean,
       COUNT(vote) FILTER (WHERE audience) AS audience_votes,
       AVG(vote) FILTER (WHERE audience) AS audience_mean,
       AVG(vote) FILTER (WHERE jury) - AVG(vote) FILTER (WHERE audience) AS mean_gap
FROM labelled WHERE jury OR audience
GROUP BY edition_year, partname
"""


def late_vote_share(spark: SparkSession, root: str) -> DataFrame:
    """Votes cast before, on and after each edition's final night, per mode.

    The final night is the calendar date holding the most vote rows of the
    edition (the latest such date on a tie).  Reports rows per edition and
    mode with the share cast after that date, to size the lateness limits of
    the streaming jobs.  Rows with a null year or vote time are left out.
    """
    per_mode = (_votes(spark, root)
                .where(F.col("edition_year").isNotNull() & F.col("votedate").isNotNull())
                .groupBy("edition_year", F.col("votemode").alias("vote_mode"),
                         F.to_date("votedate").alias("vote_day"))
                .agg(F.count(F.lit(1)).alias("n")))
    # From here on there is one row per edition, mode and day.
    per_day = per_mode.groupBy("edition_year", "vote_day").agg(F.sum("n").alias("n"))
    finals = per_day.groupBy("edition_year").agg(
        F.max(F.struct("n", "vote_day"))["vote_day"].alias("final_night"))
    day, night = F.col("vote_day"), F.col("final_night")

    def rows(when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col("n"))), F.lit(0))

    counted = (per_mode.join(finals, "edition_year").groupBy("edition_year", "vote_mode", "final_night")
               .agg(F.sum("n").alias("vote_rows"), rows(day < night).alias("early_rows"),
                    rows(day == night).alias("final_night_rows"), rows(day > night).alias("late_rows")))
    return counted.withColumn("late_share", F.col("late_rows") / F.col("vote_rows"))


LATE_VOTE_SHARE_SQL = """
WITH v AS (
  SELECT edition_year, votemode AS vote_mode, CAST(votedate AS DATE) AS vote_day FROM votes
  WHERE edition_year IS NOT NULL AND votedate IS NOT NULL),
finals AS (
  SELECT edition_year, vote_day AS final_night FROM (
    SELECT edition_year, vote_day,
           row_number() OVER (PARTITION BY edition_year ORDER BY COUNT(*) DESC, vote_day DESC) AS pos
    FROM v GROUP BY edition_year, vote_day) WHERE pos = 1)
SELECT v.edition_year, v.vote_mode, f.final_night, COUNT(*) AS vote_rows,
       COUNT(*) FILTER (WHERE v.vote_day < f.final_night) AS early_rows,
       COUNT(*) FILTER (WHERE v.vote_day = f.final_night) AS final_night_rows,
       COUNT(*) FILTER (WHERE v.vote_day > f.final_night) AS late_rows,
       COUNT(*) FILTER (WHERE v.vote_day > f.final_night) / COUNT(*) AS late_share
FROM v JOIN finals f USING (edition_year)
GROUP BY v.edition_year, v.vote_mode, f.final_night
"""
