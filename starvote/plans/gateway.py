"""Batch ingest of the raw gateway feed into the shared votes.

Gateways deliver vote lines as text in batches; some batches arrive twice
and some arrive days late.  A line is identified by ``(batch_id, line_no)``,
so redelivered copies collapse to one line.  Lines are parsed strictly,
checked against the source rules, and classified as appended, duplicate (its
vote key is already in votes or on an earlier line) or rejected.  Appended
rows join the votes of the shared root with the line they came from, and
rejected lines are set aside there with their raw text.  A line that is stored
already is not stored again, so a run may be repeated at any time, also after
it broke off half-way.  The vote fact is then refreshed by rebuilding only the
edition years that received rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parsing import (is_strict_long, score_digit, score_is_valid, strict_long,
                                 strict_timestamp, trimmed, valid_mode)
from ..operators.relational import with_match_flag
from ..schemas import SOURCE_SCHEMAS, STAR_SCHEMAS
from ..session import default_store_root, durable
from ..sources.store import TableStore, append_rows, new_run_id, stored_rows
from ..sources.tables import VotingTables, table_path
from .shared import LAYOUT, ORIGIN, shared_root, votes_with_origin, with_origin
from .star import Star, build_fact_votes

LINE_KEY = ["batch_id", "line_no"]
VOTE_KEY = ["viewerid", "votedate", "partname"]
VOTE_COLUMNS = ["viewerid", "votedate", "votemode", "vote", "edition_year", "partname"]
RAW_FIELDS = ["viewerid", "votedate", "votemode", "vote", "edition_year", "partname"]
# Rejected lines keep their raw text.
QUARANTINE_SCHEMA = SOURCE_SCHEMAS["vote_batches"]
MARKS = 2 ** 27  # at most 2 million rows of 64 marks
ARRIVAL_ORDER = ("received_at", "batch_id", "line_no")
# Each load of an edition year's facts is a partition of its own; the last one counts.
FACT_LOADS = T.StructType([*STAR_SCHEMAS["fact_votes"], T.StructField("loaded_at", T.StringType())])


def distinct_lines(vote_batches: DataFrame) -> DataFrame:
    """One row per line; redelivered copies are identical and count once."""
    return vote_batches.dropDuplicates(LINE_KEY)


def typed_lines(lines: DataFrame) -> DataFrame:
    """Lines with the six vote columns parsed and a flag for the format rules.

    Text fields are trimmed except the act name, which is used as given.
    """
    return lines.select(
        *LINE_KEY, "received_at",
        *[F.col(c).alias(f"raw_{c}") for c in RAW_FIELDS],
        strict_long("viewerid").alias("viewerid"),
        strict_timestamp("votedate").alias("votedate"),
        trimmed("votemode").alias("votemode"),
        score_digit("vote").alias("vote"),
        strict_long("edition_year").alias("edition_year"),
        F.col("partname"),
        (is_strict_long("viewerid") & strict_timestamp("votedate").isNotNull()
         & valid_mode(trimmed("votemode")) & score_is_valid("vote")
         & is_strict_long("edition_year")).alias("_format_ok"))


def checked_lines(tables: VotingTables, vote_batches: DataFrame) -> DataFrame:
    """Every distinct line with typed columns and status valid or rejected."""
    lines = typed_lines(distinct_lines(vote_batches))
    lines = with_match_flag(lines, tables.viewers, "viewerid", "_viewer_ok")
    lines = with_match_flag(lines, tables.participants, "partname", "_act_ok")
    editions = (tables.edition.select(F.col("edyear").alias("edition_year"))
                .where(F.col("edition_year").isNotNull()).distinct()
                .withColumn("_year_ok", F.lit(True)))
    lines = lines.join(editions, "edition_year", "left")
    valid = F.col("_format_ok") & F.col("_viewer_ok") & F.col("_act_ok") & F.col("_year_ok")
    return lines.withColumn("status", F.when(valid, "valid").otherwise("rejected"))


def possibly_known(votes: DataFrame, lines: DataFrame) -> DataFrame:
    """The ``votes`` whose key is one of ``lines``, and a few others.

    Every line marks one of ``MARKS`` bits, chosen by a hash of its key.  The marks
    take the same memory at most, however many lines there are.
    """
    mark = F.pmod(F.xxhash64(*VOTE_KEY), F.lit(MARKS))
    word, place = F.shiftright(mark, 6), (mark % 64).cast("int")
    marks = lines.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), place).alias(
        "_mark")).groupBy("_word").agg(F.bit_or("_mark").alias("_marks"))
    return votes.join(F.broadcast(marks), (word == F.col("_word")) & (F.bit_get("_marks", place) == 1), "left_semi")


def known_keys(votes: DataFrame, lines: DataFrame) -> DataFrame:
    """Vote keys of ``lines`` that ``votes`` hold, and the feed line of a vote that came from one.

    A match needs the same vote time, so only votes of the lines' days are read:
    the days, as many as the calendar has at most, prune the partitions of the
    votes at run time.  Most votes that no line repeats are left out where they are
    read.  The lines, far fewer than the votes, are the side that is held in memory;
    the votes pass by unsorted.
    """
    days = lines.select(F.to_date("votedate").alias("vote_day")).distinct()
    votes = votes.select(*VOTE_KEY, "vote_day", *LINE_KEY).join(F.broadcast(days), "vote_day", "left_semi")
    return possibly_known(votes, lines).join(lines.select(*VOTE_KEY).hint("shuffle_hash"), VOTE_KEY, "left_semi").groupBy(*VOTE_KEY).agg(
        F.bool_or(F.col("batch_id").isNull()).alias("_given"), F.max(F.struct(*LINE_KEY)).alias("_origin"))


def classify_lines(tables: VotingTables, vote_batches: DataFrame | None = None,
                   votes: DataFrame | None = None) -> DataFrame:
    """Every distinct line with typed columns and status appended, duplicate or rejected.

    ``stored`` tells whether a line's vote was appended to the votes before.
    """
    lines = durable(checked_lines(tables, tables.vote_batches if vote_batches is None else vote_batches))
    # Only valid lines take part in key matching, so rejected lines with
    # null keys never pile up in one task.
    good = lines.where("status = 'valid'")
    known = known_keys(with_origin(tables.votes) if votes is None else votes, good)
    first = F.row_number().over(Window.partitionBy(*VOTE_KEY).orderBy(*[F.col(c).asc() for c in ARRIVAL_ORDER]))
    stored = ~F.col("_given") & (F.col("_origin") == F.struct(*LINE_KEY))
    good = (good.join(known, VOTE_KEY, "left").withColumn("_position", first)
            .withColumn("stored", F.coalesce(stored, F.lit(False)))
            .withColumn("status", F.when(F.col("stored"), "appended")
                        .when(F.col("_given").isNotNull() | (F.col("_position") > 1), "duplicate")
                        .otherwise("appended")))
    return good.unionByName(lines.where("status = 'rejected'"), allowMissingColumns=True)


def append_votes(classified: DataFrame, shared: str) -> None:
    """Append the votes of new valid lines to the ``shared`` root, each with the line it came from."""
    appended = classified.where("status = 'appended' and not stored").withColumn("added_at", F.lit(new_run_id()))
    append_rows(appended.select(*VOTE_COLUMNS, *ORIGIN, F.to_date("votedate").alias("vote_day")),
                table_path(shared, "votes"), **LAYOUT)


def ingest_lines(spark: SparkSession, shared: str, vote_batches: DataFrame) -> DataFrame:
    """Append the valid new lines to the votes of the ``shared`` root and set rejected ones aside.

    Returns the classification, which is worked out once and written.
    """
    classified = durable(classify_lines(VotingTables(spark, shared), vote_batches, votes_with_origin(spark, shared)))
    append_votes(classified, shared)
    rejected = classified.where("status = 'rejected'").select(
        *LINE_KEY, "received_at", *[F.col(f"raw_{c}").alias(c) for c in RAW_FIELDS])
    aside = table_path(shared, "quarantine")
    append_rows(rejected.join(stored_rows(spark, aside, QUARANTINE_SCHEMA).select(*LINE_KEY), LINE_KEY, "left_anti"),
                aside)
    return classified.select(*LINE_KEY, *VOTE_COLUMNS, "status")


def ingest_vote_batches(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Parse gateway lines, append the valid new votes, quarantine the rest;
    one row per distinct line with its typed columns and status."""
    return ingest_lines(spark, shared_root(spark, root, store_root), VotingTables(spark, root).vote_batches)


def parse_vote_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Vote time text of every distinct line, read strictly as a zone-less timestamp."""
    lines = distinct_lines(VotingTables(spark, root).vote_batches)
    return lines.select(*LINE_KEY, F.col("votedate").alias("votedate_text"),
                        strict_timestamp("votedate").alias("votedate"))


def gateway_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: lines, parsable vote times, their span and the arrival lag."""
    lines = distinct_lines(VotingTables(spark, root).vote_batches) \
        .withColumn("_ts", strict_timestamp("votedate"))
    per_batch = lines.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count("_ts").alias("parsed_lines"),
        F.min("_ts").alias("first_vote"), F.max("_ts").alias("last_vote"),
        F.max("received_at").alias("received_at"))
    lag = F.timestamp_diff("SECOND", F.col("last_vote"), F.col("received_at"))
    return per_batch.withColumn("lag_seconds", lag.cast("long"))


# -- layouts and fact refresh -----------------------------------------------

def votes_year_layout(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Rewrite votes partitioned by edition year (nulls in their own partition)
    and sorted by act within files; returns the stored rows read back."""
    store = TableStore(spark, store_root or default_store_root(spark, "layout", root))
    votes = VotingTables(spark, root).votes
    run = store.begin()
    # votedate splits one hot act's rows over several tasks and files.
    run.write("votes", votes, partition_by=("edition_year",), sort_by=("partname",),
              split_by=("votedate",))
    run.publish()
    return store.read("votes", SOURCE_SCHEMAS["votes"])


def _last_loads(loads: DataFrame) -> DataFrame:
    # Both columns are partition columns: this reads no rows of the facts.
    return loads.groupBy("edition_year").agg(F.max("loaded_at").alias("loaded_at"))


def stored_facts(spark: SparkSession, shared: str) -> DataFrame:
    """The vote fact of the ``shared`` root, each edition year as loaded last."""
    loads = stored_rows(spark, table_path(shared, "fact_votes"), FACT_LOADS)
    return loads.join(F.broadcast(_last_loads(loads)), ["edition_year", "loaded_at"], "left_semi").select(
        *STAR_SCHEMAS["fact_votes"].fieldNames())


def refresh_fact_years(spark: SparkSession, shared: str) -> list[int]:
    """Rebuild the stored vote fact for edition years that got votes since they were loaded.

    A year's new partition adds these votes to its stored facts; other years keep
    their partitions.  Returns the rebuilt years; the first call loads all years and
    returns none.
    """
    started, path = new_run_id(), table_path(shared, "fact_votes")
    star = Star(VotingTables(spark, shared))
    loads = stored_rows(spark, path, FACT_LOADS)
    last = _last_loads(loads)  # one row per edition
    votes, years = star.votes, []
    if not last.isEmpty():
        votes = (votes_with_origin(spark, shared).where("added_at is not null and edition_year is not null")
                 .join(F.broadcast(last), "edition_year", "left").where("loaded_at is null or added_at > loaded_at"))
        years = sorted(row.edition_year for row in votes.select("edition_year").distinct().collect())
        if not years:
            return []
    facts = build_fact_votes(votes, star.tables.viewers, star.dim_participant)
    if years:
        stored = stored_facts(spark, shared).where(F.col("edition_year").isin(years))
        facts = facts.unionByName(stored).groupBy(*[c for c in facts.columns if c != "total_votes"]).agg(
            F.sum("total_votes").alias("total_votes"))
    append_rows(facts.withColumn("loaded_at", F.lit(started)), path,
                partition_by=("edition_year", "loaded_at"), sort_by=("participant_name",))
    return years


def refresh_facts_for_new_votes(spark: SparkSession, root: str,
                                store_root: str | None = None) -> DataFrame:
    """Append the feed's new votes and rebuild the stored vote fact for the edition
    years they touch; returns the stored fact."""
    shared = shared_root(spark, root, store_root)
    refresh_fact_years(spark, shared)
    ingest_lines(spark, shared, VotingTables(spark, root).vote_batches)
    refresh_fact_years(spark, shared)
    return stored_facts(spark, shared)


# -- reference SQL (DuckDB) --------------------------------------------------

PARSE_VOTE_TIMESTAMPS_SQL = r"""
SELECT DISTINCT batch_id, line_no, votedate AS votedate_text,
  CASE WHEN regexp_matches(trim(votedate, ' ' || chr(9) || chr(10) || chr(13)),
                           '^\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$')
       THEN try_strptime(trim(votedate, ' ' || chr(9) || chr(10) || chr(13)),
                         '%Y-%m-%d %H:%M:%S') END AS votedate
FROM vote_batches
"""

GATEWAY_LATENESS_SQL = r"""
WITH lines AS (
  SELECT DISTINCT batch_id, line_no, received_at,
    CASE WHEN regexp_matches(trim(votedate, ' ' || chr(9) || chr(10) || chr(13)),
                             '^\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$')
         THEN try_strptime(trim(votedate, ' ' || chr(9) || chr(10) || chr(13)),
                           '%Y-%m-%d %H:%M:%S') END AS ts
  FROM vote_batches)
SELECT batch_id, COUNT(*) AS lines, COUNT(ts) AS parsed_lines, MIN(ts) AS first_vote,
       MAX(ts) AS last_vote, MAX(received_at) AS received_at,
       CAST(date_diff('second', MAX(ts), MAX(received_at)) AS BIGINT) AS lag_seconds
FROM lines GROUP BY batch_id
"""
