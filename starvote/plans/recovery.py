"""A second look at the gateway lines that ingestion rejected.

Many lines fail only by their spelling: a time in another layout, a mode in small
letters, an act's name with a space too many.  They are corrected and pass through
the same checks again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parsing import standard_time_text, trimmed
from ..session import default_store_root, durable
from ..sources.store import append_rows, stored_rows
from ..sources.tables import VotingTables, table_path
from .gateway import LINE_KEY, QUARANTINE_SCHEMA, VOTE_COLUMNS, append_votes, classify_lines, ingest_lines
from .repairs import corrected_mode, name_corrections
from .shared import shared_root, votes_with_origin

# Lines that left the quarantine, and whether they were recovered or duplicates.
RELEASED = T.StructType([*[QUARANTINE_SCHEMA[c] for c in LINE_KEY], T.StructField("status", T.StringType())])


def corrected_lines(lines: DataFrame, participants: DataFrame) -> DataFrame:
    """Raw lines with vote times in the standard layout and modes and act names spelled as known."""
    names = lines.where("partname is not null").select("partname").distinct()
    corrections = name_corrections(names, participants.select("partname"))
    return lines.join(corrections, "partname", "left").withColumns({
        "votedate": standard_time_text("votedate"), "votemode": corrected_mode(trimmed("votemode")),
        "partname": F.coalesce("act", "partname")}).drop("act")


def quarantined_lines(spark: SparkSession, shared: str) -> DataFrame:
    """Raw text of the rejected lines of the ``shared`` root that were not recovered since."""
    released = stored_rows(spark, table_path(shared, "released"), RELEASED)
    return stored_rows(spark, table_path(shared, "quarantine"), QUARANTINE_SCHEMA).join(released, LINE_KEY, "left_anti")


def recover_rejected_lines(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Correct the lines that ingestion rejected, append those now valid to the shared votes and keep the rest aside.

    The feed is ingested first.  Returns every line that was rejected then, as it
    reads now, as recovered, duplicate or rejected.  The job has a shared root of its
    own; name the ``store_root`` of the other feed jobs to add the votes to theirs.
    """
    shared = shared_root(spark, root, store_root or default_store_root(spark, "recovered", root))
    ingest_lines(spark, shared, VotingTables(spark, root).vote_batches)
    tables = VotingTables(spark, shared)
    rejected = stored_rows(spark, table_path(shared, "quarantine"), QUARANTINE_SCHEMA)
    lines = durable(classify_lines(tables, corrected_lines(rejected, tables.participants),
                                   votes_with_origin(spark, shared)))
    append_votes(lines, shared)
    lines = lines.select(*LINE_KEY, *VOTE_COLUMNS,
                         F.when(F.col("status") == "appended", "recovered").otherwise(F.col("status")).alias("status"))
    path = table_path(shared, "released")
    append_rows(lines.where("status <> 'rejected'").select(*LINE_KEY, "status").join(
        stored_rows(spark, path, RELEASED), LINE_KEY, "left_anti"), path)
    return lines
