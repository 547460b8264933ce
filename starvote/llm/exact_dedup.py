"""Exact copies: a tree of merges over runs of text digests.

Every text becomes a digest row in one of ``RUNS`` runs, chosen by its id.
Each round merges ``FAN_IN`` neighbouring runs into one, keeping for every
digest the retained id and the number of copies, until one run is left.  A
text with very many copies is therefore spread over all runs and shrinks in
every round before its rows meet.  The retained ids then go back to the
documents through the first round's runs, again spread.

Copies are told by SHA-256 together with the length and a second hash of the
text, so a retained id stands for an equal text.

* null text counts as the empty text;
* rows without an id are kept, stand alone and are not counted;
* rows that share an id and a text are one document and stay or go together;
* an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import durable
from ..sources.tables import table_path

RUNS = 256
FAN_IN = 16

_SAME_TEXT = ["digest", "length", "check"]


def text_digests(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """One row per document: id, digest columns of its text and its run."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(
        F.col(id_column).alias("id"), F.unhex(F.sha2(text, 256)).alias("digest"),
        F.octet_length(text).alias("length"), F.xxhash64(text).alias("check"),
        F.pmod(F.xxhash64(F.col(id_column)), F.lit(RUNS)).cast("int").alias("run"))


def merge_runs(runs: DataFrame, keep: str) -> DataFrame:
    """Merge each ``FAN_IN`` neighbouring runs: one row per digest and merged run."""
    retained = F.max("keep_id") if keep == "largest" else F.min("keep_id")
    merged = F.floor(F.col("run") / FAN_IN).cast("int").alias("run")
    return runs.groupBy(*_SAME_TEXT, merged).agg(
        retained.alias("keep_id"), F.sum("copies").alias("copies"))


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 keep: str = "smallest") -> DataFrame:
    """Group equal texts: ``id_column``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    ``keep`` names which id of a group stays: ``smallest`` or ``largest``.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    digests = durable(text_digests(docs, id_column, text_column))
    leaves = digests.where("id is not null").withColumns({"keep_id": F.col("id"), "copies": F.lit(1).cast("long")})
    first = level = merge_runs(leaves, keep)
    width = RUNS // FAN_IN
    while width > 1:
        level = merge_runs(level, keep)
        width = -(-width // FAN_IN)
    groups = level.where("copies > 1").drop("run")
    spread = first.select(*_SAME_TEXT, "run").join(groups, _SAME_TEXT).withColumnRenamed("run", "part")
    rows = digests.withColumn("part", F.when(F.col("id").isNotNull(), F.floor(F.col("run") / FAN_IN).cast("int")))
    keep_id = F.coalesce("keep_id", "id")
    return rows.join(spread, [*_SAME_TEXT, "part"], "left").select(
        F.col("id").alias(id_column), keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("id") == keep_id, F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      keep: str = "smallest") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    dropped = exact_copies(docs, id_column, text_column, keep).where("not kept").select(
        F.col(id_column).alias("_dropped_id"), F.col("text_sha256").alias("_dropped_text")).distinct()
    text = F.sha2(F.coalesce(docs[text_column], F.lit("")), 256)
    return docs.join(dropped, (docs[id_column] == dropped["_dropped_id"]) & (text == dropped["_dropped_text"]),
                     "left_anti")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy of its text that stays, the one with the largest id."""
    return exact_copies(spark.read.parquet(table_path(root, "documents")), keep="largest")
