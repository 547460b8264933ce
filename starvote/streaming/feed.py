"""Structured Streaming jobs over the gateway feed.

The feed is a folder of Parquet files of raw gateway lines, read as a
stream; on a cluster new files land in it as gateways deliver.  Each job
keeps its progress in a checkpoint under the shared folder, so a stopped or
crashed job resumes where it left off.

- ``stream_ingest``: appends each valid new vote exactly once to the votes of the
  shared root.  Every micro-batch goes through the batch ingest, which passes over
  lines that are stored already, so a batch may be replayed after a crash.
- ``live_tally``: running per-edition, per-act counts.  The stream remembers every
  line it has counted, so a line counts once however late a copy comes.  Each
  micro-batch stores the whole tally, of which the newest counts.
- ``windowed_tally``: five-minute event-time windows per act with a
  lateness watermark on the vote time; lines older than the watermark when
  they arrive are dropped, and a window is published once the watermark
  passes its end.  Lines that claim a vote time after their own arrival are
  left out, as one of them would make all later lines late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parsing import score_digit, strict_long, strict_timestamp
from ..plans.gateway import LINE_KEY, ingest_lines
from ..plans.shared import shared_root, votes_with_origin
from ..schemas import SOURCE_SCHEMAS
from ..session import default_store_root
from ..sources.store import append_rows, new_run_id, stored_rows
from ..sources.tables import table_path

FEED_SCHEMA = SOURCE_SCHEMAS["vote_batches"]
TALLY_SCHEMA = T.StructType([
    T.StructField("edition_year", T.LongType()), T.StructField("partname", T.StringType()),
    T.StructField("total_votes", T.LongType()),
    T.StructField("last_received_at", T.TimestampNTZType()), T.StructField("published_at", T.StringType())])
WINDOW_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("partname", T.StringType()), T.StructField("vote_lines", T.LongType()),
    T.StructField("scored_votes", T.LongType())])


def read_feed(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The gateway feed at ``path`` as a stream of raw lines.

    ``path`` is a folder that files land in, or a single Parquet file; a file
    is streamed from its folder through a file-name filter, as file streams
    watch folders.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    files = spark.read.schema(FEED_SCHEMA).parquet(path).inputFiles()
    target = path.rstrip("/")
    if len(files) == 1 and files[0].rstrip("/").endswith(target.split(":", 1)[-1]):
        folder, name = target.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def stream_ingest(spark: SparkSession, shared: str, feed_path: str, checkpoint: str,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Run the ingest stream over everything available in ``feed_path`` and return
    the votes of the ``shared`` root that came from a feed so far."""
    def handle(batch: DataFrame, number: int) -> None:
        ingest_lines(batch.sparkSession, shared, batch)

    query = (read_feed(spark, feed_path, files_per_trigger).writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return votes_with_origin(spark, shared).where("batch_id is not null")


def stream_ingest_votes(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Ingest the gateway feed as a stream; one row per vote key appended."""
    store_root = store_root or default_store_root(spark, "shared", root)
    out = stream_ingest(spark, shared_root(spark, root, store_root), table_path(root, "vote_batches"),
                        f"{store_root}/ingest-checkpoint")
    return out.select("viewerid", "votedate", "partname", "votemode", "vote", "edition_year",
                      "batch_id", "line_no")


def live_tally(spark: SparkSession, feed_path: str, store_root: str,
               files_per_trigger: int | None = None) -> DataFrame:
    """Running vote counts per edition and act from the feed; returns the
    newest tally after everything available has been read."""
    lines = (read_feed(spark, feed_path, files_per_trigger).dropDuplicates(LINE_KEY)
             .select(strict_long("edition_year").alias("edition_year"), "partname",
                     score_digit("vote").alias("vote"), "received_at")
             .where("edition_year is not null and partname is not null"))
    counted = lines.groupBy("edition_year", "partname").agg(
        F.count("vote").alias("total_votes"), F.max("received_at").alias("last_received_at"))
    path = table_path(store_root, "tally")

    def handle(tally: DataFrame, number: int) -> None:
        append_rows(tally.withColumn("published_at", F.lit(new_run_id())), path, partition_by=("published_at",))

    query = (counted.writeStream.outputMode("complete").foreachBatch(handle)
             .option("checkpointLocation", f"{store_root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    tallies = stored_rows(spark, path, TALLY_SCHEMA)
    newest = tallies.agg(F.max("published_at")).first()[0]
    return tallies.where(F.col("published_at") == F.lit(newest)).drop("published_at")


def live_vote_tally(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Per-edition, per-act running vote counts from the feed read as a stream."""
    store_root = store_root or default_store_root(spark, "live_tally", root)
    return live_tally(spark, table_path(root, "vote_batches"), store_root)


def windowed_tally(spark: SparkSession, feed_path: str, store_root: str,
                   window: str = "5 minutes", lateness: str = "10 minutes",
                   files_per_trigger: int | None = None) -> DataFrame:
    """Vote counts per act in event-time windows of the vote time, with a
    lateness watermark; returns the windows published so far."""
    path = table_path(store_root, "windows")
    lines = (read_feed(spark, feed_path, files_per_trigger)
             .withColumn("votedate_ts", strict_timestamp("votedate").cast("timestamp"))
             .where(F.col("partname").isNotNull()
                    & (F.col("votedate_ts") <= F.col("received_at").cast("timestamp")))
             .withWatermark("votedate_ts", lateness)
             .dropDuplicates(["batch_id", "line_no", "votedate_ts"]))
    counted = (lines.groupBy(F.window("votedate_ts", window).alias("w"), "partname")
               .agg(F.count(F.lit(1)).alias("vote_lines"),
                    F.count(score_digit("vote")).alias("scored_votes"))
               .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                       F.col("w.end").cast("timestamp_ntz").alias("window_end"),
                       "partname", "vote_lines", "scored_votes"))
    # The file sink keeps its own log, so a replayed micro-batch writes no window twice.
    query = (counted.writeStream.outputMode("append").format("parquet").option("path", path)
             .option("checkpointLocation", f"{store_root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return stored_rows(spark, path, WINDOW_SCHEMA)


def windowed_live_tally(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Five-minute vote counts per act from the feed, dropping too-late lines."""
    store_root = store_root or default_store_root(spark, "windowed_tally", root)
    return windowed_tally(spark, table_path(root, "vote_batches"), store_root)
