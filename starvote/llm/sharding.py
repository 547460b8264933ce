"""Shards of equal row counts on a consistent-hash ring with bounded loads.

The ring has a fixed number of places.  Every shard stands at ``POINTS`` of them,
every row belongs to the place that its id hashes to, and its home is the next
shard clockwise.  No shard may hold more rows than another, give or take one:

1. Rows are counted by place, and places by their home.
2. A shard keeps its first rows, up to its capacity; those beyond it overflow.  A
   shard with too few rows has free slots, dealt evenly over its points.
3. Overflowing rows continue clockwise to the next free slot.  There are as many
   slots as rows on their way.  So, counted from the place that the fewest rows
   pass, the first row to overflow takes the first free slot, the second row
   the second, and so on.

Rows leave their home only where balance demands it: when rows or shards are
added, most rows stay where they are.

Only DataFrame functions are used.  What is ordered as a whole is one row per
place of the ring, however many rows there are.  The rows of a place are numbered
in ``SPREAD`` parts, so an id that very many rows share is split as well.

* null ids are placed like any other id; rows that share an id may part;
* an empty table gives an empty result;
* columns named ``shard`` or ``slot`` are replaced, all others are kept.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import durable
from ..sources.tables import table_path

POINTS = 64
SPREAD = 64


def _place_bits(shards: int) -> int:
    """The ring has two to this power places, enough that most points have one of their own."""
    return math.ceil(math.log2(4 * POINTS * shards))


def _place(shards: int, *key: Column | str) -> Column:
    """First bits of the key's hash: with more places, the order on the ring stays the same."""
    return F.shiftrightunsigned(F.xxhash64(*key), 64 - _place_bits(shards))


def _before(column: Column | str, order: list[str], within: list[str]) -> Column:
    """Sum of ``column`` over the rows ahead."""
    ahead = Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column).over(ahead), F.lit(0))


def ring_points(spark: SparkSession, shards: int) -> DataFrame:
    """``shard`` and ``place`` of every point; two shards may share a place."""
    points = spark.range(shards).select(
        F.col("id").cast("int").alias("shard"), F.explode(F.sequence(F.lit(1), F.lit(POINTS))).alias("point"))
    return points.select("shard", _place(shards, F.lit("point"), "shard", "point").alias("place")).distinct()


def homes(spark: SparkSession, shards: int) -> DataFrame:
    """``place`` and ``home``, the first shard from there on, clockwise."""
    owners = ring_points(spark, shards).groupBy("place").agg(F.min("shard").alias("shard"))
    # From the last place back, a frame only grows, which takes one pass.
    following = Window.orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    around = Window.orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    nearest = [F.last("shard", ignorenulls=True).over(window) for window in (following, around)]
    return spark.range(1 << _place_bits(shards)).withColumnRenamed("id", "place").join(owners, "place", "left").select(
        "place", F.coalesce(*nearest).alias("home"))


def _shard_loads(places: DataFrame, shards: int) -> DataFrame:
    """``home``, ``own`` (rows at home there) and ``capacity`` of every shard."""
    own = places.groupBy("home").agg(F.sum("held").alias("own"))
    known = places.sparkSession.range(shards).select(F.col("id").cast("int").alias("home")).join(own, "home", "left")
    rows = F.sum("own").over(Window.partitionBy())
    return known.na.fill(0, ["own"]).withColumn("capacity", F.floor((rows + shards - 1 - F.col("home")) / shards))


def _free_slots(spark: SparkSession, loads: DataFrame, shards: int) -> DataFrame:
    """Free slots of every point: ``place``, ``shard``, the first ``slot`` and their number ``open``."""
    free = F.col("capacity") - F.col("own")
    points = ring_points(spark, shards).withColumns({
        "point": F.row_number().over(Window.partitionBy("shard").orderBy("place")) - 1,
        "points": F.count("*").over(Window.partitionBy("shard"))})
    first, end = (F.floor(free * (F.col("point") + k) / F.col("points")) for k in (0, 1))
    return points.join(loads.where(free > 0).withColumnRenamed("home", "shard"), "shard").select(
        "place", "shard", (F.col("own") + first).alias("slot"), (end - first).alias("open")).where("open > 0")


def assign_shards(rows: DataFrame, shards: int, id_column: str = "doc_id") -> DataFrame:
    """``rows`` with their ``shard`` and their ``slot`` in it, both from 0 and without gaps."""
    spark = rows.sparkSession
    kept = [rows[name] for name in rows.columns if name.lower() not in ("shard", "slot")]
    placed = durable(rows.select(
        F.col(id_column).alias("id"), F.struct(*kept).alias("row"), _place(shards, id_column).alias("place"),
        F.pmod(F.monotonically_increasing_id(), F.lit(SPREAD)).alias("part")))
    parts = placed.groupBy("place", "part").agg(F.count("*").alias("held"))
    places = durable(homes(spark, shards).join(
        parts.groupBy("place").agg(F.sum("held").alias("held")), "place", "left").na.fill(0, ["held"])
        .withColumn("first", _before("held", ["place"], ["home"])))
    loads = durable(_shard_loads(places, shards))
    slots = _free_slots(spark, loads, shards)

    # Rows from ``full`` on overflow, counted within their shard.
    full = F.greatest("first", "capacity")
    over = places.join(loads.select("home", "capacity"), "home").withColumns({
        "full": full, "over": F.greatest(F.col("first") + F.col("held") - full, F.lit(0))})
    balance = over.join(slots.groupBy("place").agg(F.sum("open").alias("open")), "place", "left").na.fill(0, ["open"])
    passing = balance.select("place", "over", (
        _before(F.col("over") - F.col("open"), ["place"], []) + F.col("over") - F.col("open")).alias("passing"))
    leaving, quiet = passing.agg(F.sum("over"), F.min(F.struct("passing", "place"))["place"]).first()
    turn = F.pmod(F.col("place") - quiet - 1, F.lit(1 << _place_bits(shards)))
    over = over.withColumn("turn", turn).withColumn("queue", _before("over", ["turn"], []))
    slots = slots.withColumn("turn", turn).withColumn("queue", _before("open", ["turn", "shard"], []))

    # The queue is cut into even pieces, by which rows find their slots in an equi-join.
    piece = leaving // (1 << _place_bits(shards)) + 1
    last = F.col("queue") + F.col("open") - 1
    slots = slots.select("shard", "slot", F.col("queue").alias("low"), last.alias("high"), F.explode(
        F.sequence(F.floor(F.col("queue") / piece), F.floor(last / piece))).alias("piece"))
    offsets = parts.withColumn("ahead", _before("held", ["part"], ["place"])).join(over.drop("held"), "place").select(
        "place", "part", "home", "capacity", (F.col("first") + F.col("ahead")).alias("first"),
        (F.col("queue") - F.col("full")).alias("shift"))
    in_part = F.row_number().over(Window.partitionBy("place", "part").orderBy("id")) - 1
    ranked = placed.withColumn("number", in_part).join(offsets, ["place", "part"]).withColumn(
        "rank", F.col("first") + F.col("number"))
    stays = F.col("rank") < F.col("capacity")
    queued = ranked.withColumn("queued", F.when(~stays, F.col("rank") + F.col("shift"))).withColumn(
        "piece", F.floor(F.col("queued") / piece))
    # At most one row per point and per piece, so this side is small whatever the input.
    found = queued.join(F.broadcast(slots), "piece", "left").where(
        stays | F.col("queued").between(F.col("low"), F.col("high")))
    return found.select("row.*", F.when(stays, F.col("home")).otherwise(F.col("shard")).alias("shard"), F.when(
        stays, F.col("rank")).otherwise(F.col("slot") + F.col("queued") - F.col("low")).alias("slot"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its size, checksum and place in one of 40 shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    sized = spark.read.parquet(table_path(root, "documents")).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(sized, 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
