"""Mix sources to target weights by drawing fixed-length blocks of words.

1. The texts of each source form one stream of words, cut into blocks of
   ``block_words``.
2. Every output shard draws how many of its slots each source fills: the whole
   part of the expected number, and a multinomial draw over the fractions.
3. A source's slots are numbered over all shards; a pseudorandom permutation of
   its block numbers says which block fills which slot.  All blocks are used
   before one is used again, and none more than ``max_repeats`` times.
4. Slots and blocks are joined by source and block number.

Draws depend only on ``seed``, so reruns agree.  Everything is built from
DataFrame functions; only one row per source is ever ordered as a whole.

* null text has size 0, and a null source is a source of its own, listed last;
* rows of size 0 are never taken; rows that share an id are counted each for itself;
* an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import durable
from ..sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 128
SHARD_SLOTS = 1 << 16
STREAM_PARTS = 1024
# Primes below 2**20: small enough that a block number times a prime fits 64 bits.
STEPS = (1048573, 1048571, 1048559)


def _uniform(*parts: Column) -> Column:
    """A repeatable number in [0, 1) for the given values."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def source_targets(sizes: DataFrame, weights: Sequence[int], max_repeats: int) -> DataFrame:
    """Words wanted of each source of ``sizes(source, source_size)``.

    Weights go round by source name in code point order.  A source gets
    ``max_repeats`` times its size at most; what is above goes to the others by
    weight.  With sources ordered by ceiling over weight, the level up to which
    all others are filled is the first that the next source can hold.
    """
    named = Window.orderBy(F.col("source").isNull(), "source")
    filled = Window.orderBy("fill", "number")
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    onward = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = filled.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") - 1) % len(weights) + 1)
    ranked = (sizes.withColumn("number", F.row_number().over(named)).withColumn("weight", weight.cast("double"))
              .withColumn("ceiling", (F.col("source_size") * max_repeats).cast("double"))
              .withColumn("fill", F.col("ceiling") / F.col("weight")))
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("ceiling").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    return (ranked.withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("fill"), F.struct("fill", "number", "level")))
                        .over(everything)["level"])
            .withColumn("target", F.least("ceiling", F.col("level") * F.col("weight")))
            .select("source", "source_size", "number", "target", "ceiling"))


def word_streams(docs: DataFrame, id_column: str, text_column: str, source_column: str) -> DataFrame:
    """Size of every document and its first position in its source's stream of words.

    A source is summed in ``STREAM_PARTS`` parts first, so that the running sum
    of a very large source is shared by many tasks.
    """
    sized = durable(docs.select(
        F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .withColumn("part", F.pmod(F.xxhash64("id"), F.lit(STREAM_PARTS)).cast("int")))
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("words"))
    ahead = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(F.col("source").alias("s"), F.col("part").alias("p"),
                           F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source", "part").orderBy("id", "size")
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = sized.withColumn("row", F.row_number().over(within)).withColumn("end", F.sum("size").over(running))
    return placed.join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p"))).select(
        "id", "source", "size", "part", "row", (F.col("offset") + F.col("end") - F.col("size")).alias("start"))


def draw_slots(targets: DataFrame, block_words: int, max_repeats: int, seed: int) -> DataFrame:
    """Slots of the output shards: ``shard``, ``number`` of the source, ``turn`` and ``block``."""
    everything = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    upto = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    capped = F.col("target") >= F.col("ceiling")
    expected = (targets.where("source_size > 0")
                .withColumn("blocks", F.ceil(F.col("source_size") / block_words))
                .withColumn("slots", F.col("blocks") * F.col("target") / F.col("source_size"))
                .withColumn("shards", F.ceil(F.sum("slots").over(everything) / SHARD_SLOTS))
                .withColumn("share", F.col("slots") / F.col("shards"))
                .withColumn("fraction", F.when(capped, 0.0).otherwise(F.col("share") - F.floor("share")))
                .withColumn("high", F.sum("fraction").over(upto))
                .withColumn("all", F.sum("fraction").over(everything)))
    dealt = expected.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)))
    draws = F.floor(F.col("all") + _uniform(F.lit(seed), F.col("shard")))
    tries = F.when(draws > 0, F.sequence(F.lit(1).cast("long"), draws)).otherwise(F.array().cast("array<long>"))
    low = F.col("high") - F.col("fraction")

    def hits(k: Column) -> Column:
        point = _uniform(F.lit(seed), F.col("shard"), k) * F.col("all")
        return (point >= low) & (point < F.col("high"))

    whole = F.round("slots")  # a source at its ceiling has a whole number of slots, dealt evenly
    even = F.floor(whole * (F.col("shard") + 1) / F.col("shards")) - F.floor(whole * F.col("shard") / F.col("shards"))
    counted = dealt.withColumn("taken", F.when(capped, even).otherwise(
        F.floor("share") + F.size(F.filter(tries, hits))).cast("long"))
    ahead = Window.partitionBy("number").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    numbered = (counted.withColumn("first", F.coalesce(F.sum("taken").over(ahead), F.lit(0)))
                .withColumn("last", F.least(F.col("first") + F.col("taken"), F.col("blocks") * max_repeats) - 1)
                .where("last >= first"))
    step = F.lit(STEPS[-1])
    for prime in reversed(STEPS[:-1]):
        step = F.when(F.col("blocks") % prime != 0, F.lit(prime)).otherwise(step)
    turn, place = F.floor(F.col("slot") / F.col("blocks")), F.col("slot") % F.col("blocks")
    shift = F.pmod(F.xxhash64(F.lit(seed), F.col("number"), turn), F.col("blocks"))
    return (numbered.select("shard", "number", "blocks", F.explode(F.sequence("first", "last")).alias("slot"))
            .select("shard", "number", turn.alias("turn"),
                    ((place * step % F.col("blocks") + shift) % F.col("blocks")).alias("block")))


def mixed_words(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", weights: Sequence[int] = (5, 2, 1), max_repeats: int = 3,
                block_words: int = BLOCK_WORDS, seed: int = 1) -> DataFrame:
    """How many words of every document the mix takes.

    Returns ``id_column``, ``size`` (words), ``source_size``, ``target`` (words
    wanted of its source) and ``taken`` (words taken, repeats counted).
    """
    streams = durable(word_streams(docs, id_column, text_column, source_column))
    targets = durable(source_targets(
        streams.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats))
    numbers = targets.select(F.col("source").alias("s"), "source_size", "target", "number")
    placed = streams.join(numbers, F.col("source").eqNullSafe(F.col("s")))
    turns = draw_slots(targets, block_words, max_repeats, seed).groupBy("number", "block").agg(
        F.count("*").alias("turns"))
    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    pieces = placed.where("size > 0").withColumn("block", F.explode(F.sequence(first, last)))
    words = (F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
             - F.greatest(F.col("start"), F.col("block") * block_words))
    row = ["number", "part", "row"]
    # Slots grow with the corpus, which their estimated size doesn't show: never broadcast them.
    taken = pieces.select(*row, "block", words.alias("words")).join(
        turns.hint("merge"), ["number", "block"]).groupBy(*row).agg(
        F.sum(F.col("words") * F.col("turns")).alias("taken"))
    return placed.join(taken, row, "left").select(
        F.col("id").alias(id_column), "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", seed: int = 1, **options) -> DataFrame:
    """``docs`` with every row as often as the mix takes its words, 0 times included.

    The share of a row taken in part is rounded up or down by a repeatable draw.
    """
    taken = mixed_words(docs, id_column, text_column, source_column, seed=seed, **options).where("taken > 0")
    share = F.col("taken") / F.col("size")
    times = taken.select(F.col(id_column).alias("id"), F.floor(
        share + _uniform(F.lit(seed), F.col(id_column))).cast("int").alias("times")).where("times > 0").groupBy(
        "id").agg(F.max("times").alias("times"))
    rows = docs.select(F.col(id_column).alias("id"), F.struct(*docs.columns).alias("row"))
    return rows.join(times, "id").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words the mix takes of every document, sources weighing 5, 2, 1 in turn."""
    return mixed_words(spark.read.parquet(table_path(root, "documents")))
