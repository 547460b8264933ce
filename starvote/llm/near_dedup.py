"""Near copies: min-max hash signatures in bands, then exact set comparison.

1. Every text becomes its set of word shingles.  Each of ``PERMUTATIONS``
   hash permutations gives two signature values, the smallest and the largest
   image of the set, so a signature of 210 values costs 105 permutations.
2. Texts that agree on all ``ROWS`` values of one of the ``BANDS`` bands are
   candidates.  A pair with similarity 0.8 is missed with probability
   (1 - 0.8**6)**35, about 2 in 100,000; one with 0.85 far less often.
3. A band's texts are tied to the smallest id among them, not to each other;
   the connected groups of these ties are *families*, which hold every
   candidate pair.
4. Families are compared on full shingle sets, in cells of bounded size.  A
   family is cut by set size, since sets whose sizes differ by more than the
   similarity allows can't be linked, and then at random; every two cells that
   may hold a link meet once.  A cell returns one link per text, never all
   pairs.

Texts with equal sets are folded into one before step 2.  What is linked are
texts: a node is the smallest id of a set together with a digest of the set.

* null and empty texts have no shingles and are linked with nothing;
* rows without an id are kept and linked with nothing;
* rows that share an id are each grouped by their own text; of near copies with one
  id, one text stays;
* an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import durable
from ..sources.tables import table_path
from .components import SPREAD, connected_components
from .shingles import blocks, mix, shingle_sets

ROWS = 6
BANDS = 35
PERMUTATIONS = ROWS * BANDS // 2
CELL_SHINGLES = 150_000
CELL_TEXTS = 2_000

_RNG = np.random.default_rng(77)
_TURN = _RNG.integers(0, 2**32, PERMUTATIONS, dtype=np.uint32)
_FACTOR = _RNG.integers(0, 2**31, PERMUTATIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def band_keys(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One 64-bit key per band for every non-empty set; ``hashes`` holds the sets one after another."""
    starts = (np.cumsum(counts) - counts)[counts > 0]
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    values = np.empty((2 * PERMUTATIONS, len(starts)), dtype=np.uint64)
    for k in range(PERMUTATIONS):
        images = (short ^ _TURN[k]) * _FACTOR[k]
        values[2 * k] = np.minimum.reduceat(images, starts)
        values[2 * k + 1] = np.maximum.reduceat(images, starts)
    keys = np.empty((len(starts), BANDS), dtype=np.uint64)
    for band in range(BANDS):
        key = np.full(len(starts), band, dtype=np.uint64)
        for row in values[band * ROWS:(band + 1) * ROWS]:
            key = mix(key + row)
        keys[:, band] = key
    return keys


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for first, raws in blocks(texts):
                hashes, counts = shingle_sets(raws, width)
                some = counts > 0
                sums = np.zeros((2, len(raws)), dtype=np.uint64)
                keys = pa.nulls(len(raws), pa.list_(pa.int64()))
                if len(hashes):
                    starts = (np.cumsum(counts) - counts)[some]
                    sums[0, some] = np.add.reduceat(hashes, starts)
                    sums[1, some] = np.add.reduceat(mix(hashes), starts)
                    flat = band_keys(hashes, counts).view(np.int64).ravel()
                    offsets = np.concatenate([[0], np.cumsum(some)]).astype(np.int32) * BANDS
                    keys = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, len(raws)), batch.column(2).slice(first, len(raws)),
                     pa.array(counts.astype(np.int64)),
                     pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)), keys],
                    names=["id", "text_hash", "n", "set1", "set2", "bands"])
    return run


def _links(a: np.ndarray, b: np.ndarray) -> pa.Table:
    """Links between nodes given as ids and digests."""
    return pa.table({name: pa.StructArray.from_arrays([pa.array(ends[:, k], pa.int64()) for k in (0, 1)],
                                                      names=["id", "set1"]) for name, ends in (("a", a), ("b", b))})


def _cell_links(width: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        """Links among one cell's texts, given as a link of each text to the smallest of its group."""
        parts = [shingle_sets(raws, width) for _, raws in blocks(table.column("text").to_pylist())]
        hashes, counts = (np.concatenate(p) for p in zip(*parts))
        sums = np.zeros(len(counts), dtype=np.uint64)
        sums[counts > 0] = np.add.reduceat(hashes, (np.cumsum(counts) - counts)[counts > 0]) if len(hashes) else 0
        # A row whose id has several texts comes with each of them; one of them has its set.
        nodes = np.stack([table.column("id").to_numpy(), table.column("set1").to_numpy()], axis=1)
        own = sums.view(np.int64) == nodes[:, 1]
        hashes = hashes[np.repeat(own, counts)]
        counts, nodes, side = counts[own], nodes[own], table.column("side").to_numpy()[own]
        if not len(nodes):
            return _links(nodes, nodes)
        codes = np.unique(hashes, return_inverse=True)[1]
        owner = np.repeat(np.arange(len(counts)), counts)
        starts = np.cumsum(counts) - counts
        group = np.arange(len(nodes))
        mark = np.zeros(int(codes.max(initial=-1)) + 1, dtype=bool)
        split = side.max() > side.min()
        for u in np.flatnonzero(side == side.min()):
            open_ = (group != group[u]) & (counts > 0)
            if split:
                open_ &= side != side[u]
            else:
                open_[:u] = False
            if not open_.any():
                continue
            own = codes[starts[u]:starts[u] + counts[u]]
            mark[own] = True
            shared = np.bincount(owner[mark[codes]], minlength=len(nodes))
            mark[own] = False
            union = counts[u] + counts - shared
            for v in np.flatnonzero(open_ & (100 * shared >= percent * union)):
                if group[v] != group[u]:
                    group[group == group[v]] = group[u]
        order = np.lexsort((nodes[:, 1], nodes[:, 0], group))
        firsts = order[np.diff(group[order], prepend=-1) != 0]
        lowest = np.empty_like(group)
        lowest[group[firsts]] = firsts
        linked = np.arange(len(nodes)) != lowest[group]
        return _links(nodes[linked], nodes[lowest[group][linked]])
    return run


def _cells(members: DataFrame, percent: int) -> DataFrame:
    """Every member of a family with each cell it takes part in (``cell``, ``side``)."""
    step = -np.log(percent / 100)
    sized = members.withColumn("size_class", F.floor(F.log("n") / F.lit(float(step)) + F.lit(1e-9)).cast("int"))
    slices = sized.groupBy("family", "size_class").agg(
        F.ceil(F.greatest(F.sum("n") / F.lit(CELL_SHINGLES), F.count("*") / F.lit(CELL_TEXTS)))
        .cast("int").alias("slices"))
    above = slices.select("family", (F.col("size_class") - 1).alias("size_class"), F.col("slices").alias("above"))
    below = slices.select("family", (F.col("size_class") + 1).alias("size_class"), F.col("slices").alias("below"))
    key = ["family", "size_class"]
    placed = (sized.join(slices.join(above, key, "left").join(below, key, "left"), key)
              .withColumn("own", F.pmod(F.xxhash64("node"), F.col("slices")).cast("int")))

    def cell(low, s, high, t, side):
        return F.struct(low.alias("low"), s.alias("s"), high.alias("high"), t.alias("t"), side.alias("side"))

    c, own = F.col("size_class"), F.col("own")
    within = F.transform(F.sequence(F.lit(0), F.col("slices") - 1), lambda t: cell(
        c, F.least(own, t), c, F.greatest(own, t), (own > t).cast("int")))
    up = F.when(F.col("above").isNotNull(), F.transform(
        F.sequence(F.lit(0), F.col("above") - 1), lambda t: cell(c, own, c + 1, t, F.lit(0))))
    down = F.when(F.col("below").isNotNull(), F.transform(
        F.sequence(F.lit(0), F.col("below") - 1), lambda t: cell(c - 1, t, c, own, F.lit(1))))
    none = F.array().cast("array<struct<low:int,s:int,high:int,t:int,side:int>>")
    return placed.select("node.*", "family", F.explode(F.concat(
        within, F.coalesce(up, none), F.coalesce(down, none))).alias("cell")).select("id", "set1", "family", "cell.*")


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                width: int = 5, percent: int = 80) -> DataFrame:
    """Group texts linked by a shingle similarity of ``percent`` or more.

    Returns ``id_column``, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links), ``kept`` (whether the row stays for its group) and
    ``text_hash``, which tells the texts of a repeated id apart.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    signed = durable(texts.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        _signatures(width), "id long, text_hash long, n long, set1 long, set2 long, bands array<long>")
        .withColumn("part", F.pmod(F.xxhash64("id"), F.lit(SPREAD))))
    same_set = ["set1", "set2", "n"]
    # A set that very many texts share is folded in parts first, and given back to the texts by part.
    parts = durable(signed.where("n > 0 and id is not null").groupBy(*same_set, "part").agg(
        F.min("id").alias("first_id"), F.first("bands").alias("bands")))
    sets = durable(parts.groupBy(*same_set).agg(F.min("first_id").alias("first_id"), F.first("bands").alias("bands"))
                   .withColumn("node", F.struct(F.col("first_id").alias("id"), "set1")))

    keyed = sets.select("node", F.explode("bands").alias("key"))
    tied = keyed.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    ties = keyed.join(tied, "key").select(F.col("node").alias("a"), F.col("low").alias("b"))
    families = connected_components(ties)
    members = durable(sets.select("node", "n").join(families, "node")
                      .select("node", "n", F.col("component").alias("family")))

    cells = _cells(members, percent)
    compared = cells.join(texts, "id").groupBy("family", "low", "s", "high", "t").applyInArrow(
        _cell_links(width, percent), "a struct<id:long,set1:long>, b struct<id:long,set1:long>")
    groups = connected_components(compared)

    folded = sets.join(groups, "node", "left").select(*same_set, F.coalesce("component", "node").alias("component"))
    found = signed.join(parts.select(*same_set, "part").join(folded, same_set), [*same_set, "part"], "left")
    stays = (F.col("id") == F.col("component.id")) & (F.col("set1") == F.col("component.set1"))
    return found.select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component.id", "id")).alias("component_id"),
        (F.col("component").isNull() | F.coalesce(stays, F.lit(True))).alias("kept"), "text_hash")


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     width: int = 5, percent: int = 80) -> DataFrame:
    """One text of each group of near copies, with all columns of its rows."""
    dropped = near_copies(docs, id_column, text_column, width, percent).where("not kept").select(
        F.col(id_column).alias("_dropped_id"), F.col("text_hash").alias("_dropped_text")).distinct()
    return docs.join(dropped, (docs[id_column] == dropped["_dropped_id"])
                     & (F.xxhash64(docs[text_column]) == dropped["_dropped_text"]), "left_anti")


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near copies: 3-word shingles, similarity 0.85."""
    return near_copies(spark.read.parquet(table_path(root, "documents")), width=3, percent=85)
