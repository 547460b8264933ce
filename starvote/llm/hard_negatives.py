"""Hard negatives: rows of other labels that come close to a row's positives.

Every anchor is scored against all rows by integer inner products.

1. Rows and anchors are dealt into blocks of bounded size, and every block of
   anchors meets every block of rows once per pass.
2. The components of several rows are shifted to be zero or more and packed into
   one wide integer, each in a field of its own that no sum can leave.  One
   multiplication per anchor component then serves all of them, and the fields of
   the total are their exact scores.
3. The first pass finds each anchor's positives, its best rows of the same label.
   The second finds, for each positive, the best rows of other labels whose score
   lies within a share of the positive's.  A block returns its best few only.

The wide integers are held as floating-point numbers, which are exact up to 2**53
and for which matrix products are fastest.  Where fewer than two fields fit, plain
64-bit products are taken.

* rows with a null label, a null vector, or a null or non-finite component take no part;
* of rows that share an id, the one first in order of label and vector counts;
* missing components of shorter vectors count as 0;
* equal scores go by the smaller id;
* an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import durable

SCALE = 256
EXACT_BITS = 53
BLOCK_COMPONENTS = 1 << 20
BLOCK_SCORES = 1 << 21


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str, label_column: str) -> DataFrame:
    """``id``, ``label`` and ``vector`` of the rows that take part, components as whole numbers."""
    usable = F.forall(vector_column, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)), F.lit(False)))
    scaled = F.transform(vector_column, lambda x: F.floor(x.cast("double") * SCALE))
    return (vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & usable)
            .groupBy(F.col(id_column).cast("long").alias("id"))
            .agg(F.min(F.struct(F.col(label_column).cast("long").alias("label"), scaled.alias("vector"))).alias("row"))
            .select("id", "row.*"))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of a matrix, 0 after their end."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    filled = np.zeros((len(sizes), width), dtype=np.int64)
    filled[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return filled


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of all ``anchors`` with all ``rows``, several rows per multiplication."""
    low_a, low_r = (int(m.min(initial=0)) for m in (anchors, rows))
    most = anchors.shape[1] * (int(anchors.max(initial=0)) - low_a) * (int(rows.max(initial=0)) - low_r)
    bits = max(most.bit_length(), 1)
    fields = EXACT_BITS // bits
    if fields < 2:
        return anchors @ rows.T
    groups = -(-len(rows) // fields)
    shifted = np.zeros((groups * fields, rows.shape[1]))
    shifted[:len(rows)] = rows - low_r
    weights = 2.0 ** (bits * np.arange(fields))
    wide = np.tensordot(weights, shifted.reshape(fields, groups, -1), 1)
    totals = ((anchors - low_a).astype(np.float64) @ wide.T).astype(np.int64)
    scores = np.concatenate([(totals >> (bits * k)) & ((1 << bits) - 1) for k in range(fields)], axis=1)[:, :len(rows)]
    # (a - low_a)(r - low_r) summed, less what the two shifts have added
    return (scores + low_r * anchors.sum(axis=1)[:, None] + low_a * rows.sum(axis=1)
            - anchors.shape[1] * low_a * low_r)


def _best(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` highest allowed scores of each row, the first of equal ones."""
    held = np.where(allowed, scores, np.iinfo(np.int64).min)
    if scores.shape[1] > count:
        least = np.partition(held, -count, axis=1)[:, -count][:, None]
        above = held > least
        ties = allowed & (held == least)
        allowed = (above & allowed) | (ties & (np.cumsum(ties, axis=1) <= count - above.sum(axis=1)[:, None]))
    return np.nonzero(allowed)


def _block_positives(count: int):
    """The best rows of the anchors' own labels in one block."""
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        for ids, labels, scores, own_ids, own_labels, _ in _scored(anchors, rows):
            at, col = _best(scores, (labels[:, None] == own_labels) & (ids[:, None] != own_ids), count)
            found.append((ids[at], own_ids[col], scores[at, col]))
        columns = map(np.concatenate, zip((np.zeros(0, dtype=np.int64),) * 3, *found))
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), columns)))
    return run


def _block_negatives(count: int, low: int, high: int):
    """The best rows of other labels in one block, for each positive of the anchors."""
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        for ids, labels, scores, own_ids, own_labels, part in _scored(anchors, rows):
            positives = part.column("positives").to_pylist()
            for k in range(max(map(len, positives), default=0)):
                has = np.array([k < len(p) for p in positives])
                positive_ids, goals = (np.array([p[k][name] if k < len(p) else 0 for p in positives], dtype=np.int64)
                                       for name in ("positive_id", "positive_score"))
                # low * goal <= 100 * score <= high * goal, in whole scores
                least, most = -(-low * goals // 100), high * goals // 100
                allowed = ((scores >= least[:, None]) & (scores <= most[:, None])
                           & (labels[:, None] != own_labels) & has[:, None])
                at, col = _best(scores, allowed, count)
                found.append((ids[at], positive_ids[at], own_ids[col], goals[at], scores[at, col]))
        columns = map(np.concatenate, zip((np.zeros(0, dtype=np.int64),) * 5, *found))
        return pa.table(dict(zip(("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"),
                                 columns)))
    return run


def _scored(anchors: pa.Table, rows: pa.Table):
    """Anchors a few at a time with their scores: anchor ids and labels, scores, row ids and labels, anchors."""
    if not anchors.num_rows or not rows.num_rows:
        return
    rows = rows.sort_by("id")
    width = max(int(np.max(t.column("vector").combine_chunks().value_lengths().to_numpy(zero_copy_only=False)))
                for t in (anchors, rows))
    matrix = _matrix(rows.column("vector"), width)
    row_ids, row_labels = rows.column("id").to_numpy(), rows.column("label").to_numpy()
    step = max(BLOCK_SCORES // rows.num_rows, 1)
    for first in range(0, anchors.num_rows, step):
        part = anchors.slice(first, step)
        yield (part.column("id").to_numpy(), part.column("label").to_numpy(),
               packed_scores(_matrix(part.column("vector"), width), matrix), row_ids, row_labels, part)


def _blocks(rows: DataFrame, count: int, others: int, own: str, other: str) -> DataFrame:
    """``rows`` in ``count`` blocks by id, each once for every one of the ``others`` it meets."""
    return rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(count))).withColumn(
        other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))


def _first(frame: DataFrame, group: list[str], order: list[Column], count: int) -> DataFrame:
    """The first ``count`` rows of each group with their ``rank``.

    Spark keeps only the first rows of every task before the groups meet.
    """
    return frame.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(
        F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30,
                   high: int = 90, id_column: str = "vec_id", vector_column: str = "embedding",
                   label_column: str = "label") -> DataFrame:
    """For every anchor and each of its ``positives`` best rows of the same label, ``negatives`` hard negatives.

    ``is_anchor`` is a condition on ``id``.  A negative has another label and a score of
    ``low`` to ``high`` percent of the positive's.  Returns ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    rows = durable(whole_vectors(vectors, id_column, vector_column, label_column))
    anchors = rows.where(is_anchor)
    width, held = rows.agg(F.max(F.size("vector")), F.count("*")).first()
    per_block = max(BLOCK_COMPONENTS // max(width or 1, 1), 1)
    row_blocks, anchor_blocks = (-(-n // per_block) or 1 for n in (held, anchors.count()))
    dealt = _blocks(rows, row_blocks, anchor_blocks, "row_block", "anchor_block").groupBy("anchor_block", "row_block")

    def meet(asking: DataFrame, run, schema: str) -> DataFrame:
        return _blocks(asking, anchor_blocks, row_blocks, "anchor_block", "row_block").groupBy(
            "anchor_block", "row_block").cogroup(dealt).applyInArrow(run, schema)

    near = meet(anchors, _block_positives(positives), "anchor_id long, positive_id long, positive_score long")
    best = _first(near, ["anchor_id"], [F.desc("positive_score"), F.col("positive_id")], positives).groupBy(
        F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = meet(durable(anchors.join(best, "id")), _block_negatives(negatives, low, high),
                 "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return _first(found, ["anchor_id", "positive_id"], [F.desc("negative_score"), F.col("negative_id")],
                  negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
