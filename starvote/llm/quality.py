"""Document quality learnt from preferences between pairs of documents.

Every labelled good document is preferred to every labelled bad one.  The model
gives every document a strength, linear in a few features of its text, such that
the logistic function of the difference of two strengths is the probability that
the first is preferred (the Bradley-Terry model).  The cut between good and bad
is a quantile of the training documents' strengths: the share of bad ones.

All labelled documents and all their pairs count.  Their number grows with the
square of the documents', so each step of the fit adds documents up by class and
strength, in ``GRID`` cells, and compares the cells.

A score is the probability that a document is preferred to a fixed one, chosen
so that a document at the cut scores ``CUT``.

* null text counts as empty; empty texts are scored like any other;
* without both good and bad labels every document scores 0.5;
* an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import durable
from ..sources.tables import table_path
from .shingles import blocks, word_hashes

CUT = 0.3
GRID = np.sinh(np.linspace(-8, 8, 513))  # strengths, closest to each other around 0

_CLASSES = {"capital": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "space": b" \t\r\v\f", "line": b"\n",
            "stop": b".,;:'\"()-", "mark": b"!?", "bar": b"|/\\", "symbol": b"#$%&*<>=+@^~_[]{}`"}
_CLASS_OF = np.zeros(256, dtype=np.int64)
for _number, _bytes in enumerate(_CLASSES.values(), 1):
    _CLASS_OF[list(_bytes)] = _number


def text_features(raws: list[bytes]) -> np.ndarray:
    """One row of features per text: length, shares of character classes, repetition."""
    n, width = len(raws), len(_CLASSES) + 1
    sizes = np.array([len(r) for r in raws])
    owner = np.repeat(np.arange(n), sizes)
    data = np.frombuffer(b"".join(raws), dtype=np.uint8)
    shares = np.bincount(owner * width + _CLASS_OF[data], minlength=n * width).reshape(n, width)
    shares = np.sqrt(shares / np.maximum(sizes, 1)[:, None])
    words, counts = word_hashes(raws)
    text = np.repeat(np.arange(n), counts)
    again = np.zeros(len(words), dtype=bool)
    again[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    order = np.lexsort((words, text))
    new = np.ones(len(words), dtype=bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (text[1:] != text[:-1])
    some = np.maximum(counts, 1)
    return np.column_stack([
        shares, np.log1p(counts), np.bincount(text[again], minlength=n) / some,
        np.log1p(np.bincount(text[new], minlength=n)) - np.log1p(counts), np.log1p(sizes / some), counts == 0])


@dataclass
class PreferenceModel:
    """Standardised linear strengths and the strength of the cut."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def score(self, features: np.ndarray) -> np.ndarray:
        strength = ((features - self.centre) / self.scale) @ self.weights
        return 1 / (1 + np.exp(-np.clip(strength - self.cut, -30, 30)))


# Adds up what a function of features and classes (true: good) returns, over all labelled documents.
Total = Callable[[Callable[[np.ndarray, np.ndarray], np.ndarray]], np.ndarray]


def _by_strength(x: np.ndarray, good: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Number and summed features of documents by class and cell; each is shared by the two cells next to it."""
    strength = np.clip(x @ weights, GRID[0], GRID[-1])
    below = np.clip(np.searchsorted(GRID, strength, side="right") - 1, 0, len(GRID) - 2)
    share = (strength - GRID[below]) / (GRID[below + 1] - GRID[below])
    cells = np.concatenate([below, below + 1]) + len(GRID) * np.tile(good, 2)
    parts = np.concatenate([1 - share, share])
    return np.column_stack([np.bincount(cells, parts * np.tile(column, 2), 2 * len(GRID))
                            for column in (np.ones(len(x)), *x.T)])


def _strength_at(total: Total, strength: Callable[[np.ndarray], np.ndarray], rank: float) -> float:
    """The strength that ``rank`` documents don't exceed, found by counting in ever narrower cells."""
    edges = GRID
    for _ in range(4):
        counts = total(lambda x, good: np.bincount(np.searchsorted(edges, strength(x)), minlength=len(edges) + 1))
        found = int(np.searchsorted(np.cumsum(counts), rank))
        edges = np.linspace(edges[max(found - 1, 0)], edges[min(found, len(edges) - 1)], len(edges))
    return float(edges[-1])


def fit_preferences(total: Total, dims: int) -> PreferenceModel:
    """Fit strengths by Newton steps on the mean logistic loss of all pairs of a good and a bad document."""
    sums = total(lambda x, good: np.concatenate([[len(x), good.sum()], x.sum(0), (x * x).sum(0)]))
    rows, n_good = sums[:2]
    if n_good in (0, rows):
        return PreferenceModel(np.zeros(dims), np.ones(dims), np.zeros(dims), 0.0)
    centre = sums[2:2 + dims] / rows
    scale = np.sqrt(np.maximum(sums[2 + dims:] / rows - centre ** 2, 0)) + 1e-6
    pairs, weights = n_good * (rows - n_good), np.zeros(dims)
    for _ in range(25):
        cells = total(lambda x, good: _by_strength((x - centre) / scale, good, weights).ravel())
        bad, good_ = cells.reshape(2, len(GRID), dims + 1)
        lost = 1 / (1 + np.exp(np.clip(GRID[:, None] - GRID, -30, 30)))  # a good document's cell by a bad one's
        slope = (good_[:, 0] @ lost @ bad[:, 1:] - bad[:, 0] @ lost.T @ good_[:, 1:]) / pairs + 1e-3 * weights
        bend = lost * (1 - lost)
        of_class = np.stack([good_[:, 0] @ bend, bend @ bad[:, 0]])  # what a document's pairs add to the curvature

        def squares(x: np.ndarray, good: np.ndarray) -> np.ndarray:
            x = (x - centre) / scale
            bends = np.where(good, *(np.interp(x @ weights, GRID, c) for c in of_class[::-1]))
            return ((x * bends[:, None]).T @ x).ravel()
        crossed = good_[:, 1:].T @ bend @ bad[:, 1:]
        curve = (total(squares).reshape(dims, dims) - crossed - crossed.T) / pairs + 1e-3 * np.eye(dims)
        move = np.linalg.solve(curve, slope)
        weights = weights - move
        if np.abs(move).max() < 1e-5:
            break
    low, high = (_strength_at(total, lambda x: (x - centre) / scale @ weights, rows - n_good + k) for k in (0, 1))
    at_cut = low + (high - low) * n_good / rows
    return PreferenceModel(centre, scale, weights, float(at_cut - np.log(CUT / (1 - CUT))))


def _per_text(value, type_: pa.DataType, name: str):
    """A ``mapInArrow`` function that adds ``value(features)`` to every id; the text is the second column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, raws in blocks(batch.column(1).to_pylist()):
                rest = [batch.column(i).slice(first, len(raws)) for i in range(batch.num_columns) if i != 1]
                names = [n for i, n in enumerate(batch.schema.names) if i != 1]
                yield pa.RecordBatch.from_arrays(
                    [*rest, pa.array(value(text_features(raws)), type_)], names=[*names, name])
    return run


def _total(rows: DataFrame) -> Total:
    """Sums over ``rows`` of ``good`` and ``features``: every task adds up its own, Spark adds up the tasks'."""
    def total(part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            added = None
            for batch in batches:
                if batch.num_rows:
                    good = batch.column(0).to_numpy(zero_copy_only=False).astype(bool)
                    found = part(batch.column(1).flatten().to_numpy().reshape(len(good), -1), good)
                    added = found if added is None else added + found
            if added is not None:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(added)), pa.int32()),
                                                  pa.array(added, pa.float64())], names=["place", "value"])
        sums = rows.mapInArrow(run, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
        return sums.toPandas().sort_values("place")["value"].to_numpy()  # as many as ``part`` returns
    return total


def learn_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality") -> PreferenceModel:
    """Learn from all ``labels`` (1 good, 0 bad) that have a document."""
    known = labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("_id"), (F.col(label_column) == 1).alias("good"))
    features = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("text")).mapInArrow(
        _per_text(lambda x: x.tolist(), pa.list_(pa.float64()), "features"),
        "_id long, features array<double>")
    rows = durable(features.join(known, "_id").select("good", "features"))
    dims = text_features([b""]).shape[1]
    if rows.isEmpty():
        return PreferenceModel(np.zeros(dims), np.ones(dims), np.zeros(dims), 0.0)
    return fit_preferences(_total(rows), dims)


def quality_scores(docs: DataFrame, model: PreferenceModel, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """``id_column`` and ``score`` of every row."""
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        _per_text(model.score, pa.float64(), "score"), "id long, score double").withColumnRenamed("id", id_column)


def keep_good(docs: DataFrame, model: PreferenceModel, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that score ``CUT`` or more, with all their columns."""
    kept = docs.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.names.index(text_column)).to_pylist()
            good = [model.score(text_features(raws)) >= CUT for _, raws in blocks(texts)]
            if good:
                yield batch.filter(pa.array(np.concatenate(good)))
    return docs.mapInArrow(run, kept)


def held_out(doc_id: Column) -> Column:
    """Whether an id belongs to the fifth of all ids that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def learn_document_quality(spark: SparkSession, root: str) -> PreferenceModel:
    labels = spark.read.parquet(table_path(root, "labels"))
    return learn_quality(spark.read.parquet(table_path(root, "documents")), labels.where(~held_out(F.col("doc_id"))))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score of every document and whether it counts as good."""
    scores = quality_scores(spark.read.parquet(table_path(root, "documents")), learn_document_quality(spark, root))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= CUT).cast("int").alias("predicted"))
