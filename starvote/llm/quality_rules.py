"""Quality rules: simple counts, then perplexity within its language's band.

Runs of ``ORDER`` characters are counted over all texts, and a smoothed model of
the counts gives every text a perplexity.  Texts far above the usual for their
language are noise, texts far below repeat themselves.  The band is as wide as
``BAND`` times the distance between the quartiles of all texts of a language
that pass the simple rules, on either side.

The model grows with the corpus, so it is never held in one place.  Texts are
taken in chunks of about ``CHUNK_BYTES``; every chunk sends each of its distinct
runs once to where that run is counted, and gets back what the model says of it.
Texts are read again for every step, which is cheaper than to store them; should
they come in another order, as after an unrepeatable shuffle, the job fails.

* null text counts as empty and fails the simple rules;
* a null language is a language of its own;
* an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import durable
from ..sources.tables import table_path
from .ngrams import SIGNS, TrigramModel, discounts, ngrams
from .shingles import blocks, mix, word_hashes

LEAST_WORDS = 50
MOST_REPEATED = 50  # percent of words in repeated windows
BAND = 2.5
ORDER = 5
CHUNK_BYTES = 24 << 20
SHORT = 150

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True


def repeated_words(raws: list[bytes], width: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Number of words per text, and of those in a window of ``width`` words that the text has more than once."""
    words, counts = word_hashes(raws, fold_case=False)
    text = np.repeat(np.arange(len(raws)), counts)
    if len(words) < width:
        return counts, np.zeros(len(raws), dtype=np.int64)
    last = len(words) - width + 1
    windows = np.zeros(last, dtype=np.uint64)
    for k in range(width):
        windows = mix(windows + words[k:k + last])
    inside = np.flatnonzero(text[:last] == text[width - 1:])
    order = inside[np.lexsort((windows[inside], text[inside]))]
    same = (windows[order][1:] == windows[order][:-1]) & (text[order][1:] == text[order][:-1])
    again = np.zeros(len(order), dtype=bool)
    again[1:] |= same
    again[:-1] |= same
    covered = np.zeros(len(words), dtype=bool)
    for k in range(width):
        covered[order[again] + k] = True
    return counts, np.bincount(text[covered], minlength=len(raws))


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


_COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, list[bytes]]]:
    """Number of the chunk, rows and encoded texts of every block; the text is the second column."""
    chunk, size = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        for first, raws in blocks(batch.column(1).to_pylist()):
            yield chunk + size // CHUNK_BYTES, batch.slice(first, len(raws)), raws
            size += sum(map(len, raws))


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of every text, and the text compressed with the number of its chunk."""
    for chunk, rows, raws in _chunks(batches):
        n = len(raws)
        data, owner = np.frombuffer(b"".join(raws), dtype=np.uint8), np.repeat(np.arange(n), list(map(len, raws)))
        letters = np.bincount(owner[~_IS_SPACE[data] & (data & 0xC0 != 0x80)], minlength=n)
        symbols = np.bincount(owner[_IS_SYMBOL[data]], minlength=n)
        words, repeated = repeated_words(raws)
        lines = [repeated_lines(text or "") for text in rows.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.full(n, chunk)), pa.array([zlib.compress(raw, 1) for raw in raws]), rows.column(0),
            rows.column(2), pa.array(words.astype(np.int64)), pa.array(letters), pa.array(symbols),
            pa.array(lines, pa.int64()), pa.array(repeated)],
            names=["chunk", "data", "id", "language", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                   "n_repeat_words"])


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``chunk``, ``code`` and ``n`` of the distinct runs of every chunk."""
    def summed(chunk: int, parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        codes, at = np.unique(np.concatenate([codes for codes, _ in parts]), return_inverse=True)
        n = np.bincount(at, weights=np.concatenate([n for _, n in parts]), minlength=len(codes))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(codes), chunk)), pa.array(codes.astype(np.int32)), pa.array(n.astype(np.int64))],
            names=["chunk", "code", "n"])

    current, parts = None, []
    for chunk, _, raws in _chunks(batches):
        if parts and chunk != current:
            yield summed(current, parts)
            parts = []
        current = chunk
        parts.append(np.unique(ngrams(raws, ORDER)[0], return_counts=True))
    if parts:
        yield summed(current, parts)


def judge_runs(counted: DataFrame) -> tuple[DataFrame, TrigramModel]:
    """Modified Kneser-Ney model of the runs in ``counted(chunk, code, n)``.

    Returns ``chunk``, ``code``, the run's ``own`` probability and the weight
    ``back`` of the lower order, which is the second value: trigrams by the
    number of different runs that they end.  A run is judged without one of its
    occurrences, the one in the text that is judged.
    """
    tails = counted.groupBy("code").agg(F.sum("n").alias("n")).groupBy((F.col("code") % SIGNS ** 3).alias("tail")).agg(
        F.count("*").alias("runs"), *(F.count_if(F.col("n") == k).alias(f"n{k}") for k in (1, 2, 3, 4)))
    found = tails.toPandas().astype("int64")  # at most SIGNS ** 3 rows
    lower = TrigramModel.fit(found["tail"].to_numpy(), found["runs"].to_numpy())
    _, one, two, more = map(float, discounts(*found[["n1", "n2", "n3", "n4"]].sum()))

    def cut(n: Column) -> Column:
        return F.when(n < 1, 0.0).when(n == 1, one).when(n == 2, two).otherwise(more)

    # Up to here there is one row per run, and a context has SIGNS runs at most.
    context = F.shiftright("code", SIGNS.bit_length() - 1).alias("context")
    runs = counted.groupBy("code").agg(F.sum("n").alias("all")).select("code", "all", context)
    contexts = runs.groupBy("context").agg(F.sum("all").alias("total"), F.sum(cut(F.col("all"))).alias("rest"))
    others = F.col("all") - 1
    model = runs.join(contexts, "context").select(
        "code", ((others - cut(others)) / F.greatest(F.col("total") - 1, F.lit(1))).cast("float").alias("own"),
        F.when(F.col("total") > 1, F.col("rest") / F.col("total")).otherwise(1.0).cast("float").alias("back"))
    return counted.join(model.hint("merge"), "code").select("chunk", "code", "own", "back"), lower


def _mean_surprise(lower: TrigramModel) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Adds to one chunk's texts their mean negative log probability."""
    def run(texts: pa.Table, runs: pa.Table) -> pa.Table:
        runs = runs.sort_by("code")
        codes, own, back = (runs.column(name).to_numpy() for name in ("code", "own", "back"))
        logs = np.log(own + back * np.exp(lower.log_probabilities(codes % SIGNS ** 3)))
        means = []
        for _, raws in blocks(zlib.decompress(data.as_py()) for data in texts.column("data")):
            found, text = ngrams(raws, ORDER)
            at = np.searchsorted(codes, found)
            if len(at) and (at.max() == len(codes) or (codes[at] != found).any()):
                raise RuntimeError("texts came in another order when read again; store them before judging them")
            total = np.bincount(text, weights=logs[at], minlength=len(raws))
            means.append(-total / np.maximum([len(raw) for raw in raws], 1))
        return texts.drop_columns(["chunk", "data"]).append_column("log_perplexity", pa.array(np.concatenate(means)))
    return run


def measures(docs: DataFrame, id_column: str, text_column: str, language_column: str) -> DataFrame:
    """Counts and mean log perplexity of every text."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.coalesce(F.col(language_column), F.lit("")).alias("language"))
    texts = rows.mapInArrow(_count_texts, f"chunk long, data binary, id long, language string, {_COUNTS}")
    runs, lower = judge_runs(rows.mapInArrow(_count_runs, "chunk long, code int, n long"))
    return texts.groupBy("chunk").cogroup(runs.groupBy("chunk")).applyInArrow(
        _mean_surprise(lower), f"id long, language string, {_COUNTS}, log_perplexity double")


def quality_rules(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  language_column: str = "lang") -> DataFrame:
    """Counts of every text, ``base_failed``, ``log_perplexity`` and the verdict ``kept``."""
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    measured = durable(measures(docs, id_column, text_column, language_column)
                       .withColumn("base_failed", failed))
    quartiles = measured.where("not base_failed").groupBy("language").agg(
        F.percentile_approx("log_perplexity", [0.25, 0.75], 10_000).alias("q"))
    reach = BAND * (F.col("q")[1] - F.col("q")[0]) + 0.02
    bands = quartiles.select("language", (F.col("q")[0] - reach).alias("low"), (F.col("q")[1] + reach).alias("high"))
    # The fewer words a text has, the further its mean strays.
    stray = (F.col("high") - F.col("low")) / 2 * (F.sqrt(1 + SHORT / F.greatest("n_words", F.lit(1))) - 1)
    inside = F.col("log_perplexity").between(F.col("low") - stray, F.col("high") + stray)
    return (measured.join(F.broadcast(bands), "language", "left")  # one row per language
            .withColumn("kept", ~F.col("base_failed") & inside)
            .withColumn("kept", F.coalesce("kept", F.lit(False)))
            .select(F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "base_failed", "kept", "log_perplexity", "low", "high"))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of every document."""
    return quality_rules(spark.read.parquet(table_path(root, "documents"))).drop("low", "high")
