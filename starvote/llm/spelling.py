"""Spelling variants: words one letter apart, found in bit-sliced position indexes.

1. The words of all texts are counted; those long and frequent enough form the
   vocabulary.
2. Two words one edit apart share the first or the last half of their letters.
   Words are dealt into cells by these halves, so every such pair meets in a cell.
   A cell holds about ``CELL_LETTERS`` letters: the words of a very common half are
   dealt over several cells, and each word visits all of them.
3. A cell keeps, for every position and letter, the set of its words that have
   the letter there, one bit for each word.  Going through a word's letters, a few
   operations on whole sets tell which words match so far without an error,
   which with one replaced letter, and which with one letter more, whose
   positions are shifted by one.
4. Of the words near it, the most frequent is a word's form if it is ``ratio``
   times as frequent as the word.  Following the forms leads to the word's root.

* null and empty texts have no words; every row counts, repeated ones too;
* near words that are equally frequent go by code point order;
* an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import durable

LETTERS = r"[A-Za-zÀ-ÿ]"
SHORTEST = 6
FEWEST = 5
RATIO = 5
CELL_LETTERS = 1 << 16

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               shortest: int = SHORTEST) -> DataFrame:
    """``id_column`` and ``word``, one row per longest run of ``shortest`` letters or more.

    Only ``A`` to ``Z`` become small letters.
    """
    found = F.regexp_extract_all(F.col(text_column), F.lit(f"{LETTERS}{{{shortest},}}"), F.lit(0))
    plain = F.octet_length("word") == F.length("word")
    return docs.select(F.col(id_column), F.explode(found).alias("word")).withColumn(
        "word", F.when(plain, F.lower("word")).otherwise(F.translate("word", _CAPITALS, _SMALL)))


def _spelt(words: list[str], width: int) -> np.ndarray:
    """Code points of each word in a row of ``width``, 0 after its end."""
    return np.array(words, dtype=f"<U{width}").view(np.uint32).reshape(len(words), width)


def _sets(members: np.ndarray) -> np.ndarray:
    """Rows of flags as rows of 64-bit sets."""
    missing = -members.shape[-1] % 64
    return np.packbits(np.pad(members, ((0, 0), (0, missing))), axis=1).view(np.uint64)


def one_letter_apart(asked: list[str], words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places in ``asked`` and ``words`` whose words differ by one letter replaced or added.

    All words asked for have one length; each of ``words`` has that length or one letter more.
    """
    size = len(asked[0])
    letters, codes = np.unique(np.concatenate([_spelt(asked, size + 1), _spelt(words, size + 1)]), return_inverse=True)
    codes = codes.reshape(-1, size + 1)
    queries, index = codes[:len(asked)], codes[len(asked):]
    alphabet = np.arange(len(letters))[:, None]

    def having(position: int) -> np.ndarray:
        return _sets(index[:, position] == alphabet)

    everything = _sets(np.ones((1, len(words)), dtype=bool))
    longer = _sets((_spelt(words, size + 1)[:, size] != 0)[None, :])
    exact = np.repeat(everything, len(asked), axis=0)
    replaced, added = np.zeros_like(exact), np.zeros_like(exact)
    here = having(0)
    for i in range(size):
        ahead = having(i + 1)
        same = here[queries[:, i]]
        replaced = (replaced & same) | (exact & ~same)
        added = (added | exact) & ahead[queries[:, i]]
        exact = exact & same
        here = ahead
    near = (replaced & ~longer) | ((added | exact) & longer)
    return np.nonzero(np.unpackbits(near.view(np.uint8), axis=1, count=len(words)))


def _near_in_cell(cell: pa.Table) -> pa.Table:
    """Every near pair of a cell in both directions, with the second word's count."""
    words = np.array(cell.column("word").to_pylist(), dtype=object)
    counts, size = cell.column("n").to_numpy(), cell.column("size").to_numpy()
    kind = 2 * size + cell.column("last").to_numpy().astype(np.int64)
    asks, held = (cell.column(name).to_numpy().astype(bool) for name in ("asks", "held"))

    def pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for one in np.unique(kind[asks]):
            asked, index = np.flatnonzero(asks & (kind == one)), np.flatnonzero(held & (kind == one))
            if not len(index):
                continue
            a, b = (places[found] for places, found in zip(
                (asked, index), one_letter_apart(words[asked].tolist(), words[index].tolist())))
            # A pair counts where its first halves meet, or else its last; a cell also holds other halves.
            half, last = int(one) // 4, bool(one % 2)
            mine = np.array([(x[:half] == y[:half]) != last for x, y in zip(words[a], words[b])], dtype=bool)
            a, b = a[mine], b[mine]
            more = np.array([len(x) > one // 2 for x in words[b]], dtype=bool)
            yield np.concatenate([a, b[more]]), np.concatenate([b, a[more]])

    none = np.zeros(0, dtype=np.int64)
    first, second = map(np.concatenate, zip((none, none), *pairs()))
    return pa.table({"word": pa.array(words[first], pa.string()), "near": pa.array(words[second], pa.string()),
                     "near_n": pa.array(counts[second], pa.int64())})


def near_words(vocabulary: DataFrame, letters: int, shortest: int = SHORTEST) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all pairs of ``vocabulary(word, n)`` that are one edit apart.

    ``letters`` is the length of all words together; it sets the number of cells.
    """
    buckets = math.ceil(8 * letters / CELL_LETTERS) or 1
    length = F.length("word")
    # A word of 7 letters meets others of 7 and 8 under size 7, and those of 6 under size 6.
    halves = (vocabulary.withColumn("size", F.explode(F.sequence(F.greatest(length - 1, F.lit(shortest)), length)))
              .withColumn("last", F.explode(F.array(F.lit(False), F.lit(True))))
              .withColumn("half", F.floor(F.col("size") / 2).cast("int"))
              .withColumn("half", F.when(F.col("last"), F.substr("word", length - F.col("half") + 1, F.col("half")))
                          .otherwise(F.substr("word", F.lit(1), F.col("half"))))
              .withColumn("bucket", F.pmod(F.xxhash64("size", "last", "half"), F.lit(buckets))))
    parts = halves.groupBy("bucket").agg(F.ceil(F.sum(length) / CELL_LETTERS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("word"), F.col("parts")) == F.col("part")
    cells = (halves.join(parts, "bucket").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("bucket", "part", "word", "n", "size", "last", (length == F.col("size")).alias("asks"),
                     own.alias("held")).where("asks or held"))
    return cells.groupBy("bucket", "part").applyInArrow(_near_in_cell, "word string, near string, near_n long")


def _follow(forms: DataFrame, steps: int) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms, which has ``steps`` links at most."""
    roots = durable(forms.select("word", F.col("form").alias("root")))
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = durable(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return roots


def spelling_variants(words: DataFrame, word_column: str = "word", shortest: int = SHORTEST, fewest: int = FEWEST,
                      ratio: int = RATIO) -> DataFrame:
    """Every word of ``shortest`` letters and ``fewest`` rows of ``words`` with the word it is a variant of.

    Returns ``word``, ``form``, ``root``, ``n`` (its rows), ``n_near`` (words one edit
    apart) and ``form_n``.  ``form`` is null where no near word is ``ratio`` times as frequent.
    """
    if shortest < 2 or ratio < 2:
        raise ValueError("words need two letters, and forms must be more frequent than their variants")
    vocabulary = durable(words.groupBy(F.col(word_column).alias("word")).agg(F.count("*").alias("n"))
                         .where((F.length("word") >= shortest) & (F.col("n") >= fewest)))
    letters, most = vocabulary.agg(F.coalesce(F.sum(F.length("word")), F.lit(0)), F.coalesce(F.max("n"), F.lit(1))).first()
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(vocabulary, letters, shortest).groupBy("word").agg(
        F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.n") >= ratio * F.col("n")
    judged = durable(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("best.word")).alias("form"), F.when(frequent, -F.col("best.n")).alias("form_n")))
    # Every link of a chain multiplies the count by the ratio, which bounds the chain.
    roots = _follow(judged.where("form is not null"), math.floor(math.log(most, ratio)) + 1)
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
