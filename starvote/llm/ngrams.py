"""N-grams of characters over a small alphabet, and a smoothed model of trigrams.

The alphabet has 64 signs: small letters, one sign each for capitals, digits,
spaces and line ends, single or grouped marks, and the bytes of other scripts
by their last four bits.  So there are at most 262,144 trigrams in a language
however large the corpus, 3 MB as a model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shingles import blocks

SIGNS = 64
_SIGN_OF = np.zeros(256, dtype=np.int32)  # 0: control characters and the space before a text
for _sign, _chars in enumerate([*(bytes([c]) for c in range(97, 123)), b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                b" \t", b"\n\r", *(bytes([c]) for c in b".,;:'\"-()?!"), b"|", b"#$%&*", b"<>=+^~",
                                b"@_`", b"[]{}/\\"], 1):
    _SIGN_OF[list(_chars)] = _sign
_SIGN_OF[128:] = 48 + (np.arange(128) & 15)


def ngrams(raws: list[bytes], order: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all n-grams of the texts, each text led by empty signs, and the text of each."""
    sizes, lead = np.array([len(raw) for raw in raws]), order - 1
    signs = _SIGN_OF[np.frombuffer(b"".join(b"\0" * lead + raw for raw in raws), dtype=np.uint8)]
    codes = signs[:len(signs) - lead]
    for k in range(1, order):
        codes = codes * SIGNS + signs[k:len(signs) - lead + k]
    ends = np.cumsum(sizes + lead)[:-1]
    whole = np.ones(len(codes), dtype=bool)
    for k in range(1, order):
        whole[ends - k] = False  # reaches into the next text
    return codes[whole], np.repeat(np.arange(len(raws)), sizes)


def count_trigrams(docs: DataFrame, text_column: str, language_column: str) -> DataFrame:
    """``language``, ``code`` and ``n`` over all texts; a null language is ``""``."""
    rows = docs.select(F.coalesce(F.col(language_column), F.lit("")).alias("language"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column(0).dictionary_encode()
            names, owner = languages.dictionary, languages.indices.to_numpy()
            counts: dict[int, np.ndarray] = {}
            for first, raws in blocks(batch.column(1).to_pylist()):
                codes, text = ngrams(raws)
                key = owner[first:first + len(raws)][text]
                for language in np.unique(key):
                    found = np.bincount(codes[key == language], minlength=SIGNS ** 3)
                    counts[language] = counts[language] + found if language in counts else found
            for language, found in counts.items():
                used = np.flatnonzero(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([names[int(language)].as_py()] * len(used), pa.string()),
                     pa.array(used.astype(np.int32)), pa.array(found[used])], names=["language", "code", "n"])
    counted = rows.mapInArrow(run, "language string, code int, n long")
    return counted.groupBy("language", "code").agg(F.sum("n").alias("n"))


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes from counts of 1, 2 and 3 or more (0 from 0).

    The arguments say how many n-grams were counted once, twice, three and four times.
    """
    n1, n2, n3, n4 = (max(int(n), 1) for n in (n1, n2, n3, n4))
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.1, 0.1, 0.1], [0, 0.95, 1.9, 2.85])


def _cuts(counts: np.ndarray) -> np.ndarray:
    return discounts(*((counts == k).sum() for k in (1, 2, 3, 4)))[np.minimum(counts, 3).astype(int)]


@dataclass
class TrigramModel:
    """Interpolated modified Kneser-Ney model: trigram codes in order, with what each adds to its lower order."""

    codes: np.ndarray
    own: np.ndarray
    back: np.ndarray
    pairs: np.ndarray

    @classmethod
    def fit(cls, codes: np.ndarray, counts: np.ndarray) -> "TrigramModel":
        order = np.argsort(codes)
        codes, counts = codes[order].astype(np.int64), counts[order].astype(np.float64)
        lower = np.full(SIGNS, 1 / SIGNS)
        # Lower orders count in how many different contexts a sign is seen, not how often.
        tails = np.bincount(codes % SIGNS ** 2, minlength=SIGNS ** 2).reshape(SIGNS, SIGNS).astype(np.float64)
        ends = (tails > 0).sum(0).astype(np.float64)
        lower = (ends + lower) / (ends.sum() + 1)
        cut = _cuts(tails)
        total = tails.sum(1, keepdims=True)
        rest = np.where(total > 0, cut.sum(1, keepdims=True) / np.maximum(total, 1), 1)
        pairs = (tails - cut) / np.maximum(total, 1) + rest * lower
        context = codes // SIGNS
        total = np.bincount(context, weights=counts, minlength=SIGNS ** 2)
        cut = _cuts(counts)
        back = np.where(total > 0, np.bincount(context, weights=cut, minlength=SIGNS ** 2) / np.maximum(total, 1), 1)
        return cls(codes, (counts - cut) / total[context], np.maximum(back, 1e-9), pairs.ravel())

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Natural logarithm of each trigram's last sign given the two before."""
        distinct = np.flatnonzero(np.bincount(codes, minlength=SIGNS ** 3))
        place = np.minimum(np.searchsorted(self.codes, distinct), max(len(self.codes) - 1, 0))
        own = np.where(self.codes[place] == distinct, self.own[place], 0) if len(self.codes) else np.zeros(len(distinct))
        table = np.zeros(SIGNS ** 3)
        table[distinct] = np.log(own + self.back[distinct // SIGNS] * self.pairs[distinct % SIGNS ** 2])
        return table[codes]


def fit_models(counts: DataFrame) -> dict[str, TrigramModel]:
    """A model per language; the counts collected are at most ``SIGNS ** 3`` rows each."""
    found = counts.toPandas()
    return {language: TrigramModel.fit(rows["code"].to_numpy(), rows["n"].to_numpy())
            for language, rows in found.groupby("language")}
