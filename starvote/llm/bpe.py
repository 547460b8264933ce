"""Byte-level BPE: every distinct word is encoded once for the whole corpus.

1. Each task cuts its texts into words, a word taking the white space before
   it along, and numbers the distinct ones.  A text is then the numbers of its
   words in order.  This is done for chunks of about ``CHUNK_BYTES``.
2. The distinct words of all chunks are dealt out by their hash, so equal words
   meet in one task, which encodes each once and hands the tokens back to every
   chunk that asked.
3. Texts and tokens join by chunk; each text is put together by position.

Texts are read once for their words and once for their numbers, which is cheaper
than to store both.  A chunk is named by a digest of its words in order; should
the second reading come in another order, as after an unrepeatable shuffle, the
names differ and the job fails rather than mix up texts.

Words end where the split pattern always ends a match, before white space, so
encoding word by word gives the tokens of the whole text.  Decoding looks every
token up in the table of token bytes.

Tokens are little-endian unsigned 32-bit numbers in one binary value per text.

* null and empty texts have no tokens and decode to nothing;
* every row is encoded by itself, repeated rows and null ids included;
* an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from ..sources.tables import table_path

# How the vocabulary's texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
CHUNK_BYTES = 6 << 20
ROW_BYTES = 64
BATCH_BYTES = 16 << 20
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # Unicode white space
_END = b"\xff"  # between words; no UTF-8 text has this byte
_WORD = re.compile(f"[{_WHITE}]*+[^{_WHITE}]+|[{_WHITE}]+")


class Vocabulary:
    """A rank file's content; encoder and byte table are built where they are used."""

    def __init__(self, ranks: bytes):
        self.ranks = ranks
        self._encoder = self._table = None

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        with open(path, "rb") as file:
            return cls(file.read())

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "_encoder": None, "_table": None}

    def _pairs(self) -> list[tuple[bytes, int]]:
        lines = (line.split() for line in self.ranks.splitlines() if line)
        return [(base64.b64decode(token), int(rank)) for token, rank in lines]

    def encode(self, text: str) -> list[int]:
        if self._encoder is None:
            import tiktoken

            self._encoder = tiktoken.Encoding(
                "ranks", pat_str=SPLIT, mergeable_ranks=dict(self._pairs()), special_tokens={})
        return self._encoder.encode_ordinary(text)

    def decode(self, tokens: np.ndarray) -> bytes:
        if self._table is None:
            table = [b""] * (1 + max(rank for _, rank in self._pairs()))
            for token, rank in self._pairs():
                table[rank] = token
            sizes = np.array([len(t) for t in table])
            self._table = np.frombuffer(b"".join(table), dtype=np.uint8), np.cumsum(sizes) - sizes, sizes
        return joined(*self._table, tokens).tobytes()


def joined(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """The runs ``values[starts[p]:starts[p] + sizes[p]]`` for every pick ``p``, one after another."""
    lengths = sizes[picks]
    ends = np.cumsum(lengths)
    return values[np.repeat(starts[picks] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


def _pack(values: np.ndarray) -> bytes:
    """Numbers compressed with all their first bytes first, then all second ones, and so on."""
    return zlib.compress(values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), dtype=np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


class _Chunk:
    """Some texts as the numbers of their words, and their distinct words in order of appearance."""

    def __init__(self, place: tuple[int, int], ids: list, found: list[pa.Array]):
        self.ids = ids
        self.sizes = np.array([len(words) for words in found])
        words = pa.concat_arrays([pa.array([], pa.string()), *found])
        found.clear()
        numbered = words.dictionary_encode()
        self.numbers, self.words = numbered.indices.to_numpy(), numbered.dictionary.cast(pa.binary())
        digest = hashlib.blake2b(repr(place).encode(), digest_size=8)
        for word in self.words:
            digest.update(word.as_buffer())
            digest.update(_END)
        self.name = int.from_bytes(digest.digest(), "little", signed=True)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Chunk]:
    """Texts in chunks of about ``CHUNK_BYTES``; every row counts for ``ROW_BYTES``, empty ones too."""
    part, closed = TaskContext.get().partitionId(), 0
    ids, found, size = [], [], 0
    for batch in batches:
        for id_, text in zip(batch.column(0), batch.column(1)):
            text = text.as_py() or ""
            ids.append(id_.as_py())
            found.append(pa.array(_WORD.findall(text), pa.string()))
            size += len(text) + ROW_BYTES
            if size > CHUNK_BYTES:
                yield _Chunk((part, closed), ids, found)
                closed += 1
                ids, found, size = [], [], 0
    if ids:
        yield _Chunk((part, closed), ids, found)


def _numbered_texts(id_type: pa.DataType):
    """Ids of every chunk's texts, and the number of words of each followed by all their numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array([chunk.name], pa.int64()), pa.array([chunk.ids], pa.list_(id_type)),
                 pa.array([_pack(np.concatenate([chunk.sizes, chunk.numbers]))], pa.binary())],
                names=["chunk", "ids", "data"])
    return run


def _distinct_words(buckets: int):
    """Words of every chunk by bucket, in order of their numbers; bucket -1 lists the bucket of every number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            bucket = np.array([zlib.crc32(word.as_buffer()) % buckets for word in chunk.words], dtype=np.int64)
            order = np.argsort(bucket, kind="stable")
            used, first = np.unique(bucket[order], return_index=True)
            blobs = [_END.join(chunk.words.take(pa.array(places)).to_pylist()) for places in np.split(order, first[1:])
                     if len(places)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([chunk.name] * (len(used) + 1), pa.int64()), pa.array([-1, *used], pa.int32()),
                 pa.array([_pack(bucket), *blobs], pa.binary())], names=["chunk", "bucket", "data"])
    return run


def _encode_words(vocabulary: Vocabulary):
    """Tokens of every chunk's words; all chunks' requests for the words of a bucket follow each other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, bytes] = {}
        current = -1
        for batch in batches:
            for row in range(batch.num_rows):
                bucket, packed = batch.column(1)[row].as_py(), batch.column(2)[row].as_py()
                if bucket != current:
                    known, current = {}, bucket
                if bucket >= 0:
                    words = packed.split(_END)
                    for word in words:
                        if word not in known:
                            known[word] = np.array(vocabulary.encode(word.decode()), dtype="<u4").tobytes()
                    tokens = [known[word] for word in words]
                    sizes = np.array([len(t) // 4 for t in tokens])
                    packed = _pack(np.concatenate([[len(words)], sizes, np.frombuffer(b"".join(tokens), "<u4")]))
                yield pa.RecordBatch.from_arrays(
                    [*(column.slice(row, 1) for column in batch.columns[:2]), pa.array([packed], pa.binary())],
                    names=["chunk", "bucket", "tokens"])
    return run


def _assemble(vocabulary: Vocabulary | None):
    """Tokens of one chunk's texts by position; with a vocabulary also the bytes they stand for."""
    def run(texts: pa.Table, words: pa.Table) -> pa.Table:
        if texts.num_rows != 1 or not words.num_rows:
            raise RuntimeError("texts came in another order when read again; store them before encoding")
        buckets, *parts = [_unpack(blob) for blob in words.sort_by("bucket").column("tokens").to_pylist()]
        none = np.zeros(0, dtype="<u4")
        sizes = np.concatenate([none, *(p[1:1 + p[0]] for p in parts)]).astype(np.int64)
        tokens = np.concatenate([none, *(p[1 + p[0]:] for p in parts)])
        del parts
        order = np.argsort(buckets, kind="stable")
        starts, lengths = np.empty_like(sizes), np.empty_like(sizes)
        starts[order], lengths[order] = np.cumsum(sizes) - sizes, sizes
        ids, data = texts.column("ids").combine_chunks().flatten(), _unpack(texts.column("data")[0].as_py())
        ends = np.cumsum(data[:len(ids)].astype(np.int64)) + len(ids)
        found = pa.array((joined(tokens, starts, lengths, data[low:high]).tobytes()
                          for low, high in zip([len(ids), *ends[:-1]], ends)), pa.binary())
        columns = {"id": ids, "tokens": found}
        if vocabulary:
            columns["decoded"] = pa.array((vocabulary.decode(np.frombuffer(t.as_buffer(), "<u4")) for t in found),
                                          pa.binary())
        return pa.table(columns)
    return run


def deal_words(words: DataFrame) -> DataFrame:
    """Equal words in one task, bucket by bucket; the lists of buckets, one for each chunk, go anywhere."""
    return words.repartition("bucket", F.when(F.col("bucket") < 0, F.col("chunk"))).sortWithinPartitions("bucket")


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, id_column: str = "doc_id",
                 text_column: str = "text", decode: bool = False) -> DataFrame:
    """``id_column`` and ``tokens`` of every row, with ``decode`` also ``decoded``, the bytes they stand for."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = rows.schema["id"].dataType
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = T.StructType([T.StructField("chunk", T.LongType()), T.StructField("ids", T.ArrayType(id_type)),
                           T.StructField("data", T.BinaryType())])
    texts = rows.mapInArrow(_numbered_texts(to_arrow_type(id_type)), schema)
    words = rows.mapInArrow(_distinct_words(buckets), "chunk long, bucket int, data binary")
    encoded = deal_words(words).mapInArrow(_encode_words(vocabulary), "chunk long, bucket int, tokens binary")
    result = T.StructType([T.StructField("id", id_type), T.StructField("tokens", T.BinaryType()),
                           *([T.StructField("decoded", T.BinaryType())] if decode else [])])
    return texts.groupBy("chunk").cogroup(encoded.groupBy("chunk")).applyInArrow(
        _assemble(vocabulary if decode else None), result).withColumnRenamed("id", id_column)


def decode_tokens(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ``tokens`` stand for."""
    schema = T.StructType([*encoded.schema, T.StructField("decoded", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.names.index("tokens")
            first = size = 0
            for row in range(batch.num_rows):
                size += len(batch.column(at)[row].as_buffer() or b"")
                if size > BATCH_BYTES or row == batch.num_rows - 1:
                    part = batch.slice(first, row + 1 - first)
                    texts = [vocabulary.decode(np.frombuffer(t or b"", "<u4")) for t in part.column(at).to_pylist()]
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, "decoded"])
                    first, size = row + 1, 0
    return encoded.mapInArrow(run, schema)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's tokens, and digest of the text they decode to."""
    vocabulary = Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    encoded = encode_texts(spark.read.parquet(table_path(root, "documents")), vocabulary, decode=True)
    return encoded.select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
