"""Runs of ``mapInArrow`` that find labelled spans in whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Kind, first character and the character after the last, counted in code points.
Span = tuple[str, int, int]
SPANS = "array<struct<kind:string,start:int,end:int>>"
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def find_spans(docs: DataFrame, finders: dict[str, Callable[[str], list[Span]]], id_column: str,
               text_column: str) -> DataFrame:
    """``id_column`` and one column of spans per finder; null text counts as empty."""
    rows = docs.select(F.col(id_column), F.col(text_column).alias("_text"))
    schema = T.StructType([rows.schema[0], *(T.StructField(name, T._parse_datatype_string(SPANS)) for name in finders)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            found = [pa.array([[dict(zip(("kind", "start", "end"), span)) for span in find(text)] for text in texts],
                              _ARROW) for find in finders.values()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *found], names=[id_column, *finders])
    return rows.mapInArrow(run, schema)


def count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def written(spans: str) -> Column:
    """Spans as ``kind:start:end``, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
