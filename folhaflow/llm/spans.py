"""Labelled character spans of texts: finding them in tasks and writing them as text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, first code point, end (exclusive).
Span = tuple[str, int, int]

_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_spans(docs: DataFrame, id_col: str, text_col: str, find: Callable[[list[str]], list[list[Span]]]) -> DataFrame:
    """The id and the spans that ``find`` returns for each text of a batch; a NULL text is empty."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = find([text or "" for text in batch.column(1).to_pylist()])
            rows = [[{"kind": k, "start": s, "end": e} for k, s, e in spans] for spans in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, _SPAN_TYPE)], names=[id_col, "spans"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(
        search, f"`{id_col}` {id_type}, spans array<struct<kind: string, start: long, end: long>>"
    )


def without_overlap(learned: list[Span], base: list[Span]) -> list[Span]:
    """The learned spans that share no character with a base span."""
    return [x for x in learned if not any(x[1] < end and start < x[2] for _, start, end in base)]


def of_kinds(spans: Column, kinds: tuple[str, ...]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(of_kinds(spans, (kind,))).cast("long")


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
