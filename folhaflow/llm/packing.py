"""Packing token streams into fixed-length training sequences."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folhaflow.llm.tokenizer import rank_file, token_ids
from folhaflow.runtime import read_table

#: Tokens gathered before a batch of finished sequences is handed to Spark.
_FLUSH_TOKENS = 1 << 20


class _Packer:
    """The open windows of one partition.

    A piece is (document row, document id, first token, document length, ids).
    """

    def __init__(self, capacity: int, open_windows: int, min_piece: int, first_sequence: int):
        self.capacity = capacity
        self.open_windows = open_windows
        self.min_piece = min_piece
        self.next_sequence = first_sequence
        self.by_free: list[tuple[int, int]] = []  # (free tokens, window), ascending
        self.pieces: dict[int, list] = {}
        self.next_window = 0
        self.done: list[tuple] = []
        self.done_tokens = 0

    def add(self, doc_id, ids: np.ndarray) -> None:
        """Emit the full windows of a document and place what remains."""
        whole = len(ids) - len(ids) % self.capacity
        for start in range(0, whole, self.capacity):
            self.emit([(doc_id, start, len(ids), ids[start : start + self.capacity])])
        if whole < len(ids):
            # A copy, so that an open window does not hold a long document's ids.
            self.place((doc_id, whole, len(ids), ids[whole:].copy()))

    def place(self, piece: tuple) -> None:
        """Best fit; when none fits and no window may be opened, emit the fullest."""
        doc_id, start, total, ids = piece
        at = bisect_left(self.by_free, (len(ids), -1))
        if at < len(self.by_free):
            free, window = self.by_free.pop(at)
        else:
            if len(self.by_free) == self.open_windows:
                free, window = self.by_free.pop(0)
                pieces = self.pieces.pop(window)
                if free >= self.min_piece and len(ids) - free >= self.min_piece:
                    # Too much room to pad: the piece is cut to fill it.
                    self.emit([*pieces, (doc_id, start, total, ids[:free])])
                    self.place((doc_id, start + free, total, ids[free:]))
                    return
                self.emit(pieces)
            free, window = self.capacity, self.next_window
            self.next_window += 1
            self.pieces[window] = []
        self.pieces[window].append(piece)
        if free == len(ids):
            self.emit(self.pieces.pop(window))
        else:
            insort(self.by_free, (free - len(ids), window))

    def finish(self) -> None:
        """Merge the leftover windows: all but the last come out full."""
        room, merged = self.capacity, []
        for free, window in self.by_free:
            pieces = self.pieces.pop(window)
            if free < self.min_piece:
                self.emit(pieces)
                continue
            for doc_id, start, total, ids in pieces:
                while len(ids):
                    merged.append((doc_id, start, total, ids[:room]))
                    taken = len(merged[-1][3])
                    start, ids, room = start + taken, ids[taken:], room - taken
                    if not room:
                        self.emit(merged)
                        room, merged = self.capacity, []
        if merged:
            self.emit(merged)
        self.by_free = []

    def emit(self, pieces: list) -> None:
        offset = 0
        for doc_id, start, total, ids in pieces:
            self.done.append((doc_id, start, len(ids), total, self.next_sequence, offset, ids.tobytes()))
            offset += len(ids)
        self.next_sequence += 1
        self.done_tokens += offset

    def take(self, schema: pa.Schema) -> pa.RecordBatch:
        columns = zip(*self.done, strict=True) if self.done else [[]] * len(schema)
        arrays = [pa.array(list(c), type=f.type) for c, f in zip(columns, schema, strict=True)]
        self.done, self.done_tokens = [], 0
        return pa.RecordBatch.from_arrays(arrays, schema=schema)


def pack_documents(
    docs: DataFrame,
    ranks: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 1024,
    open_windows: int = 64,
    min_piece: int = 32,
    end_id: int = 0,
) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    Each text is encoded with the byte-level vocabulary of the file ``ranks``
    and closed with ``end_id``. Every partition keeps ``open_windows`` windows
    open and puts a piece where it fits best. When it fits nowhere the fullest
    window is emitted; if that would pad ``min_piece`` tokens or more, the
    piece is cut to fill it. At the end the leftover windows are merged, so a
    partition leaves one short sequence at most. Nothing is shuffled, and a
    task holds one batch of texts and its open windows.

    Returns one row per piece: the document's id, ``start`` (its tokens before
    the piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence, and ``token_ids`` (little-endian unsigned 32-bit).

    A NULL or empty text is one ``end_id``; a very long one fills many sequences. Repeated ids are packed as separate
    documents, a NULL id is kept, and other columns are ignored. The packing
    follows the row order of each partition, so read ``docs`` from a stored
    table if several results must agree.
    """
    id_type = docs.schema[id_col].dataType
    schema = T.StructType(
        [
            T.StructField(id_col, id_type),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("doc_tokens", T.LongType()),
            T.StructField("sequence_id", T.LongType()),
            T.StructField("offset", T.LongType()),
            T.StructField("token_ids", T.BinaryType()),
        ]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], dtype="<u4")
        packer = _Packer(capacity, open_windows, min_piece, TaskContext.get().partitionId() << 33)
        out = None
        for batch in batches:
            if out is None:
                numbers = ["start", "length", "doc_tokens", "sequence_id", "offset"]
                out = pa.schema(
                    [(id_col, batch.schema.field(0).type)]
                    + [(n, pa.int64()) for n in numbers]
                    + [("token_ids", pa.binary())]
                )
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = token_ids(text.as_py() or "", ranks).astype("<u4", copy=False)
                packer.add(doc_id, np.concatenate([ids, end]))
                if packer.done_tokens >= _FLUSH_TOKENS:
                    yield packer.take(out)
        if out is not None:
            packer.finish()
            yield packer.take(out)

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(pack, schema)


def packed_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences.

    One row per piece, with a CRC-32 of its token ids for checking a copy.
    """
    pieces = pack_documents(read_table(spark, data_dir, "documents"), rank_file(tokenizer_dir))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
