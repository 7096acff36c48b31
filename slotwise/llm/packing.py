"""Packing token sequences of a fixed length with almost no padding.

Every task packs its own documents in one pass with a bounded number of open windows. A piece goes
into the window it fills best. When none has room, the fullest one is topped up with the beginning
of the piece and emitted. Windows still open at the end are merged across tasks in rounds.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotwise.llm.common import slices, stored
from slotwise.llm.tokens import text_encoder

# Tasks whose open windows one task merges.
MERGED_TASKS = 64
_ROWS = 4000


class Packer:
    """Open windows of one task; a piece is (document fields, first token's place, ids)."""

    def __init__(self, size: int, open_windows: int, first_id: int):
        self.size, self.limit, self.next_id = size, open_windows, first_id
        self.windows: list[list] = []  # [free tokens, pieces]
        self.done: list[tuple] = []

    def _emit(self, pieces: list, still_open: bool = False) -> None:
        at = 0
        for document, start, ids in pieces:
            self.done.append((*document, start, ids.tobytes(), self.next_id, at, still_open))
            at += len(ids)
        self.next_id += 1

    def add(self, document: tuple, start: int, ids: np.ndarray) -> None:
        while len(ids) >= self.size:
            self._emit([(document, start, ids[:self.size])])
            start, ids = start + self.size, ids[self.size:]
        while len(ids):
            best = min((w for w in self.windows if w[0] >= len(ids)), key=lambda w: w[0], default=None)
            if best is None and len(self.windows) < self.limit:
                best = [self.size, []]
                self.windows.append(best)
            elif best is None:
                best = min(self.windows, key=lambda w: w[0])
            n = min(best[0], len(ids))
            best[1].append((document, start, ids[:n]))
            best[0] -= n
            start, ids = start + n, ids[n:]
            if not best[0]:
                self.windows.remove(best)
                self._emit(best[1])

    def leave_open(self) -> None:
        for _, pieces in self.windows:
            self._emit(pieces, still_open=True)
        self.windows = []

    def close(self) -> None:
        """Join the open windows into full ones; the rest goes into lengths that are powers of two."""
        pieces = [p for _, held in self.windows for p in held]
        self.windows, left = [], sum(len(ids) for _, _, ids in pieces)
        while left:
            room = self.size if left >= self.size else 1 << (left.bit_length() - 1)
            left, taken = left - room, []
            while room:
                document, start, ids = pieces.pop(0)
                taken.append((document, start, ids[:room]))
                if len(ids) > room:
                    pieces.insert(0, (document, start + room, ids[room:]))
                room -= min(room, len(ids))
            self._emit(taken)


def _packing(pieces: Callable, size: int, open_windows: int, level: int, last: bool, schema: pa.Schema) -> Callable:
    """A task that packs what `pieces` yields from its batches and returns one row per placed piece."""

    def rows(done: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), schema.types)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(size, open_windows, level << 56 | TaskContext.get().partitionId() << 32)
        for piece in pieces(batches):
            packer.add(*piece)
            if len(packer.done) >= _ROWS:
                yield rows(packer.done)
                packer.done = []
        packer.close() if last else packer.leave_open()
        if packer.done:
            yield rows(packer.done)

    return run


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, id_column: str = "doc_id",
                   text_column: str = "text", size: int = 2048, open_windows: int = 16) -> DataFrame:
    """Pack whole documents into sequences of at most `size` tokens.

    A document is the ids of its text (null counts as empty) and `end_id`. Returns one row per piece:
    the document's id, `start` (tokens of the document before it), `token_ids` (little-endian unsigned
    32-bit), `doc_tokens`, `sequence_id` and `offset` in the sequence. Every sequence is full except at
    most a dozen for the whole table, whose lengths are powers of two. Rows with equal or null ids are packed each by
    itself; an empty table gives no rows.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    schema = T.StructType([T.StructField(n, t) for n, t in (
        ("doc", T.LongType()), ("doc_tokens", T.LongType()), ("start", T.LongType()), ("token_ids", T.BinaryType()),
        ("sequence_id", T.LongType()), ("offset", T.LongType()), ("still_open", T.BooleanType()))])
    arrow = pa.schema([(n, t) for n, t in zip(schema.names, (
        pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.bool_()))])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, ends = encoder.encode(part.column("text"))
                for i, doc in enumerate(part.column("doc").to_pylist()):
                    own = np.append(ids[ends[i]:ends[i + 1]].astype("<u4"), np.uint32(end_id))
                    yield (doc, len(own)), 0, own

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for r in batch.to_pylist():
                yield (r["doc"], r["doc_tokens"]), r["start"], np.frombuffer(r["token_ids"], "<u4")

    def pack(df: DataFrame, pieces: Callable, level: int, last: bool) -> DataFrame:
        return df.mapInArrow(_packing(pieces, size, open_windows, level, last, arrow), schema)

    packed = stored(pack(docs, documents, 0, False), "packing")
    done = packed.filter("not still_open")
    level, tasks = 0, packed.select(F.shiftright("sequence_id", 32)).distinct().count()
    while True:
        level, tasks = level + 1, math.ceil(tasks / MERGED_TASKS)
        merged = pack(packed.filter("still_open").repartition(max(tasks, 1)), placed, level, tasks <= 1)
        if tasks <= 1:
            done = done.union(merged)
            break
        packed = stored(merged, "packing")
        done = done.union(packed.filter("not still_open"))
    return done.select(F.col("doc").alias(id_column), "start", "token_ids", "doc_tokens", "sequence_id", "offset")
