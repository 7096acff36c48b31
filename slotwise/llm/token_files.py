"""Tokenized corpora as flat files that training jobs map into memory.

A corpus is a folder of parts in document order. Part N has `tokens-N.bin` (unsigned integers, 16 bits
wide if the vocabulary allows, else 32), `offsets-N.bin` (64-bit: where each document begins in the
part, and the part's length) and `documents-N.bin` (64-bit document ids). The number of tokens before
each part comes from a prefix sum over the parts' lengths, so no file depends on another.
"""

from __future__ import annotations

import dataclasses
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm.common import slices, with_row_id
from slotwise.llm.files import open_folder, write_file
from slotwise.llm.tokens import text_encoder

# Stands for a null document id.
NO_ID = np.iinfo(np.int64).min
_READ_DOCUMENTS = 2000


@dataclasses.dataclass(frozen=True)
class Part:
    """One part of a corpus; `base` counts the tokens of all parts before it."""

    number: int
    documents: int
    tokens: int
    width: int
    base: int = 0


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_column: str = "doc_id",
                      text_column: str = "text") -> list[Part]:
    """Tokenize whole texts (null counts as empty), end each with `end_id`, and write them in id order.

    Null ids come first and repeated ids stay side by side. Returns the parts, one small record per file.
    """
    ordered = with_row_id(docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text")),
                          "row").repartitionByRange("doc", "row").sortWithinPartitions("doc", "row")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = text_encoder(tokenizer), TaskContext.get().partitionId()
        names, sizes = [], []

        def tokens(out) -> None:
            for batch in batches:
                for part in slices(batch, "text"):
                    ids, ends = encoder.encode(part.column("text"))
                    names.append(np.array(part.column("doc").fill_null(NO_ID), "<i8"))
                    sizes.append(np.diff(ends) + 1)
                    out.write(np.insert(ids, ends[1:], end_id).astype(f"<u{encoder.width}").tobytes())

        write_file(folder, f"tokens-{number:06d}.bin", tokens)
        if names:
            offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype("<u8")
            write_file(folder, f"offsets-{number:06d}.bin", lambda out: out.write(offsets.tobytes()))
            write_file(folder, f"documents-{number:06d}.bin", lambda out: out.write(np.concatenate(names).tobytes()))
            yield pa.RecordBatch.from_pylist([{
                "number": number, "documents": len(offsets) - 1, "tokens": int(offsets[-1]), "width": encoder.width}])

    found = sorted((Part(**r.asDict()) for r in ordered.mapInArrow(
        write, "number long, documents long, tokens long, width long").collect()), key=lambda p: p.number)
    bases = itertools.accumulate((p.tokens for p in found), initial=0)
    return [dataclasses.replace(p, base=b) for p, b in zip(found, bases)]


def read_token_files(spark: SparkSession, folder: str, parts: list[Part], id_column: str = "doc_id") -> DataFrame:
    """One row per document: its id, `start` (tokens of all documents before it) and `token_ids`
    (little-endian unsigned 32-bit, end id included). Parts are mapped into memory, not loaded."""
    schema = f"`{id_column}` long, start long, token_ids binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        for p in (Part(**r) for batch in batches for r in batch.to_pylist()):
            def column(name: str, kind: str, p: Part = p):
                path = f"{root}/{name}-{p.number:06d}.bin"
                if store.type_name == "local":
                    return np.memmap(path, kind, "r")
                return np.frombuffer(store.open_input_file(path).read(), kind)

            tokens, offsets, names = column("tokens", f"<u{p.width}"), column("offsets", "<u8"), column("documents", "<i8")
            if len(offsets) != p.documents + 1 or len(names) != p.documents or len(tokens) != offsets[-1]:
                raise ValueError(f"part {p.number} of {folder} is not whole")
            for at in range(0, p.documents, _READ_DOCUMENTS):
                own = offsets[at:at + _READ_DOCUMENTS + 1].astype(np.int64)
                ids = names[at:at + _READ_DOCUMENTS]
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids, pa.int64(), mask=ids == NO_ID), pa.array(own[:-1] + p.base),
                    pa.array([tokens[a:b].astype("<u4").tobytes() for a, b in zip(own, own[1:])], pa.binary())],
                    names=[id_column, "start", "token_ids"])

    rows = [dataclasses.astuple(p) for p in parts]
    table = spark.createDataFrame(rows, "number long, documents long, tokens long, width long, base long")
    return table.repartition(max(1, len(rows))).mapInArrow(read, schema)
