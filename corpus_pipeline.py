"""From raw documents to packed training sequences, in four stages.

Each stage reads what its predecessor kept, written as Parquet in between.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm import mixing, near_copies, packing, quality
from slotwise.llm.common import stored, with_row_id
from slotwise.llm.jobs import PACKING_END, SOURCE_SHARE, SOURCE_WEIGHTS, read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    trusted = read_table(spark, base_dir, "labels").filter("quality = 1")
    return quality.judge_documents(docs.select(COLUMNS), trusted).filter("kept").select(COLUMNS)


def distinct_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id, or any if all its ids are null.

    Ids may be null or repeat, so documents are told apart by a row number that is stored with them.
    """
    docs = stored(with_row_id(docs.select(COLUMNS), "row"), "numbered-documents")
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    groups = near_copies.near_copy_groups(docs.select(key.alias("doc_id"), "text"))
    first = groups.filter("doc_id.row = component_id.row").select("doc_id.row")
    return docs.join(first, "row", "left_semi").select(COLUMNS)


def mixed_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    docs = mixing.counted(docs.select(COLUMNS))
    sources = mixing.balance_sources(docs.select("doc_id", "source", "size"), SOURCE_WEIGHTS, SOURCE_SHARE)
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return mixing.apply_mix(docs, sources).select(*COLUMNS, copies.alias("copy")).select(COLUMNS)


def packed_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token sequences of a fixed length; one row per piece of a document."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), PACKING_END)


STAGES = [
    ("quality rules", good_documents),
    ("near copies", distinct_documents),
    ("source mix", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
