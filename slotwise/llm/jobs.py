"""Jobs over the tables `documents`, `pages` and `labels` below a base folder, one per operator.

Each job reads its whole table, applies the operator with its default settings, and returns one row per
document, page or piece with digests of what the operator made.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm import (
    license_scan,
    main_text,
    mixing,
    near_copies,
    packing,
    quality,
    token_files,
    url_rules,
    vector_search,
    warc,
)
from slotwise.session import new_run_dir

SOURCE_WEIGHTS = [5, 2, 1]
SOURCE_SHARE = 1.5
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
PACKING_END, FILE_END = 1, 2
# Steps per unit when embeddings are rounded down to integers, whose inner products are exact.
EMBEDDING_STEPS = 64


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document go into a mix of all sources at their target weights."""
    sizes = mixing.counted(read_table(spark, base_dir, "documents")).select("doc_id", "source", "size")
    mixed = mixing.apply_mix(sizes, mixing.balance_sources(sizes, SOURCE_WEIGHTS, SOURCE_SHARE))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages and list what the archives hold."""
    folder = new_run_dir(spark, "archives")
    names = warc.write_archives(read_table(spark, base_dir, "pages"), folder)
    return warc.read_archives(spark, folder, names).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "target_uri")


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics and quality verdict of every document; labelled good documents are the target."""
    trusted = read_table(spark, base_dir, "labels").filter("quality = 1")
    judged = quality.judge_documents(read_table(spark, base_dir, "documents").select("doc_id", "text"), trusted)
    return judged.drop("text")


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into training sequences; one row per piece with a checksum of its ids."""
    pieces = packing.pack_documents(read_table(spark, base_dir, "documents"),
                                    _tokenizer(tokenizer_dir, "byte_bpe_50k.json"), PACKING_END)
    return pieces.select("doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("length"),
                         F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_corpus(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and list what the files hold, with a checksum of each document."""
    folder = new_run_dir(spark, "tokens")
    parts = token_files.write_token_files(read_table(spark, base_dir, "documents"), folder,
                                          _tokenizer(tokenizer_dir, "word_bpe_49k.json"), FILE_END)
    return token_files.read_token_files(spark, folder, parts).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32"))


def near_copy_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles give nearly equal fingerprints."""
    return near_copies.near_copy_groups(read_table(spark, base_dir, "documents").select("doc_id", "text"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pages the URL rules allow."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, url_rules.rule_table(spark, URL_RULES)).drop("url")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract_main_text(read_table(spark, base_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def license_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences that each document names, with where its licence names stand."""
    found = license_scan.scan_licenses(read_table(spark, base_dir, "documents"))
    exact = F.filter("spans", lambda s: s["exact"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    places = F.transform(exact, lambda s: s["first_word"])
    return found.select("doc_id", "n_words", F.size(exact).cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
                        F.array_max(places).alias("last_word"), labels(exact).alias("base_labels"), labels(F.col("spans")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0)).alias("score"))


def embedding_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 embeddings most like each one whose id is divisible by 20, by inner products of rounded components."""
    vectors = read_table(spark, base_dir, "embeddings").filter(vector_search.is_finite(F.col("embedding")))
    rounded = F.transform("embedding", lambda c: F.floor(c.cast("double") * EMBEDDING_STEPS))
    return vector_search.top_matches(vectors.select("vec_id", rounded.alias("vector")), F.col("vec_id") % 20 == 0, 20, "vec_id", "vector")
