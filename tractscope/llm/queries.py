"""Named corpus jobs ``(spark, base) -> DataFrame`` over the landed text tables.

``base`` is a folder with ``documents``, ``pages``, ``benchmark`` and ``embeddings`` Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractscope.llm import (decontaminate, language, language_model, license_scan, mixing, neighbours, phrases, sharding,
                            simhash, token_alignment, url_filter)
from tractscope.llm.text import read_table
from tractscope.session import scratch_path

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
N_SHARDS = 24


def _fold(n: int):
    """A document's fold for held-out tests: CRC-32 of its id as text, modulo ``n``."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def judge_page_urls(spark: SparkSession, base: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read_table(spark, base, "pages"), rules)


def scan_document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_scan.scan_licenses(read_table(spark, base, "documents"))


def find_benchmark_passages(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items."""
    found = decontaminate.contaminated_words(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        decontaminate.is_contaminated().alias("contaminated"))


def place_documents(spark: SparkSession, base: str) -> DataFrame:
    """Shard, and place in it, of every document, with shards of nearly equal bytes."""
    slots = sharding.SlotMap(spark, scratch_path(spark, "slot-map"))
    placed = sharding.place_records(read_table(spark, base, "documents"), slots, N_SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def identify_document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, base, "documents")
    samples = language.language_samples(docs.where(_fold(3) != 1))
    found = language.identify_languages(docs, samples)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def mix_document_sources(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document a mix by source weights takes, in the mix's order."""
    queue = mixing.fair_queue(read_table(spark, base, "documents"))
    return queue.orderBy("finish", "order").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "repeats", "finish")


def group_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, base, "documents")).select("doc_id", "fingerprint", "component_id")


def search_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    vectors = read_table(spark, base, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def score_documents(spark: SparkSession, base: str) -> DataFrame:
    """Log probability of every document under a byte-context model of six sevenths of them, and a word baseline."""
    scored = language_model.score_texts(read_table(spark, base, "documents"), _fold(7) != 2)
    return scored.select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def mine_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 phrases of every language whose words stick together most."""
    return phrases.collocations(read_table(spark, base, "documents"))


def align_document_tokens(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document.

    ``tokenizers`` is the folder with their files, by default the one that ``TOKENIZER_DIR`` names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokenizers(read_table(spark, base, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
