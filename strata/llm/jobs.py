"""Jobs over a folder of corpus tables, as functions of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    alignment,
    chat,
    clustering,
    decontaminate,
    embeddings,
    lines,
    mixing,
    packing,
    sharding,
    simhash,
    substrings,
    toxicity,
    urls,
)

#: Hosts and path beginnings with a fixed verdict.
URL_RULES = (
    urls.Rule("allow", "org/"),
    urls.Rule("block", "example.org/es/"),
    urls.Rule("block", "example.org/en/1"),
    urls.Rule("allow", "com/fr/"),
    urls.Rule("block", "com/de/"),
)
#: Expected grade from which a document counts as toxic.
TOXIC = 0.5


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and group of every document."""
    groups = simhash.group_near_duplicates(_read(spark, tables_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding."""
    return embeddings.link_similar(_read(spark, tables_dir, "embeddings"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return urls.judge(_read(spark, tables_dir, "pages"), URL_RULES)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    documents = _read(spark, tables_dir, "documents").select("doc_id", "text")
    rows = decontaminate.find_passages(documents, _read(spark, tables_dir, "benchmark")).select("doc_id", "found.*")
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return rows.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest",
        "longest_start",
        "longest_item",
    )


def formatted_conversations(messages: DataFrame) -> DataFrame:
    """Format messages (conv_id, turn, role, text) for training and sum up each conversation as read back."""
    parts = messages.select("conv_id", "turn", "role", chat.text_part(F.col("text")).alias("parts"))
    return chat.digest_conversations(chat.format_turns(parts))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.Severity:
    """Fit on labels that tell toxic documents (1) from others (0)."""
    return toxicity.fit_severity(documents, labels.select("doc_id", F.col("toxic").alias("grade")))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected toxicity grade of every document."""
    documents = _read(spark, tables_dir, "documents")
    model = toxicity_model(documents, _read(spark, tables_dir, "labels"))
    scored = documents.select("doc_id", model.column(spark, F.col("text")).alias("severity"))
    return scored.withColumn("toxic", F.col("severity") >= TOXIC)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the training mix takes of every document, in the order in which they are first due."""
    documents = _read(spark, tables_dir, "documents")
    sized = documents.select("doc_id", "source", mixing.words(F.col("text")).alias("size"))
    mixed = mixing.mix(sized, F.col("size")).select("doc_id", "mix.*")
    taken = (F.col("size") * F.col("copies")).alias("taken")
    first = F.try_element_at("times", F.lit(1)).alias("first_due")
    return mixed.select("doc_id", "size", "source_size", "target", taken, first).orderBy(F.col("first_due").asc_nulls_last(), "doc_id")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document; all shards hold about the same bytes."""
    text = F.col("text")
    slim = _read(spark, tables_dir, "documents").select(
        "doc_id",
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        sharding.stored_bytes(text).alias("bytes"),
        sharding.text_key(text).alias("key"),
    )
    placed = sharding.shard(slim, F.col("bytes"), F.col("key"))
    return placed.select(
        "doc_id",
        "place.size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "place.shard",
        F.col("place.slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat an earlier one, and a digest of the rest."""
    found = substrings.remove_repeats(_read(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document that repeat an earlier one."""
    return lines.line_counts(_read(spark, tables_dir, "documents"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every embedding with 64 usable components, its distance, and a digest of the centroid."""
    found = clustering.with_inertia(clustering.cluster(_read(spark, tables_dir, "embeddings")))
    digest = F.sha2(F.array_join(F.transform("centroid", lambda x: x.cast("string")), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def token_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    documents = _read(spark, tables_dir, "documents")
    return alignment.align_tokens(documents, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model").documents


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where the pieces of every document lie in training sequences of 1,024 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = packing.pack(_read(spark, tables_dir, "documents"), f"{folder}/byte_bpe_50k.json")
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source"
    )
