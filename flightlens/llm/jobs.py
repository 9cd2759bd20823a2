"""Runnable corpus jobs: each takes (spark, data folder) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm import (exact_dedup, fingerprints, language_id, line_dedup, mixing, near_duplicates, packing, quality,
                            ranked_search, sharding, token_files, toxicity)
from flightlens.llm.common import stored, text_or_empty
from flightlens.sources.sinks import fresh_dir
from flightlens.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, from which no model learns."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts, with the document that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out())
    prototypes = language_id.language_prototypes(docs.where("NOT held_out"))
    return (language_id.identify_languages(docs, prototypes)
            .select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score"))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and describe each document's ids."""
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path,
                                  tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.cut_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack_pieces(stored(pieces, "pack-pieces"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for each document and whether it is good enough to train on."""
    return quality.quality_scores(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document, learnt from the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~is_held_out()).select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs, labels)
    return (toxicity.toxicity_scores(docs, model)
            .select("doc_id", is_held_out().alias("held_out"), "score", "predicted"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and how alike they are."""
    return fingerprints.compare_with_edits(read_table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document, or an earlier place, has already."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents into forty shards of equal bytes, read them back and tell where each document lies."""
    path = fresh_dir(spark, "shards")
    sharding.write_shards(read_table(spark, data_dir, "documents"), path, shards=40)
    rows = sharding.read_shards(spark, path, "doc_id bigint, text string, size bigint, slot bigint, shard int")
    return rows.select("doc_id", "size", F.crc32(text_or_empty("text").cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
                       "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return ranked_search.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
