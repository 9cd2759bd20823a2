"""From raw documents to packed training sequences, stage by stage.

Every stage works on all documents that the one before it kept. Its result is
written to the shared working folder and read again, so a stage that fails can
be run again alone and never repeats earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.llm.common import stored
from flightlens.llm.exact_dedup import drop_exact_duplicates
from flightlens.llm.jobs import tokenizer_file
from flightlens.llm.mixing import take_mix
from flightlens.llm.near_duplicates import drop_near_duplicates
from flightlens.llm.packing import pack_corpus
from flightlens.llm.quality import drop_low_quality
from flightlens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return drop_low_quality(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each different text."""
    return drop_exact_duplicates(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group that shares four fifths of its five-word shingles."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources take them."""
    return take_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 1024 token ids."""
    return pack_corpus(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", keep_distinct),
    ("near duplicates", keep_dissimilar),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder; returns the sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
