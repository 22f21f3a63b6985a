"""From raw documents to packed training sequences, in five stages.

Every stage gets the documents that the one before kept.  Its result is written
as Parquet and read back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from crowdpulse.llm.common import stored
from crowdpulse.llm.exact_copies import drop_copies
from crowdpulse.llm.language import keep_identified
from crowdpulse.llm.packing import pack_documents
from crowdpulse.llm.simhash import drop_near_copies
from crowdpulse.llm.source_mix import mixed_documents
from crowdpulse.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in no language."""
    return keep_identified(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with fingerprints at most 2 bits apart."""
    return drop_near_copies(docs, shingle=3, distance=2)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document its place in sequences of 4096 tokens."""
    # Executors still hold what earlier stages left, so this one goes by small steps.
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
                          cached_words=100_000, batch_rows=1000)


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", remove_exact_copies),
    ("near deduplication", remove_near_copies),
    ("source mixing", mix_to_weights),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
