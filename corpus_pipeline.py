"""A training corpus from raw documents, in five stages.

Toxic documents go, then exact copies, then near copies; the rest is mixed to target weights
of its sources and packed into sequences. Each stage reads what the one before it wrote, so
a stage that fails can be run again alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from finstat.llm import exact_dedup, mixing, near_dedup, packing, toxicity
from finstat.llm.common import read_table
from finstat.sources.store import checkpoint_root


def toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, does not reject."""
    model = toxicity.fit(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return exact_dedup.drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.drop_near_copies(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return mixing.mix_documents(docs)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their places in training sequences."""
    return packing.pack_documents(docs, packing.vocabulary_path())


STAGES = [
    ("toxicity", toxic_documents),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("source mix", source_mix),
    ("sequences", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; the stages' tables go to a new folder
    under the session's checkpoint folder."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    docs = read_table(spark, sf_dir, "documents")
    for i, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{i}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
