"""A document corpus made ready for language-model training, stage by stage.

``run(spark, tables)`` takes the ``documents`` table through STAGES: toxic
documents go, one document of each near-duplicate group stays, passages that
an earlier document holds are cut, the sources are mixed to their target weights, and
the rest is packed into training rows.  Each stage works on all that the one
before it kept; its result is written as Parquet and read again before the next starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.llm import queries
from caseflow.sinks.files import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the toxicity lexicon accepts."""
    return queries.accepted_texts(spark, docs, tables)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group with near-equal SimHash fingerprints."""
    return queries.one_of_each_group(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without the passages of earlier ones."""
    return queries.first_passages(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return queries.mixed_texts(docs)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents' tokens in training rows: ``ids`` of each row, and the ``pieces`` of documents in it."""
    return queries.pack_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash near-dedup", drop_near_duplicates),
    ("substring dedup", drop_repeated_passages),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents in folder ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), f"corpus/{name.replace(' ', '-')}")
    return docs
