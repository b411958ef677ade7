"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before it kept, is written as
Parquet in the shared checkpoint folder, and read again by the next: a lost
executor never repeats more than one stage. ``doc_id`` identifies a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.decontaminate import WINDOW, benchmark_overlap, words
from tickflow.llm.exact_dedup import exact_duplicates
from tickflow.llm.language_id import keep_identified, learn_profiles
from tickflow.llm.near_dedup import near_duplicates
from tickflow.llm.subword_codec import encode_documents, model_file
from tickflow.llm.tables import benchmark, documents, drop_documents, held_out
from tickflow.session import stage_table


def identify(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without any letter, in which no language can be recognised."""
    return keep_identified(docs, learn_profiles(docs.where(~held_out(docs["doc_id"], 3, 1))))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents with equal texts, keep the one with the smallest id."""
    return drop_documents(docs, exact_duplicates(docs).where(~F.col("doc_id").eqNullSafe(F.col("keep_id"))))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id."""
    return drop_documents(docs, near_duplicates(docs).where("not kept"))


def decontaminate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that repeat ten or more consecutive words of a benchmark item.

    Shorter items drop nothing: a word like "yes" says nothing about where a text is from.
    """
    items = benchmark(spark, root)
    items = items.where(F.size(words(F.coalesce(items["text"], F.lit("")))) >= WINDOW)
    return drop_documents(docs, benchmark_overlap(docs, items).where("contaminated"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the subword ids of each text."""
    return encode_documents(docs, model_file())


STAGES = [
    ("language", identify),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("decontamination", decontaminate),
    ("subwords", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table below ``root``."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, root), "corpus", name.replace(" ", "_"))
    return docs
