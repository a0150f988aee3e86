"""The corpus pipeline: a table of documents in, packed training sequences out.

Each stage takes (spark, docs, tables_dir) and works on all documents that the one before it kept. The
first four return documents with their columns as they were; the last returns the pieces of sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fencepost.llm.chunk_dedup import drop_exact_copies
from fencepost.llm.components import stored
from fencepost.llm.decontamination import drop_contaminated
from fencepost.llm.jaccard_join import drop_similar_texts
from fencepost.llm.language_id import keep_identified, train_on
from fencepost.llm.packing import pack_documents
from fencepost.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose language can be told, by a network trained on their labels."""
    return keep_identified(docs, train_on(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of the documents that are equal apart from white space."""
    return drop_exact_copies(docs)


def remove_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group linked by the similarity of their shingles."""
    return drop_similar_texts(docs)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that hold no item of the benchmark."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut and arrange the token ids of all documents into full sequences."""
    return pack_documents(docs)


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", remove_exact_copies),
    ("similarity join", remove_similar),
    ("benchmark decontamination", remove_benchmark_items),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`, storing what each one keeps for the next."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), "documents")
    return STAGES[-1][1](spark, docs, tables_dir)
