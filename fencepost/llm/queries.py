"""The corpus operators applied to whole tables: functions of (spark, tables_dir) returning a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fencepost.llm.chunk_dedup import mark_exact_copies
from fencepost.llm.decontamination import find_benchmark_items
from fencepost.llm.jaccard_join import similar_texts
from fencepost.llm.language_id import identify_languages, train_on
from fencepost.llm.line_dedup import drop_repeated_lines
from fencepost.llm.packing import pack_documents
from fencepost.llm.perspectives import rotate_perspectives
from fencepost.llm.ranked_search import rank_documents
from fencepost.llm.secret_scan import KINDS, PATTERNS, find_secrets
from fencepost.llm.secret_scan import samples as secret_samples
from fencepost.llm.secret_scan import train as train_secrets
from fencepost.llm.sketch_dedup import near_copies
from fencepost.llm.token_store import read_token_store, write_token_store
from fencepost.llm.toxicity import score_toxicity, train
from fencepost.session import work_dir
from fencepost.sources.tables import read_table


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 ids: where each piece lies, and a checksum of its ids."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents encoded into a token store and read back: where each document lies, and a checksum of its ids."""
    folder = work_dir(spark, "token-store") + "/tokens"
    write_token_store(read_table(spark, tables_dir, "documents"), folder)
    return read_token_store(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the copy that stays in its place, texts compared without white space."""
    return mark_exact_copies(read_table(spark, tables_dir, "documents"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that three or more documents share removed from all documents: counts, and a checksum of what is left."""
    kept = drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.75 or more between their five-word shingles."""
    return similar_texts(read_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 or more between their three-word shingles."""
    return near_copies(read_table(spark, tables_dir, "documents"))


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that rank highest for each benchmark item, by the words they share."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def fold(parts: int) -> Column:
    """A document's share of a split into `parts`, by the CRC-32 of its doc_id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled documents; `held_out` marks the others."""
    documents = read_table(spark, tables_dir, "documents")
    found = identify_languages(documents, train_on(documents.where(fold(5) != 0)))
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labels; `held_out` marks the other documents."""
    documents = read_table(spark, tables_dir, "documents")
    model = train(documents, read_table(spark, tables_dir, "labels").where(fold(3) != 1))
    found = score_toxicity(documents, model)
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "passages")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it is there."""
    return find_benchmark_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts and a checksum of the known forms, and the places of all that were found."""
    documents = read_table(spark, tables_dir, "documents")
    found = find_secrets(documents, train_secrets(secret_samples(documents)))
    names = F.array(*map(F.lit, KINDS))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")
    known = F.filter("spans", lambda s: s.kind < len(PATTERNS))
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation rendered for each of its participants as the assistant, with the places of their words."""
    return rotate_perspectives(read_table(spark, tables_dir, "conversations"))
