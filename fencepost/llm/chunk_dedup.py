"""Exact deduplication by chunk recipes.

A text without its white space is cut into chunks at sentence ends, so that the cuts follow from the
content around them. Each chunk gets a short identifier, which is verified: distinct chunks are compared
by content, and chunks that share a hash are told apart. A text's recipe is the ordered list of its
chunk identifiers, and texts are equal when their recipes are. Contents are moved once per distinct
chunk and task; long documents never travel as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fencepost.llm.components import stored, without_rows

#: Characters deleted before texts are compared.
WHITE = " \t\n\v\f\r"
#: A chunk ends at the first sentence end after so many characters, and at the larger length at the latest.
SHORTEST, LONGEST = 512, 4096
CHUNK = rf"(?s).{{{SHORTEST - 1},{LONGEST - 1}}}?[.!?;:。！？]|.{{1,{LONGEST}}}"


def without_white_space(text: Column) -> Column:
    """The text without space, tab, line feed, vertical tab, form feed and carriage return; null counts as empty."""
    out = F.coalesce(text.cast("string"), F.lit(""))
    for white in WHITE:
        out = F.replace(out, F.lit(white), F.lit(""))
    return out


def recipes(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_chars (of the original text), text_sha256 (of the normalised text) and its recipe.

    The recipe holds the hashes of the text's chunks. Where different chunks share a hash, the recipe
    names them by their SHA-256 as well.
    """
    cut = documents.select(
        F.col("doc_id").cast("long"),
        F.length(F.coalesce(F.col("text").cast("string"), F.lit(""))).cast("long").alias("n_chars"),
        without_white_space(F.col("text")).alias("normal"),
    ).withColumn("chunks", F.regexp_extract_all("normal", F.lit(CHUNK), F.lit(0)))
    plain = cut.select("doc_id", "n_chars", F.sha2("normal", 256).alias("text_sha256"), F.transform("chunks", lambda chunk: F.xxhash64(chunk)).alias("recipe"))
    distinct = cut.select(F.explode("chunks").alias("chunk")).select("chunk", F.xxhash64("chunk").alias("hash")).distinct()
    shared = stored(distinct.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash"), "shared-hashes")
    if shared.isEmpty():  # nearly always
        return stored(plain.withColumn("told", F.lit(None).cast("array<struct<place: int, name: binary>>")), "recipes")
    told = (
        cut.select("doc_id", F.posexplode("chunks").alias("place", "chunk"))
        .select("doc_id", "place", F.unhex(F.sha2("chunk", 256)).alias("name"), F.xxhash64("chunk").alias("hash"))
        .join(shared, "hash", "left_semi")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set(F.struct("place", "name"))).alias("told"))
    )
    return stored(plain.join(told, "doc_id", "left"), "recipes")


def mark_exact_copies(documents: DataFrame) -> DataFrame:
    """Find texts of `documents` (doc_id, text) that are equal apart from white space.

    Returns one row per document: doc_id, keep_id, group_size, kept and text_sha256. Of equal texts the
    one with the most characters stays, then the smallest doc_id (a missing doc_id comes last). Null
    texts equal empty ones. Repeated rows count each towards group_size, and all rows with the kept
    doc_id are marked kept. Other columns are ignored; an empty table gives no rows.
    """
    found = recipes(documents)
    same = ["recipe", "told"]
    first = F.min_by("doc_id", F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id")))
    groups = found.groupBy(*same).agg(first.alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    rows, groups = found.alias("rows"), groups.alias("groups")
    joined = rows.join(groups, (F.col("rows.recipe") == F.col("groups.recipe")) & F.col("rows.told").eqNullSafe(F.col("groups.told")))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return joined.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def drop_exact_copies(documents: DataFrame) -> DataFrame:
    """`documents` with one row of each group of texts that are equal apart from white space.

    The row with the most characters stays, then the first. Rows without text count as empty ones.
    """
    return without_rows(documents, lambda rows: mark_exact_copies(rows).where("not kept"))
