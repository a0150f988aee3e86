"""Ranked search of texts by words, the terms of the index divided among owners that a query visits in turn.

1. Index. Each block of documents lists its terms, and each owner holds the postings of its terms: those that
   are rare in the block, less rare and frequent ones.
2. Bundles. Items travel in bundles. For each block a bundle looks up where its terms lie, then passes the
   owners one after the other. Each adds integer contributions to the scores that the bundle carries, which
   are kept for documents with a score only. As rare terms come first, they stay few for long.
3. Selection. Behind the last owner a bundle keeps the best documents of its block for each item, and the
   best of all blocks are ranked.

A block is bounded in text and documents, and a bundle in items, so that no task grows with the tables.
Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fencepost.llm.batches import text_slices
from fencepost.llm.components import stored
from fencepost.llm.shingles import word_hashes

#: Bytes of text in a block (at most one Arrow batch of documents), and items in a bundle.
BLOCK_BYTES, BUNDLE_ITEMS = 8_000_000, 256
#: An owner's terms stand in fewer than this share of a block's documents; the last owner has the others.
SHARES = (0.01, 0.1)
OWNERS = [f"owner_{i}" for i in range(len(SHARES) + 1)]
#: Copies of the bundles, so that blocks meet them in many tasks.
COPIES = 64

#: ASCII characters other than letters and digits stand between terms.
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

INDEX_SQL = "block long, documents long, words long, doc_ids binary, lengths binary, terms binary, frequencies binary, " + ", ".join(f"{o} binary" for o in OWNERS)
#: A bundle on its way: each of its entries is a term of an item, with the term's owner and place there.
BUNDLE_SQL = "block long, bundle long, item_ids binary, entries binary, doc_ids binary, norms binary, cells binary, scores binary"
ENTRY = np.dtype([("item", "<i4"), ("owner", "<i4"), ("start", "<i8"), ("end", "<i8"), ("weight", "<i8")])
FOUND_SQL = "item_id long, doc_id long, score long"


def _index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block: its documents, its terms with the number of documents that hold them, and the owners' postings."""
    block = TaskContext.get().partitionId() << 32
    for batch in text_slices(batches, BLOCK_BYTES):
        words, before = word_hashes([(text or "").encode() for text in batch["text"].to_pylist()], BETWEEN)
        lengths, n = np.diff(before), batch.num_rows
        terms, place = np.unique(words, return_inverse=True)
        cells, times = np.unique(place * n + np.repeat(np.arange(n), lengths), return_counts=True)
        frequencies = np.bincount(cells // n, minlength=len(terms))
        owner = _owners(frequencies, n)[cells // n]
        postings = [np.stack([(cells % n)[owner == i], times[owner == i]]).astype("<u4") for i in range(len(OWNERS))]
        arrays = [batch["doc_id"].to_numpy().astype("<i8"), lengths.astype("<i8"), terms, frequencies.astype("<i8"), *postings]
        row = [block, int((lengths > 0).sum()), int(lengths.sum()), *(a.tobytes() for a in arrays)]
        yield pa.record_batch([pa.array([v]) for v in row], [field.split()[0] for field in INDEX_SQL.split(", ")])
        block += 1


def _owners(frequencies: np.ndarray, documents: int) -> np.ndarray:
    return np.searchsorted(np.array(SHARES) * documents, frequencies, side="right")


def _item_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, before = word_hashes([(text or "").encode() for text in batch["text"].to_pylist()], BETWEEN)
        ids = np.repeat(batch["item_id"].to_numpy(), np.diff(before))
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(words.view(np.int64))], ["item_id", "term"])


def _frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for terms, frequencies in zip(batch["terms"].to_pylist(), batch["frequencies"].to_pylist(), strict=True):
            yield pa.record_batch([pa.array(np.frombuffer(terms, "<i8")), pa.array(np.frombuffer(frequencies, "<i8"))], ["term", "documents"])


def _row(values: tuple) -> pa.Table:
    return pa.table({field.split()[0]: [v] for field, v in zip(BUNDLE_SQL.split(", "), values, strict=True)})


def _depart(documents: int, words: int):
    """Look up the places of a bundle's terms in one block."""

    def depart(key: tuple, bundle: pa.Table, block: pa.Table) -> pa.Table:
        terms, frequencies, lengths = (np.frombuffer(block[name][0].as_py(), "<i8") for name in ("terms", "frequencies", "lengths"))
        own = pa.concat_arrays(bundle["terms"].chunks).flatten()
        ids, term, weight = (own.field(name).to_numpy() for name in ("item_id", "term", "weight"))
        item_ids, item = np.unique(ids, return_inverse=True)
        place = np.searchsorted(terms.view("<u8"), term.view("<u8"))
        there = place < len(terms)
        there[there] = terms[place[there]] == term[there]
        owner, ends = _owners(frequencies, len(lengths)), np.empty(len(terms), np.int64)
        for i in range(len(OWNERS)):
            ends[owner == i] = np.cumsum(frequencies[owner == i])
        entries = np.empty(int(there.sum()), ENTRY)
        place = place[there]
        for name, values in (("item", item[there]), ("owner", owner[place]), ("start", (ends - frequencies)[place]), ("end", ends[place]), ("weight", weight[there])):
            entries[name] = values
        norms = 50 + 50 * lengths * documents // words
        return _row((*(k.as_py() for k in key), item_ids.tobytes(), entries.tobytes(), block["doc_ids"][0].as_py(), norms.tobytes(), b"", b""))

    return depart


def _visit(owner: int, limit: int):
    """Add the contributions of one owner's terms; behind the last owner, keep the best documents."""

    def visit(key: tuple, bundle: pa.Table, postings: pa.Table) -> pa.Table:
        item_ids, entries, doc_ids, norms, cells, before = (bundle[name][0].as_py() for name in ("item_ids", "entries", "doc_ids", "norms", "cells", "scores"))
        items, norm = np.frombuffer(item_ids, "<i8"), np.frombuffer(norms, "<i8")
        scores = np.zeros((len(items), len(norm)), np.int64)
        scores.reshape(-1)[np.frombuffer(cells, "<u4")] = np.frombuffer(before, "<i8")
        places, times = np.frombuffer(postings[OWNERS[owner]][0].as_py(), "<u4").reshape(2, -1).astype(np.int64)
        parts = 1_000_000_000 * times // (1000 * times + 20 * norm[places])
        own = np.frombuffer(entries, ENTRY)
        for item, _, start, end, weight in own[own["owner"] == owner].tolist():
            scores[item, places[start:end]] += weight * parts[start:end]
        if owner < len(OWNERS) - 1:
            cells = np.flatnonzero(scores)
            return _row((*(k.as_py() for k in key), item_ids, entries, doc_ids, norms, cells.astype("<u4").tobytes(), scores.reshape(-1)[cells].tobytes()))
        documents, found = np.frombuffer(doc_ids, "<i8"), []
        for item, row in zip(items.tolist(), scores, strict=True):
            best = np.flatnonzero(row > 0)
            best = best[np.lexsort((documents[best], -row[best]))[:limit]]
            found.append((np.full(len(best), item), documents[best], row[best]))
        return pa.table([pa.array(np.concatenate(column), pa.int64()) for column in zip(*found, strict=True)], ["item_id", "doc_id", "score"])

    return visit


def rank_documents(documents: DataFrame, items: DataFrame, limit: int = 50) -> DataFrame:
    """The `limit` best documents of `documents` (doc_id, text) for each of `items` (item_id, text).

    Terms are runs of letters, digits and characters beyond ASCII, with A to Z in lower case. A term that stands
    in few documents weighs more, and a document gains less from each repetition and from being long; the
    score is a whole number. Returns item_id, rank (from 1), doc_id and score, documents of one score by doc_id.
    Documents without a common term are not returned. Rows without doc_id or item_id are left out. Items with one
    item_id count as one text; repeated documents each have a rank. Null and empty texts have no terms. Other
    columns are ignored; an empty table gives no rows.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    index = stored(texts.mapInArrow(_index, INDEX_SQL), "index")
    n, words = index.agg(F.sum("documents"), F.sum("words")).first()
    if not n:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")

    asked = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id is not null")
    asked = asked.mapInArrow(_item_terms, "item_id long, term long").distinct()
    counts = index.select("terms", "frequencies").mapInArrow(_frequencies, "term long, documents long")
    counts = counts.join(asked.select("term").distinct(), "term").groupBy("term").agg(F.sum("documents").alias("documents"))
    weight = F.floor(1000 * F.log((2 * F.lit(n) + 2) / (2 * F.col("documents") + 1)))
    weighted = asked.join(counts, "term").select("item_id", "term", weight.alias("weight"))
    bundles = -(-weighted.select("item_id").distinct().count() // BUNDLE_ITEMS)
    if not bundles:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    weighted = weighted.groupBy(F.pmod(F.xxhash64("item_id"), F.lit(bundles)).alias("bundle"))
    bundled = weighted.agg(F.collect_list(F.struct("item_id", "term", "weight")).alias("terms"))
    bundled = stored(bundled.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1)))), "bundles")

    def each_bundle(part: DataFrame) -> DataFrame:
        part = part.select(*(F.col(c).alias(c) for c in part.columns))  # columns of their own, as both sides come from the index
        return part.withColumn("bundle", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(bundles - 1).cast("long"))))

    def meet(travelling: DataFrame, part: DataFrame, function, schema: str) -> DataFrame:
        return travelling.groupBy("block", "bundle").cogroup(each_bundle(part).groupBy("block", "bundle")).applyInArrow(function, schema)

    blocks = each_bundle(index.select("block")).withColumn("copy", F.pmod(F.xxhash64("block"), F.lit(COPIES)).cast("int"))
    travelling = meet(blocks.join(bundled, ["bundle", "copy"]).select("block", "bundle", "terms"), index.select("block", "doc_ids", "lengths", "terms", "frequencies"), _depart(n, words), BUNDLE_SQL)
    for i, owner in enumerate(OWNERS):
        travelling = meet(travelling, index.select("block", owner), _visit(i, limit), FOUND_SQL if owner == OWNERS[-1] else BUNDLE_SQL)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return travelling.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit).select("item_id", "rank", "doc_id", "score")
