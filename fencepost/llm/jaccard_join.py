"""Exact similarity join of texts by the Jaccard similarity of their word shingles.

Two sets can only reach the threshold if they share a shingle among the first ones of each, in any order
that all sets have in common. Rare shingles come first here, so the lists of an index from shingle to
sets stay short, and texts that share no more than a common passage never meet.

1. Counting. Blocks of documents send their shingles to parts of the hash range, which return those
   that several documents have. Documents with too few of them can't have a partner and are settled.
2. Index. Each remaining distinct set is listed under its first shingles with its size and the
   shingle's position. Both bound the size of a partner, so blocks of a list with other sizes are skipped.
3. Answers from similar sets. On each list the set with the fewest shingles of its own is compared with
   all others first. Sets that it links have one answer; only pairs across answers are compared after that.

All pairs that are left out are below the threshold or in one component already, so no link is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fencepost.llm.batches import text_slices
from fencepost.llm.components import components, stored, without_rows
from fencepost.llm.shingles import shingle_sets

#: Bytes of text whose shingles a block holds, and bytes of text for each part of the hash range.
BLOCK_BYTES, PART_BYTES = 6_000_000, 24_000_000
#: Bytes of text cut into shingles at once: temporary arrays take many times as much.
TEXT_BYTES = 1_000_000
#: At least 2**8 parts: with 32 further bits, shingles are told apart by 40 bits or more.
LEAST_PART_BITS = 8

COUNTED = pa.schema([("place", pa.int64()), ("block", pa.int64()), ("part", pa.int64()), ("rows", pa.binary()), ("keys", pa.binary()), ("counts", pa.binary())])
COUNTED_SQL = "place long, block long, part long, rows binary, keys binary, counts binary"
SETS_SQL = "doc_id long, n_shingles long, set_key binary, shingles binary"


def _record(values: tuple, schema: pa.Schema = COUNTED) -> pa.RecordBatch:
    return pa.record_batch([pa.array([v], f.type) for v, f in zip(values, schema, strict=True)], schema=schema)


def _blocks(part_bits: int, size: int):
    """Shingles of documents, as one row per block and part; a further row (part -1) lists the block's documents."""

    def block_rows(block: int, ids: list, sets: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        sizes = np.array([len(s) for s in sets], "<i8")
        digests = [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else bytes(16) for s in sets]
        known = np.array([i is not None for i in ids], "<i8")
        about = np.stack([np.array([i or 0 for i in ids], "<i8"), known, sizes])
        yield _record((-1 - block, block, -1, about.tobytes(), b"".join(digests), None))
        shingles, rows = np.concatenate(sets), np.repeat(np.arange(len(sets), dtype="<i4"), sizes)
        sets.clear()
        parts = (shingles >> np.uint64(64 - part_bits)).astype(np.uint16 if part_bits <= 16 else np.int64)
        order = np.argsort(parts, kind="stable")
        keys, rows = (shingles >> np.uint64(32 - part_bits)).astype("<u4")[order], rows[order]
        found, starts, lengths = np.unique(parts[order], return_index=True, return_counts=True)
        del shingles, parts, order
        for part, start, end in zip(found.tolist(), starts.tolist(), (starts + lengths).tolist(), strict=True):
            yield _record((part, block, part, rows[start:end].tobytes(), keys[start:end].tobytes(), None))

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = TaskContext.get().partitionId() << 32, 0
        ids: list = []
        sets: list[np.ndarray] = []
        for batch in text_slices(batches, TEXT_BYTES):
            texts = [(text or "").encode() for text in batch["text"].to_pylist()]
            ids += batch["doc_id"].to_pylist()
            sets += shingle_sets(texts, size)
            held += sum(map(len, texts))
            if held >= BLOCK_BYTES:
                yield from block_rows(block, ids, sets)
                block, held, ids, sets = block + 1, 0, [], []
        if ids:
            yield from block_rows(block, ids, sets)

    return blocks


def _shared(table: pa.Table) -> pa.Table:
    """Of one part's shingles, those that several documents have, for each block, with their numbers of documents."""
    if table["part"][0].as_py() < 0:
        return table
    keys = [np.frombuffer(k, "<u4") for k in table["keys"].to_pylist()]
    every = np.concatenate(keys)
    order = np.argsort(every, kind="stable")
    ordered = every[order]
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    lengths = np.diff(np.append(starts, len(ordered)))
    counts = np.empty(len(every), "<u4")
    counts[order] = np.repeat(lengths, lengths)
    out, start = [], 0
    for block, rows, own in zip(table["block"].to_pylist(), table["rows"].to_pylist(), keys, strict=True):
        n = counts[start : start + len(own)]
        start += len(own)
        several = n > 1
        if several.any():
            part = table["part"][0].as_py()
            out.append(_record((part, block, part, np.frombuffer(rows, "<i4")[several].tobytes(), own[several].tobytes(), n[several].tobytes())))
    return pa.Table.from_batches(out, COUNTED)


def _documents(percent: int):
    """One row per document of a block; shingles only where enough are shared for a partner, the rarest first."""

    def documents(table: pa.Table) -> pa.Table:
        rows, shingles, counts = [], [], []
        for part, row, key, count in zip(*(table[name].to_pylist() for name in ("part", "rows", "keys", "counts")), strict=True):
            if part < 0:
                (ids, known, sizes), digests = np.frombuffer(row, "<i8").reshape(3, -1), key
            else:
                rows.append(np.frombuffer(row, "<i4"))
                shingles.append(np.frombuffer(key, "<u4").astype("<i8") | part << 32)
                counts.append(np.frombuffer(count, "<u4"))
        own = np.zeros(len(ids), np.int64)
        cut: list[np.ndarray] = []
        if rows:
            row, shingle = np.concatenate(rows), np.concatenate(shingles)
            own = np.bincount(row, minlength=len(ids))
            cut = np.split(shingle[np.lexsort((shingle, np.concatenate(counts), row))], np.cumsum(own)[:-1])
        possible = (100 * own >= percent * sizes) & (sizes > 0) & (known > 0)
        kept = [cut[i].tobytes() if may else None for i, may in enumerate(possible.tolist())]
        keys = [digests[16 * i : 16 * i + 16] if n else int(ids[i]).to_bytes(8, "little", signed=True) for i, n in enumerate(sizes.tolist())]
        columns = [pa.array(ids, mask=known == 0), pa.array(sizes), pa.array(keys, pa.binary()), pa.array(kept, pa.binary())]
        return pa.table(columns, ["doc_id", "n_shingles", "set_key", "shingles"])

    return documents


def _postings(percent: int):
    """The index entries of sets: those positions at which a partner of some size is still possible."""

    def postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list[np.ndarray]] = [[np.empty(0, np.int64)] for _ in range(5)]
            for set_id, n, shingles in zip(*(batch[name].to_pylist() for name in ("set_id", "n_shingles", "shingles")), strict=True):
                own = np.frombuffer(shingles, "<i8")
                alone = n - len(own)  # shingles that no other document has come first
                position = np.arange(alone, n)
                # a partner of m shingles needs percent * m <= reach
                reach = 100 * n - (100 + percent) * position
                use = reach >= percent * -(-percent * n // 100)
                k = int(use.sum())
                for column, values in zip(columns, (own[use], np.full(k, set_id), np.full(k, n), reach[use], np.full(k, alone)), strict=True):
                    column.append(values)
            yield pa.record_batch([pa.array(np.concatenate(c), pa.int64()) for c in columns], ["shingle", "set_id", "n", "reach", "alone"])

    return postings


def _compare(percent: int):
    """Those pairs of sets that reach the threshold."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b, n in zip(batch["a_shingles"], batch["b_shingles"], batch["n"].to_pylist(), strict=True):
                common = np.intersect1d(np.frombuffer(a.as_buffer(), "<i8"), np.frombuffer(b.as_buffer(), "<i8"), assume_unique=True)
                linked.append((100 + percent) * len(common) >= percent * n)
            yield pa.record_batch([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return compare


def similar_texts(documents: DataFrame, percent: int = 75, size: int = 5) -> DataFrame:
    """Link texts of `documents` (doc_id, text) whose shingle sets have a Jaccard similarity of `percent` % or more.

    Returns one row per document: doc_id, n_shingles (the size of its set of `size`-word shingles) and
    component_id (the smallest doc_id that links lead to, its own included). Null, empty and white texts
    have no shingles and no links. Rows without doc_id have no links and no component. Repeated rows each
    have a row. Other columns are ignored; an empty table gives no rows. The input is read twice and must
    come in the same order if a task runs again, as stored tables do.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    part_bits = max(LEAST_PART_BITS, math.ceil(math.log2(max(1, total / PART_BYTES))))
    counted = texts.mapInArrow(_blocks(part_bits, size), COUNTED_SQL).groupBy("place").applyInArrow(_shared, COUNTED_SQL)
    every = stored(counted.groupBy("block").applyInArrow(_documents(percent), SETS_SQL), "shingle-sets")

    # one set for all documents that have the same
    may_link = every.where("shingles is not null")
    sets = may_link.groupBy("set_key").agg(F.min("doc_id").alias("set_id"), F.first("n_shingles").alias("n_shingles"), F.first("shingles").alias("shingles"))
    sets = stored(sets, "distinct-sets")
    index = stored(sets.mapInArrow(_postings(percent), "shingle long, set_id long, n long, reach long, alone long"), "index")

    def linked(pairs: DataFrame) -> DataFrame:
        side = lambda name: sets.select(F.col("set_id").alias(name), F.col("shingles").alias(f"{name}_shingles"))
        return pairs.distinct().join(side("a"), "a").join(side("b"), "b").mapInArrow(_compare(percent), "a long, b long")

    def pairs(left: DataFrame, right: DataFrame, on: list[str], *apart: F.Column) -> DataFrame:
        """Pairs of sets on common lists, each of which the other's position leaves possible."""
        possible = (percent * F.col("x.n") <= F.col("y.reach")) & (percent * F.col("y.n") <= F.col("x.reach"))
        for condition in apart:
            possible &= condition
        for name in on:
            possible &= F.col(f"x.{name}") == F.col(f"y.{name}")
        ids = F.col("x.set_id"), F.col("y.set_id")
        return left.alias("x").join(right.alias("y"), possible).select(F.least(*ids).alias("a"), F.greatest(*ids).alias("b"), (F.col("x.n") + F.col("y.n")).alias("n"))

    # the set with the fewest shingles of its own stands for its list
    first = F.min(F.struct((F.col("alone") / F.col("n")).alias("share"), "set_id", "n", "reach")).alias("first")
    heads = index.groupBy("shingle").agg(first, F.count(F.lit(1)).alias("length")).where("length > 1").select("shingle", "first.*")
    near = components(linked(pairs(index, heads, ["shingle"], F.col("x.set_id") != F.col("y.set_id"))))
    near = stored(near.toDF("set_id", "answer"), "answers")

    # lists whose sets have more than one answer; a partner at least as large is in the same class of sizes or the next
    answered = index.join(near, "set_id", "left").withColumn("answer", F.coalesce("answer", "set_id"))
    open_lists = answered.groupBy("shingle").agg(F.min("answer").alias("low"), F.max("answer").alias("high")).where("low != high").select("shingle")
    step = math.log(100 / percent) if percent < 100 else 1.0
    size_class = lambda n: F.floor(F.log(n) / step)
    listed = answered.join(open_lists, "shingle", "left_semi").withColumn("class", size_class(F.col("n")))
    seeking = listed.withColumn("class", F.explode(F.sequence(F.col("class"), size_class(F.greatest(F.col("reach") / percent, F.col("n"))))))
    larger = F.struct("x.n", "x.set_id") < F.struct("y.n", "y.set_id")
    across = linked(pairs(seeking, listed, ["shingle", "class"], F.col("x.answer") != F.col("y.answer"), larger))

    # links across answers join whole answers
    def answer(name: str) -> DataFrame:
        return near.select(F.col("set_id").alias(name), F.col("answer").alias(f"{name}_answer"))

    joined = across.join(answer("a"), "a", "left").join(answer("b"), "b", "left")
    merged = components(joined.select(F.coalesce("a_answer", "a").alias("a"), F.coalesce("b_answer", "b").alias("b")))
    merged = merged.toDF("answer", "component_id")
    settled = sets.select("set_key", "set_id").join(near, "set_id", "left").withColumn("answer", F.coalesce("answer", "set_id"))
    settled = settled.join(merged, "answer", "left").select("set_key", F.coalesce("component_id", "answer").alias("component_id"))
    out = every.drop("shingles").join(settled, "set_key", "left")
    return out.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def drop_similar_texts(documents: DataFrame, percent: int = 75, size: int = 5) -> DataFrame:
    """`documents` with the first row of each linked group. Rows without words are linked with nothing and stay."""
    return without_rows(documents, lambda rows: similar_texts(rows, percent, size).where("component_id != doc_id"))
