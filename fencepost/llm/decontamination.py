"""Benchmark items hidden in documents, found by MinHash containment search in size classes.

A short item is a tiny part of a long document, so their sets of shingles are hardly similar as wholes.
Items are therefore put into classes by size, and each document is cut into overlapping windows of each
class's width. A window that holds an item of its class is similar enough for their MinHash signatures
to meet with near certainty. Each meeting is verified by counting the item's shingles in the document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fencepost.llm.batches import text_slices
from fencepost.llm.components import without_rows
from fencepost.llm.shingles import shingle_runs, shingle_sets

#: Functions of a signature. A window of the right class shares at least a sixth of its shingles with an item
#: of which it holds three quarters, so that one of 48 minima meets in more than 99.98 % of cases.
FUNCTIONS = 48
#: Items searched for in one pass over the documents.
ITEMS = 20_000
MULTIPLIERS = np.random.default_rng(11).integers(1 << 62, 1 << 63, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class ItemIndex:
    """Signatures of items (id, distinct shingles) by size class."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.items = [(item_id, shingles) for item_id, shingles in items if len(shingles)]
        by_class = defaultdict(list)
        for i, (_, shingles) in enumerate(self.items):
            by_class[max(0, (len(shingles) - 1).bit_length())].append(i)
        #: width of a class: for each function the minima of its items in order, and the items they belong to
        self.classes = {1 << c: [self._minima(members, m) for m in MULTIPLIERS] for c, members in by_class.items()}

    def _minima(self, members: list[int], multiplier: np.uint64) -> tuple[np.ndarray, np.ndarray]:
        minima = np.array([(self.items[i][1] * multiplier).min() for i in members])
        order = np.argsort(minima)
        return minima[order], np.array(members)[order]

    def candidates(self, runs: list[np.ndarray]) -> Iterator[tuple[int, int]]:
        """Pairs of a text and an item that may be in it. runs: the shingles of each text in order."""
        every, lengths = np.concatenate(runs), np.array([len(run) for run in runs])
        first = np.cumsum(lengths) - lengths
        blocks = {}
        for width in self.classes:
            n = -(-lengths // width)
            owner = np.repeat(np.arange(len(runs)), n)
            within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            blocks[width] = owner, first[owner] + within * width
        found = set()
        if len(every):
            for k, multiplier in enumerate(MULTIPLIERS):
                values = every * multiplier
                for width, (owner, starts) in blocks.items():
                    low = np.minimum.reduceat(values, starts)
                    low[:-1] = np.where(owner[:-1] == owner[1:], np.minimum(low[:-1], low[1:]), low[:-1])
                    minima, members = self.classes[width][k]
                    left, right = np.searchsorted(minima, low), np.searchsorted(minima, low, side="right")
                    for i in np.flatnonzero(right > left).tolist():
                        found.update((int(owner[i]), int(item)) for item in members[left[i] : right[i]])
        yield from sorted(found)


def find_benchmark_items(documents: DataFrame, items: DataFrame, percent: int = 75, size: int = 5) -> DataFrame:
    """Find items of `items` (item_id, text) of which `documents` (doc_id, text) hold `percent` % of the shingles or more.

    Returns one row per document and item: doc_id, item_id, n_shared and n_shingles (distinct `size`-word
    shingles of the item in the document and in all). Items go to all tasks in blocks of at most ITEMS, each
    block in a pass of its own; documents don't move. Null and empty texts hold nothing and are in nothing;
    an item of fewer than `size` words is found only in texts that consist of it. Rows without item_id are
    left out. Repeated rows of documents each have their rows. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, item_id long, n_shared long, n_shingles long"

    def search(index: ItemIndex) -> DataFrame:
        def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                runs = shingle_runs([(text or "").encode() for text in batch["text"].to_pylist()], size)
                ids, rows = batch["doc_id"].to_pylist(), []
                for row, item in index.candidates(runs):
                    item_id, shingles = index.items[item]
                    shared = int(np.isin(shingles, runs[row]).sum())
                    if 100 * shared >= percent * len(shingles):
                        rows.append((ids[row], item_id, shared, len(shingles)))
                if rows:
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], ["doc_id", "item_id", "n_shared", "n_shingles"])

        return texts.mapInArrow(found, schema)

    wanted = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id is not null and text is not null").distinct()
    out = None
    for block in batched(wanted.toLocalIterator(), ITEMS):
        sets = shingle_sets([row.text.encode() for row in block], size)
        passed = search(ItemIndex([(row.item_id, shingles) for row, shingles in zip(block, sets, strict=True)]))
        out = passed if out is None else out.union(passed)
    return search(ItemIndex([])) if out is None else out


def drop_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """`documents` without the rows that hold a benchmark item. Rows without text stay."""
    return without_rows(documents, lambda rows: find_benchmark_items(rows, items))
