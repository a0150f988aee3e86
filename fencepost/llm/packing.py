"""Packing: token ids of documents cut and arranged into sequences of one length with next to no padding.

A document's ids are cut into full windows, and its remainder goes to a pool. From the pool each
sequence takes the longest remainder and then the multiset of other remainders that comes closest to
the window (minimum bin slack): a bitset holds every sum that the lengths can reach, and going back
through its steps gives the count of each length. The pattern found is used as often as the pool allows.
Sequences that the pool can't fill wait for more documents; at the end of a task's input one further
remainder is cut to fill each, so only a task's last sequence is padded.

Each task packs the documents it reads: there is no shuffle, and a task holds one pool of remainders.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fencepost.llm.batches import text_slices
from fencepost.llm.tokens import encoder, tokenizer_file

SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
#: Remainders gathered before a pool is packed.
POOL = 8192
ID_BYTES = 4


def closest_fill(counts: Mapping[int, int], capacity: int) -> dict[int, int]:
    """How many of each length to take so that their sum comes closest to capacity without exceeding it."""
    sums, steps, within = 1, [], (1 << capacity + 1) - 1
    for length in sorted(counts, reverse=True):
        left, copies = min(counts[length], capacity // length), 1
        while left > 0 and not sums >> capacity:
            copies = min(copies, left)
            reached = (sums | sums << length * copies) & within
            if reached != sums:
                steps.append((length, copies, sums))
            sums, left, copies = reached, left - copies, copies * 2
    total, taken = sums.bit_length() - 1, defaultdict(int)
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            taken[length] += copies
            total -= length * copies
    return dict(taken)


class Packer:
    """The pool of one task. A piece is (doc_id, start, doc_tokens, ids)."""

    def __init__(self, window: int, first_id: int):
        self.window, self.next_id = window, first_id
        self.pool: dict[int, list[tuple]] = defaultdict(list)
        self.waiting = 0

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        """Rows of the document's full windows; the rest goes to the pool."""
        width, total = self.window * ID_BYTES, len(ids) // ID_BYTES
        for start in range(0, len(ids), width):
            piece = (doc_id, start // ID_BYTES, total, ids[start : start + width])
            if len(piece[3]) == width:
                yield from self._sequence([piece])
            else:
                self.pool[len(piece[3]) // ID_BYTES].append(piece)
                self.waiting += 1

    def pack(self, last: bool = False) -> Iterator[tuple]:
        """Rows of the sequences that the pool fills; with `last`, of all that is left."""
        while self.pool:
            longest = max(self.pool)
            counts = {length: len(pieces) for length, pieces in self.pool.items()}
            counts[longest] -= 1
            pattern = closest_fill(counts, self.window - longest)
            pattern[longest] = pattern.get(longest, 0) + 1
            slack = self.window - sum(length * n for length, n in pattern.items())
            if slack and not last:
                return
            times = 1 if slack else min(len(self.pool[length]) // n for length, n in pattern.items())
            for _ in range(times):
                pieces = [self._take(length) for length, n in pattern.items() for _ in range(n)]
                if slack and self.pool:
                    pieces.append(self._cut(slack))
                yield from self._sequence(pieces)

    def _take(self, length: int) -> tuple:
        piece = self.pool[length].pop()
        if not self.pool[length]:
            del self.pool[length]
        self.waiting -= 1
        return piece

    def _cut(self, length: int) -> tuple:
        """The first ids of a remainder, which are all longer than the gap they didn't fit."""
        doc_id, start, total, ids = self._take(min(self.pool))
        rest = ids[length * ID_BYTES :]
        self.pool[len(rest) // ID_BYTES].append((doc_id, start + length, total, rest))
        self.waiting += 1
        return doc_id, start, total, ids[: length * ID_BYTES]

    def _sequence(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, total, ids in pieces:
            length = len(ids) // ID_BYTES
            yield doc_id, start, length, total, self.next_id, offset, ids
            offset += length
        self.next_id += 1


def _batch(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    columns = [*zip(*rows, strict=True)]
    if columns:
        types = [pa.int64()] * 6 + [pa.binary()]
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def pack_documents(documents: DataFrame, window: int = 2048, end_id: int = 1, tokenizer: str | None = None) -> DataFrame:
    """Pack every document of `documents` (doc_id, text) into sequences of at most `window` ids.

    Returns one row per piece: doc_id, start (its document's ids before it), length, doc_tokens (the
    document's ids with `end_id`, which closes each document), sequence_id, offset in the sequence,
    and ids, as little-endian unsigned 32-bit integers. A null or empty text gives its end id alone;
    repeated rows are packed as often as they come; an empty table gives no rows. Other columns are ignored.
    """
    path, end = tokenizer_file(tokenizer), end_id.to_bytes(ID_BYTES, "little")

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(window, TaskContext.get().partitionId() << 40)
        for batch in text_slices(batches):
            texts = encoder(path).encode(batch["text"].to_pylist())
            rows = [row for doc_id, ids in zip(batch["doc_id"].to_pylist(), texts, strict=True) for row in packer.add(doc_id, ids + end)]
            yield from _batch(rows)
            if packer.waiting >= POOL:
                yield from _batch(packer.pack())
        yield from _batch(packer.pack(last=True))

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, SCHEMA)
