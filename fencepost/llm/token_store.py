"""Token ids stored as directly addressable codes, so that any token can be read without decoding a block.

Each id is split into bytes. The lowest bytes of all ids form the first level; a bitmap marks the ids
that continue, and their next bytes form the next level. A rank directory holds the number of marked ids
before every 512th one, which leads from a position on one level to its position on the next.

The store is a Parquet folder with one row per shard of whole documents, in the order of doc_id. Its
rows hold the levels, bitmaps and directories as bytes, beside the shard's documents and their ends.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fencepost.llm.batches import text_slices
from fencepost.llm.tokens import encoder, tokenizer_file

RANK_STEP = 512
#: Ids gathered in one shard; a longer document makes a longer shard.
SHARD_IDS = 2_000_000
SHARD = pa.schema(
    [("part", pa.int64()), ("before", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64()))]
    + [(name, pa.list_(pa.binary())) for name in ("levels", "bitmaps", "ranks")]
)
SHARD_SQL = "part long, before long, n_ids long, doc_ids array<long>, ends array<long>, levels array<binary>, bitmaps array<binary>, ranks array<binary>"


class Codes:
    """Directly addressable codes of a list of ids."""

    def __init__(self, levels: list[bytes], bitmaps: list[bytes], ranks: list[bytes]):
        self.levels = [np.frombuffer(level, np.uint8) for level in levels]
        self.bitmaps = [np.frombuffer(bitmap, np.uint8) for bitmap in bitmaps]
        self.ranks = [np.frombuffer(rank, "<u4") for rank in ranks]

    @staticmethod
    def build(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
        """Levels, bitmaps and rank directories of unsigned 32-bit ids."""
        levels, bitmaps, ranks = [], [], []
        while len(ids) or not levels:
            more = ids > 255
            levels.append(ids.astype(np.uint8).tobytes())
            bitmaps.append(np.packbits(more, bitorder="little").tobytes())
            ranks.append(np.concatenate(([0], np.cumsum(more, dtype=np.int64)[RANK_STEP - 1 :: RANK_STEP])).astype("<u4").tobytes())
            ids = ids[more] >> 8
        return levels, bitmaps, ranks

    def rank(self, level: int, position: int) -> int:
        """How many ids continue before a position of a level."""
        block = position // RANK_STEP
        start = block * RANK_STEP
        marked = np.unpackbits(self.bitmaps[level][start // 8 : (position + 7) // 8], count=position - start, bitorder="little")
        return int(self.ranks[level][block]) + int(marked.sum())

    def read(self, start: int, end: int, level: int = 0) -> np.ndarray:
        """The ids from start to end, this excluded; one id takes as many steps as it has bytes."""
        out = self.levels[level][start:end].astype("<u4")
        low = start // 8 * 8
        more = np.unpackbits(self.bitmaps[level][low // 8 : (end + 7) // 8], count=end - low, bitorder="little")[start - low :].view(bool)
        if more.any():
            first = self.rank(level, start)
            out[more] |= self.read(first, first + int(more.sum()), level + 1) << 8
        return out


def write_token_store(documents: DataFrame, folder: str, end_id: int = 2, tokenizer: str | None = None) -> None:
    """Encode every text of `documents` (doc_id, text), each closed by `end_id`, and write the store to a new folder.

    Documents are dealt to tasks by ranges of doc_id and sorted there; no task holds more than a shard.
    A null or empty text has its end id alone. Rows without doc_id come first; rows with equal doc_id stay
    side by side in no set order. Other columns are ignored.
    """
    path, end = tokenizer_file(tokenizer), end_id.to_bytes(4, "little")

    def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        texts: list[bytes] = []
        size = 0

        def shard() -> pa.RecordBatch:
            ends = np.cumsum([len(text) // 4 for text in texts])
            row = (part, before, int(ends[-1]), doc_ids, ends.tolist(), *Codes.build(np.frombuffer(b"".join(texts), "<u4")))
            return pa.record_batch([pa.array([value], field.type) for value, field in zip(row, SHARD, strict=True)], schema=SHARD)

        for batch in text_slices(batches):
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder(path).encode(batch["text"].to_pylist()), strict=True):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= SHARD_IDS:
                    yield shard()
                    before, doc_ids, texts, size = before + size, [], [], 0
        if texts:
            yield shard()

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, SHARD_SQL).write.option("compression", "zstd").parquet(folder)


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of a store: doc_id, start (ids of all documents before it), n_tokens and its ids.

    A shard knows how many ids its part has before it. The totals of the parts are added up over one row per
    part, which is one per task that wrote the store; these few rows go to all tasks. An empty store gives no rows.
    """

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["part", "doc_id", "first", "n_tokens", "ids"]
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                codes, bounds = Codes(row["levels"], row["bitmaps"], row["ranks"]), np.array([0, *row["ends"]])
                columns = [np.full(len(bounds) - 1, row["part"]), row["doc_ids"], bounds[:-1] + row["before"], np.diff(bounds)]
                ids = [codes.read(start, end).tobytes() for start, end in pairwise(bounds.tolist())]
                yield pa.record_batch([*(pa.array(c, pa.int64()) for c in columns), pa.array(ids, pa.binary())], names)

    shards = spark.read.schema(SHARD_SQL).parquet(folder)
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n_part"))
    in_order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n_part").over(in_order), F.lit(0)).alias("start"))
    rows = shards.mapInArrow(documents, "part long, doc_id long, first long, n_tokens long, ids binary")
    return rows.join(F.broadcast(starts), "part").select("doc_id", (F.col("start") + F.col("first")).alias("start"), "n_tokens", "ids")
