"""State tables of a stream, split into hash buckets of the key.

A micro-batch reads and replaces only the buckets that its keys fall into, so what it costs follows the
batch and not the number of keys ever seen.  Each bucket has two places and is written to them in turns.
Which place holds a bucket's latest state is noted in a small table at the end of the micro-batch, even
and odd batches in turns as well.  A replayed micro-batch thus finds the state as it was before its first
try, and writes the same places again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Buckets of a newly started stream.
BUCKETS = 32

_PLACE = "_place"


class KeyedState:
    """The state that micro-batch ``batch_id`` finds and leaves, for the keys of ``batch``.

    Call :meth:`read` and :meth:`write` for each table, then :meth:`close`.  A table's written rows must
    cover all that was read of it, with a row for every bucket that had one: an empty bucket keeps its old rows.
    """

    def __init__(self, batch: DataFrame, folder: str, batch_id: int, key: str, buckets: int = BUCKETS):
        self.spark, self.folder, self.batch_id = batch.sparkSession, folder.rstrip("/"), batch_id
        self.bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
        self.slots: dict[int, int] = {}
        if batch_id:
            latest = self.spark.read.schema("bucket int, slot int").parquet(self._latest(batch_id - 1))
            self.slots = {r["bucket"]: r["slot"] for r in latest.collect()}
        touched = [r[0] for r in batch.select(self.bucket).distinct().collect()]
        self.held = [2 * b + self.slots[b] for b in touched if b in self.slots]
        self.slots |= {b: 1 - self.slots.get(b, 1) for b in touched}

    def _latest(self, batch_id: int) -> str:
        return f"{self.folder}/latest/{'odd' if batch_id % 2 else 'even'}"

    def read(self, name: str, like: DataFrame) -> DataFrame:
        """Table ``name`` before this micro-batch, in its buckets only; ``like`` gives the columns."""
        if not self.held:
            return like.limit(0)
        stored = self.spark.read.schema(like.withColumn(_PLACE, F.lit(0)).schema).parquet(f"{self.folder}/{name}")
        return stored.where(F.col(_PLACE).isin(self.held)).drop(_PLACE)

    def write(self, name: str, rows: DataFrame) -> None:
        """Replace the buckets of this micro-batch in table ``name``."""
        slot = F.element_at(F.create_map(*(F.lit(x) for pair in self.slots.items() for x in pair)), self.bucket) if self.slots else F.lit(0)
        placed = rows.withColumn(_PLACE, 2 * self.bucket + slot).hint("rebalance", _PLACE)
        placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(_PLACE).parquet(f"{self.folder}/{name}")

    def close(self) -> None:
        """Note where each bucket's latest state lies."""
        latest = self.spark.createDataFrame([*self.slots.items()], "bucket int, slot int")
        latest.coalesce(1).write.mode("overwrite").parquet(self._latest(self.batch_id))
