"""Removal of lines that repeat across documents, such as notices and menus.

Each line is reduced to a key and hashed. Distinct documents are counted per hash, and the hashes over
the threshold go back to their documents as lists of lines to drop; the other lines keep their places.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fencepost.llm.batches import text_slices

WHITE = b" \t\n\v\f\r"


def line_key(line: bytes) -> bytes:
    """The line without white space at its ends and with A to Z in lower case."""
    return line.strip(WHITE).lower()


def key_hash(key: bytes) -> bytes:
    return blake2b(key, digest_size=16).digest()


def drop_repeated_lines(documents: DataFrame, least_documents: int = 3, least_chars: int = 20) -> DataFrame:
    """Drop lines of `documents` (doc_id, text) found in at least `least_documents` documents.

    Only keys of at least `least_chars` characters count. The document with the largest doc_id among
    those that hold a key keeps its lines. Returns doc_id, n_lines (before dropping), n_dropped and text
    (the other lines, joined by line feeds), one row per document. A null or empty text is one empty
    line. Repeated rows with one doc_id count as one document; rows without doc_id neither count nor
    lose lines. Other columns are ignored; an empty table gives no rows.
    """

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            ids, hashes = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                found = {line_key(line) for line in text.encode().split(b"\n")} if text and doc_id is not None else ()
                own = [key_hash(key) for key in found if len(key) >= least_chars and len(key.decode()) >= least_chars]
                ids += [doc_id] * len(own)
                hashes += own
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(hashes, pa.binary())], ["doc_id", "hash"])

    def remaining(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            for doc_id, text, dropped in zip(*(batch[name].to_pylist() for name in ("doc_id", "text", "hashes")), strict=True):
                lines = (text or "").encode().split(b"\n")
                gone = set(dropped or ())
                left = [line for line in lines if key_hash(line_key(line)) not in gone] if gone else lines
                rows.append((doc_id, len(lines), len(lines) - len(left), b"\n".join(left).decode()))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.record_batch(columns, ["doc_id", "n_lines", "n_dropped", "text"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    lines = texts.mapInArrow(keys, "doc_id long, hash binary").distinct()
    repeated = lines.groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("keeper")).where(F.col("n") >= least_documents)
    dropped = lines.join(repeated, "hash").where("doc_id != keeper").groupBy("doc_id").agg(F.collect_set("hash").alias("hashes"))
    marked = texts.join(dropped, "doc_id", "left").select("doc_id", "text", "hashes")
    return marked.mapInArrow(remaining, "doc_id long, n_lines long, n_dropped long, text string")
