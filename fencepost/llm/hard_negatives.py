"""Hard negatives: for an anchor and a similar vector of its label, vectors of other labels nearly as similar.

Each vector is cut into segments, of which the mean and the deviation are stored. The inner product of two
segments lies within the product of their deviations around the product of their means, so the sums over all
segments bound the score of two vectors. Few long segments rule out most vectors; shorter ones are read for
what is left, and the exact score for what those leave. Components are whole numbers and scores exact.

Anchors and vectors meet in blocks of bounded size, whose best rows are ranked together.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fencepost.llm.components import stored

#: Segments of a vector, from the first filter to the last.
SEGMENTS = (4, 16)
#: Vectors and anchors in a block.
VECTORS, ANCHORS = 4096, 2048
#: Added to each bound, far above the rounding of sums of doubles and below a step of scores.
ROUNDING = 0.5

PAIRS_SQL = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def _rows(column: pa.ChunkedArray) -> np.ndarray:
    """A column of lists of one length as a matrix."""
    return pa.concat_arrays(column.chunks).flatten().to_numpy().reshape(len(column), -1)


def _summaries(batches):
    """Add each vector's `means` and `deviations`, for all of SEGMENTS; means are scaled so that their products are sums over a segment."""
    for batch in batches:
        vectors = _rows(pa.chunked_array([batch["vector"]])).astype(float)
        means, deviations = [], []
        for segments in SEGMENTS:
            parts = vectors.reshape(len(vectors), segments, -1)
            mean = parts.mean(axis=2)
            means.append(mean * math.sqrt(parts.shape[2]))
            deviations.append(np.sqrt(((parts - mean[:, :, None]) ** 2).sum(axis=2)))
        lists = [pa.FixedSizeListArray.from_arrays(np.concatenate(m, axis=1).ravel(), sum(SEGMENTS)).cast(pa.list_(pa.float64())) for m in (means, deviations)]
        yield pa.record_batch([*batch.columns, *lists], [*batch.schema.names, "means", "deviations"])


def _search(k: int, same_label: bool, percents: tuple[int, int]) -> Callable:
    """For each anchor and range of scores, the first `k` of a block's vectors with the anchor's label, or with another."""

    def search(anchors: pa.Table, block: pa.Table) -> pa.Table:
        if not len(anchors) or not len(block):
            return pa.table({field.split()[0]: pa.array([], pa.int64()) for field in PAIRS_SQL.split(", ")})
        ids, labels = block["vec_id"].to_numpy(), block["label"].to_numpy()
        # whole numbers stay exact in doubles, of which products are fast
        vectors, means, deviations = (_rows(block[name]).astype(float) for name in ("vector", "means", "deviations"))
        own = [_rows(anchors[name]).astype(float) for name in ("vector", "means", "deviations")]
        found = []

        def possible(row: int, rest: np.ndarray, lows: list[float], highs: list[float]) -> np.ndarray:
            """Those of `rest` whose bounds allow them among the first `k` of one of the ranges."""
            start, low, high = 0, min(lows), max(highs)
            for segments in SEGMENTS:
                part = slice(start, start + segments)
                mean, deviation = own[1][row, part], own[2][row, part]
                middle, spread = (means[:, part] @ mean)[rest], (deviations[:, part] @ deviation)[rest] + ROUNDING
                lower, upper = middle - spread, middle + spread
                # k rows surely in the lowest range are in each higher one, or below it
                sure = lower[(lower >= low) & (upper <= min(highs))]
                least = np.partition(sure, -k)[-k] if len(sure) >= k else low
                rest = rest[(upper >= max(low, least)) & (lower <= high)]
                start += segments
            return rest

        for row, (anchor, label, positives) in enumerate(zip(*(anchors[name].to_pylist() for name in ("vec_id", "label", "positives")), strict=True)):
            rest = np.flatnonzero((labels == label) & (ids != anchor) if same_label else labels != label)
            about, lows, highs = [(0, 0)], [-math.inf], [math.inf]
            if positives:
                about = [(positive["vec_id"], positive["score"]) for positive in positives]
                lows, highs = [-(-percents[0] * score // 100) for _, score in about], [percents[1] * score // 100 for _, score in about]
            rest = possible(row, rest, lows, highs)
            scores = vectors[rest] @ own[0][row]
            order = np.lexsort((ids[rest], -scores))
            near, scores = ids[rest][order], scores[order].astype(np.int64)
            for (positive, score), low, high in zip(about, lows, highs, strict=True):
                first = np.flatnonzero((scores >= low) & (scores <= high))[:k]
                found.append((*(np.full(len(first), value, np.int64) for value in (anchor, positive, score)), near[first], scores[first]))
        return pa.table([np.concatenate(column) for column in zip(*found, strict=True)], [field.split()[0] for field in PAIRS_SQL.split(", ")])

    return search


def hard_negatives(
    embeddings: DataFrame, anchors: Column, *, positives: int = 5, negatives: int = 10, percents: tuple[int, int] = (30, 90), steps: int = 256
) -> DataFrame:
    """Mine `embeddings` (vec_id, embedding, label) for the rows that the condition `anchors` chooses.

    Components count in whole steps of 1/`steps`, rounded down, and the score of two rows is their inner product;
    higher scores come first, then smaller ids. An anchor's positives are the first `positives` other rows of its
    label. For each of them the first `negatives` rows of other labels are returned whose score is between
    `percents` % of the positive's: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Rows without id, label or vector, or with a missing or non-finite component, take no part. Of rows with one id
    the first by label and vector does. A shorter vector counts as if zeros followed. Other columns are ignored;
    an empty table gives no rows.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    vector = F.transform("embedding", lambda x: F.floor(steps * x.cast("double")))
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), vector.alias("vector"), anchors.alias("is_anchor"))
    n, chosen, length = rows.agg(F.count(F.lit(1)), F.count_if("is_anchor"), F.max(F.size("vector"))).first()
    blocks, parts = max(1, -(-n // VECTORS)), max(1, -(-chosen // ANCHORS))
    length = max(1, -(-(length or 0) // SEGMENTS[-1])) * SEGMENTS[-1]
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(length) - F.size("vector")))
    first = F.min(F.struct("label", padded.alias("vector"), "is_anchor")).alias("first")
    rows = rows.groupBy("vec_id").agg(first).select("vec_id", "first.*")
    index = stored(rows.mapInArrow(_summaries, "vec_id long, label long, vector array<long>, is_anchor boolean, means array<double>, deviations array<double>"), "segments")

    def share(groups: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(groups))

    def every(groups: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))

    def search(asking: DataFrame, k: int, same_label: bool) -> DataFrame:
        left = asking.withColumn("part", share(parts)).withColumn("block", every(blocks))
        right = index.select(*(F.col(c).alias(c) for c in index.columns)).withColumn("block", share(blocks)).withColumn("part", every(parts))
        found = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(_search(k, same_label, percents), PAIRS_SQL)
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    asking = index.where("is_anchor")
    nothing = F.lit(None).cast("array<struct<vec_id: long, score: long>>").alias("positives")
    best = search(asking.select("*", nothing), positives, True)
    best = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    found = search(asking.join(stored(best, "positives"), "vec_id"), negatives, False)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
