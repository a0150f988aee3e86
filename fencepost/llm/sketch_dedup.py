"""Near copies of texts by bottom-k sketches from one hash function.

A text's set of shingles is kept as the k smallest of their hashes. The k smallest hashes of two sets
together are a random sample of their union, so the share of it that both sets retain estimates their
Jaccard similarity.

1. Inverted lists. Each retained value that several sets have lists those sets. Two sets at the threshold
   have LEAST of their values in common (a miss is rarer than MISSED), so a set is listed only under the
   first of its values, rare ones first. Most texts without a near copy are on no list.
2. Overlaps. On each list the set with the fewest values of its own meets all others, as the original of a
   group of copies would. Pairs that pass the estimate are verified on their full sets.
3. Lists whose sets are not all linked by then, such as those of a common passage, hold many pairs below the
   threshold. Their sets are listed anew by their full sets, where the position of a common shingle bounds the
   similarity exactly. Only pairs that it leaves possible, and that no links join yet, are verified: again with
   the head of each list first, then with each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fencepost.llm.batches import text_slices
from fencepost.llm.components import components, stored
from fencepost.llm.shingles import shingle_sets

#: Values retained of each set.
RETAINED = 32
#: The chance that the sketches of two sets at the threshold have fewer values in common than is asked for.
MISSED = 1e-9


def least_overlap(k: int, percent: int) -> int:
    """Values that k-value sketches of sets with a similarity of `percent` % share, but for a chance of MISSED."""
    share, chance = percent / 100, 0.0
    for overlap in range(k + 1):
        chance += math.comb(k, overlap) * share**overlap * (1 - share) ** (k - overlap)
        if chance > MISSED:
            return overlap
    return k


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, values)], dtype=np.int64)
    return pa.LargeListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int64), *(v.view(np.int64) for v in values)])).cast(pa.list_(pa.int64()))


def _sets(size: int, k: int | None):
    """Of each text the size of its set, a digest of it, and its k smallest hashes (all, without k)."""

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = shingle_sets([(text or "").encode() for text in batch["text"].to_pylist()], size)
            digests = [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in found]
            columns = [batch["doc_id"], pa.array(map(len, found), pa.int64()), pa.array(digests, pa.binary()), _lists([s[:k] for s in found])]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "set_key", "hashes"])

    return sets


SETS_SQL = "doc_id long, n_shingles long, set_key binary, hashes array<long>"


def _pairs(left: DataFrame, right: DataFrame, on: str, possible: Column) -> DataFrame:
    """Distinct pairs of different sets on common lists, the smaller key first."""
    keys = F.col("x.set_key"), F.col("y.set_key")
    joined = left.alias("x").join(right.alias("y"), (F.col(f"x.{on}") == F.col(f"y.{on}")) & (keys[0] != keys[1]) & possible)
    return joined.select(F.least(*keys).alias("a"), F.greatest(*keys).alias("b")).distinct()


def _with_hashes(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_key").alias(side), F.col("hashes").alias(f"{side}_hashes")), side)
    return pairs


def near_copies(documents: DataFrame, percent: int = 85, size: int = 3, k: int = RETAINED) -> DataFrame:
    """Link texts of `documents` (doc_id, text) whose shingle sets have a Jaccard similarity of `percent` % or more.

    Returns one row per document: doc_id, n_shingles (the size of its set of `size`-word shingles),
    component_id (the smallest doc_id that links lead to, its own included) and kept (whether that is its own).
    Null, empty and white texts have no shingles and no links. Rows without doc_id have no component and are
    kept. Repeated rows each have a row. Other columns are ignored; an empty table gives no rows.
    """
    least = least_overlap(k, percent)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    every = stored(texts.mapInArrow(_sets(size, k), SETS_SQL), "sketches")
    known = every.where("doc_id is not null and set_key is not null")
    first = F.min(F.struct("doc_id", "n_shingles", "hashes")).alias("first")
    sets = stored(known.groupBy("set_key").agg(first).select("set_key", "first.*"), "distinct-sketches")

    # inverted lists: a set may leave out as many of its values as the overlap allows, and leaves out common ones
    values = sets.select("set_key", F.explode("hashes").alias("value"))
    several = values.groupBy("value").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    shared = values.join(several, "value").groupBy("set_key").agg(F.sort_array(F.collect_list(F.struct("sets", "value"))).alias("shared"))
    whole = F.floor(100 * F.col("n_shingles") / percent) <= k  # all partners are retained whole
    need = F.when(whole, F.ceil(percent * F.col("n_shingles") / 100)).otherwise(least)
    listed = sets.select("set_key", "n_shingles", F.size("hashes").alias("retained"), need.alias("need")).join(shared, "set_key")
    listed = listed.withColumn("alone", F.col("retained") - F.size("shared"))
    listed = listed.withColumn("uses", (F.col("retained") - F.col("need") + 1 - F.col("alone")).cast("int")).where("uses > 0")
    listed = listed.select("set_key", "n_shingles", (F.col("alone") / F.col("retained")).alias("alone"), F.explode(F.slice("shared", 1, F.col("uses"))).alias("v"))
    lists = stored(listed.select("set_key", "n_shingles", "alone", "v.value"), "inverted-lists")

    # overlaps with the head of each list, estimated on the union's sketch and verified
    heads = lists.groupBy("value").agg(F.min(F.struct("alone", "set_key", "n_shingles")).alias("head"), F.count(F.lit(1)).alias("sets"))
    heads = heads.where("sets > 1").select("value", "head.*")
    similar_size = (percent * F.col("x.n_shingles") <= 100 * F.col("y.n_shingles")) & (percent * F.col("y.n_shingles") <= 100 * F.col("x.n_shingles"))
    met = _with_hashes(_pairs(lists, heads, "value", similar_size), sets)
    union = F.slice(F.array_sort(F.array_union("a_hashes", "b_hashes")), 1, k)
    met = met.withColumn("union", union).withColumn("both", F.size(F.array_intersect(F.array_intersect("a_hashes", "b_hashes"), "union")))
    enough = F.when(F.size("union") < k, 100 * F.col("both") >= percent * F.size("union")).otherwise(F.col("both") >= least)
    candidates = stored(met.where(enough).select("a", "b"), "candidates")

    meeting = lists.join(heads.select("value"), "value", "left_semi").select("set_key").distinct()
    wanted = sets.join(meeting, "set_key", "left_semi").select("doc_id", F.col("set_key").alias("wanted"))
    again = texts.join(wanted, "doc_id").select("doc_id", "text").mapInArrow(_sets(size, None), SETS_SQL)
    # a repeated doc_id may bring other texts along
    full = stored(again.join(wanted.select(F.col("wanted").alias("set_key")), "set_key", "left_semi").dropDuplicates(["set_key"]), "full-sets")

    def linked(pairs: DataFrame) -> DataFrame:
        """Those pairs that reach the threshold on their full sets."""
        both = _with_hashes(pairs, full).withColumn("both", F.size(F.array_intersect("a_hashes", "b_hashes")))
        either = F.size("a_hashes") + F.size("b_hashes") - F.col("both")
        return both.where(100 * F.col("both") >= percent * either).select("a", "b")

    def open_lists(lists: DataFrame, answers: DataFrame, on: str) -> DataFrame:
        """Lists whose sets are not all joined by links yet, with the answer that each set belongs to."""
        known = lists.join(answers, "set_key", "left").withColumn("answer", F.coalesce("answer", "set_key"))
        several = known.groupBy(on).agg(F.min("answer").alias("low"), F.max("answer").alias("high")).where("low != high")
        return known.join(several.select(on), on, "left_semi")

    def joined(links: DataFrame) -> DataFrame:
        return stored(components(links).toDF("set_key", "answer"), "answers")

    answers = joined(linked(candidates))

    # the positions of full sets' shingles, rare ones first, leave few pairs possible
    unsettled = open_lists(lists, answers, "value").select("set_key").distinct()
    shingles = stored(full.join(unsettled, "set_key").select("set_key", "n_shingles", F.explode("hashes").alias("shingle")), "open-shingles")
    counted = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets"))
    place = F.row_number().over(Window.partitionBy("set_key").orderBy("sets", "shingle")) - 1
    placed = shingles.join(counted, "shingle").withColumn("reach", 100 * F.col("n_shingles") - (100 + percent) * place)
    # a partner of m shingles needs percent * m <= reach, and m is at least percent % of the set's own size
    placed = placed.where((F.col("sets") > 1) & (F.col("reach") >= percent * F.ceil(percent * F.col("n_shingles") / 100)))
    placed = stored(placed.drop("sets"), "placed-shingles")
    possible = (percent * F.col("x.n_shingles") <= F.col("y.reach")) & (percent * F.col("y.n_shingles") <= F.col("x.reach"))
    possible &= F.col("x.answer") != F.col("y.answer")

    # first each list's set with the fewest rarer shingles meets the others, then those that are still apart meet
    apart = stored(open_lists(placed, answers, "shingle"), "open-lists")
    first = F.max(F.struct((F.col("reach") / F.col("n_shingles")).alias("share"), *(c for c in apart.columns if c != "shingle"))).alias("head")
    heads = apart.groupBy("shingle").agg(first).select("shingle", "head.*")
    answers = joined(linked(_pairs(apart, heads, "shingle", possible)).union(answers))
    apart = stored(open_lists(placed, answers, "shingle"), "open-lists")
    # of two sets of different answers, one at least is outside the list's commonest answer
    commonest = apart.groupBy("shingle", "answer").count().groupBy("shingle").agg(F.max(F.struct("count", "answer")).alias("most"))
    others = apart.join(commonest, "shingle").where("answer != most.answer").drop("most")
    across = linked(_pairs(others, apart, "shingle", possible))

    groups = components(across.union(answers)).toDF("set_key", "group")
    members = groups.join(sets.select("set_key", "doc_id"), "set_key")
    smallest = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    settled = sets.select("set_key", F.col("doc_id").alias("own")).join(groups.join(smallest, "group").drop("group"), "set_key", "left")
    settled = settled.select("set_key", F.coalesce("component_id", "own").alias("component_id"))
    out = every.drop("hashes").join(settled, "set_key", "left")
    out = out.withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
    return out.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
