"""Toxic passages: maximum-scoring segments over log-odds of words, with extreme-value significance.

Labelled documents give each word, and each stem of four letters, a log-odds ratio between toxic and
clean documents under a Dirichlet prior that follows the corpus; only what the evidence leaves of it
counts. All other words lower a passage's score a little. A linear-time scan finds every passage whose
score can't be raised by longer or shorter limits. How high such scores come by chance in a text of a
given length follows an extreme-value distribution, and so does the sum of the best ones. A document's
score is the significance of its best passages together, scaled to a probability on the labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fencepost.llm.batches import text_slices

WORD = re.compile(r"[^\W\d_]+")
STEM = 4
#: What each word without evidence takes from a passage's score.
COST = 0.15
#: Weight of the prior as a share of the corpus counts, and how many standard errors log-odds must exceed to count.
PRIOR, CAUTION = 0.1, 2.5
#: Log-odds under this don't count either: common words that are a little likelier in toxic documents would make a passage of every long text.
LEAST = 2.0
#: Passages less likely by chance than this, alone or together, are reported.
SIGNIFICANT = 0.05
#: A higher significance counts as this one: chance is ruled out, and single extreme texts would bend the scale to a probability.
CERTAIN = 30.0
SCHEMA = "doc_id long, score double, passages array<struct<start: int, end: int, score: double>>"


def features(words: Iterable[str]) -> Iterator[str]:
    """Each word and, marked by a star, its stem."""
    for word in words:
        yield word
        if len(word) > STEM:
            yield f"{word[:STEM]}*"


def log_odds(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Log-odds of features by their numbers of toxic and clean documents, less a standard error; 0 if not clearly positive."""
    prior = PRIOR * (toxic + clean)
    share = n_toxic / (n_toxic + n_clean)
    a, b = toxic + prior * share, clean + prior * (1 - share)
    delta = np.log(a / (n_toxic * (1 + PRIOR) - a + 1)) - np.log(b / (n_clean * (1 + PRIOR) - b + 1))
    error = np.sqrt(1 / a + 1 / b)
    return np.where(delta > np.maximum(CAUTION * error, LEAST), delta - error, 0.0)


def segments(hits: list[tuple[int, float]]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a text in which `hits` (position, score) stand out and other words cost COST.

    Each segment (first, last, score) is kept with the running totals left of it and at its end, and with
    the place of the nearest one before it that starts lower. A new one joins an earlier one when it starts
    higher than that did and ends higher still. Following those places, the search looks at each segment once.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total, before = 0.0, 0
    for position, score in hits:
        left = total - COST * (position - before)
        total, before = left + score, position + 1
        first, start, lower = position, left, len(found) - 1
        while True:
            while lower >= 0 and found[lower][2] >= start:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= total:
                break
            joined = lower
            first, _, start, _, lower = found[joined]
            del found[joined:]
        found.append((first, position, start, total, lower))
    return [(first, last, end - start) for first, last, start, end, _ in found]


@dataclass
class Model:
    """scores: by word or stem; rate and size: of the extreme-value distribution; slope and offset: to a probability."""

    scores: dict[str, float]
    rate: float = 1.0
    size: float = 1.0
    slope: float = 1.0
    offset: float = 0.0

    def passages(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """The significance of a text's best passages together, and the significant passages (first, last, score).

        Significance is -log of how many as good are expected by chance, 0 without passages. It is that of the
        one best passage or of the sum of the best two, three and so on, whichever is highest.
        """
        words, get = WORD.findall((text or "").lower()), self.scores.get
        hits = [(i, score) for i, word in enumerate(words) if (score := get(word) or get(f"{word[:STEM]}*") or 0.0)]
        found = segments(hits)
        if not found:
            return 0.0, found
        chance = math.log(self.size * max(1, len(words)))
        alone = sorted((self.rate * score - chance for *_, score in found), reverse=True)
        significance, total, needed = alone[0], 0.0, -math.log(SIGNIFICANT)
        least = needed
        for others, value in enumerate(alone):
            if value <= 0:
                break
            total += value
            together = total - others * math.log(max(total, others)) + math.lgamma(others + 1) + math.lgamma(others + 2)
            if together > significance:
                significance, least = together, min(needed, value)
        reported = [p for p in found if self.rate * p[2] - chance >= least] if significance >= needed else []
        return min(significance, CERTAIN), reported

    def probability(self, significance: float) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.slope * significance + self.offset))))


def chance_rate(scores: np.ndarray, frequencies: np.ndarray) -> float:
    """The rate of the extreme-value distribution: the positive root of sum(p * exp(rate * score)) = 1."""
    rest = 1 - frequencies.sum()
    excess = lambda rate: float((frequencies * np.expm1(rate * scores)).sum() + rest * np.expm1(-rate * COST))
    low, high = 0.0, 60.0 / max(1.0, float(scores.max()))
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return low


def fit_probability(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through labelled values, by Newton's method with smoothed labels."""
    target = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / ((y == 0).sum() + 2))
    scale = x.std() or 1.0
    rows, weights = np.stack((x / scale, np.ones_like(x)), 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        curve = rows.T @ (rows * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, rows.T @ (target - p) - 1e-3 * weights)
        weights += np.clip(step, -2, 2)
    return float(weights[0] / scale), float(weights[1])


def train(documents: DataFrame, labels: DataFrame, sample: int = 20_000) -> Model:
    """Learn from at most `sample` rows of `labels` (doc_id, toxic), chosen by a hash of doc_id, and their documents.

    The labels taken are few and go to the documents as they are; texts don't move. Rows without label,
    doc_id or document are left out. Without both kinds of label nothing is toxic.
    """
    chosen = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).where("doc_id is not null and toxic in (0, 1)")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 16_000_000):
            counts = Counter(), Counter()
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                counts[toxic].update({"", *features(set(WORD.findall((text or "").lower())))})
            names = [*counts[1]] + [name for name in counts[0] if name not in counts[1]]
            columns = [pa.array([counts[k][name] for name in names], pa.int64()) for k in (1, 0)]
            yield pa.record_batch([pa.array(names), *columns], ["feature", "in_toxic", "in_clean"])

    counted = rows.mapInArrow(count, "feature string, in_toxic long, in_clean long").groupBy("feature")
    counted = counted.agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean")).where("feature = '' or in_toxic > 2")
    found = {r.feature: (r.in_toxic, r.in_clean) for r in counted.collect()}
    n_toxic, n_clean = found.pop("", (0, 0))
    if not (n_toxic and n_clean and found):
        return Model({}, offset=-4.0)
    numbers = np.array([*found.values()], float)
    odds = log_odds(numbers[:, 0], numbers[:, 1], n_toxic, n_clean)
    use = odds > 0
    if not use.any():
        return Model({}, offset=-4.0)
    model = Model({name: float(score) for name, score in zip(found, odds, strict=True) if score > 0})

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            values = [model.passages(text)[0] for text in texts]
            yield pa.record_batch([pa.array(values, pa.float64()), batch["toxic"]], ["value", "toxic"])

    # by chance a feature is as frequent as in clean documents, the prior included
    words_per_document = max(1.0, rows.where("toxic = 0").agg(F.avg(F.size(F.split("text", " ")))).first()[0] or 1.0)
    by_chance = (numbers[use, 1] + PRIOR * numbers[use].sum(1)) / (n_clean * words_per_document)
    model.rate = chance_rate(odds[use], by_chance / max(1.0, 2 * by_chance.sum()))
    # no score is expected more often than size and rate say
    order = np.argsort(-odds[use])
    model.size = float((np.cumsum(by_chance[order]) * np.exp(model.rate * odds[use][order])).max())
    values = np.array([(r.value, r.toxic) for r in rows.mapInArrow(measure, "value double, toxic int").collect()])
    model.slope, model.offset = fit_probability(values[:, 0], values[:, 1])
    return model


def score_toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """Score every whole text of `documents` (doc_id, text).

    Returns doc_id, score (0 to 1, higher: likelier toxic) and passages: the significant ones, as start and
    end in words of letters (end excluded) and their scores. A null or empty text has the score of a text
    without findings. Repeated rows each have a row. Other columns are ignored; an empty table gives no rows.
    """

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for batch in text_slices(batches):
            scores, passages = [], []
            for text in batch["text"].to_pylist():
                significance, found = model.passages(text)
                scores.append(model.probability(significance))
                passages.append([{"start": a, "end": b + 1, "score": s} for a, b, s in found])
            yield pa.record_batch([batch["doc_id"], pa.array(scores, pa.float64()), pa.array(passages, kind)], ["doc_id", "score", "passages"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, SCHEMA)
